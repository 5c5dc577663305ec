"""What became of every source row of a Silver refresh.

A row is loaded, merged into another version of its key, or rejected. Rejected rows are set aside whole,
so they can be mended at the source. The rows of a source are counted by the job that writes its
rejected rows. That job has no shuffle, so a task that runs again after a lost executor is counted once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import tracker
from strata.plans.refresh import commits, current_run, silver_refresh_job
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_scan, layer_sink

_BILL = {"missing_id": "id is null", "missing_creation_date": "data_criacao is null",
         "missing_category": "coalesce(size(categorias), 0) <= 0"}

#: Per Silver table its source and, in order, what makes the Silver filters reject a row.
RULES: dict[str, tuple[str, dict[str, str]]] = {
    "silver_users": ("tracker_users", {"missing_name": "username is null"}),
    "silver_spaces": ("tracker_spaces", {"missing_name": "name is null"}),
    "silver_time_entries": ("time_entries", {}),
    "silver_payables": ("payables", _BILL),
    "silver_receivables": ("receivables", _BILL),
    "silver_categories": ("categories", {}),
    "silver_people": ("people", {"missing_id": "id is null"}),
    "silver_installments": ("installments", {}),
    "silver_sales": ("sale_orders", {}),
    "silver_statement_items": ("statement_tree", {"missing_id": "id is null"}),
}


def _reason(table: str) -> Column:
    if table == "silver_time_entries":
        return tracker.rejection_reason()
    rules = RULES[table][1]
    return F.coalesce(F.lit(None).cast("string"), *(F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()))


def set_rejected_aside(source: DataFrame, table: str, lake_root: str) -> int:
    """Write the rows of `source` that a Silver table rejects to its quarantine, replacing what was there.

    Each keeps all its fields in `row`, beside the table and the reason. Returns the number of source rows.
    """
    seen = Observation()
    rows = source.select(F.lit(table).alias("table_name"), _reason(table).alias("reason"), F.struct("*").alias("row"))
    layer_sink(rows.observe(seen, F.count(F.lit(1)).alias("rows")).where("reason is not null"), lake_root, "quarantine", table)
    return seen.get["rows"]


def account_for_rows(spark: SparkSession, bronze_dir: str, lake_root: str, parallel: int = 4) -> DataFrame:
    """The outcomes of all source rows of the newest finished refresh of `lake_root` from `bronze_dir`."""
    run = current_run(spark, lake_root)
    loaded = {r.table_name: r.row_count for r in commits(spark, lake_root).where(F.col("run_id") == run).collect()}
    bronze = Sources(spark, bronze_dir)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        sizes = list(pool.map(lambda t: set_rejected_aside(bronze.table(RULES[t][0]), t, lake_root), RULES))
    outcomes = []
    for table, size in zip(RULES, sizes):
        rejected = {r.reason: r["count"] for r in layer_scan(spark, lake_root, "quarantine", table).groupBy("reason").count().collect()}
        merged = size - loaded[table] - sum(rejected.values())
        if merged < 0:
            raise ValueError(f"{table} has more rows than its source: {bronze_dir} is not what the refresh read")
        outcomes += [(table, name, n) for name, n in {"loaded": loaded[table], "merged": merged, **rejected}.items() if n]
    return spark.createDataFrame(outcomes, "table_name string, outcome string, rows bigint")


def silver_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Silver in a fresh lake and account for every source row: loaded, merged, or rejected and why."""
    lake = new_run_dir(spark, "silver-accounting")
    silver_refresh_job(spark, source_dir, lake)
    return account_for_rows(spark, source_dir, lake)


# --- reference SQL (DuckDB, over the source tables as views) ------------------------------------------------

def _outcomes_sql(table: str, key: str, reasons: str) -> str:
    source = RULES[table][0]
    return f"""
SELECT '{table}' AS table_name, outcome, count(*) AS rows FROM (
  SELECT coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY reason, {key}) = 1 THEN 'loaded' ELSE 'merged' END) AS outcome
  FROM (SELECT *, CASE {reasons} WHEN false THEN '' END AS reason FROM {source})) GROUP BY ALL"""


_BILL_SQL = ("WHEN id IS NULL THEN 'missing_id' WHEN data_criacao IS NULL THEN 'missing_creation_date' "
             "WHEN coalesce(len(categorias), 0) = 0 THEN 'missing_category'")

SILVER_ROW_ACCOUNTING_SQL = " UNION ALL ".join([
    _outcomes_sql("silver_users", "TRY_CAST(id AS INTEGER)", "WHEN username IS NULL THEN 'missing_name'"),
    _outcomes_sql("silver_spaces", "TRY_CAST(id AS BIGINT)", "WHEN name IS NULL THEN 'missing_name'"),
    _outcomes_sql("silver_time_entries", "TRY_CAST(id AS BIGINT)", """
      WHEN id IS NULL THEN 'missing_id' WHEN "user".id IS NULL THEN 'missing_user' WHEN "start" IS NULL THEN 'missing_start'
      WHEN "end" IS NULL THEN 'missing_end'
      WHEN NOT coalesce(TRY_CAST("end" AS BIGINT) > TRY_CAST("start" AS BIGINT), false) THEN 'end_not_after_start'"""),
    _outcomes_sql("silver_payables", "id", _BILL_SQL),
    _outcomes_sql("silver_receivables", "id", _BILL_SQL),
    _outcomes_sql("silver_categories", "id", ""),
    _outcomes_sql("silver_people", "id", "WHEN id IS NULL THEN 'missing_id'"),
    _outcomes_sql("silver_installments", "id", ""),
    _outcomes_sql("silver_sales", "id", ""),
    _outcomes_sql("silver_statement_items", "id", "WHEN id IS NULL THEN 'missing_id'"),
])
