"""The Silver job: build all sixteen Silver tables from Bronze in one run with one load time.

Layout under a lake root:

    silver/<table>/run=<run id>/   the rows of a table written by one run (Parquet)
    _log/runs/                     one row per run start and finish (run id, load time, status)
    _log/commits/                  one row per table a run has finished writing

A table becomes visible to readers only through its commit row, which is appended after
its files are complete, so a reader never sees a partial write: `read_silver` follows the
newest run that finished. A stopped run is finished by `silver_refresh(resume=True)`,
which keeps its run id and load time, skips the tables it already committed and rewrites
the others (an overwrite removes whatever a stopped write left in that run's folder).

Every plan is built - and so analysed against the Bronze schemas - before the first
write, so a missing input column fails the run with nothing written. Tables built from
other Silver tables read the rows just written, not a second evaluation of Bronze.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import bills, installments, people, sales, statement, tracker
from strata.session import load_stamp, new_run_dir
from strata.sources.lake import Sources

# Silver tables built straight from Bronze, in write order.
FROM_BRONZE: dict[str, Callable[[Sources, str], DataFrame]] = {
    "silver_users": lambda b, t: tracker.build_silver_users(b.tracker_users),
    "silver_spaces": lambda b, t: tracker.build_silver_spaces(b.tracker_spaces),
    "silver_time_entries": lambda b, t: tracker.build_silver_time_entries(b.time_entries),
    "silver_payables": lambda b, t: bills.build_silver_payables(b.payables, t),
    "silver_receivables": lambda b, t: bills.build_silver_receivables(b.receivables, t),
    "silver_categories": lambda b, t: bills.build_silver_categories(b.categories, t),
    "silver_customers": lambda b, t: people.build_silver_customers(
        b.people, bills.build_earliest_due_date(b.receivables), t),
    "silver_statement_items": lambda b, t: statement.build_silver_statement_items(b.statement_tree, t),
    "silver_statement_subitems": lambda b, t: statement.build_silver_statement_subitems(b.statement_tree, t),
    "silver_installments": lambda b, t: installments.build_silver_installments(b.installments, t),
    "silver_payments": lambda b, t: installments.build_silver_payments(b.installments, t),
    "silver_people": lambda b, t: people.build_silver_people(b.people, t),
    "silver_sales": lambda b, t: sales.build_silver_sales(b.sale_orders, b.sale_details, t),
}

# Silver tables built from other Silver tables (given as a name -> DataFrame lookup).
FROM_SILVER: dict[str, Callable[[Sources, Callable[[str], DataFrame], str], DataFrame]] = {
    "silver_ledger": lambda b, s, t: bills.build_silver_ledger(
        s("silver_payables"), s("silver_receivables"), s("silver_categories")),
    "silver_statement_categories": lambda b, s, t: statement.build_silver_statement_categories(
        statement.build_statement_nodes(s("silver_statement_items"), s("silver_statement_subitems")), t),
    "silver_account_balances": lambda b, s, t: installments.build_silver_account_balances(
        b.bank_accounts, installments.build_account_totals(s("silver_installments")), t),
}

SILVER_TABLES = list(FROM_BRONZE) + list(FROM_SILVER)


def _log_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_log/{name}"


def table_run_path(root: str, table: str, run_id: str) -> str:
    """Folder of one table as written by one run."""
    return f"{root.rstrip('/')}/silver/{table}/run={run_id}"


def _read_log(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(_log_path(root, name))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


RUNS_SCHEMA = "run_id string, loaded_at string, status string"
COMMITS_SCHEMA = "run_id string, loaded_at string, table_name string, row_count bigint, path string"


def _append(spark: SparkSession, root: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(_log_path(root, name))


def runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log: one row per run start and finish."""
    return _read_log(spark, root, "runs", RUNS_SCHEMA)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: one row per table a run finished writing."""
    return _read_log(spark, root, "commits", COMMITS_SCHEMA)


def unfinished_run(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """(run id, load time) of the newest run that started and did not finish, if any."""
    log = runs(spark, root)
    started = log.where(F.col("status") == "started")
    finished = log.where(F.col("status") == "finished").select("run_id")
    # The run log holds one or two rows per run, so it is small by construction.
    open_runs = started.join(finished, "run_id", "left_anti").orderBy(F.col("loaded_at").desc()).limit(1).collect()
    return (open_runs[0].run_id, open_runs[0].loaded_at) if open_runs else None


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest finished run."""
    done = runs(spark, root).where(F.col("status") == "finished").orderBy(F.col("loaded_at").desc()).limit(1)
    rows = done.collect()
    return rows[0].run_id if rows else None


def read_silver(spark: SparkSession, root: str, table: str, run_id: str | None = None) -> DataFrame:
    """A Silver table as written by a run (default: the newest finished run)."""
    run_id = run_id or current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no finished Silver run under {root}")
    return spark.read.parquet(table_run_path(root, table, run_id))


def validate(bronze: Sources, loaded_at: str) -> dict[str, DataFrame]:
    """Build every plan from Bronze alone; any missing column raises here, before writing."""
    plans = {name: build(bronze, loaded_at) for name, build in FROM_BRONZE.items()}
    for name, build in FROM_SILVER.items():
        plans[name] = build(bronze, plans.__getitem__, loaded_at)
    for df in plans.values():
        df.schema
    return plans


def silver_refresh_job(spark: SparkSession, bronze_dir: str, lake_root: str, resume: bool = False,
                       after_table: Callable[[str], None] | None = None, parallel: int = 4) -> DataFrame:
    """Write all sixteen Silver tables; returns (table_name, row_count) of the run.

    With `resume`, an unfinished run under `lake_root` is completed with its own run id and
    load time; otherwise (or when none is open) a new run starts. `after_table` is called
    with each table name once that table is committed.

    Tables of one level (those built from Bronze, then those built from Silver) are written
    by up to `parallel` concurrent Spark jobs, so small tables do not leave the cluster
    idle; each table is committed to the log by this thread once its files are complete.
    """
    bronze = Sources(spark, bronze_dir)
    found = unfinished_run(spark, lake_root) if resume else None
    if found:
        run_id, loaded_at = found
    else:
        run_id, loaded_at = uuid.uuid4().hex, load_stamp()
    validate(bronze, loaded_at)
    if not found:
        _append(spark, lake_root, "runs", [(run_id, loaded_at, "started")], RUNS_SCHEMA)
    done = {r.table_name for r in commits(spark, lake_root).where(F.col("run_id") == run_id)
            .select("table_name").collect()}

    def written(name: str) -> DataFrame:
        return spark.read.parquet(table_run_path(lake_root, name, run_id))

    def write(name: str) -> tuple[str, int, str]:
        if name in FROM_BRONZE:
            df = FROM_BRONZE[name](bronze, loaded_at)
        else:
            df = FROM_SILVER[name](bronze, written, loaded_at)
        path = table_run_path(lake_root, name, run_id)
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    for level in (list(FROM_BRONZE), list(FROM_SILVER)):
        todo = [n for n in level if n not in done]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {pool.submit(write, n): n for n in todo}
            pending = dict(futures)
            for name in todo:
                future = next(f for f, n in pending.items() if n == name)
                table, count, path = future.result()
                del pending[future]
                _append(spark, lake_root, "commits", [(run_id, loaded_at, table, count, path)], COMMITS_SCHEMA)
                if after_table is not None:
                    after_table(table)
    _append(spark, lake_root, "runs", [(run_id, loaded_at, "finished")], RUNS_SCHEMA)
    return (commits(spark, lake_root).where(F.col("run_id") == run_id)
            .select("table_name", "row_count"))


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole Silver job over a folder of Bronze tables, into a fresh lake under the
    session's shared folder; one row per written table with its row count."""
    return silver_refresh_job(spark, source_dir, new_run_dir(spark, "silver-refresh"))


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh Silver from a folder of Bronze tables, then copy every Silver table to Gold;
    one row per published table with its row count and whether the copy equals Silver."""
    from strata.sources.publish import publish_silver
    lake = new_run_dir(spark, "lake")
    silver_refresh_job(spark, source_dir, lake)
    return publish_silver(spark, lake, f"{lake}/gold")
