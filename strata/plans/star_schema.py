"""The star schema that the BI tool reads: six dimensions and three fact tables.

A dimension has one row per key and one named UNKNOWN. Facts refer to that row where the source names
nobody, or somebody who is in no table, so that no join in a report ever loses a fact. Every run writes
a folder of its own and checks it. Point the BI tool to it once the run has returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import iso_week_monday
from strata.operators.relate import dedup_by_key, latest_by_key
from strata.plans.bills import build_bills
from strata.plans.installments import latest_payments
from strata.plans.tracker import build_entries
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_scan, layer_sink

UNKNOWN = "unknown"
FIRST_DAY, LAST_DAY = "2024-01-01", "2026-12-31"
LAYER = "star"

#: Each fact table's keys, with the dimension that they refer to.
KEYS = {
    "fact_bill": {"party_key": "dim_party", "category_key": "dim_category", "due_key": "dim_date"},
    "fact_payment": {"account_key": "dim_account", "paid_key": "dim_date"},
    "fact_time_entry": {"user_key": "dim_user", "space_key": "dim_space", "start_key": "dim_date"},
}


# --- dimensions -----------------------------------------------------------------------------------------

def _with_unknown(rows: DataFrame) -> DataFrame:
    unknown = rows.sparkSession.createDataFrame([(UNKNOWN,)], "key string")
    return rows.where(F.col("key") != UNKNOWN).unionByName(unknown, allowMissingColumns=True)


def _dimension(source: DataFrame, newest: list[str], **columns: str | Column) -> DataFrame:
    """One row per id, with `columns` as its newest row has them."""
    named = source.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("key"), *(F.col(c).alias(f"_{c}") for c in newest),
        *((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()))
    one = latest_by_key(named, ["key"], [f"_{c}" for c in newest]) if newest else dedup_by_key(named, ["key"])
    return _with_unknown(one.drop(*(f"_{c}" for c in newest)))


def build_dim_date(spark: SparkSession, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Every day from `first` to `last`, with the periods that it is in."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    return _with_unknown(days.select(
        F.col("day").cast("string").alias("key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.date_format("day", "yyyy-MM").alias("month"), iso_week_monday("day").alias("week_start"), F.weekday("day").alias("weekday")))


def build_dimensions(src: Sources) -> dict[str, DataFrame]:
    def role(name: str) -> Column:
        return F.coalesce(F.array_contains("perfis", name), F.lit(False))

    return {
        "dim_user": _dimension(src.tracker_users, [], name="username", email="email"),
        "dim_space": _dimension(src.tracker_spaces, [], name="name", private="private", archived="archived"),
        "dim_party": _dimension(src.people, ["data_alteracao"], name="nome", kind="tipo_pessoa", active="ativo", city="endereco.cidade",
                                state="endereco.estado", is_customer=role("Cliente"), is_supplier=role("Fornecedor")),
        "dim_category": _dimension(src.categories, ["versao"], name="nome", kind="tipo", parent_key="categoria_pai"),
        "dim_account": _dimension(src.bank_accounts, [], name="nome", bank="banco", kind="tipo", active="ativo"),
        "dim_date": build_dim_date(src.spark),
    }


# --- facts -----------------------------------------------------------------------------------------------

def build_facts(src: Sources) -> dict[str, DataFrame]:
    """The fact tables, with their keys as the sources name them."""
    bills = build_bills(src.payables, src.receivables).select(
        "tipo", "id", F.col("party_id").alias("party_key"), F.col("category").alias("category_key"),
        F.substring("data_vencimento", 1, 10).alias("due_key"), "status", "total", "pago", "nao_pago")
    payments = latest_payments(src.installments).select(
        F.col("baixa_id").alias("id"), "parcela_id", F.col("tipo_evento").alias("tipo"), F.col("id_conta_financeira").alias("account_key"),
        F.substring("data_pagamento", 1, 10).alias("paid_key"), "valor_bruto", "valor_liquido")
    entries = build_entries(src.time_entries).select(
        F.col("entry_id").alias("id"), F.col("user_id").cast("string").alias("user_key"), F.col("space_id").alias("space_key"),
        F.col("work_date").cast("string").alias("start_key"), "task_id", "duration_ms", "billable")
    return {"fact_bill": bills, "fact_payment": payments, "fact_time_entry": entries}


def with_known_keys(fact: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """`fact` with UNKNOWN for every key that its dimension doesn't have."""
    for key, dimension in keys.items():
        known = dimension.select(F.col("key").alias("_known"))
        fact = fact.join(known, fact[key] == known["_known"], "left").withColumn(key, F.coalesce("_known", F.lit(UNKNOWN))).drop("_known")
    return fact


def broken_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that a dimension has more than once, and keys of facts that it doesn't have."""
    found = [d.groupBy("key").count().where((F.col("count") > 1) | F.col("key").isNull()).select(F.lit(name).alias("table_name"), "key")
             for name, d in tables.items() if name not in KEYS]
    for fact, keys in KEYS.items():
        found += [tables[fact].select(F.col(key).alias("key")).distinct().join(tables[dimension], "key", "left_anti")
                  .select(F.lit(fact).alias("table_name"), "key") for key, dimension in keys.items()]
    return reduce(DataFrame.unionAll, found)


def star_schema_job(spark: SparkSession, bronze_dir: str, root: str) -> DataFrame:
    """Write all nine tables under `root` and check their keys; returns each table's row count."""
    src, tables = Sources(spark, bronze_dir), {}

    def write(name: str, df: DataFrame) -> None:
        layer_sink(df, root, LAYER, name)
        tables[name] = layer_scan(spark, root, LAYER, name)

    for name, df in build_dimensions(src).items():
        write(name, df)
    for name, df in build_facts(src).items():
        write(name, with_known_keys(df, {key: tables[dimension] for key, dimension in KEYS[name].items()}))
    broken = broken_keys(tables).limit(5).collect()
    if broken:
        raise ValueError(f"keys without exactly one dimension row, such as {broken}")
    counts = [df.select(F.lit(name).alias("table_name")).groupBy("table_name").agg(F.count("*").alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionAll, counts)


def gold_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema in a fresh folder; one row per written table with its row count."""
    return star_schema_job(spark, source_dir, new_run_dir(spark, "gold-star"))


# --- reference SQL (DuckDB, over the source tables as views) ----------------------------------------------

GOLD_STAR_SCHEMA_SQL = """
SELECT 'dim_user' AS table_name, count(DISTINCT id) + 1 AS row_count FROM tracker_users
UNION ALL SELECT 'dim_space', count(DISTINCT id) + 1 FROM tracker_spaces
UNION ALL SELECT 'dim_party', count(DISTINCT id) + 1 FROM people
UNION ALL SELECT 'dim_category', count(DISTINCT id) + 1 FROM categories
UNION ALL SELECT 'dim_account', count(DISTINCT id) + 1 FROM bank_accounts
UNION ALL SELECT 'dim_date', 1097
UNION ALL SELECT 'fact_bill', (SELECT count(DISTINCT id) FROM payables) + (SELECT count(DISTINCT id) FROM receivables)
UNION ALL SELECT 'fact_payment', count(DISTINCT b.id) FROM (SELECT unnest(baixas) AS b FROM installments)
UNION ALL SELECT 'fact_time_entry', count(DISTINCT id) FROM time_entries
  WHERE "user".id IS NOT NULL AND TRY_CAST("end" AS BIGINT) > TRY_CAST("start" AS BIGINT)
"""
