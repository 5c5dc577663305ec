"""Data-quality reports over the source tables: key repetition, column profiles, category
ancestry checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import descend_from_roots
from strata.operators.relate import latest_by_key
from strata.sources.lake import Sources
from strata.sources.schemas import BRONZE_COLUMNS, BRONZE_KEYS, BRONZE_TABLES


def key_repetition(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row: rows, NULL keys, distinct keys, repeated keys, conflicting keys, exact repeats.

    Whole rows are first grouped with their multiplicity (nested values compared whole,
    NULL equal to NULL), so a row repeated a million times is one group after the
    map-side partial aggregate.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(F.col(key).alias("_k")).agg(F.sum("_n").alias("_rows"),
                                                          F.count(F.lit(1)).alias("_variants"))
    present = F.col("_k").isNotNull()
    return per_key.agg(
        F.sum("_rows").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(present, F.lit(1))).alias("distinct_keys"),
        F.count(F.when(present & (F.col("_rows") > 1), F.lit(1))).alias("repeated_keys"),
        F.count(F.when(present & (F.col("_variants") > 1), F.lit(1))).alias("conflicting_keys"),
        (F.sum("_rows") - F.sum("_variants")).alias("exact_repeats"),
    ).select(F.lit(table_name).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
             ["rows", "null_keys", "distinct_keys", "repeated_keys", "conflicting_keys", "exact_repeats"]])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: table rows, NULLs and exact distinct non-NULL values.

    One aggregate per table; Spark evaluates the distinct counts together by expanding each
    row once per column, with partial aggregation before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"d_{c}"))
    one = df.agg(*aggs)
    # Unpivot the one-row result into one row per column.
    parts = ", ".join(f"'{c}', `n_{c}`, `d_{c}`" for c in df.columns)
    stacked = one.select("_rows", F.expr(f"stack({len(df.columns)}, {parts}) AS (column_name, _present, distinct_values)"))
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
                          (F.col("_rows") - F.col("_present")).alias("nulls"), "distinct_values")


def repeated_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: how its key repeats (exact copies versus conflicting versions)."""
    src = Sources(spark, source_dir)
    parts = [key_repetition(src.table(t), BRONZE_KEYS[t], t) for t in BRONZE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, NULL count and distinct values of every top-level column of every source table."""
    src = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [column_profile(src.table(t), t) for t in BRONZE_TABLES])


def build_category_ancestry(categories: DataFrame) -> DataFrame:
    """Root, depth and ancestor path of every category (newest version per id), with cycles
    flagged."""
    latest = latest_by_key(categories.where(F.col("id").isNotNull()), ["id"], ["versao"])
    nodes = latest.select("id", F.col("categoria_pai").alias("parent"))
    return descend_from_roots(nodes)


def category_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each financial category, its root, depth and path of ancestors."""
    return build_category_ancestry(Sources(spark, source_dir).categories)


# --- reference SQL (DuckDB, over the source tables as views) ---------------------------------------

CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE c AS (
  SELECT id, categoria_pai AS parent FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY versao DESC NULLS LAST, nome ASC NULLS LAST,
      categoria_pai ASC NULLS LAST, tipo ASC NULLS LAST, entrada_dre ASC NULLS LAST,
      considera_custo_dre ASC NULLS LAST) AS rn
    FROM categories WHERE id IS NOT NULL) WHERE rn = 1),
walk(id, cur, depth, path, seen, done, cyc) AS (
  SELECT id, id, 0, id, [id], false, false FROM c
  UNION ALL
  SELECT w.id, p.id, w.depth + 1, p.id || ' > ' || w.path, list_append(w.seen, p.id), false,
         list_contains(w.seen, p.id)
  FROM walk w JOIN c cur ON cur.id = w.cur JOIN c p ON p.id = cur.parent
  WHERE NOT w.cyc),
last AS (SELECT id, max(depth) AS d, bool_or(cyc) AS cyc FROM walk GROUP BY id)
SELECT l.id, CASE WHEN l.cyc THEN NULL ELSE w.cur END AS root_id,
       CASE WHEN l.cyc THEN NULL ELSE CAST(l.d AS INTEGER) END AS depth,
       CASE WHEN l.cyc THEN NULL ELSE w.path END AS path, l.cyc AS cycle
FROM last l JOIN walk w ON w.id = l.id AND w.depth = l.d
"""


def _repeated_key_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count(k) AS BIGINT) AS distinct_keys,
       CAST(count(CASE WHEN k IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT) AS repeated_keys,
       CAST(count(CASE WHEN k IS NOT NULL AND v > 1 THEN 1 END) AS BIGINT) AS conflicting_keys,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats
FROM (SELECT k, sum(c) AS n, count(*) AS v FROM (SELECT {key} AS k, count(*) AS c FROM {table} GROUP BY ALL_ROWS)
      GROUP BY k)"""


def _profile_sql(table: str) -> str:
    cols = BRONZE_COLUMNS[table]
    parts = [f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) - count("{c}") AS nulls, count(DISTINCT "{c}") AS distinct_values FROM {table}""" for c in cols]
    return "\nUNION ALL\n".join(parts)


def _group_all_rows(table: str) -> str:
    return ", ".join(f'"{c}"' for c in BRONZE_COLUMNS[table])


REPEATED_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _repeated_key_sql(t, BRONZE_KEYS[t]).replace("GROUP BY ALL_ROWS", f"GROUP BY {_group_all_rows(t)}")
    for t in BRONZE_TABLES)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in BRONZE_TABLES)
