"""Gold publish: copy every Silver table to the analytical store that reports read.

No transformation: each Silver table is written whole under its own name, replacing the
previous copy, then read back and checked against the Silver rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "table_name string, row_count bigint, content_hash_match boolean"


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same multiset of rows.

    Compares the row counts and two sums of row hashes, which no order of rows changes, so
    no row is shuffled. Rows are hashed as JSON that names NULLs, as plain hashes skip them.
    """
    def digest(df: DataFrame) -> tuple:
        row = F.to_json(F.struct(*a.columns), {"ignoreNullFields": "false"})
        sums = [F.sum(F.xxhash64(F.lit(salt), "row").cast("decimal(20,0)")) for salt in (1, 2)]
        return tuple(df.select(row.alias("row")).agg(F.count(F.lit(1)), *sums).first())

    return digest(a) == digest(b)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], gold_root: str | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None, parallel: int = 4) -> DataFrame:
    """Write each table to the store and verify the copy; one result row per table.

    File formats write to `<gold_root>/<table>`; `fmt="jdbc"` writes to the table of the
    same name with the given connection options (url, user, ...). Tables are independent,
    so up to `parallel` of them are copied by concurrent Spark jobs.
    """
    options = dict(options or {})

    def publish(name: str, df: DataFrame) -> tuple[str, int, bool]:
        writer = df.write.format(fmt).mode("overwrite").options(**options)
        if fmt == "jdbc":
            writer.option("dbtable", name).save()
            copy = spark.read.format("jdbc").options(**options).option("dbtable", name).load()
        else:
            path = f"{gold_root.rstrip('/')}/{name}"
            writer.save(path)
            copy = spark.read.format(fmt).options(**options).load(path)
        return name, copy.count(), same_rows(df, copy.select(*df.columns))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda item: publish(*item), tables.items()))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def publish_silver(spark: SparkSession, lake_root: str, gold_root: str, tables: Sequence[str] | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Publish the newest finished Silver run under `lake_root`."""
    from strata.plans.refresh import SILVER_TABLES, current_run, read_silver
    run_id = current_run(spark, lake_root)
    names = list(tables or SILVER_TABLES)
    return publish_tables(spark, {n: read_silver(spark, lake_root, n, run_id) for n in names}, gold_root, fmt,
                          options)
