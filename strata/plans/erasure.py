"""Erasure of persons from the raw tables on request.

Erased rows keep their keys, amounts and dates, so every report still adds up. All versions and repeats of
a person are erased, and the person's data in bills and sales. The tables are written anew, then read
once more to prove that nothing is left. The copies replace the old tables once the caller removes those.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.lake import Sources, layer_scan, layer_sink

#: Per table the person's id, and the columns with personal data. Of a struct all but its id is personal.
PERSONAL = {
    "people": ("id", ["nome", "documento", "email", "telefone", "observacoes_gerais", "endereco"]),
    "payables": ("fornecedor.id", ["fornecedor"]),
    "receivables": ("cliente.id", ["cliente"]),
    "sale_orders": ("cliente.id", ["cliente"]),
}


def _blank(df: DataFrame, column: str, person: str) -> Column:
    """The column without personal data, of the same type."""
    kind = df.schema[column].dataType
    if isinstance(kind, StructType) and person.startswith(f"{column}."):
        return F.struct(*(F.col(person).alias(f.name) if person == f"{column}.{f.name}" else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in kind.fields))
    return F.lit(None).cast(kind)


def _asked_for(df: DataFrame, table: str, requests: DataFrame) -> DataFrame:
    """`df` with `_asked`: whether the row carries the id of a person to erase."""
    ids = requests.select(F.col("id").alias("_id")).where("_id is not null").distinct().withColumn("_asked", F.lit(True))
    return (df.join(ids, F.col(PERSONAL[table][0]) == F.col("_id"), "left").drop("_id")
            .withColumn("_asked", F.coalesce("_asked", F.lit(False))))


def erased(df: DataFrame, table: str, requests: DataFrame) -> DataFrame:
    """`df` with the personal data of the persons in `requests` (id) set to NULL; other rows stay as they are."""
    person, columns = PERSONAL[table]
    return _asked_for(df, table, requests).select(
        *(F.when(F.col("_asked"), _blank(df, c, person)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns))


def _left_over(df: DataFrame, table: str) -> Column:
    """Whether a row still has personal data."""
    person, columns = PERSONAL[table]
    kept = [f"{c}.{f.name}" for c in columns if person.startswith(f"{c}.") for f in df.schema[c].dataType.fields if f"{c}.{f.name}" != person]
    return F.coalesce(*(F.when(F.col(c).isNotNull(), True) for c in kept or columns), F.lit(False))


def erase_persons(spark: SparkSession, bronze_dir: str, requests: DataFrame, root: str) -> DataFrame:
    """Write the tables of `bronze_dir` that name persons to `root`, without those in `requests` (id).

    Returns, per table, its rows and those that carry a requested id. Raises an error if any of these still
    has personal data. The ids of `requests` are read several times, so they have to stay the same.
    """
    src = Sources(spark, bronze_dir)

    def one(table: str) -> tuple[str, int, int]:
        layer_sink(erased(src.table(table), table, requests), root, "bronze", table)
        copy = layer_scan(spark, root, "bronze", table)
        rows, asked, left = _asked_for(copy, table, requests).agg(
            F.count("*"), F.count_if("_asked"), F.count_if(F.col("_asked") & _left_over(copy, table))).first()
        if left:
            raise ValueError(f"{left} rows of {table} still hold data of erased persons")
        return table, rows, asked

    with ThreadPoolExecutor(max_workers=len(PERSONAL)) as pool:
        return spark.createDataFrame(list(pool.map(one, PERSONAL)), "table_name string, row_count bigint, erased_rows bigint")
