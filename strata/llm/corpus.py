"""Helpers that the operators of this package share."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the session's shared folder and read it back.

    Later steps then read files that every executor reaches, so a lost executor costs its
    own tasks only, and nothing above this point is computed twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from, chosen by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def first_half(known: dict) -> dict:
    """What a worker keeps of the words it remembers when they become too many.

    Common words turn up early, so the half that was met first spares most of the work.
    """
    return dict(islice(known.items(), len(known) // 2))
