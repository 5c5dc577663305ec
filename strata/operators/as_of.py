"""Joins in order of time or amount, for which no pair of equal keys exists.

Both sides are merged in one order and the last row of the other side is carried forward. The order is cut
into blocks, and each block starts from what the earlier ones leave, so the long history of one key is
spread over many tasks and no two rows of a key are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.order_stats import blocked_running
from strata.session import materialised


def carry_forward(events: DataFrame, key: str, at: str, side: str, block: Column, **values: str) -> DataFrame:
    """`events` with, per name in `values`, the greatest value so far of that column within the key.

    Events are ordered by `at` (NULL first), then by `side`; `block` must not fall in that order. Each value is a
    struct that begins with its own place in the order, so the greatest is the latest. Events have to be
    written once, as they are read more than once.
    """
    events = events.withColumn("_stretch", block)
    for name, value in values.items():
        events = blocked_running(events, [key], "_stretch", [at, side], value, "max", name, inclusive=True)
    return events.drop("_stretch")


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Each of `rows` with the version of its key that holds at the time in column `at`.

    Both tables have the column `key`, and `versions` one row per key and `since`. A version holds from
    `since` until the next one starts, the first also for all time before. The version is the struct
    `version`; it is NULL without a key, a time or any version. Every row is kept once.
    """
    version = versions.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.struct(since, *(c for c in versions.columns if c not in (key, since))).alias("_version"))
    first = version.groupBy("_key").agg(F.min("_version").alias("_version")).withColumn("_at", F.lit(None).cast(rows.schema[at].dataType))
    starts = version.withColumn("_at", F.col(f"_version.{since}")).unionByName(first).withColumn("_side", F.lit(0))
    events = rows.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"))
    merged = materialised(events.unionByName(starts, allowMissingColumns=True))
    found = carry_forward(merged, "_key", "_at", "_side", F.substring(F.col("_at").cast("string"), 1, 10), version="_version")
    holds = F.when(F.col("_at").isNotNull() & F.col("_key").isNotNull(), F.col("version"))
    return found.where("_side = 1").select("_row.*", holds.alias("version"))
