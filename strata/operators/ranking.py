"""Global ranks without a single-partition window.

`Window.orderBy(x)` with no partition moves every row to one task. Here rows are first
counted per distinct value (a hot value becomes one row), the distinct values are
range-partitioned and sorted, and each value's rank is its partition's offset plus the
running count inside the partition. Equal values always land in the same range
partition, so ties never straddle two partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialised


def value_rank(df: DataFrame, col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add `name` = 1 + the number of rows whose `col` is strictly smaller (NULLs get NULL)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_count")))
    # Written once: range bounds are sampled, and a sum counted twice may differ in its last bit.
    ranged = materialised(counts.repartitionByRange(n, "_value").withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_count").over(local_w), F.lit(0)))
    per_part = ranged.groupBy("_part").agg(F.sum("_count").alias("_pc"))
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_pc").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition: the size is bounded by the partition count.
    ranks = (local.join(F.broadcast(offsets), "_part")
             .select(F.col("_value"), (F.col("_offset") + F.col("_before") + 1).alias(name)))
    return df.join(ranks, df[col] == ranks["_value"], "left").drop("_value")
