"""Deduplication, joins, aggregates, unions and global numbering.

Every operator is a composition of built-in DataFrame operations, so the physical plan is
Catalyst's: one hash shuffle per key-based operator, map-side partial aggregation and, for
top-1 deduplication, a partial group limit before the shuffle (so a hot key holding a third
of all rows leaves each map task as one row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from strata.session import materialised

Order = Sequence[Column]


def _atomic_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and not isinstance(f.dataType, (ArrayType, MapType, StructType))]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Order = (),
                 tie_break: bool = True) -> DataFrame:
    """One row per key; NULL keys form one group.

    The surviving row is the first by `order`, then (when `tie_break`) by every remaining
    scalar column ascending with NULLs last, so the choice is the same on every run and
    under any partitioning. Written as `row_number() == 1`, which Spark plans as a partial
    group limit before the shuffle and a final one after it.
    """
    keys = list(keys)
    sort = list(order)
    if tie_break:
        sort += [F.col(c).asc_nulls_last() for c in _atomic_columns(df, keys)]
    if not sort:
        sort = [F.lit(1)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort)
    return (df.withColumn("_dedup_rank", F.row_number().over(w))
              .where(F.col("_dedup_rank") == 1)
              .drop("_dedup_rank"))


def latest_by_key(df: DataFrame, keys: Sequence[str], newest: Sequence[str],
                  tie_break: bool = True) -> DataFrame:
    """One row per key: the greatest values of `newest` (NULLs last), then a fixed tie-break.

    Pass `tie_break=False` when rows equal in keys and `newest` are known to be copies: the
    choice is then already determined, and the plan reads only the columns its consumer
    needs instead of every column the tie-break would compare.
    """
    return dedup_by_key(df, keys, [F.col(c).desc_nulls_last() for c in newest], tie_break=tie_break)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of a projection."""
    return df.select(*cols).distinct()


def group_min(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Minimum per key, ignoring NULLs (NULL when all are NULL)."""
    return df.groupBy(key).agg(F.min(col).alias(name))


def conditional_sums(df: DataFrame, keys: Sequence[str],
                     sums: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Several sums in one pass: each adds its value where its condition holds, else 0."""
    aggs = [F.sum(F.when(cond, value).otherwise(F.lit(0))).alias(name)
            for name, (cond, value) in sums.items()]
    return df.groupBy(*keys).agg(*aggs)


def self_semi_join(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows whose id some row names as its parent (NULL never matches); repeats kept."""
    parents = df.select(F.col(parent_col).alias("_parent_id")).where(F.col("_parent_id").isNotNull())
    return df.join(parents, F.col(id_col) == F.col("_parent_id"), "left_semi")


def left_join_zero_fill(entities: DataFrame, totals: DataFrame, key: str,
                        measures: Sequence[str], totals_key: str | None = None) -> DataFrame:
    """Attach per-key totals to entities; entities without totals get 0 for each measure."""
    totals_key = totals_key or key
    t = totals.select(F.col(totals_key).alias("_tkey"), *measures)
    joined = entities.join(t, entities[key] == t["_tkey"], "left").drop("_tkey")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0).cast(t.schema[m].dataType))
                               for m in measures})


def union_fill_missing(a: DataFrame, b: DataFrame) -> DataFrame:
    """UNION ALL by name; columns missing on one side are NULL there."""
    return a.unionByName(b, allowMissingColumns=True)


def union_strict(a: DataFrame, b: DataFrame) -> DataFrame:
    """UNION ALL by name; the column sets must be equal."""
    return a.unionByName(b)


def global_sequence(df: DataFrame, order: Order, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3... in `order`, without moving every row to one task.

    Rows are range-partitioned on the order, extended with every scalar column and finally
    with the row's position in its input partition. That position separates exact copies,
    so even a group of identical rows holding a third of the table spreads over several
    range partitions. Rows are sorted inside each partition and given a local index; the
    per-partition row counts - one row per partition - give running offsets. Copies
    receive consecutive numbers in some order, which cannot be observed in the result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    sort = (list(order) + [F.col(c).asc_nulls_last() for c in _atomic_columns(df, [])]
            + [F.col("_spread").asc()])
    ranged = spread.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    gid = F.monotonically_increasing_id()
    # Written once: range bounds are sampled, so a second evaluation could cut the rows elsewhere.
    indexed = (materialised(ranged.withColumn("_gid", gid))
                     .withColumn("_part", F.shiftright(F.col("_gid"), 33))
                     .withColumn("_local", F.col("_gid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per partition, so this side's size is bounded by the partition count.
    numbered = indexed.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
                    .drop("_gid", "_part", "_local", "_offset", "_spread"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared key names where NULL matches NULL; the keys appear once."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner" if how == "inner" else how).drop(*[f"_r_{k}" for k in keys])
