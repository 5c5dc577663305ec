"""Global numbering of more rows than one sampled range bound can hide."""

from pyspark.sql import functions as F

from strata.operators.relate import global_sequence


def test_numbers_run_from_1_to_n_without_exchange_reuse(spark):
    n = 200_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("key"), F.array(F.col("id"), F.lit(1)).alias("items"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_sequence(rows, [F.col("key").asc()], "place").agg(
            F.min("place"), F.max("place"), F.countDistinct("place"), F.max(F.abs(F.col("place") - F.col("key") - 1))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, n, n, 0)
