"""Property tests of the generic operators against plain single-partition versions."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from strata.operators.ranking import value_rank
from strata.operators.relate import dedup_by_key, global_sequence

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-5, 5)),
                          st.integers(0, 3)), min_size=1, max_size=40)


@SETTINGS
@given(rows)
def test_global_sequence_matches_single_window(spark, data):
    df = spark.createDataFrame(data, "k string, v int, w int")
    got = global_sequence(df.repartition(3), [F.col("v").asc_nulls_first()], "n", partitions=4).collect()
    numbers = sorted(r.n for r in got)
    assert numbers == list(range(1, len(data) + 1))
    by_value = {}
    for r in got:
        by_value.setdefault(r.v, []).append(r.n)
    ordered = sorted(by_value, key=lambda v: (v is not None, v if v is not None else 0))
    last = 0
    for v in ordered:
        ns = sorted(by_value[v])
        assert ns[0] == last + 1 and ns == list(range(ns[0], ns[0] + len(ns)))
        last = ns[-1]


@SETTINGS
@given(rows)
def test_dedup_is_idempotent_and_partition_independent(spark, data):
    df = spark.createDataFrame(data, "k string, v int, w int")
    order = [F.col("v").desc_nulls_last()]
    one = sorted(map(tuple, dedup_by_key(df.coalesce(1), ["k"], order).collect()), key=repr)
    many = sorted(map(tuple, dedup_by_key(df.repartition(5, "w"), ["k"], order).collect()), key=repr)
    again = sorted(map(tuple, dedup_by_key(dedup_by_key(df, ["k"], order), ["k"], order).collect()), key=repr)
    assert one == many == again
    assert len(one) == len({r[0] for r in data})


@SETTINGS
@given(rows)
def test_value_rank_matches_rank(spark, data):
    df = spark.createDataFrame(data, "k string, v int, w int").where(F.col("v").isNotNull())
    if df.isEmpty():
        return
    got = sorted((r.v, r.r) for r in value_rank(df, "v", "r", partitions=3).collect())
    want = sorted((r.v, r.r) for r in df.withColumn("r", F.rank().over(Window.orderBy("v"))).collect())
    assert got == want
