"""Overlaps and sessions against brute-force Python on small generated timers, including
identical starts, nested intervals, touching ends and gaps of exactly 30 minutes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.plans.tracker import (MS_PER_HOUR, SESSION_GAP_MS, build_time_entry_overlaps,
                                  build_time_entry_sessions)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
MINUTE = 60_000
timers = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60 * 30), st.integers(1, 60 * 5)),
                  min_size=1, max_size=25)


def entries(spark, data):
    rows = [(f"e{i:03d}", u, s * MINUTE, (s + d) * MINUTE) for i, (u, s, d) in enumerate(data)]
    df = spark.createDataFrame(rows, "entry_id string, user_id bigint, start_ms bigint, end_ms bigint")
    return rows, df.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms")).withColumn(
        "hours", F.col("duration_ms") / F.lit(float(MS_PER_HOUR))).withColumn("_day", F.lit(0))


@SETTINGS
@given(timers)
def test_overlaps_match_all_pairs(spark, data):
    rows, df = entries(spark, data)
    got = sorted(tuple(r) for r in build_time_entry_overlaps(df).collect())
    want = sorted((a[1], a[0], b[0], min(a[3], b[3]) - max(a[2], b[2]))
                  for a in rows for b in rows
                  if a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3])
    assert got == want


@SETTINGS
@given(timers)
def test_sessions_match_sequential_scan(spark, data):
    rows, df = entries(spark, data)
    got = sorted((r.user_id, r.session_start, r.session_end, r.entries) for r in
                 build_time_entry_sessions(df).collect())
    want = []
    for user in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0]))
        current = None
        for _, _, s, e in mine:
            if current is None or s > current[1] + SESSION_GAP_MS:
                if current:
                    want.append((user, *current))
                current = [s, e, 1]
            else:
                current = [current[0], max(current[1], e), current[2] + 1]
        want.append((user, *current))
    assert got == sorted(tuple(w) for w in want)
