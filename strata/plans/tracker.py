"""Time tracking: Silver users, spaces and intervals, and the reports built on the entries.

"Entries" below are the valid timer intervals (id, user id, start and end present, end after
start as numbers), one per id - the version with the greatest `at`, then the greatest end.
Days, weeks and months are those of the start instant in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import (MS_PER_DAY, MS_PER_HOUR, epoch_ms, epoch_ms_to_utc_day,
                                      epoch_ms_to_utc_text, iso_week_monday)
from strata.operators.order_stats import blocked_running, group_median
from strata.operators.relate import dedup_by_key
from strata.operators.shape import require_not_null, typed_projection, valid_interval
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_sink

SESSION_GAP_MS = 30 * 60 * 1000
OUTLIER_Z = 3.5
MAD_SCALE = 0.6745
OVERLAP_BUCKET_MS = MS_PER_HOUR


# --- Silver -------------------------------------------------------------------------------------

def build_silver_users(users: DataFrame) -> DataFrame:
    """Users that have a name (blank counts), one per 32-bit user id (NULL ids one group)."""
    named = require_not_null(users, "username")
    typed = typed_projection(named, [("id", "int", "user_id"), ("username", "string", "user_name")])
    return dedup_by_key(typed, ["user_id"])


def build_silver_spaces(spaces: DataFrame) -> DataFrame:
    """Spaces that have a name, one per numeric space id (non-numeric ids become one NULL group)."""
    named = require_not_null(spaces, "name")
    typed = typed_projection(named, [("id", "bigint", "space_id"), ("name", "string", "space_name")])
    return dedup_by_key(typed, ["space_id"])


def valid_entries(time_entries: DataFrame) -> DataFrame:
    """Raw rows that pass the Silver filters."""
    present = require_not_null(time_entries, "id", "user.id", "start", "end")
    return valid_interval(present, "start", "end")


def build_silver_time_entries(time_entries: DataFrame) -> DataFrame:
    """Valid intervals with instants as epoch ms and UTC text, one per interval id.

    The surviving version of an id is the one with the greatest `at`, then greatest end.
    """
    rows = valid_entries(time_entries)
    typed = typed_projection(rows, [
        ("id", "bigint", "interval_id"),
        ("wid", "int", "team_id"),
        ("user.id", "int", "user_id"),
        ("user.username", "string", "user_name"),
        ("task_location.space_id", "bigint", "space_id"),
        ("task.id", "string", "task_id"),
        (epoch_ms("start"), None, "interval_date_start_ms"),
        (epoch_ms_to_utc_text(epoch_ms("start")), None, "interval_date_start_iso"),
        (epoch_ms("end"), None, "interval_date_end_ms"),
        (epoch_ms_to_utc_text(epoch_ms("end")), None, "interval_date_end_iso"),
        (epoch_ms("at"), None, "interval_date_added_ms"),
        (epoch_ms_to_utc_text(epoch_ms("at")), None, "interval_date_added_iso"),
    ])
    order = [F.col("interval_date_added_ms").desc_nulls_last(),
             F.col("interval_date_end_ms").desc_nulls_last()]
    return dedup_by_key(typed, ["interval_id"], order)


# --- entries for reports --------------------------------------------------------------------------

def build_entries(time_entries: DataFrame) -> DataFrame:
    """One row per valid entry id (text), latest version, with duration, hours and UTC day."""
    rows = valid_entries(time_entries).select(
        F.col("id").alias("entry_id"),
        F.col("user.id").cast("bigint").alias("user_id"),
        F.col("task_location.space_id").alias("space_id"),
        F.col("task.id").alias("task_id"),
        epoch_ms("start").alias("start_ms"),
        epoch_ms("end").alias("end_ms"),
        epoch_ms("at").alias("_at_ms"),
        F.col("billable"))
    latest = dedup_by_key(rows, ["entry_id"], [F.col("_at_ms").desc_nulls_last(),
                                               F.col("end_ms").desc_nulls_last()])
    return (latest.drop("_at_ms")
            .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
            .withColumn("hours", F.col("duration_ms") / F.lit(float(MS_PER_HOUR)))
            .withColumn("work_date", epoch_ms_to_utc_day("start_ms")))


def user_names(users: DataFrame) -> DataFrame:
    """One name per user id: the smallest non-NULL username."""
    return (users.where(F.col("username").isNotNull() & F.col("id").isNotNull())
            .groupBy(F.col("id").cast("bigint").alias("user_id"))
            .agg(F.min("username").alias("user_name")))


def space_names(spaces: DataFrame) -> DataFrame:
    """One name per space id text: the smallest non-NULL name."""
    return (spaces.where(F.col("name").isNotNull() & F.col("id").isNotNull())
            .groupBy(F.col("id").alias("space_id"))
            .agg(F.min("name").alias("space_name")))


def build_time_entries_enriched(entries: DataFrame, users: DataFrame, spaces: DataFrame) -> DataFrame:
    """Entries with their user's and space's names (unknown ones kept with NULL)."""
    joined = (entries.join(user_names(users), "user_id", "left")
                     .join(space_names(spaces), "space_id", "left"))
    return joined.select(
        "entry_id", "user_id", "user_name", "space_id", "space_name", "task_id", "start_ms", "end_ms",
        "duration_ms", F.col("work_date").cast("string").alias("work_day"), "billable")


def build_hours_by_user_day(entries: DataFrame) -> DataFrame:
    """Hours, entries and billable hours per user and UTC start day."""
    return (entries.groupBy("user_id", F.col("work_date").cast("string").alias("work_day"))
            .agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("entries"),
                 F.sum(F.when(F.col("billable"), F.col("hours")).otherwise(F.lit(0.0))).alias("billable_hours")))


def _month(entries: DataFrame) -> DataFrame:
    return entries.withColumn("month", F.substring(F.col("work_date").cast("string"), 1, 7))


def build_hours_by_space_month(entries: DataFrame, spaces: DataFrame) -> DataFrame:
    """Hours and distinct users per space id (NULL its own group) and month."""
    sums = (_month(entries).groupBy("space_id", "month")
            .agg(F.sum("hours").alias("hours"), F.countDistinct("user_id").alias("users")))
    names = space_names(spaces)
    joined = sums.join(names, sums["space_id"] == names["space_id"], "left").drop(names["space_id"])
    return joined.select("space_id", "month", "space_name", "hours", "users")


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def build_weekly_timesheet(entries: DataFrame) -> DataFrame:
    """Hours per ISO weekday side by side, by conditional sums (no value collection for a pivot)."""
    iso_day = F.pmod(F.dayofweek("work_date") + F.lit(5), F.lit(7))  # Monday 0 ... Sunday 6
    keyed = entries.withColumn("_dow", iso_day).withColumn(
        "week_start", iso_week_monday("work_date").cast("string"))
    sums = [F.sum(F.when(F.col("_dow") == i, F.col("hours")).otherwise(F.lit(0.0))).alias(d)
            for i, d in enumerate(WEEKDAYS)]
    out = keyed.groupBy("user_id", "week_start").agg(*sums)
    total = None
    for d in WEEKDAYS:
        total = F.col(d) if total is None else total + F.col(d)
    return out.withColumn("total", total)


def build_billable_hours_monthly(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Billable and other hours per user and month, with the billable share."""
    sums = (_month(entries).groupBy("user_id", "month").agg(
        F.sum(F.when(F.col("billable"), F.col("hours")).otherwise(F.lit(0.0))).alias("billable_hours"),
        F.sum(F.when(F.col("billable"), F.lit(0.0)).otherwise(F.col("hours"))).alias("other_hours")))
    out = sums.join(user_names(users), "user_id", "left")
    return out.select("user_id", "month", "user_name", "billable_hours", "other_hours",
                      (F.col("billable_hours") / (F.col("billable_hours") + F.col("other_hours"))).alias("share"))


def build_top_tasks_per_user(entries: DataFrame, top: int = 3) -> DataFrame:
    """Each user's `top` tasks by summed hours (ties by task id); aggregated before ranking."""
    per_task = (entries.where(F.col("task_id").isNotNull())
                .groupBy("user_id", "task_id").agg(F.sum("hours").alias("hours")))
    w = Window.partitionBy("user_id").orderBy(F.col("hours").desc(), F.col("task_id").asc())
    ranked = per_task.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("user_id", "rank", "task_id", "hours")


def build_time_entry_overlaps(entries: DataFrame, bucket_ms: int = OVERLAP_BUCKET_MS) -> DataFrame:
    """Overlapping pairs of one user's entries, as a bucketed interval join.

    Each entry is copied into every time bucket its interval touches and pairs are joined on
    (user, bucket), so candidates are only entries active in the same bucket - never all
    pairs of a user. A pair is emitted only in the bucket holding the later start, which lies
    inside both intervals, so it appears once.
    """
    e = entries.select("entry_id", "user_id", "start_ms", "end_ms")
    first = F.floor(F.col("start_ms") / bucket_ms)
    last = F.floor((F.col("end_ms") - 1) / bucket_ms)
    spread = e.withColumn("bucket", F.explode(F.sequence(first, last)))
    a = spread.select(*[F.col(c).alias(f"a_{c}") for c in spread.columns])
    b = spread.select(*[F.col(c).alias(f"b_{c}") for c in spread.columns])
    later_start = F.greatest(F.col("a_start_ms"), F.col("b_start_ms"))
    pairs = a.join(b, (F.col("a_user_id") == F.col("b_user_id")) & (F.col("a_bucket") == F.col("b_bucket"))
                   & (F.col("a_entry_id") < F.col("b_entry_id"))
                   & (F.col("a_start_ms") < F.col("b_end_ms")) & (F.col("b_start_ms") < F.col("a_end_ms"))
                   & (F.floor(later_start / bucket_ms) == F.col("a_bucket")))
    return pairs.select(
        F.col("a_user_id").alias("user_id"), F.col("a_entry_id").alias("entry_a"),
        F.col("b_entry_id").alias("entry_b"),
        (F.least(F.col("a_end_ms"), F.col("b_end_ms")) - later_start).alias("overlap_ms"))


def build_time_entry_sessions(entries: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions: an entry starting more than `gap_ms` after the greatest end so far opens one.

    The running greatest end and the running session count are computed per user and four weeks
    with offsets from earlier weeks, so a very active user is spread over many tasks, and the
    offsets are far fewer than the entries.
    """
    e = entries.select("entry_id", "user_id", "start_ms", "end_ms", "hours").withColumn(
        "_weeks", F.floor(F.col("start_ms") / (28 * MS_PER_DAY)))
    order = ["start_ms", "entry_id"]
    with_prev = blocked_running(e, ["user_id"], "_weeks", order, "end_ms", "max", "_prev_end", inclusive=False)
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("start_ms") > F.col("_prev_end") + gap_ms),
                       F.lit(1)).otherwise(F.lit(0)))
    numbered = blocked_running(flagged, ["user_id"], "_weeks", order, "_new", "sum", "_session", inclusive=True)
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("start_ms").alias("session_start"), F.max("end_ms").alias("session_end"),
                 F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("worked_hours"))
            .drop("_session"))


def build_time_entry_outliers(entries: DataFrame) -> DataFrame:
    """Entries whose duration has a robust z-score above 3.5 for their user (exact medians)."""
    e = entries.select("entry_id", "user_id", "duration_ms")
    med = group_median(e, ["user_id"], "duration_ms", "median_ms").drop("_n")
    dev = e.join(med, "user_id").withColumn("_absdev", F.abs(F.col("duration_ms") - F.col("median_ms")))
    mad = group_median(dev, ["user_id"], "_absdev", "_mad").drop("_n")
    scored = dev.join(mad, "user_id").where(F.col("_mad") > 0).withColumn(
        "z", F.lit(MAD_SCALE) * (F.col("duration_ms") - F.col("median_ms")) / F.col("_mad"))
    return scored.where(F.abs(F.col("z")) > OUTLIER_Z).select(
        "entry_id", "user_id", "duration_ms", "median_ms", "z")


def rejection_reason() -> F.Column:
    """The first reason for which the Silver filters reject a raw entry; NULL when they keep it."""
    return (F.when(F.col("id").isNull(), F.lit("missing_id"))
            .when(F.col("user").isNull() | F.col("user.id").isNull(), F.lit("missing_user"))
            .when(F.col("start").isNull(), F.lit("missing_start"))
            .when(F.col("end").isNull(), F.lit("missing_end"))
            .when(~F.coalesce(epoch_ms("end") > epoch_ms("start"), F.lit(False)), F.lit("end_not_after_start")))


def build_time_entries_quarantine(time_entries: DataFrame) -> DataFrame:
    """Every raw row the Silver filters reject, with the first reason that applies."""
    return (time_entries.select(F.col("id").alias("entry_id"), F.col("user.id").alias("user_id"),
                                F.col("start"), F.col("end"), rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


# --- queries over a folder of source tables -----------------------------------------------------

def silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed tracker users that have a name, one row per user id."""
    return build_silver_users(Sources(spark, source_dir).tracker_users)


def silver_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed tracker workspaces that have a name, one row per numeric space id."""
    return build_silver_spaces(Sources(spark, source_dir).tracker_spaces)


def silver_time_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid timer intervals with instants as epoch ms and UTC text, one row per interval id."""
    return build_silver_time_entries(Sources(spark, source_dir).time_entries)


def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_entries(Sources(spark, source_dir).time_entries)


def time_entries_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid entries with user and space names: the time-tracking fact table."""
    src = Sources(spark, source_dir)
    return build_time_entries_enriched(build_entries(src.time_entries), src.tracker_users, src.tracker_spaces)


def hours_by_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours, entries and billable hours per user and UTC day."""
    return build_hours_by_user_day(_entries(spark, source_dir))


def hours_by_space_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours and distinct users per space and month."""
    src = Sources(spark, source_dir)
    return build_hours_by_space_month(build_entries(src.time_entries), src.tracker_spaces)


def weekly_timesheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours per weekday and week total, per user and ISO week."""
    return build_weekly_timesheet(_entries(spark, source_dir))


def billable_hours_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billable and other hours per user and month, with the billable share."""
    src = Sources(spark, source_dir)
    return build_billable_hours_monthly(build_entries(src.time_entries), src.tracker_users)


def top_tasks_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's three tasks with the most hours."""
    return build_top_tasks_per_user(_entries(spark, source_dir))


def time_entry_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of one user's entries whose intervals overlap, with the overlap length."""
    return build_time_entry_overlaps(_entries(spark, source_dir))


def time_entry_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work sessions per user: runs of entries separated by gaps of more than 30 minutes."""
    return build_time_entry_sessions(_entries(spark, source_dir))


def time_entry_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries whose duration is extreme for their user (robust z-score above 3.5)."""
    return build_time_entry_outliers(_entries(spark, source_dir))


def time_entries_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw time-entry rows the Silver filters reject, each with its reason, written as a quarantine table."""
    rejected = build_time_entries_quarantine(Sources(spark, source_dir).time_entries)
    return spark.read.parquet(layer_sink(rejected, new_run_dir(spark, "time-entries"), "quarantine", "time_entries"))


# --- reference SQL (DuckDB, over the source tables as views) ----------------------------------------

def _utc_text(ms: str) -> str:
    return (f"CASE WHEN {ms} IS NULL THEN NULL ELSE strftime(make_timestamp({ms} * 1000), '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {ms} % 1000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0'), '0') END END")


_VALID = """id IS NOT NULL AND "user".id IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL
    AND TRY_CAST("end" AS BIGINT) > TRY_CAST("start" AS BIGINT)"""

SILVER_USERS_SQL = """
SELECT user_id, user_name FROM (
  SELECT TRY_CAST(id AS INTEGER) AS user_id, username AS user_name,
         row_number() OVER (PARTITION BY TRY_CAST(id AS INTEGER) ORDER BY username ASC NULLS LAST) AS rn
  FROM tracker_users WHERE username IS NOT NULL) WHERE rn = 1
"""

SILVER_SPACES_SQL = """
SELECT space_id, space_name FROM (
  SELECT TRY_CAST(id AS BIGINT) AS space_id, name AS space_name,
         row_number() OVER (PARTITION BY TRY_CAST(id AS BIGINT) ORDER BY name ASC NULLS LAST) AS rn
  FROM tracker_spaces WHERE name IS NOT NULL) WHERE rn = 1
"""

_TE_COLS = ("team_id, user_id, user_name, space_id, task_id, interval_date_start_ms, interval_date_start_iso, "
            "interval_date_end_ms, interval_date_end_iso, interval_date_added_ms, interval_date_added_iso")

SILVER_TIME_ENTRIES_SQL = f"""
WITH t AS (
  SELECT TRY_CAST(id AS BIGINT) AS interval_id, TRY_CAST(wid AS INTEGER) AS team_id,
         TRY_CAST("user".id AS INTEGER) AS user_id, "user".username AS user_name,
         TRY_CAST(task_location.space_id AS BIGINT) AS space_id, task.id AS task_id,
         TRY_CAST("start" AS BIGINT) AS interval_date_start_ms, {_utc_text('TRY_CAST("start" AS BIGINT)')} AS interval_date_start_iso,
         TRY_CAST("end" AS BIGINT) AS interval_date_end_ms, {_utc_text('TRY_CAST("end" AS BIGINT)')} AS interval_date_end_iso,
         TRY_CAST("at" AS BIGINT) AS interval_date_added_ms, {_utc_text('TRY_CAST("at" AS BIGINT)')} AS interval_date_added_iso
  FROM time_entries WHERE {_VALID})
SELECT interval_id, {_TE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY interval_id ORDER BY interval_date_added_ms DESC NULLS LAST,
     interval_date_end_ms DESC NULLS LAST, {", ".join(c + " ASC NULLS LAST" for c in _TE_COLS.split(", "))}) AS rn
  FROM t) WHERE rn = 1
"""

ENTRIES_SQL = f"""
v AS (
  SELECT id AS entry_id, CAST("user".id AS BIGINT) AS user_id, task_location.space_id AS space_id, task.id AS task_id,
         TRY_CAST("start" AS BIGINT) AS start_ms, TRY_CAST("end" AS BIGINT) AS end_ms, TRY_CAST("at" AS BIGINT) AS at_ms,
         billable
  FROM time_entries WHERE {_VALID}),
e AS (
  SELECT entry_id, user_id, space_id, task_id, start_ms, end_ms, billable, end_ms - start_ms AS duration_ms,
         (end_ms - start_ms) / 3600000.0 AS hours,
         strftime(make_timestamp(start_ms * 1000), '%Y-%m-%d') AS work_day
  FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY at_ms DESC NULLS LAST, end_ms DESC NULLS LAST,
          user_id ASC NULLS LAST, space_id ASC NULLS LAST, task_id ASC NULLS LAST, start_ms ASC NULLS LAST,
          billable ASC NULLS LAST) AS rn FROM v) WHERE rn = 1)
"""

_NAMES = """
un AS (SELECT CAST(id AS BIGINT) AS user_id, min(username) AS user_name FROM tracker_users
       WHERE username IS NOT NULL AND id IS NOT NULL GROUP BY 1),
sn AS (SELECT id AS space_id, min(name) AS space_name FROM tracker_spaces
       WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY 1)
"""

TIME_ENTRIES_ENRICHED_SQL = f"""
WITH {ENTRIES_SQL}, {_NAMES}
SELECT e.entry_id, e.user_id, un.user_name, e.space_id, sn.space_name, e.task_id, e.start_ms, e.end_ms,
       e.duration_ms, e.work_day, e.billable
FROM e LEFT JOIN un ON e.user_id = un.user_id LEFT JOIN sn ON e.space_id = sn.space_id
"""

HOURS_BY_USER_DAY_SQL = f"""
WITH {ENTRIES_SQL}
SELECT user_id, work_day, sum(hours) AS hours, count(*) AS entries,
       sum(CASE WHEN billable THEN hours ELSE 0 END) AS billable_hours
FROM e GROUP BY user_id, work_day
"""

HOURS_BY_SPACE_MONTH_SQL = f"""
WITH {ENTRIES_SQL}, {_NAMES},
g AS (SELECT space_id, substr(work_day, 1, 7) AS month, sum(hours) AS hours, count(DISTINCT user_id) AS users
      FROM e GROUP BY 1, 2)
SELECT g.space_id, g.month, sn.space_name, g.hours, g.users FROM g LEFT JOIN sn ON g.space_id = sn.space_id
"""

WEEKLY_TIMESHEET_SQL = f"""
WITH {ENTRIES_SQL},
w AS (SELECT user_id, CAST(CAST(work_day AS DATE) - CAST(isodow(CAST(work_day AS DATE)) - 1 AS INTEGER) AS VARCHAR)
             AS week_start, isodow(CAST(work_day AS DATE)) AS d, hours FROM e)
SELECT user_id, week_start,
  {", ".join(f"sum(CASE WHEN d = {i + 1} THEN hours ELSE 0 END) AS {n}" for i, n in enumerate(WEEKDAYS))},
  sum(hours) AS total
FROM w GROUP BY user_id, week_start
"""

BILLABLE_HOURS_MONTHLY_SQL = f"""
WITH {ENTRIES_SQL}, {_NAMES},
g AS (SELECT user_id, substr(work_day, 1, 7) AS month,
             sum(CASE WHEN billable THEN hours ELSE 0 END) AS billable_hours,
             sum(CASE WHEN billable THEN 0 ELSE hours END) AS other_hours FROM e GROUP BY 1, 2)
SELECT g.user_id, g.month, un.user_name, g.billable_hours, g.other_hours,
       g.billable_hours / (g.billable_hours + g.other_hours) AS share
FROM g LEFT JOIN un ON g.user_id = un.user_id
"""

TOP_TASKS_PER_USER_SQL = f"""
WITH {ENTRIES_SQL},
t AS (SELECT user_id, task_id, sum(hours) AS hours FROM e WHERE task_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, rank, task_id, hours FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY hours DESC, task_id ASC) AS INTEGER) AS rank,
         task_id, hours FROM t) WHERE rank <= 3
"""

TIME_ENTRY_OVERLAPS_SQL = f"""
WITH {ENTRIES_SQL}
SELECT a.user_id, a.entry_id AS entry_a, b.entry_id AS entry_b,
       least(a.end_ms, b.end_ms) - greatest(a.start_ms, b.start_ms) AS overlap_ms
FROM e a JOIN e b ON a.user_id = b.user_id AND a.entry_id < b.entry_id
 AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms
"""

TIME_ENTRY_SESSIONS_SQL = f"""
WITH {ENTRIES_SQL},
p AS (SELECT *, max(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM e),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR start_ms > prev_end + 1800000 THEN 1 ELSE 0 END AS new_session FROM p),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY start_ms, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT user_id, min(start_ms) AS session_start, max(end_ms) AS session_end, count(*) AS entries,
       sum(hours) AS worked_hours
FROM s GROUP BY user_id, session
"""

TIME_ENTRY_OUTLIERS_SQL = f"""
WITH {ENTRIES_SQL},
m AS (SELECT user_id, median(duration_ms) AS median_ms FROM e GROUP BY 1),
d AS (SELECT e.*, m.median_ms, abs(e.duration_ms - m.median_ms) AS dev FROM e JOIN m USING (user_id)),
mad AS (SELECT user_id, median(dev) AS mad FROM d GROUP BY 1),
z AS (SELECT d.entry_id, d.user_id, d.duration_ms, CAST(d.median_ms AS DOUBLE) AS median_ms,
             0.6745 * (d.duration_ms - d.median_ms) / mad.mad AS z
      FROM d JOIN mad USING (user_id) WHERE mad.mad > 0)
SELECT entry_id, user_id, duration_ms, median_ms, CAST(z AS DOUBLE) AS z FROM z WHERE abs(z) > 3.5
"""

TIME_ENTRIES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT id AS entry_id, "user".id AS user_id, "start", "end",
    CASE WHEN id IS NULL THEN 'missing_id'
         WHEN "user" IS NULL OR "user".id IS NULL THEN 'missing_user'
         WHEN "start" IS NULL THEN 'missing_start'
         WHEN "end" IS NULL THEN 'missing_end'
         WHEN NOT coalesce(TRY_CAST("end" AS BIGINT) > TRY_CAST("start" AS BIGINT), false) THEN 'end_not_after_start'
    END AS reason
  FROM time_entries) WHERE reason IS NOT NULL
"""
