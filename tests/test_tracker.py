import pytest

from strata.plans import tracker as T
from tests.helpers import assert_same, duck

CASES = [
    ("silver_users", T.silver_users, T.SILVER_USERS_SQL),
    ("silver_spaces", T.silver_spaces, T.SILVER_SPACES_SQL),
    ("silver_time_entries", T.silver_time_entries, T.SILVER_TIME_ENTRIES_SQL),
    ("time_entries_enriched", T.time_entries_enriched, T.TIME_ENTRIES_ENRICHED_SQL),
    ("hours_by_user_day", T.hours_by_user_day, T.HOURS_BY_USER_DAY_SQL),
    ("hours_by_space_month", T.hours_by_space_month, T.HOURS_BY_SPACE_MONTH_SQL),
    ("weekly_timesheet", T.weekly_timesheet, T.WEEKLY_TIMESHEET_SQL),
    ("billable_hours_monthly", T.billable_hours_monthly, T.BILLABLE_HOURS_MONTHLY_SQL),
    ("top_tasks_per_user", T.top_tasks_per_user, T.TOP_TASKS_PER_USER_SQL),
    ("time_entry_overlaps", T.time_entry_overlaps, T.TIME_ENTRY_OVERLAPS_SQL),
    ("time_entry_sessions", T.time_entry_sessions, T.TIME_ENTRY_SESSIONS_SQL),
    ("time_entry_outliers", T.time_entry_outliers, T.TIME_ENTRY_OUTLIERS_SQL),
    ("time_entries_quarantine", T.time_entries_quarantine, T.TIME_ENTRIES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql)


def test_utc_text_formats_milliseconds(spark):
    from strata.functions.columns import epoch_ms_to_utc_text
    df = spark.createDataFrame([(1700000000120,), (1700000000000,), (1700000000007,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_utc_text("ms")).collect()]
    assert got == ["2023-11-14 22:13:20.12", "2023-11-14 22:13:20", "2023-11-14 22:13:20.007", None]


def test_quarantine_and_silver_partition_the_input(spark, odd):
    from strata.sources.lake import read_source
    raw = read_source(spark, odd, "time_entries")
    kept = T.valid_entries(raw).count()
    rejected = T.build_time_entries_quarantine(raw).count()
    assert kept + rejected == raw.count()
