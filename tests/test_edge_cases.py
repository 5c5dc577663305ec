"""Small hand-built inputs pinning the semantics of the Silver tables (all values are made up
for the tests)."""

import pytest

from strata.plans import installments, people, tracker

STAMP = "2026-01-01 00:00:00"


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = (
                sorted(map(tuple, tracker.silver_time_entries(spark, odd).collect()), key=repr),
                sorted(map(tuple, tracker.weekly_timesheet(spark, odd).collect()), key=repr),
                sorted(map(tuple, installments.overdue_installments(spark, odd).collect()), key=repr),
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results["UTC"] == results["America/Sao_Paulo"] == results["Asia/Tokyo"]
