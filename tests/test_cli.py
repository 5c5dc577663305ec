import tempfile

from strata.__main__ import main
from strata.plans.catalog import queries


def test_catalog_lists_reports():
    names = queries()
    for expected in ("silver_account_balances", "silver_refresh", "time_entry_sessions", "customer_rfm"):
        assert expected in names


def test_query_command_writes_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/due"
    assert main(["query", "earliest_due_date", "--source", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["query", "no_such_report", "--source", sf0001]) == 2


def test_refresh_and_publish_commands(spark, odd):
    lake = tempfile.mkdtemp(prefix="cli-lake-")
    assert main(["refresh", "--bronze", odd, "--lake", lake]) == 0
    assert main(["publish", "--lake", lake, "--gold", lake + "/gold"]) == 0
    from strata.plans.refresh import SILVER_TABLES
    for table in SILVER_TABLES:
        assert spark.read.parquet(f"{lake}/gold/{table}").count() >= 0
