"""Every source row has one outcome, and rejected rows are kept whole."""

import os

from strata.plans import row_accounting
from strata.plans.refresh import silver_refresh_job
from strata.session import new_run_dir
from strata.sources.lake import Sources, layer_scan
from tests.helpers import assert_same, duck


def test_outcomes(spark, sf0001, odd):
    for folder in (sf0001, odd):
        found = row_accounting.silver_row_accounting(spark, folder)
        assert_same(found, duck(folder), row_accounting.SILVER_ROW_ACCOUNTING_SQL)
        totals = {r.table_name: r["sum(rows)"] for r in found.groupBy("table_name").sum("rows").collect()}
        for table, (source, _) in row_accounting.RULES.items():
            assert totals[table] == Sources(spark, folder).table(source).count()


def test_rerun_replaces_the_quarantine(spark, sf0001, tmp_path):
    bronze, lake = str(tmp_path), new_run_dir(spark, "accounting-test")
    for table in os.listdir(sf0001):
        if table != "tracker_users.parquet":
            os.symlink(os.path.join(sf0001, table), os.path.join(bronze, table))
    rows = [(1, None, "a@x"), (1, None, "a@x"), (2, "Ann", None), (2, "Ann", None), (3, None, None)]
    spark.createDataFrame(rows, "id bigint, username string, email string").write.parquet(f"{bronze}/tracker_users.parquet")
    silver_refresh_job(spark, bronze, lake)
    for _ in range(2):
        found = row_accounting.account_for_rows(spark, bronze, lake).where("table_name = 'silver_users'")
        assert sorted(map(tuple, found.collect())) == [("silver_users", o, n) for o, n in (("loaded", 1), ("merged", 1), ("missing_name", 3))]
        kept = layer_scan(spark, lake, "quarantine", "silver_users").select("table_name", "reason", "row.*")
        assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
            repr(("silver_users", "missing_name", *r)) for r in rows if r[1] is None)
