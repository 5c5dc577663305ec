import pytest

from strata.plans import quality as Q
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_ancestry(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(Q.category_ancestry(spark, source), duck(source), Q.CATEGORY_ANCESTRY_SQL)


def test_ancestry_handles_cycles_and_missing_parents(spark):
    cats = spark.createDataFrame(
        [("a", None, 1), ("b", "a", 1), ("c", "b", 1), ("x", "y", 1), ("y", "x", 1), ("z", "y", 1),
         ("m", "missing", 1), ("b", "zzz", 0)],
        "id string, categoria_pai string, versao bigint")
    got = {r.id: (r.root_id, r.depth, r.path, r.cycle) for r in Q.build_category_ancestry(cats).collect()}
    assert got["a"] == ("a", 0, "a", False)
    assert got["c"] == ("a", 2, "a > b > c", False)
    assert got["m"] == ("m", 0, "m", False)
    for k in ("x", "y", "z"):
        assert got[k] == (None, None, None, True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(Q.repeated_key_report(spark, source), duck(source), Q.REPEATED_KEY_REPORT_SQL)
    assert_same(Q.table_profile(spark, source), duck(source), Q.TABLE_PROFILE_SQL)
