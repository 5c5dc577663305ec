import pytest

from strata.plans import statement as S
from strata.session import run_stamp
from tests.helpers import assert_same, duck

CASES = [
    ("silver_statement_items", S.silver_statement_items, S.SILVER_STATEMENT_ITEMS_SQL),
    ("silver_statement_subitems", S.silver_statement_subitems, S.SILVER_STATEMENT_SUBITEMS_SQL),
    ("statement_nodes", S.statement_nodes, S.STATEMENT_NODES_SQL),
    ("silver_statement_categories", S.silver_statement_categories, S.SILVER_STATEMENT_CATEGORIES_SQL),
    ("income_statement_monthly", S.income_statement_monthly, S.INCOME_STATEMENT_MONTHLY_SQL),
    ("income_statement_rollup", S.income_statement_rollup, S.INCOME_STATEMENT_ROLLUP_SQL),
    ("statement_category_coverage", S.statement_category_coverage, S.STATEMENT_CATEGORY_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql.replace("{loaded_at}", run_stamp(spark)))


def test_rollup_total_never_exceeds_items_and_orphan_subitems(spark, sf001):
    """Totals are bounded by the items plus the subitems that hang under no item (the lines
    whose own id is missing), which the total counts but no item does."""
    rows = S.income_statement_rollup(spark, sf001).collect()
    orphans = {r.id for r in S.statement_nodes(spark, sf001).collect()
               if r.tipo == "subitem" and r.parent_item_id is None}
    parts, totals = {}, {}
    for r in rows:
        if r.level == "item" or (r.level == "subitem" and r.node_id in orphans):
            acc = parts.setdefault(r.month, [0.0, 0.0])
            acc[0] += abs(r.receitas)
            acc[1] += abs(r.despesas)
        elif r.level == "total":
            totals[r.month] = (abs(r.receitas), abs(r.despesas))
    for month, (rec, desp) in totals.items():
        assert rec <= parts.get(month, [0, 0])[0] + 1e-6
        assert desp <= parts.get(month, [0, 0])[1] + 1e-6
