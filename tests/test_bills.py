import pytest

from strata.plans import bills as B
from strata.session import run_stamp
from tests.helpers import assert_same, duck

CASES = [
    ("silver_payables", B.silver_payables, B.SILVER_PAYABLES_SQL),
    ("silver_receivables", B.silver_receivables, B.SILVER_RECEIVABLES_SQL),
    ("silver_categories", B.silver_categories, B.SILVER_CATEGORIES_SQL),
    ("earliest_due_date", B.earliest_due_date, B.EARLIEST_DUE_DATE_SQL),
    ("parent_categories", B.parent_categories, B.PARENT_CATEGORIES_SQL),
    ("silver_ledger", B.silver_ledger, B.SILVER_LEDGER_SQL),
    ("open_items_aging", B.open_items_aging, B.OPEN_ITEMS_AGING_SQL),
    ("receivable_collection_rate", B.receivable_collection_rate, B.RECEIVABLE_COLLECTION_RATE_SQL),
    ("revenue_rollup", B.revenue_rollup, B.REVENUE_ROLLUP_SQL),
    ("expense_by_parent_category", B.expense_by_parent_category, B.EXPENSE_BY_PARENT_CATEGORY_SQL),
    ("unknown_bill_categories", B.unknown_bill_categories, B.UNKNOWN_BILL_CATEGORIES_SQL),
    ("top_suppliers_by_spend", B.top_suppliers_by_spend, B.TOP_SUPPLIERS_BY_SPEND_SQL),
    ("frequent_bill_descriptions", B.frequent_bill_descriptions, B.FREQUENT_BILL_DESCRIPTIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql.replace("{loaded_at}", run_stamp(spark)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_counterparties_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {(r.tipo, r.month): (r.rows, r.distinct_estimate)
           for r in B.distinct_counterparties_approx(spark, source).collect()}
    exact = duck(source).sql("""
        SELECT tipo, month, count(*) AS n, count(DISTINCT party) AS d FROM (
          SELECT 'D' AS tipo, substr(data_vencimento, 1, 7) AS month, fornecedor.id AS party FROM payables
          UNION ALL SELECT 'R', substr(data_vencimento, 1, 7), cliente.id FROM receivables) WHERE party IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for tipo, month, n, d in exact:
        rows, est = got[(tipo, month)]
        assert rows == n
        assert abs(est - d) <= 0.05 * d


def test_ledger_rows_are_payables_plus_receivables(spark, odd):
    ledger = B.silver_ledger(spark, odd)
    assert ledger.count() == B.silver_payables(spark, odd).count() + B.silver_receivables(spark, odd).count()
    assert ledger.select("tipo", "id").distinct().count() == ledger.count()


def test_ledger_without_the_parent_category(spark):
    categories = spark.createDataFrame([("child", "gone"), ("leaf", "root"), ("root", None)], "id string, categoria_pai string").selectExpr("*", "upper(id) as nome")
    bills = [("1", "child"), ("2", "leaf"), ("3", "root"), ("4", "unknown"), ("5", None)]
    columns = [c for c in B.LEDGER_COLUMNS if c not in ("id", "categoria_principal_id", "categoria_pai_id", "categoria_pai_nome", "tipo", "cliente_id", "cliente_nome")]
    payables = spark.createDataFrame(bills, "id string, categoria_principal_id string").selectExpr("*", *(f"cast(null as string) as {c}" for c in columns))
    receivables = payables.limit(0).selectExpr("*", "'' as cliente_id", "'' as cliente_nome").drop("fornecedor_id", "fornecedor_nome")
    found = B.build_silver_ledger(payables, receivables, categories)
    assert sorted((r.id, r.categoria_pai_id, r.categoria_pai_nome) for r in found.collect()) == [
        ("1", None, None), ("2", "root", "ROOT"), ("3", None, None), ("4", None, None), ("5", None, None)]
