import pytest

from strata.plans import installments as I
from strata.session import run_stamp
from tests.helpers import assert_same, duck

CASES = [
    ("silver_installments", I.silver_installments, I.SILVER_INSTALLMENTS_SQL),
    ("silver_payments", I.silver_payments, I.SILVER_PAYMENTS_SQL),
    ("account_totals", I.account_totals, I.ACCOUNT_TOTALS_SQL),
    ("silver_account_balances", I.silver_account_balances, I.SILVER_ACCOUNT_BALANCES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql.replace("{loaded_at}", run_stamp(spark)))
