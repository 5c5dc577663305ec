import math

import pytest

from strata.plans import installments as I
from strata.sources.lake import read_source
from tests.helpers import assert_same, duck

CASES = [
    ("cash_flow_monthly", I.cash_flow_monthly, I.CASH_FLOW_MONTHLY_SQL),
    ("payment_charges_monthly", I.payment_charges_monthly, I.PAYMENT_CHARGES_MONTHLY_SQL),
    ("duplicate_nsu_payments", I.duplicate_nsu_payments, I.DUPLICATE_NSU_PAYMENTS_SQL),
    ("overdue_installments", I.overdue_installments, I.OVERDUE_INSTALLMENTS_SQL),
    ("allocation_lines", I.allocation_lines, I.ALLOCATION_LINES_SQL),
    ("cost_center_monthly", I.cost_center_monthly, I.COST_CENTER_MONTHLY_SQL),
    ("paid_amount_mismatches", I.paid_amount_mismatches, I.PAID_AMOUNT_MISMATCHES_SQL),
    ("unreconciled_installments", I.unreconciled_installments, I.UNRECONCILED_INSTALLMENTS_SQL),
    ("installments_unknown_accounts", I.installments_unknown_accounts, I.INSTALLMENTS_UNKNOWN_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delay_quantiles_are_within_one_percent_of_rank(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = duck(source).sql(f"""
        WITH {I.LATEST_PAYMENTS_SQL}
        SELECT substr(data_vencimento, 1, 7) AS month,
               list_sort(list(TRY_CAST(substr(data_pagamento, 1, 10) AS DATE)
                              - TRY_CAST(substr(data_vencimento, 1, 10) AS DATE))) AS delays
        FROM pay WHERE data_pagamento IS NOT NULL AND data_vencimento IS NOT NULL GROUP BY 1""").fetchall()
    exact = {m: d for m, d in rows}
    got = I.payment_delay_quantiles(spark, source).collect()
    assert len(got) == len(exact)
    for r in got:
        delays = exact[r.month]
        n = len(delays)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == v]
            assert ranks, (r.month, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_audit_sample_is_reproducible_and_sized(spark, odd):
    a = I.audit_sample_payments(spark, odd)
    first = sorted(r.baixa_id for r in a.collect())
    second = sorted(r.baixa_id for r in I.audit_sample_payments(spark, odd).collect())
    assert first == second
    pays = I.latest_payments(read_source(spark, odd, "installments"))
    per_account = {r[0]: r[1] for r in pays.groupBy("id_conta_financeira").count().collect()}
    sampled = {r[0]: r[1] for r in a.groupBy("id_conta_financeira").count().collect()}
    for acct, n in per_account.items():
        assert sampled.get(acct, 0) == min(20, n)
    other = I.build_audit_sample_payments(pays, seed=7).collect()
    assert sorted(r.baixa_id for r in other) != first
