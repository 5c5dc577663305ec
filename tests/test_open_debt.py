"""Open amounts at month ends, against one row per installment and month, and hand-made installments."""

from strata.plans import open_debt
from tests.helpers import assert_same, duck


def test_same_as_every_month_by_itself(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(open_debt.month_end_open_amounts(spark, folder), duck(folder), open_debt.MONTH_END_OPEN_AMOUNTS_SQL)


def _installment(id_, accrued, due, unpaid, paid, payments=(), tipo="RECEITA", versao=1) -> dict:
    return {"id": id_, "versao": versao, "nao_pago": unpaid, "valor_pago": paid, "data_vencimento": due,
            "evento": {"tipo": tipo, "data_competencia": accrued},
            "baixas": [{"data_pagamento": day, "valor_composicao": {"valor_bruto": amount}} for day, amount in payments]}
