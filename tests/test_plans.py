"""Physical-plan checks: no Python evaluation, pruned and filtered scans, partial limits
before shuffles."""

import contextlib
import io

import pytest

from strata.plans import bills, installments, people, quality, sales, statement, tracker


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


READ_ONLY = [getattr(m, n) for m, names in [
    (installments, ["silver_installments", "silver_payments", "account_totals", "silver_account_balances",
                    "cash_flow_monthly", "payment_charges_monthly", "duplicate_nsu_payments",
                    "payment_delay_quantiles", "audit_sample_payments", "overdue_installments",
                    "allocation_lines", "cost_center_monthly", "paid_amount_mismatches",
                    "installment_status_monthly"]),
    (tracker, ["silver_time_entries", "time_entries_enriched", "hours_by_space_month", "weekly_timesheet",
               "top_tasks_per_user", "time_entry_overlaps", "time_entry_sessions", "time_entry_outliers"]),
    (bills, ["silver_ledger", "open_items_aging", "revenue_rollup", "top_suppliers_by_spend",
             "frequent_bill_descriptions", "distinct_counterparties_approx", "ledger_monthly_by_category",
             "customer_open_receivables"]),
    (statement, ["silver_statement_categories", "income_statement_rollup", "statement_category_coverage"]),
    (people, ["silver_customers", "people_contacts_normalized", "people_snapshot_diff", "people_history",
              "receivables_dunning_list"]),
    (sales, ["silver_sales", "customer_rfm", "customer_cohorts", "sale_status_summary"]),
    (quality, ["table_profile", "repeated_key_report"]),
] for n in names]


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scan_reads_only_needed_nested_fields(spark, sf0001):
    text = plan_text(bills.earliest_due_date(spark, sf0001))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "cliente:struct<id:string>" in schema_line
    assert "descricao" not in schema_line and "categorias" not in schema_line
    assert "IsNotNull(cliente.id)" in text


def test_account_totals_do_not_read_allocations(spark, sf0001):
    text = plan_text(installments.account_totals(spark, sf0001))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "rateio" not in schema_line and "baixas" not in schema_line


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    text = plan_text(people.silver_people(spark, sf0001))
    lines = [line.strip() for line in text.splitlines()]
    tree = [line for line in lines if "WindowGroupLimit" in line or "Exchange" in line]
    # Bottom-up in the tree text: partial limit, then the exchange, then the final limit.
    assert any("WindowGroupLimit" in a and "Exchange" in b for a, b in zip(tree[1:], tree[:-1]))
