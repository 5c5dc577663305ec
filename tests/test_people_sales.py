import pytest

from strata.plans import people as P
from strata.plans import sales as S
from strata.session import run_stamp
from tests.helpers import assert_same, duck

CASES = [
    ("silver_people", P.silver_people, P.SILVER_PEOPLE_SQL),
    ("silver_customers", P.silver_customers, P.SILVER_CUSTOMERS_SQL),
    ("customers_without_receivables", P.customers_without_receivables, P.CUSTOMERS_WITHOUT_RECEIVABLES_SQL),
    ("people_contacts_normalized", P.people_contacts_normalized, P.PEOPLE_CONTACTS_NORMALIZED_SQL),
    ("people_snapshot_diff", P.people_snapshot_diff, P.PEOPLE_SNAPSHOT_DIFF_SQL),
    ("people_history", P.people_history, P.PEOPLE_HISTORY_SQL),
    ("people_identity_clusters", P.people_identity_clusters, P.PEOPLE_IDENTITY_CLUSTERS_SQL),
    ("silver_sales", S.silver_sales, S.SILVER_SALES_SQL),
    ("sales_with_customers", S.sales_with_customers, S.SALES_WITH_CUSTOMERS_SQL),
    ("high_value_sales", S.high_value_sales, S.HIGH_VALUE_SALES_SQL),
    ("sales_monthly_by_state", S.sales_monthly_by_state, S.SALES_MONTHLY_BY_STATE_SQL),
    ("sale_status_summary", S.sale_status_summary, S.SALE_STATUS_SUMMARY_SQL),
    ("customer_rfm", S.customer_rfm, S.CUSTOMER_RFM_SQL),
    ("customer_cohorts", S.customer_cohorts, S.CUSTOMER_COHORTS_SQL),
    ("sales_detail_gaps", S.sales_detail_gaps, S.SALES_DETAIL_GAPS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source), sql.replace("{loaded_at}", run_stamp(spark)))


def test_customer_numbers_follow_creation_order(spark, odd):
    rows = P.silver_customers(spark, odd).collect()
    numbers = [r.numero for r in rows]
    assert len(numbers) == len(set(numbers))
    dated = sorted((r.data_inicio, r.numero) for r in rows if r.data_inicio is not None)
    for (d1, n1), (d2, n2) in zip(dated, dated[1:]):
        if d1 < d2:
            assert n1 < n2


def test_city_normal_form_is_stable(spark):
    from strata.functions.columns import normal_city
    df = spark.createDataFrame([("São Paulo",), ("SAO PAULO ",), ("são  paulo",), (None,)], "c string")
    once = [r[0] for r in df.select(normal_city("c")).collect()]
    assert once == ["SAO PAULO", "SAO PAULO", "SAO PAULO", None]
    twice = df.select(normal_city("c").alias("c")).select(normal_city("c")).collect()
    assert [r[0] for r in twice] == once
