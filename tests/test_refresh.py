import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import refresh
from strata.plans.refresh import SILVER_TABLES, read_silver, silver_refresh_job
from strata.sources.publish import publish_silver


def test_one_load_time_and_overwrite_on_rerun(spark, odd):
    lake = tempfile.mkdtemp(prefix="lake-")
    first = {r.table_name: r.row_count for r in silver_refresh_job(spark, odd, lake).collect()}
    assert set(first) == set(SILVER_TABLES)
    stamps = set()
    for t in SILVER_TABLES:
        df = read_silver(spark, lake, t)
        assert df.count() == first[t]
        if "_loaded_at" in df.columns:
            stamps |= {r[0] for r in df.select("_loaded_at").distinct().collect()}
    assert len(stamps) == 1
    second = {r.table_name: r.row_count for r in silver_refresh_job(spark, odd, lake).collect()}
    assert second == first
    for t in SILVER_TABLES:
        assert read_silver(spark, lake, t).count() == first[t]


def test_balances_agree_with_written_installments(spark, odd):
    lake = tempfile.mkdtemp(prefix="lake-")
    silver_refresh_job(spark, odd, lake)
    inst = read_silver(spark, lake, "silver_installments")
    bal = read_silver(spark, lake, "silver_account_balances")
    got = {r.id: r.total_recebido for r in bal.collect()}
    want = {r[0]: r[1] for r in inst.where(F.col("tipo_evento") == "RECEITA").groupBy("id_conta_financeira")
            .agg(F.sum(F.col("valor_pago").cast("double"))).collect()}
    for k, v in got.items():
        assert abs(v - (want.get(k) or 0.0)) <= 1e-6 * max(1.0, abs(v)) + 0.01


def test_gold_publish_replaces_and_matches(spark, odd):
    lake = tempfile.mkdtemp(prefix="lake-")
    silver_refresh_job(spark, odd, lake)
    gold = os.path.join(lake, "gold")
    publish_silver(spark, lake, gold).collect()
    rows = publish_silver(spark, lake, gold).collect()
    assert len(rows) == len(SILVER_TABLES)
    for r in rows:
        assert r.content_hash_match
        assert r.row_count == read_silver(spark, lake, r.table_name).count()
        assert spark.read.parquet(os.path.join(gold, r.table_name)).count() == r.row_count


def test_query_entry_points(spark, odd):
    assert refresh.silver_refresh(spark, odd).count() == 16
    assert all(r.content_hash_match for r in refresh.gold_publish(spark, odd).collect())
