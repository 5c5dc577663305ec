import tempfile

from pyspark.sql import functions as F

from strata.plans import incremental, people
from strata.sources.lake import VersionedTable, read_source


def test_lower_version_never_replaces_higher(spark):
    # Made-up installment versions for the test.
    schema = "id string, versao bigint, status string"
    v2 = spark.createDataFrame([("a", 2, "PAGO")], schema)
    v1 = spark.createDataFrame([("a", 1, "ABERTO")], schema)

    def shape(df):
        return df.select("id", "versao", "status", F.lit(None).cast("double").alias("valor_pago"),
                         F.lit(None).cast("double").alias("nao_pago"), F.lit(None).cast("string").alias("data_vencimento"),
                         F.lit(None).cast("struct<id:string>").alias("conta_financeira"),
                         F.lit(None).cast("struct<tipo:string,id:string>").alias("evento"))
    root = tempfile.mkdtemp(prefix="inst-")
    incremental.upsert_installments(spark, root, shape(v2))
    out = incremental.upsert_installments(spark, root, shape(v1)).collect()
    assert [(r.parcela_id, r.versao, r.parcela_status) for r in out] == [("a", 2, "PAGO")]
    again = incremental.upsert_installments(spark, root, shape(v2)).collect()
    assert [(r.parcela_id, r.versao) for r in again] == [("a", 2)]


def test_history_closes_previous_version(spark, odd):
    raw = read_source(spark, odd, "people")
    root = tempfile.mkdtemp(prefix="hist-")
    table = VersionedTable(spark, root)
    early = raw.where(F.col("data_alteracao") < "2025-01-01")
    first = table.commit(people.merge_people_history(None, early))
    second = table.commit(people.merge_people_history(table.current(), raw))
    full = people.merge_people_history(None, raw)
    assert second.exceptAll(full).isEmpty() and full.exceptAll(second).isEmpty()
    closed = first.join(second, ["id", "valid_from"]).where(first.valid_to.isNull() & second.valid_to.isNotNull())
    changed_other = first.join(second, ["id", "valid_from"]).where(
        ~first.nome.eqNullSafe(second.nome) | ~first.email.eqNullSafe(second.email))
    assert changed_other.isEmpty()
    assert closed.count() > 0
    per_id = second.groupBy("id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_id.where(F.col("c") != 1).isEmpty()


def test_single_batch_merges_match_reference_sql(spark, odd):
    from tests.helpers import assert_same, duck
    con = duck(odd)
    assert_same(incremental.merge_installments(None, read_source(spark, odd, "installments")), con,
                incremental.INSTALLMENTS_UPSERT_SQL)
    bills = incremental.bill_rows(read_source(spark, odd, "payables"), read_source(spark, odd, "receivables"))
    assert_same(incremental.merge_bills(None, bills), con, incremental.BILLS_INCREMENTAL_MERGE_SQL)


def test_a_source_that_arrives_later_loses_no_bills(spark, odd, tmp_path):
    full = tmp_path / "full"
    for table in ("payables", "receivables"):
        rows = read_source(spark, odd, table)
        rows.write.parquet(f"{full}/{table}.parquet")
        rows.where("data_alteracao < '2025-01-01'" if table == "payables" else "false").write.parquet(f"{tmp_path}/one/{table}.parquet")
        rows.where("true" if table == "payables" else "false").write.parquet(f"{tmp_path}/two/{table}.parquet")
    for run in ("one", "two", "full"):
        got = incremental.merge_bills_since_last_run(spark, f"{tmp_path}/{run}", f"{tmp_path}/target")
    want = incremental.merge_bills_since_last_run(spark, str(full), f"{tmp_path}/at-once")
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    versions = VersionedTable(spark, f"{tmp_path}/target").log().count()
    incremental.merge_bills_since_last_run(spark, str(full), f"{tmp_path}/target")
    assert VersionedTable(spark, f"{tmp_path}/target").log().count() == versions
