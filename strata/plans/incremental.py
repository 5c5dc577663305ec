"""Incremental maintenance: merge new and changed records into current tables.

Each merge is "newest version wins": the current table and the incoming rows are unioned
and one row per key is kept, the greatest version first and then a fixed tie-break on the
row's values. That makes a merge idempotent (replaying a batch changes nothing), order
independent (a lower version arriving late never wins) and equal to merging all rows at
once. Targets are `VersionedTable`s, so a stopped merge leaves the previous version current.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import money
from strata.operators.relate import dedup_by_key
from strata.operators.shape import non_empty_filter, require_not_null, typed_projection
from strata.plans.bills import PAYABLE, RECEIVABLE
from strata.plans.people import merge_people_history
from strata.session import new_run_dir
from strata.sources.lake import Sources, VersionedTable

INSTALLMENT_TARGET = ["parcela_id", "versao", "parcela_status", "valor_pago", "nao_pago", "data_vencimento",
                      "id_conta_financeira", "tipo_evento", "parent_evento_id"]
BILL_TARGET = ["tipo", "id", "status", "total", "pago", "nao_pago", "data_alteracao"]


def installment_rows(installments: DataFrame) -> DataFrame:
    """Installment records in the target's shape (named and cast as in Silver, plus versao)."""
    rows = require_not_null(installments, "id")
    return typed_projection(rows, [
        ("id", "string", "parcela_id"), ("versao", "bigint", "versao"), ("status", "string", "parcela_status"),
        (money("valor_pago"), None, "valor_pago"), (money("nao_pago"), None, "nao_pago"),
        ("data_vencimento", "string", "data_vencimento"), ("conta_financeira.id", "string", "id_conta_financeira"),
        ("evento.tipo", "string", "tipo_evento"), ("evento.id", "string", "parent_evento_id"),
    ])


def merge_installments(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current installments after merging a batch of raw installment records."""
    incoming = installment_rows(batch)
    both = incoming if current is None else current.select(*INSTALLMENT_TARGET).unionByName(incoming)
    return dedup_by_key(both, ["parcela_id"], [F.col("versao").desc_nulls_last()])


def upsert_installments(spark: SparkSession, target_root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into the installments table under `target_root`; returns the new version."""
    table = VersionedTable(spark, target_root)
    return table.commit(merge_installments(table.current(), batch))


def bill_rows(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """Bills in the target's shape; rows without id, creation date or category are left out."""
    def one(df: DataFrame, tipo: str) -> DataFrame:
        kept = non_empty_filter(require_not_null(df, "id", "data_criacao"), "categorias")
        return typed_projection(kept, [
            (F.lit(tipo), None, "tipo"), ("id", "string", "id"), ("status", "string", "status"),
            (money("total"), None, "total"), (money("pago"), None, "pago"), (money("nao_pago"), None, "nao_pago"),
            ("data_alteracao", "string", "data_alteracao")])
    return one(payables, PAYABLE).unionByName(one(receivables, RECEIVABLE))


def merge_bills(current: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Current bills after merging changed rows: the newest change per (tipo, id) wins."""
    both = changed if current is None else current.select(*BILL_TARGET).unionByName(changed)
    return dedup_by_key(both, ["tipo", "id"], [F.col("data_alteracao").desc_nulls_last()])


def merge_bills_since_last_run(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """Read only bills changed at or after their source's high-water mark (the filter reaches the
    Parquet scan), merge them by (tipo, id), and store the new marks with the new version.

    Payables and receivables have a mark each, so a source that arrives later loses nothing.
    Rows exactly at a mark are read again, because more may have arrived with that timestamp.
    A run in which no bill changes writes nothing.
    """
    table = VersionedTable(spark, target_root)
    marks = json.loads(table.mark() or "{}")
    src = Sources(spark, source_dir)

    def since(df: DataFrame, tipo: str) -> DataFrame:
        return df.where(F.col("data_alteracao") >= marks[tipo]) if tipo in marks else df

    changed = bill_rows(since(src.payables, PAYABLE), since(src.receivables, RECEIVABLE))
    current = table.current()
    if current is not None:
        known = current.select(*BILL_TARGET)
        touched = known.join(changed.select("tipo", "id").distinct(), ["tipo", "id"], "left_semi")
        if merge_bills(touched, changed).subtract(known).isEmpty():
            return current
    # One row per source.
    newest = changed.groupBy("tipo").agg(F.max("data_alteracao").alias("mark")).collect()
    marks |= {r.tipo: r.mark for r in newest if r.mark is not None}
    return table.commit(merge_bills(current, changed), mark=json.dumps(marks))


def installments_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the installments table into an empty current table, newest version winning."""
    return upsert_installments(spark, new_run_dir(spark, "installments-current"),
                               Sources(spark, source_dir).installments)


def bills_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental run of the bill merge into a fresh target (all rows are new)."""
    return merge_bills_since_last_run(spark, source_dir, new_run_dir(spark, "bills-current"))


def update_people_history(spark: SparkSession, source_dir: str, history_root: str) -> DataFrame:
    """Add a people batch to the history kept under `history_root`; returns the new version."""
    table = VersionedTable(spark, history_root)
    return table.commit(merge_people_history(table.current(), Sources(spark, source_dir).people))


# --- reference SQL (DuckDB, over the source tables as views): what the merges converge to ------

INSTALLMENTS_UPSERT_SQL = """
SELECT parcela_id, versao, parcela_status, valor_pago, nao_pago, data_vencimento, id_conta_financeira, tipo_evento,
       parent_evento_id FROM (
  SELECT id AS parcela_id, versao, status AS parcela_status, CAST(valor_pago AS FLOAT) AS valor_pago,
         CAST(nao_pago AS FLOAT) AS nao_pago, data_vencimento, conta_financeira.id AS id_conta_financeira,
         evento.tipo AS tipo_evento, evento.id AS parent_evento_id,
         row_number() OVER (PARTITION BY id ORDER BY versao DESC NULLS LAST, status ASC NULLS LAST,
           CAST(valor_pago AS FLOAT) ASC NULLS LAST, CAST(nao_pago AS FLOAT) ASC NULLS LAST,
           data_vencimento ASC NULLS LAST, conta_financeira.id ASC NULLS LAST, evento.tipo ASC NULLS LAST,
           evento.id ASC NULLS LAST) AS rn
  FROM installments WHERE id IS NOT NULL) WHERE rn = 1
"""

BILLS_INCREMENTAL_MERGE_SQL = """
WITH b AS (
  SELECT 'D' AS tipo, id, status, CAST(total AS FLOAT) AS total, CAST(pago AS FLOAT) AS pago,
         CAST(nao_pago AS FLOAT) AS nao_pago, data_alteracao
  FROM payables WHERE id IS NOT NULL AND data_criacao IS NOT NULL AND len(categorias) > 0
  UNION ALL
  SELECT 'R', id, status, CAST(total AS FLOAT), CAST(pago AS FLOAT), CAST(nao_pago AS FLOAT), data_alteracao
  FROM receivables WHERE id IS NOT NULL AND data_criacao IS NOT NULL AND len(categorias) > 0)
SELECT tipo, id, status, total, pago, nao_pago, data_alteracao FROM (
  SELECT *, row_number() OVER (PARTITION BY tipo, id ORDER BY data_alteracao DESC NULLS LAST, status ASC NULLS LAST,
    total ASC NULLS LAST, pago ASC NULLS LAST, nao_pago ASC NULLS LAST, data_alteracao ASC NULLS LAST) AS rn
  FROM b) WHERE rn = 1
"""
