"""Bills and the parties behind them: who they were when a bill was created, and which payment settles which bill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.as_of import as_of_join, carry_forward
from strata.operators.order_stats import blocked_running
from strata.operators.relate import dedup_by_key
from strata.plans.bills import build_bills
from strata.session import materialised
from strata.sources.lake import Sources


def build_bills_with_party_as_of(bills: DataFrame, people: DataFrame) -> DataFrame:
    """Every bill with its party's name, status and state as they were when the bill was created.

    The party's columns are NULL when the bill names nobody, or nobody known, or has no creation date.
    """
    versions = dedup_by_key(people.select(F.col("id").alias("party_id"), F.col("data_alteracao").alias("version_from"), "nome", "ativo",
                                          F.col("endereco.estado").alias("uf")), ["party_id", "version_from"], tie_break=False)
    rows = bills.select("tipo", "id", "party_id", "data_criacao")
    return as_of_join(rows, versions, "party_id", "data_criacao", "version_from").select(*rows.columns, "version.*")


# --- settlement of bills by payments -------------------------------------------------------------------------

#: So many cents of a customer's running total make a block that one task sorts.
CENTS_A_BLOCK = 100_000_000


def _cents(amount: str) -> Column:
    return F.round(F.col(amount) * 100).cast("long")


def _ranges(df: DataFrame, amount: str, time: str, side: int) -> DataFrame:
    """Each amount as a range of its customer's running total, in order of time (NULL last), then id."""
    rows = materialised(df.where(F.col("cliente_id").isNotNull()).select(
        "cliente_id", "id", _cents(amount).alias("cents"), F.col(time).isNull().alias("undated"), F.col(time).alias("time"),
        F.concat(F.when(F.col(time).isNull(), "1").otherwise("0"), F.coalesce(F.substring(time, 1, 10), F.lit(""))).alias("day"))
        .where("cents > 0"))
    ends = blocked_running(rows, ["cliente_id"], "day", ["undated", "time", "id"], "cents", "sum", "end", inclusive=True)
    start = F.col("end") - F.col("cents")
    return ends.select("cliente_id", start.alias("at"), F.lit(side).alias("side"), F.struct(start.alias("start"), "end", "id").alias("range"))


def build_settlements(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Which payment covers how much of which bill, when each customer's oldest open bill is paid first.

    `bills` holds cliente_id, id, total and data_vencimento, `payments` cliente_id, id, amount and paid_at. Both
    are laid end to end along the customer's running total, in whole cents; where two ranges overlap, the payment
    covers the bill. `remaining` is what is then still uncovered of the bill. Rows without a customer or
    without a positive amount take no part.
    """
    b = _ranges(bills, "total", "data_vencimento", 0).withColumnRenamed("range", "_bill")
    p = _ranges(payments, "amount", "paid_at", 1).withColumnRenamed("range", "_payment")
    events = materialised(b.unionByName(p, allowMissingColumns=True))
    # Every overlap starts where a bill or a payment starts; there both are the latest of their kind.
    both = carry_forward(events, "cliente_id", "at", "side", F.floor(F.col("at") / CENTS_A_BLOCK), bill="_bill", payment="_payment")
    until = F.least("bill.end", "payment.end")
    return (both.where(F.col("bill").isNotNull() & F.col("payment").isNotNull() & (until > F.col("at")))
            .select("cliente_id", F.col("payment.id").alias("payment_id"), F.col("bill.id").alias("bill_id"),
                    ((until - F.col("at")) / 100).alias("amount"), ((F.col("bill.end") - until) / 100).alias("remaining")))


# --- queries over a folder of source tables -------------------------------------------------------------------

def bills_with_party_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bill with its customer's or supplier's data as it was when the bill was created."""
    src = Sources(spark, source_dir)
    return build_bills_with_party_as_of(build_bills(src.payables, src.receivables), src.people)


# --- reference SQL (DuckDB, over the source tables as views) ---------------------------------------------------

BILLS_WITH_PARTY_AS_OF_SQL = """
WITH bills AS (
  SELECT 'D' AS tipo, id, fornecedor.id AS party_id, data_criacao, data_alteracao FROM payables WHERE id IS NOT NULL
  UNION ALL SELECT 'R', id, cliente.id, data_criacao, data_alteracao FROM receivables WHERE id IS NOT NULL),
latest AS (SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY tipo, id ORDER BY data_alteracao DESC) = 1),
versions AS (SELECT DISTINCT ON (id, data_alteracao) id, data_alteracao, nome, ativo, endereco.estado AS uf FROM people WHERE id IS NOT NULL)
SELECT b.tipo, b.id, b.party_id, b.data_criacao, v.data_alteracao AS version_from, v.nome, v.ativo, v.uf
FROM latest b LEFT JOIN versions v ON v.id = b.party_id AND b.data_criacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.tipo, b.id ORDER BY v.data_alteracao > b.data_criacao,
  CASE WHEN v.data_alteracao <= b.data_criacao THEN v.data_alteracao END DESC, v.data_alteracao) = 1
"""
