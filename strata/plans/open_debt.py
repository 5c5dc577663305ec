"""How much was still to be received and to be paid at the end of every month.

The tables hold today's open amounts only. What was open at an earlier month's end is what is
open today plus what was paid since. An installment's open amount changes only in the month it
accrues, falls due or is paid, so each one gives a few dated changes, and their running sums along
the calendar are the result. The work does not grow with the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.installments import EXPENSE, REVENUE, latest_installments
from strata.sources.lake import Sources

LAST_MONTH = "2025-12"
SETTLED = 0.005
#: Sums of changes have to cancel out exactly.
AMOUNT = "decimal(20,4)"


def _month(day: str | Column) -> Column:
    return F.substring(day, 1, 7)


def _amount(value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast(AMOUNT), F.lit(0).cast(AMOUNT))


def open_amount_changes(installments: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Changes of open installments, their amount and the part of it past due, per kind and month."""
    kept = latest_installments(installments).where(
        F.col("evento.tipo").isin(REVENUE, EXPENSE) & F.col("evento.data_competencia").isNotNull())
    dated = F.filter(F.coalesce("baixas", F.array()), lambda b: b["data_pagamento"].isNotNull())
    rows = kept.select(
        F.col("evento.tipo").alias("tipo"), _month("evento.data_competencia").alias("accrued"), _month("data_vencimento").alias("due"),
        _amount("nao_pago").alias("unpaid"), _amount("valor_pago").alias("paid"),
        F.transform(dated, lambda b: F.struct(_month(b["data_pagamento"]).alias("month"),
                                              _amount(b["valor_composicao"]["valor_bruto"]).alias("amount"))).alias("payments"))
    months = F.concat(F.array("accrued", "due"), F.transform("payments", lambda p: p["month"]))
    turns = F.array_sort(F.array_distinct(F.filter(months, lambda m: m.between(F.col("accrued"), F.lit(last_month)))))

    def at_end_of(month: Column) -> Column:
        later = F.aggregate(F.filter("payments", lambda p: p["month"] > month), F.lit(0).cast(AMOUNT),
                            lambda total, p: (total + p["amount"]).cast(AMOUNT))
        amount = (F.col("unpaid") + F.least("paid", later)).cast(AMOUNT)
        is_open, nothing = amount > SETTLED, F.lit(0).cast(AMOUNT)
        return F.struct(month.alias("month"), is_open.cast("long").alias("n"), F.when(is_open, amount).otherwise(nothing).alias("open"),
                        F.when(is_open & (F.col("due") <= month), amount).otherwise(nothing).alias("due"))

    states = rows.select("tipo", F.transform(turns, at_end_of).alias("states"))
    steps = states.select("tipo", F.posexplode("states").alias("i", "now"), F.get("states", F.col("i") - 1).alias("before"))
    return steps.groupBy("tipo", F.col("now.month").alias("month")).agg(
        *(F.sum(F.col(f"now.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in ("n", "open", "due")))


def build_month_end_open_amounts(installments: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Open installments per month and kind, their amount, and the part that had fallen due."""
    changes = open_amount_changes(installments, last_month)  # one row per kind and month
    in_order = Window.partitionBy("tipo").orderBy("month")
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    until = F.coalesce(F.add_months(F.lead(first_day).over(in_order), -1), F.lit(f"{last_month}-01").cast("date"))
    totals = changes.select("tipo", first_day.alias("first"), until.alias("until"),
                            *(F.sum(c).over(in_order).alias(c) for c in ("n", "open", "due")))
    monthly = totals.where("n > 0").withColumn("day", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))))
    return monthly.select(F.date_format("day", "yyyy-MM").alias("month"), "tipo", F.col("n").alias("installments"),
                          F.col("open").cast("double").alias("open_amount"), F.col("due").cast("double").alias("due_amount"))


def month_end_open_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts still to receive and to pay at the end of every month, rebuilt from payment dates."""
    return build_month_end_open_amounts(Sources(spark, source_dir).installments)


# --- reference SQL (DuckDB, over the source tables as views): one row per installment and month ---------

MONTH_END_OPEN_AMOUNTS_SQL = """
WITH latest AS (
  SELECT * FROM installments WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY versao DESC) = 1),
months AS (
  SELECT strftime(unnest(generate_series(DATE '2000-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)), '%Y-%m') AS month),
open AS (
  SELECT m.month, i.evento.tipo AS tipo, i.data_vencimento,
         coalesce(i.nao_pago, 0) + least(coalesce(i.valor_pago, 0), coalesce(list_sum(list_transform(
           list_filter(i.baixas, lambda b: b.data_pagamento[1:7] > m.month), lambda b: coalesce(b.valor_composicao.valor_bruto, 0))), 0)) AS amount
  FROM latest i JOIN months m ON m.month >= i.evento.data_competencia[1:7]
  WHERE i.evento.tipo IN ('RECEITA', 'DESPESA'))
SELECT month, tipo, count(*) AS installments, sum(amount) AS open_amount,
       coalesce(sum(amount) FILTER (data_vencimento[1:7] <= month), 0) AS due_amount
FROM open WHERE amount > 0.005 GROUP BY ALL
"""
