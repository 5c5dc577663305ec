"""Installments, their payments and the bank-account balances built from them.

Silver tables: `silver_installments` (one row per installment, with its last allocation),
`silver_payments` (one row per payment), `account_totals` (per-account sums) and
`silver_account_balances` (active accounts with those sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import array_last, array_last_field, money, nested_to_text, text_day
from strata.operators.relate import dedup_by_key, left_join_zero_fill
from strata.operators.shape import flag_filter, require_not_null, typed_projection
from strata.session import run_stamp
from strata.sources.lake import Sources

REVENUE = "RECEITA"
EXPENSE = "DESPESA"


def build_silver_installments(installments: DataFrame, loaded_at: str) -> DataFrame:
    """Typed installments with the last allocation (R) and R's last cost centre (C).

    One row per id (NULL ids one group): the highest `versao`, then a fixed tie-break.
    """
    last = array_last("evento.rateio")
    rows = typed_projection(installments, [
        ("id", "string", "parcela_id"),
        ("status", "string", "parcela_status"),
        ("evento.condicao_pagamento", "string", "condicao_pagamento"),
        ("referencia", "string", "referencia"),
        ("evento.agendado", "boolean", "agendado"),
        ("evento.tipo", "string", "tipo_evento"),
        (nested_to_text("evento.rateio"), None, "rateio"),
        ("conciliado", "boolean", "conciliado"),
        (money("valor_pago"), None, "valor_pago"),
        ("perda", "string", "perda"),
        (money("nao_pago"), None, "nao_pago"),
        ("data_vencimento", "string", "data_vencimento"),
        ("data_pagamento_previsto", "string", "data_vencimento_previsto"),
        ("descricao", "string", "descricao"),
        ("conta_financeira.id", "string", "id_conta_financeira"),
        ("metodo_pagamento", "string", "metodo_pagamento"),
        ("evento.id", "string", "parent_evento_id"),
        (last.getField("id_categoria"), "string", "rateio_id_categoria"),
        (last.getField("nome_categoria"), "string", "rateio_nome_categoria"),
        (money(last.getField("valor")), None, "rateio_valor"),
        (array_last_field(last.getField("rateio_centro_custo"), "id_centro_custo"), "string",
         "rateio_centro_custo_id"),
        (array_last_field(last.getField("rateio_centro_custo"), "nome_centro_custo"), "string",
         "rateio_centro_custo_nome"),
        (money(array_last_field(last.getField("rateio_centro_custo"), "valor")), None,
         "rateio_centro_custo_valor"),
        (F.lit(loaded_at), None, "_loaded_at"),
        ("evento.data_competencia", "string", "parcela_loaded_at"),
        ("versao", "bigint", "_versao"),
    ])
    # Rows equal in (id, versao) are copies, so the highest versao decides alone.
    return dedup_by_key(rows, ["parcela_id"], [F.col("_versao").desc_nulls_last()], tie_break=False).drop("_versao")


PAYMENT_TEXT_FIELDS = [
    "data_pagamento", "id_reconciliacao", "id_parcela", "id_solicitacao_cobranca", "observacao",
    "metodo_pagamento", "origem", "id_recibo_digital", "tipo_evento_financeiro", "nsu",
    "id_referencia", "atualizado_em",
]
PAYMENT_MONEY_FIELDS = ["desconto", "juros", "multa", "taxa", "valor_bruto", "valor_liquido"]


def build_silver_payments(installments: DataFrame, loaded_at: str) -> DataFrame:
    """One row per payment (`baixas` element) of the raw installments, any version.

    One row per payment id (NULL ids one group): the highest payment `versao`, then the
    highest installment `versao`, then a fixed tie-break.
    """
    exploded = installments.select(
        F.col("id").alias("_parcela"),
        F.col("versao").alias("_parcela_versao"),
        F.col("evento.data_competencia").alias("_competencia"),
        F.explode("baixas").alias("b"))
    specs = [("_parcela", "string", "parcela_id"),
             ("b.id", "string", "baixa_id"),
             ("b.versao", "int", "baixa_versao")]
    specs += [(f"b.{f}", "string", f"baixa_{f}") for f in PAYMENT_TEXT_FIELDS]
    specs += [(money(f"b.valor_composicao.{f}"), None, f"baixa_{f}") for f in PAYMENT_MONEY_FIELDS]
    specs += [(F.lit(loaded_at), None, "_loaded_at"),
              (F.lit(loaded_at), None, "baixa_loaded_at"),
              ("_competencia", "string", "parcela_loaded_at"),
              ("_parcela_versao", "bigint", "_parcela_versao")]
    rows = typed_projection(exploded, specs)
    order = [F.col("baixa_versao").desc_nulls_last(), F.col("_parcela_versao").desc_nulls_last()]
    return dedup_by_key(rows, ["baixa_id"], order).drop("_parcela_versao")


TOTAL_COLUMNS = ["total_recebido", "total_a_receber", "total_pago", "total_a_pagar", "saldo_atual"]


def build_account_totals(silver_installments: DataFrame) -> DataFrame:
    """Per account (NULL one group): paid and unpaid sums of revenue and expense installments.

    Types are compared exactly; other types add 0. The balance is received minus paid, with
    no opening amount. Summed in double from the published float amounts, then rounded to
    float once.
    """
    def part(kind: str, col: str):
        value = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
        return F.sum(F.when(F.col("tipo_evento") == kind, value).otherwise(F.lit(0.0)))

    sums = (silver_installments.groupBy("id_conta_financeira")
            .agg(part(REVENUE, "valor_pago").alias("r"), part(REVENUE, "nao_pago").alias("ar"),
                 part(EXPENSE, "valor_pago").alias("p"), part(EXPENSE, "nao_pago").alias("ap")))
    return sums.select(
        "id_conta_financeira",
        F.col("r").cast("float").alias("total_recebido"),
        F.col("ar").cast("float").alias("total_a_receber"),
        F.col("p").cast("float").alias("total_pago"),
        F.col("ap").cast("float").alias("total_a_pagar"),
        (F.col("r") - F.col("p")).cast("float").alias("saldo_atual"))


def build_silver_account_balances(bank_accounts: DataFrame, account_totals: DataFrame,
                                  loaded_at: str) -> DataFrame:
    """Active accounts with a non-NULL id and their five measures, zero when they have none."""
    active = flag_filter(require_not_null(bank_accounts, "id"), "ativo")
    typed = typed_projection(active, [
        ("id", "string", "id"), ("banco", "string", "banco"), ("codigo_banco", "int", "codigo_banco"),
        ("nome", "string", "nome"), ("ativo", "boolean", "ativo"), ("tipo", "string", "tipo"),
        ("conta_padrao", "boolean", "conta_padrao"),
        ("possui_config_boleto_bancario", "boolean", "possui_config_boleto_bancario"),
        ("agencia", "string", "agencia"), ("numero", "string", "numero"),
    ])
    one_per_id = dedup_by_key(typed, ["id"])
    joined = left_join_zero_fill(one_per_id, account_totals, "id", TOTAL_COLUMNS,
                                 totals_key="id_conta_financeira")
    return joined.withColumn("_loaded_at", F.lit(loaded_at))


# --- installments and payments for reports ---------------------------------------------------------

DEFAULT_AS_OF = "2025-12-31"
AUDIT_SAMPLE_SIZE = 20
AUDIT_SEED = 20240101


def latest_installments(installments: DataFrame) -> DataFrame:
    """Installments with an id, one per id: a row with the highest `versao` (rows equal in id
    and versao are copies, so no further tie-break is needed)."""
    return dedup_by_key(installments.where(F.col("id").isNotNull()), ["id"], [F.col("versao").desc_nulls_last()],
                        tie_break=False)


def latest_payments(installments: DataFrame) -> DataFrame:
    """Payments with an id, one per payment id: the highest payment `versao` (then the highest
    installment `versao`), with the installment row it was found in."""
    rows = installments.select(
        F.col("id").alias("parcela_id"), F.col("versao").alias("parcela_versao"),
        F.col("data_vencimento"), F.col("conta_financeira.id").alias("id_conta_financeira"),
        F.col("evento.tipo").alias("tipo_evento"), F.explode("baixas").alias("b"))
    flat = rows.select("parcela_id", "parcela_versao", "data_vencimento", "id_conta_financeira", "tipo_evento",
                       F.col("b.id").alias("baixa_id"), F.col("b.versao").alias("baixa_versao"),
                       F.col("b.data_pagamento").alias("data_pagamento"), F.col("b.nsu").alias("nsu"),
                       F.col("b.metodo_pagamento").alias("metodo_pagamento"),
                       *[F.col(f"b.valor_composicao.{f}").alias(f) for f in PAYMENT_MONEY_FIELDS],
                       F.col("b.valor_composicao").isNull().alias("_no_composition"))
    flat = flat.where(F.col("baixa_id").isNotNull())
    return dedup_by_key(flat, ["baixa_id"], [F.col("baixa_versao").desc_nulls_last(),
                                             F.col("parcela_versao").desc_nulls_last()])


def build_cash_flow_monthly(payments: DataFrame) -> DataFrame:
    """Inflow, outflow and net of revenue and expense payments per payment month."""
    typed = payments.where(F.col("tipo_evento").isin(REVENUE, EXPENSE))
    inflow = F.sum(F.when(F.col("tipo_evento") == REVENUE, F.col("valor_liquido")).otherwise(F.lit(0.0)))
    outflow = F.sum(F.when(F.col("tipo_evento") == EXPENSE, F.col("valor_liquido")).otherwise(F.lit(0.0)))
    g = (typed.groupBy(F.substring("data_pagamento", 1, 7).alias("month"))
         .agg(F.coalesce(inflow, F.lit(0.0)).alias("inflow"), F.coalesce(outflow, F.lit(0.0)).alias("outflow"),
              F.count(F.lit(1)).alias("payments")))
    return g.select("month", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"), "payments")


def build_payment_charges_monthly(payments: DataFrame) -> DataFrame:
    """Payment count and summed charges per payment month and normalised method."""
    sums = [F.coalesce(F.sum(f), F.lit(0.0)).alias(f) for f in PAYMENT_MONEY_FIELDS]
    return (payments.groupBy(F.substring("data_pagamento", 1, 7).alias("month"),
                             F.upper(F.trim(F.col("metodo_pagamento"))).alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"), *sums))


def build_duplicate_nsu_payments(payments: DataFrame) -> DataFrame:
    """Payments whose trimmed transaction number is shared by two or more payments."""
    p = payments.select(F.trim(F.col("nsu")).alias("nsu"), "baixa_id", "parcela_id").where(
        F.col("nsu").isNotNull() & (F.col("nsu") != ""))
    shared = p.groupBy("nsu").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= 2)
    return p.join(shared, "nsu").select("nsu", "baixa_id", "shared", "parcela_id")


def build_payment_delay_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per due month (rank error at most 1/accuracy of the count)."""
    p = payments.where(F.col("data_pagamento").isNotNull() & F.col("data_vencimento").isNotNull()).select(
        F.substring("data_vencimento", 1, 7).alias("month"),
        F.datediff(text_day("data_pagamento"), text_day("data_vencimento")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("month").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
    return g.select("month", "payments", *[F.col("_q")[i].cast("double").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def build_audit_sample_payments(payments: DataFrame, k: int = AUDIT_SAMPLE_SIZE,
                                seed: int = AUDIT_SEED) -> DataFrame:
    """Up to k payments per account, every subset of that size equally likely.

    Each payment gets a pseudo-random key from a hash of (seed, payment id), independent of
    partitioning; the k smallest keys per account form the sample. The window keeps k rows
    per account on each task before the shuffle, so a hot account costs k rows.
    """
    keyed = payments.withColumn("_key", F.xxhash64(F.lit(seed), F.col("baixa_id")))
    w = Window.partitionBy("id_conta_financeira").orderBy("_key", "baixa_id")
    return (keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("id_conta_financeira", "baixa_id", "valor_liquido"))


def build_overdue_installments(installments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Installments still open after their due date at `as_of`, with days overdue."""
    days = F.datediff(F.lit(as_of).cast("date"), text_day("data_vencimento"))
    return (installments.where((F.col("nao_pago") > 0) & (days >= 1))
            .select(F.col("id").alias("parcela_id"), F.col("conta_financeira.id").alias("id_conta_financeira"),
                    F.col("evento.tipo").alias("tipo_evento"), "nao_pago", days.cast("int").alias("days_overdue")))


def build_allocation_lines(installments: DataFrame) -> DataFrame:
    """Every allocation and cost centre of each installment; an allocation without cost
    centres gives one row with centro_pos 0."""
    alloc = installments.select(F.col("id").alias("parcela_id"), F.col("evento.tipo").alias("tipo_evento"),
                                F.col("evento.data_competencia").alias("data_competencia"),
                                F.posexplode("evento.rateio").alias("_rp", "r"))
    centres = alloc.select("*", F.posexplode_outer("r.rateio_centro_custo").alias("_cp", "c"))
    return centres.select(
        "parcela_id", (F.col("_rp") + 1).cast("int").alias("rateio_pos"),
        F.coalesce(F.col("_cp") + 1, F.lit(0)).cast("int").alias("centro_pos"),
        F.col("r.id_categoria").alias("id_categoria"), F.col("r.nome_categoria").alias("nome_categoria"),
        F.col("r.valor").alias("rateio_valor"), F.col("c.id_centro_custo").alias("id_centro_custo"),
        F.col("c.nome_centro_custo").alias("nome_centro_custo"), F.col("c.valor").alias("centro_valor"),
        "tipo_evento", "data_competencia")


ALLOCATION_COLUMNS = ["parcela_id", "rateio_pos", "centro_pos", "id_categoria", "nome_categoria", "rateio_valor",
                      "id_centro_custo", "nome_centro_custo", "centro_valor"]


def build_cost_center_monthly(lines: DataFrame) -> DataFrame:
    """Revenue, expense and line count per cost centre and accrual month."""
    rows = lines.where(F.col("id_centro_custo").isNotNull())
    rev = F.sum(F.when(F.col("tipo_evento") == REVENUE, F.col("centro_valor")).otherwise(F.lit(0.0)))
    exp = F.sum(F.when(F.col("tipo_evento") == EXPENSE, F.col("centro_valor")).otherwise(F.lit(0.0)))
    return (rows.groupBy("id_centro_custo", F.substring("data_competencia", 1, 7).alias("month"))
            .agg(F.coalesce(rev, F.lit(0.0)).alias("revenue"), F.coalesce(exp, F.lit(0.0)).alias("expense"),
                 F.count(F.lit(1)).alias("lines")))


def build_paid_amount_mismatches(installments: DataFrame) -> DataFrame:
    """Installments whose paid amount differs by more than 0.01 from the gross of their own
    payments; the payments are summed inside each row with an array aggregate, no shuffle."""
    gross = F.aggregate(F.coalesce(F.col("baixas"), F.array()),
                        F.lit(0.0).cast("double"),
                        lambda acc, b: acc + F.coalesce(b.getField("valor_composicao").getField("valor_bruto"),
                                                        F.lit(0.0)))
    rows = installments.select(
        F.col("id").alias("parcela_id"), F.coalesce(F.col("valor_pago"), F.lit(0.0)).alias("valor_pago"),
        gross.alias("payments_gross"), F.coalesce(F.size("baixas"), F.lit(0)).cast("int").alias("payments"))
    rows = rows.withColumn("payments", F.when(F.col("payments") < 0, F.lit(0)).otherwise(F.col("payments")))
    diff = F.col("valor_pago") - F.col("payments_gross")
    return (rows.withColumn("difference", diff).where(F.abs(F.col("difference")) > 0.01)
            .select("parcela_id", "valor_pago", "payments_gross", "payments", "difference"))


def build_unreconciled_installments(installments: DataFrame) -> DataFrame:
    """Paid but unreconciled installments per account, with their paid amount."""
    rows = installments.where((F.col("valor_pago") > 0) & ~F.coalesce(F.col("conciliado"), F.lit(False)))
    return (rows.groupBy(F.col("conta_financeira.id").alias("id_conta_financeira"))
            .agg(F.count(F.lit(1)).alias("installments"), F.sum("valor_pago").alias("amount")))


def build_installments_unknown_accounts(installments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Installments whose account is missing or unknown, per carried account id."""
    known = bank_accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("id_conta_financeira")).distinct()
    rows = installments.select(F.col("conta_financeira.id").alias("id_conta_financeira"), "valor_pago", "nao_pago")
    # Summed before the join, so that a busy account is one row in it.
    sums = (rows.groupBy("id_conta_financeira")
            .agg(F.count(F.lit(1)).alias("installments"), F.sum("valor_pago").alias("valor_pago"),
                 F.sum("nao_pago").alias("nao_pago")))
    return sums.join(known, "id_conta_financeira", "left_anti")


def build_installment_status_monthly(installments: DataFrame) -> DataFrame:
    """Installments per due month, type and status (newest versions): count, paid and open
    amounts, the status mix a collections dashboard tracks month by month."""
    return (installments.groupBy(F.substring("data_vencimento", 1, 7).alias("month"),
                                 F.col("evento.tipo").alias("tipo_evento"), F.col("status"))
            .agg(F.count(F.lit(1)).alias("installments"),
                 F.coalesce(F.sum("valor_pago"), F.lit(0.0)).alias("valor_pago"),
                 F.coalesce(F.sum("nao_pago"), F.lit(0.0)).alias("nao_pago")))


# --- queries over a folder of source tables ---------------------------------------------------

def silver_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed installments with their last allocation and its last cost centre."""
    return build_silver_installments(Sources(spark, source_dir).installments, run_stamp(spark))


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of installments with charges, gross and net amounts, one row per payment id."""
    return build_silver_payments(Sources(spark, source_dir).installments, run_stamp(spark))


def account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bank account: paid and unpaid revenue and expense, and received minus paid."""
    return build_account_totals(silver_installments(spark, source_dir))


def silver_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active bank accounts with received, receivable, paid, payable totals and balance."""
    src = Sources(spark, source_dir)
    totals = account_totals(spark, source_dir)
    return build_silver_account_balances(src.bank_accounts, totals, run_stamp(spark))


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_installments(Sources(spark, source_dir).installments)


def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_payments(Sources(spark, source_dir).installments)


def cash_flow_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money in and out per payment month from installment payments."""
    return build_cash_flow_monthly(_payments(spark, source_dir))


def payment_charges_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounts, interest, fines and fees on payments per month and method."""
    return build_payment_charges_monthly(_payments(spark, source_dir))


def duplicate_nsu_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments sharing a transaction number with another payment."""
    return build_duplicate_nsu_payments(_payments(spark, source_dir))


def payment_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment delay per due month."""
    return build_payment_delay_quantiles(_payments(spark, source_dir))


def audit_sample_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible random sample of up to twenty payments per bank account."""
    return build_audit_sample_payments(_payments(spark, source_dir))


def overdue_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments still open after their due date at the reference date."""
    return build_overdue_installments(_latest(spark, source_dir))


def allocation_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All allocations of every installment to categories and cost centres."""
    return build_allocation_lines(_latest(spark, source_dir)).select(*ALLOCATION_COLUMNS)


def cost_center_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and expense allocated to each cost centre per accrual month."""
    return build_cost_center_monthly(build_allocation_lines(_latest(spark, source_dir)))


def paid_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments whose paid amount differs from the gross of their payments."""
    return build_paid_amount_mismatches(_latest(spark, source_dir))


def unreconciled_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, paid installments not yet reconciled, with their amount."""
    return build_unreconciled_installments(_latest(spark, source_dir))


def installments_unknown_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments whose bank account is missing or unknown, by the account id they carry."""
    return build_installments_unknown_accounts(_latest(spark, source_dir),
                                               Sources(spark, source_dir).bank_accounts)


def installment_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments, paid and open amounts per due month, type and status."""
    return build_installment_status_monthly(_latest(spark, source_dir))


# --- reference SQL (DuckDB, over the source tables as views; `{loaded_at}` is the run's stamp) ---

def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(",") if c.strip())


def _rateio_text(arr: str) -> str:
    centre = ("'{' || coalesce(c.id_centro_custo, 'null') || ', ' || coalesce(c.nome_centro_custo, 'null')"
              " || ', ' || coalesce(CAST(c.valor AS VARCHAR), 'null') || '}'")
    centres = (f"CASE WHEN r.rateio_centro_custo IS NULL THEN 'null' ELSE '[' || array_to_string("
               f"list_transform(r.rateio_centro_custo, lambda c: CASE WHEN c IS NULL THEN 'null' ELSE {centre} END),"
               f" ', ') || ']' END")
    alloc = ("'{' || coalesce(r.id_categoria, 'null') || ', ' || coalesce(r.nome_categoria, 'null') || ', '"
             f" || coalesce(CAST(r.valor AS VARCHAR), 'null') || ', ' || {centres} || '}}'")
    return (f"CASE WHEN {arr} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({arr}, "
            f"lambda r: CASE WHEN r IS NULL THEN 'null' ELSE {alloc} END), ', ') || ']' END")


_INSTALLMENT_COLS = (
    "parcela_status, condicao_pagamento, referencia, agendado, tipo_evento, rateio, conciliado, valor_pago, "
    "perda, nao_pago, data_vencimento, data_vencimento_previsto, descricao, id_conta_financeira, "
    "metodo_pagamento, parent_evento_id, rateio_id_categoria, rateio_nome_categoria, rateio_valor, "
    "rateio_centro_custo_id, rateio_centro_custo_nome, rateio_centro_custo_valor, _loaded_at, parcela_loaded_at")

SILVER_INSTALLMENTS_SQL = f"""
WITH p AS (
  SELECT CAST(id AS VARCHAR) AS parcela_id, status AS parcela_status,
         CAST(evento.condicao_pagamento AS VARCHAR) AS condicao_pagamento, CAST(referencia AS VARCHAR) AS referencia,
         evento.agendado AS agendado, evento.tipo AS tipo_evento,
         {_rateio_text("evento.rateio")} AS rateio,
         conciliado, CAST(valor_pago AS FLOAT) AS valor_pago, CAST(perda AS VARCHAR) AS perda,
         CAST(nao_pago AS FLOAT) AS nao_pago, data_vencimento, data_pagamento_previsto AS data_vencimento_previsto,
         descricao, conta_financeira.id AS id_conta_financeira, metodo_pagamento, evento.id AS parent_evento_id,
         evento.rateio[-1].id_categoria AS rateio_id_categoria,
         evento.rateio[-1].nome_categoria AS rateio_nome_categoria,
         CAST(evento.rateio[-1].valor AS FLOAT) AS rateio_valor,
         evento.rateio[-1].rateio_centro_custo[-1].id_centro_custo AS rateio_centro_custo_id,
         evento.rateio[-1].rateio_centro_custo[-1].nome_centro_custo AS rateio_centro_custo_nome,
         CAST(evento.rateio[-1].rateio_centro_custo[-1].valor AS FLOAT) AS rateio_centro_custo_valor,
         '{{loaded_at}}' AS _loaded_at, evento.data_competencia AS parcela_loaded_at, versao AS _versao
  FROM installments),
r AS (SELECT *, row_number() OVER (PARTITION BY parcela_id
        ORDER BY _versao DESC NULLS LAST, {_asc(_INSTALLMENT_COLS)}) AS rn FROM p)
SELECT parcela_id, {_INSTALLMENT_COLS} FROM r WHERE rn = 1
"""

_PAYMENT_COLS = ", ".join(["baixa_versao"] + [f"baixa_{f}" for f in PAYMENT_TEXT_FIELDS]
                          + [f"baixa_{f}" for f in PAYMENT_MONEY_FIELDS]
                          + ["_loaded_at", "baixa_loaded_at", "parcela_loaded_at"])

SILVER_PAYMENTS_SQL = f"""
WITH e AS (SELECT id AS _parcela, versao AS _pv, evento.data_competencia AS _comp, unnest(baixas) AS b
           FROM installments WHERE len(baixas) > 0),
p AS (
  SELECT _parcela AS parcela_id, b.id AS baixa_id, CAST(b.versao AS INTEGER) AS baixa_versao,
         {", ".join(f"b.{f} AS baixa_{f}" for f in PAYMENT_TEXT_FIELDS)},
         {", ".join(f"CAST(b.valor_composicao.{f} AS FLOAT) AS baixa_{f}" for f in PAYMENT_MONEY_FIELDS)},
         '{{loaded_at}}' AS _loaded_at, '{{loaded_at}}' AS baixa_loaded_at, _comp AS parcela_loaded_at, _pv
  FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY baixa_id
        ORDER BY baixa_versao DESC NULLS LAST, _pv DESC NULLS LAST, parcela_id ASC NULLS LAST,
                 {_asc(_PAYMENT_COLS)}) AS rn FROM p)
SELECT parcela_id, baixa_id, {_PAYMENT_COLS} FROM r WHERE rn = 1
"""

ACCOUNT_TOTALS_SQL = f"""
WITH s AS ({SILVER_INSTALLMENTS_SQL}),
t AS (
  SELECT id_conta_financeira,
    SUM(CASE WHEN tipo_evento = 'RECEITA' THEN coalesce(CAST(valor_pago AS DOUBLE), 0) ELSE 0 END) AS r,
    SUM(CASE WHEN tipo_evento = 'RECEITA' THEN coalesce(CAST(nao_pago AS DOUBLE), 0) ELSE 0 END) AS ar,
    SUM(CASE WHEN tipo_evento = 'DESPESA' THEN coalesce(CAST(valor_pago AS DOUBLE), 0) ELSE 0 END) AS p,
    SUM(CASE WHEN tipo_evento = 'DESPESA' THEN coalesce(CAST(nao_pago AS DOUBLE), 0) ELSE 0 END) AS ap
  FROM s GROUP BY id_conta_financeira)
SELECT id_conta_financeira, CAST(r AS FLOAT) AS total_recebido, CAST(ar AS FLOAT) AS total_a_receber,
       CAST(p AS FLOAT) AS total_pago, CAST(ap AS FLOAT) AS total_a_pagar, CAST(r - p AS FLOAT) AS saldo_atual
FROM t
"""

_ACCOUNT_COLS = "banco, codigo_banco, nome, ativo, tipo, conta_padrao, possui_config_boleto_bancario, agencia, numero"

SILVER_ACCOUNT_BALANCES_SQL = f"""
WITH a AS (
  SELECT id, banco, TRY_CAST(codigo_banco AS INTEGER) AS codigo_banco, nome, ativo, tipo, conta_padrao,
         possui_config_boleto_bancario, agencia, numero
  FROM bank_accounts WHERE id IS NOT NULL AND ativo),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_asc(_ACCOUNT_COLS)}) AS rn FROM a)
      WHERE rn = 1),
t AS ({ACCOUNT_TOTALS_SQL})
SELECT d.id, {", ".join(f"d.{c.strip()}" for c in _ACCOUNT_COLS.split(","))},
       coalesce(t.total_recebido, 0)::FLOAT AS total_recebido, coalesce(t.total_a_receber, 0)::FLOAT AS total_a_receber,
       coalesce(t.total_pago, 0)::FLOAT AS total_pago, coalesce(t.total_a_pagar, 0)::FLOAT AS total_a_pagar,
       coalesce(t.saldo_atual, 0)::FLOAT AS saldo_atual, '{{loaded_at}}' AS _loaded_at
FROM d LEFT JOIN t ON d.id = t.id_conta_financeira
"""

_INST_TIE = ["versao", "status", "descricao", "referencia", "perda", "conciliado", "valor_pago", "nao_pago",
             "metodo_pagamento", "data_vencimento", "data_pagamento_previsto"]

LATEST_INSTALLMENTS_SQL = f"""
li AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY versao DESC NULLS LAST,
  {_asc(", ".join(_INST_TIE))}) AS rn FROM installments WHERE id IS NOT NULL) WHERE rn = 1)
"""

_PAY_TIE = ["parcela_id", "parcela_versao", "data_vencimento", "id_conta_financeira", "tipo_evento", "baixa_versao",
            "data_pagamento", "nsu", "metodo_pagamento"] + PAYMENT_MONEY_FIELDS + ["_no_composition"]

LATEST_PAYMENTS_SQL = f"""
pe AS (SELECT id AS parcela_id, versao AS parcela_versao, data_vencimento, conta_financeira.id AS id_conta_financeira,
              evento.tipo AS tipo_evento, unnest(baixas) AS b FROM installments WHERE len(baixas) > 0),
pf AS (SELECT parcela_id, parcela_versao, data_vencimento, id_conta_financeira, tipo_evento, b.id AS baixa_id,
              b.versao AS baixa_versao, b.data_pagamento AS data_pagamento, b.nsu AS nsu,
              b.metodo_pagamento AS metodo_pagamento,
              {", ".join(f"b.valor_composicao.{f} AS {f}" for f in PAYMENT_MONEY_FIELDS)},
              b.valor_composicao IS NULL AS _no_composition
       FROM pe WHERE b.id IS NOT NULL),
pay AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY baixa_id
  ORDER BY baixa_versao DESC NULLS LAST, parcela_versao DESC NULLS LAST, {_asc(", ".join(_PAY_TIE))}) AS rn FROM pf)
  WHERE rn = 1)
"""

CASH_FLOW_MONTHLY_SQL = f"""
WITH {LATEST_PAYMENTS_SQL}
SELECT substr(data_pagamento, 1, 7) AS month,
       coalesce(sum(CASE WHEN tipo_evento = 'RECEITA' THEN valor_liquido ELSE 0 END), 0) AS inflow,
       coalesce(sum(CASE WHEN tipo_evento = 'DESPESA' THEN valor_liquido ELSE 0 END), 0) AS outflow,
       coalesce(sum(CASE WHEN tipo_evento = 'RECEITA' THEN valor_liquido ELSE 0 END), 0)
         - coalesce(sum(CASE WHEN tipo_evento = 'DESPESA' THEN valor_liquido ELSE 0 END), 0) AS net,
       count(*) AS payments
FROM pay WHERE tipo_evento IN ('RECEITA', 'DESPESA') GROUP BY 1
"""

PAYMENT_CHARGES_MONTHLY_SQL = f"""
WITH {LATEST_PAYMENTS_SQL}
SELECT substr(data_pagamento, 1, 7) AS month, upper(trim(metodo_pagamento)) AS method, count(*) AS payments,
       {", ".join(f"coalesce(sum({f}), 0) AS {f}" for f in PAYMENT_MONEY_FIELDS)}
FROM pay GROUP BY 1, 2
"""

DUPLICATE_NSU_PAYMENTS_SQL = f"""
WITH {LATEST_PAYMENTS_SQL},
p AS (SELECT trim(nsu) AS nsu, baixa_id, parcela_id FROM pay WHERE nsu IS NOT NULL AND trim(nsu) <> ''),
s AS (SELECT nsu, count(*) AS shared FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT p.nsu, p.baixa_id, s.shared, p.parcela_id FROM p JOIN s USING (nsu)
"""

OVERDUE_INSTALLMENTS_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL}
SELECT * FROM (
  SELECT id AS parcela_id, conta_financeira.id AS id_conta_financeira, evento.tipo AS tipo_evento, nao_pago,
         CAST(DATE '2025-12-31' - TRY_CAST(substr(data_vencimento, 1, 10) AS DATE) AS INTEGER) AS days_overdue
  FROM li WHERE nao_pago > 0) WHERE days_overdue >= 1
"""

ALLOCATION_LINES_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL},
r AS (SELECT id AS parcela_id, CAST(ri AS INTEGER) AS rateio_pos, evento.rateio[ri] AS r
      FROM li, range(1, len(evento.rateio) + 1) AS t(ri) WHERE len(evento.rateio) > 0),
c AS (SELECT parcela_id, rateio_pos, CAST(ci AS INTEGER) AS centro_pos, r, r.rateio_centro_custo[ci] AS c
      FROM r, range(1, len(r.rateio_centro_custo) + 1) AS t(ci) WHERE len(r.rateio_centro_custo) > 0
      UNION ALL
      SELECT parcela_id, rateio_pos, 0, r, NULL FROM r WHERE coalesce(len(r.rateio_centro_custo), 0) = 0)
SELECT parcela_id, rateio_pos, centro_pos, r.id_categoria AS id_categoria, r.nome_categoria AS nome_categoria,
       r.valor AS rateio_valor, c.id_centro_custo AS id_centro_custo, c.nome_centro_custo AS nome_centro_custo,
       c.valor AS centro_valor
FROM c
"""

COST_CENTER_MONTHLY_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL},
r AS (SELECT evento.tipo AS tipo, evento.data_competencia AS comp, unnest(evento.rateio) AS r FROM li
      WHERE len(evento.rateio) > 0),
c AS (SELECT tipo, comp, unnest(r.rateio_centro_custo) AS c FROM r WHERE len(r.rateio_centro_custo) > 0)
SELECT c.id_centro_custo AS id_centro_custo, substr(comp, 1, 7) AS month,
       coalesce(sum(CASE WHEN tipo = 'RECEITA' THEN c.valor ELSE 0 END), 0) AS revenue,
       coalesce(sum(CASE WHEN tipo = 'DESPESA' THEN c.valor ELSE 0 END), 0) AS expense, count(*) AS lines
FROM c WHERE c.id_centro_custo IS NOT NULL GROUP BY 1, 2
"""

PAID_AMOUNT_MISMATCHES_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL},
g AS (SELECT id AS parcela_id, coalesce(valor_pago, 0) AS valor_pago,
             coalesce(list_sum(list_transform(baixas, lambda b: coalesce(b.valor_composicao.valor_bruto, 0))), 0)
               AS payments_gross,
             CAST(coalesce(len(baixas), 0) AS INTEGER) AS payments FROM li)
SELECT parcela_id, valor_pago, CAST(payments_gross AS DOUBLE) AS payments_gross, payments,
       valor_pago - payments_gross AS difference
FROM g WHERE abs(valor_pago - payments_gross) > 0.01
"""

UNRECONCILED_INSTALLMENTS_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL}
SELECT conta_financeira.id AS id_conta_financeira, count(*) AS installments, sum(valor_pago) AS amount
FROM li WHERE valor_pago > 0 AND NOT coalesce(conciliado, false) GROUP BY 1
"""

INSTALLMENTS_UNKNOWN_ACCOUNTS_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL}
SELECT conta_financeira.id AS id_conta_financeira, count(*) AS installments, sum(valor_pago) AS valor_pago,
       sum(nao_pago) AS nao_pago
FROM li WHERE conta_financeira.id IS NULL
   OR conta_financeira.id NOT IN (SELECT id FROM bank_accounts WHERE id IS NOT NULL)
GROUP BY 1
"""

INSTALLMENT_STATUS_MONTHLY_SQL = f"""
WITH {LATEST_INSTALLMENTS_SQL}
SELECT substr(data_vencimento, 1, 7) AS month, evento.tipo AS tipo_evento, status, count(*) AS installments,
       coalesce(sum(valor_pago), 0) AS valor_pago, coalesce(sum(nao_pago), 0) AS nao_pago
FROM li GROUP BY 1, 2, 3
"""
