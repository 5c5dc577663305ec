"""Bills to pay and to receive, financial categories, the combined ledger and bill reports.

"Bills" in the reports are payables (tipo 'D') and receivables (tipo 'R') rows with an id,
one per (tipo, id): the version with the greatest `data_alteracao`. A bill's category is
the id of the first element of its `categorias`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import array_first, money, normal_description, text_day
from strata.operators.relate import latest_by_key, self_semi_join, union_fill_missing
from strata.operators.shape import non_empty_filter, require_not_null, typed_projection
from strata.session import run_stamp
from strata.sources.lake import Sources

PAYABLE = "D"
RECEIVABLE = "R"
DEFAULT_AS_OF = "2025-12-31"


# --- Silver -------------------------------------------------------------------------------------

def _silver_bills(bills: DataFrame, party: str, loaded_at: str) -> DataFrame:
    kept = non_empty_filter(require_not_null(bills, "id", "data_criacao"), "categorias")
    main = array_first("categorias")
    typed = typed_projection(kept, [
        ("id", "string", "id"), ("descricao", "string", "descricao"),
        ("data_vencimento", "string", "data_vencimento"), ("status", "string", "status"),
        (money("total"), None, "total"), (money("nao_pago"), None, "nao_pago"), (money("pago"), None, "pago"),
        ("data_criacao", "string", "data_criacao"), ("data_alteracao", "string", "data_alteracao"),
        (main.getField("id"), "string", "categoria_principal_id"),
        (main.getField("nome"), "string", "categoria_principal_nome"),
        (f"{party}.id", "string", f"{party}_id"), (f"{party}.nome", "string", f"{party}_nome"),
        (F.lit(loaded_at), None, "_loaded_at"),
    ])
    return latest_by_key(typed, ["id"], ["data_alteracao"])


def build_silver_payables(payables: DataFrame, loaded_at: str) -> DataFrame:
    """Bills to pay with id, creation date and a category; supplier and main category flat."""
    return _silver_bills(payables, "fornecedor", loaded_at)


def build_silver_receivables(receivables: DataFrame, loaded_at: str) -> DataFrame:
    """Bills to receive with id, creation date and a category; customer and main category flat."""
    return _silver_bills(receivables, "cliente", loaded_at)


def build_silver_categories(categories: DataFrame, loaded_at: str) -> DataFrame:
    """Typed categories, unfiltered, one per id: the highest `versao`."""
    typed = typed_projection(categories, [
        ("id", "string", "id"), ("nome", "string", "nome"), ("versao", "int", "versao"),
        ("categoria_pai", "string", "categoria_pai"), ("tipo", "string", "tipo"),
        ("entrada_dre", "string", "entrada_dre"), ("considera_custo_dre", "boolean", "considera_custo_dre"),
        (F.lit(loaded_at), None, "_loaded_at"),
    ])
    # Rows equal in (id, versao) are copies.
    return latest_by_key(typed, ["id"], ["versao"], tie_break=False)


def build_earliest_due_date(receivables: DataFrame) -> DataFrame:
    """Smallest due date per customer id over all raw receivables (NULL dates ignored)."""
    return (receivables.where(F.col("cliente.id").isNotNull())
            .groupBy(F.col("cliente.id").alias("cliente_id"))
            .agg(F.min("data_vencimento").alias("proximo_vencimento")))


def build_parent_categories(categories: DataFrame) -> DataFrame:
    """Raw category rows whose id some row names as its parent; repeats and versions kept."""
    return self_semi_join(categories, "id", "categoria_pai")


LEDGER_COLUMNS = [
    "categoria_pai_id", "categoria_principal_id", "id", "descricao", "data_vencimento", "status", "total",
    "nao_pago", "pago", "data_criacao", "data_alteracao", "categoria_principal_nome", "fornecedor_id",
    "fornecedor_nome", "_loaded_at", "tipo", "cliente_id", "cliente_nome", "categoria_pai_nome",
]


def build_silver_ledger(silver_payables: DataFrame, silver_receivables: DataFrame,
                        silver_categories: DataFrame) -> DataFrame:
    """Payables tagged 'D' and receivables tagged 'R' with the parent of their main category.

    Both lookups use the one-row-per-id categories, so a category with several versions
    never multiplies ledger rows. The parent's id and name come from its own row, so both are
    NULL for a parent that is missing.
    """
    bills = union_fill_missing(silver_payables.withColumn("tipo", F.lit(PAYABLE)),
                               silver_receivables.withColumn("tipo", F.lit(RECEIVABLE)))
    parent_of = silver_categories.select(F.col("id").alias("categoria_principal_id"),
                                         F.col("categoria_pai").alias("categoria_pai_id")).where("categoria_pai_id is not null")
    name_of = silver_categories.select(F.col("id").alias("categoria_pai_id"), F.col("nome").alias("categoria_pai_nome"))
    # Categories find their parent's name among themselves, so bills are joined once.
    parents = parent_of.join(name_of, "categoria_pai_id")
    return bills.join(parents, "categoria_principal_id", "left").select(*LEDGER_COLUMNS)


# --- bills for reports ------------------------------------------------------------------------------

def build_bills(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """Latest version of every bill with an id, both kinds, with its first category id."""
    def one(df: DataFrame, tipo: str, party: str) -> DataFrame:
        return df.where(F.col("id").isNotNull()).select(
            F.lit(tipo).alias("tipo"), "id", "descricao", "status", "total", "pago", "nao_pago",
            "data_vencimento", "data_criacao", "data_alteracao", "categorias",
            F.col(f"{party}.id").alias("party_id"),
            array_first("categorias").getField("id").alias("category"))
    both = one(payables, PAYABLE, "fornecedor").unionByName(one(receivables, RECEIVABLE, "cliente"))
    return latest_by_key(both, ["tipo", "id"], ["data_alteracao"])


def aging_bucket(due: str | F.Column, as_of: str = DEFAULT_AS_OF) -> F.Column:
    """Days past due at `as_of` as a bucket: not_due, 1-30, 31-60, 61-90, 90+ or no_due_date."""
    due = F.col(due) if isinstance(due, str) else due
    days = F.datediff(F.lit(as_of).cast("date"), text_day(due))
    return (F.when(due.isNull(), F.lit("no_due_date"))
            .when(days <= 0, F.lit("not_due"))
            .when(days <= 30, F.lit("1-30"))
            .when(days <= 60, F.lit("31-60"))
            .when(days <= 90, F.lit("61-90"))
            .otherwise(F.lit("90+")))


def build_open_items_aging(bills: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open bills (nao_pago > 0) per kind and days-past-due bucket at `as_of`."""
    bucket = aging_bucket("data_vencimento", as_of)
    return (bills.where(F.col("nao_pago") > 0).withColumn("bucket", bucket)
            .groupBy("tipo", "bucket")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("nao_pago").alias("amount")))


def build_receivable_collection_rate(bills: DataFrame) -> DataFrame:
    """Per due month of receivables: bills, amount due, amount received and their ratio."""
    r = bills.where((F.col("tipo") == RECEIVABLE) & F.col("data_vencimento").isNotNull())
    g = (r.groupBy(F.substring("data_vencimento", 1, 7).alias("month"))
         .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").alias("due"), F.sum("pago").alias("received")))
    return g.withColumn("rate", F.when(F.col("due") != 0, F.col("received") / F.col("due")))


def build_revenue_rollup(bills: DataFrame) -> DataFrame:
    """Receivable totals by (year, month, category) with month, year and overall subtotals."""
    r = bills.where(F.col("tipo") == RECEIVABLE).select(
        F.substring("data_vencimento", 1, 4).alias("year"), F.substring("data_vencimento", 1, 7).alias("month"),
        F.col("category"), F.col("total"))
    g = (r.rollup("year", "month", "category")
         .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").alias("total"),
              F.grouping_id("year", "month", "category").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return g.select(level.alias("level"), "year", "month", "category", "bills", "total")


def build_expense_by_parent_category(bills: DataFrame, categories: DataFrame) -> DataFrame:
    """Bills to pay per parent of their category (newest category version) and due year."""
    latest = latest_by_key(categories.where(F.col("id").isNotNull()), ["id"], ["versao"], tie_break=False)
    parents = latest.select(F.col("id").alias("category"), F.col("categoria_pai").alias("parent_id"))
    d = bills.where((F.col("tipo") == PAYABLE) & F.col("category").isNotNull())
    # Summed per category first, so that a category with many bills is one row a year in the join.
    yearly = (d.groupBy("category", F.substring("data_vencimento", 1, 4).alias("year"))
              .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").alias("total")))
    return (yearly.join(parents, "category", "left").groupBy("parent_id", "year")
            .agg(F.sum("bills").alias("bills"), F.sum("total").alias("total")))


def build_unknown_bill_categories(bills: DataFrame, categories: DataFrame) -> DataFrame:
    """Each (bill, category id) whose category id is missing from the categories table."""
    listed = (bills.select("tipo", "id", F.explode("categorias").alias("c"))
              .select("tipo", "id", F.col("c.id").alias("categoria_id"), F.col("c.nome").alias("categoria_nome"))
              .where(F.col("categoria_id").isNotNull()))
    known = categories.where(F.col("id").isNotNull()).select(F.col("id").alias("categoria_id")).distinct()
    unknown = listed.join(known, "categoria_id", "left_anti")
    return (unknown.groupBy("tipo", "id", "categoria_id")
            .agg(F.min("categoria_nome").alias("categoria_nome")))


def _one_row(df: DataFrame) -> DataFrame:
    """A one-row aggregate, tagged for an equi-join; its size is one row by construction."""
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def build_top_suppliers_by_spend(bills: DataFrame, people: DataFrame, top: int = 10) -> DataFrame:
    """The `top` suppliers by total billed, with their share of all supplier spend."""
    p = bills.where((F.col("tipo") == PAYABLE) & F.col("party_id").isNotNull() & F.col("total").isNotNull())
    per = (p.groupBy(F.col("party_id").alias("fornecedor_id"))
           .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").alias("spend")))
    overall = _one_row(per.agg(F.sum("spend").alias("_all")))
    # Top-k by a sort with a limit: Spark keeps the k best rows per partition, then merges.
    best = per.orderBy(F.col("spend").desc(), F.col("fornecedor_id").asc()).limit(top)
    names = latest_by_key(people.where(F.col("id").isNotNull()).select("id", "nome", "data_alteracao"),
                          ["id"], ["data_alteracao"], tie_break=False)
    named = best.join(names.select(F.col("id").alias("fornecedor_id"), F.col("nome").alias("supplier_name")),
                      "fornecedor_id", "left")
    ranked = named.withColumn("_one", F.lit(1)).join(overall, "_one").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("fornecedor_id").asc())).cast("int"))
    return ranked.select("rank", "fornecedor_id", "supplier_name", "bills", "spend",
                         (F.col("spend") / F.col("_all")).alias("share"))


def build_frequent_bill_descriptions(bills: DataFrame, share: float = 0.001) -> DataFrame:
    """Normalised descriptions whose count exceeds `share` of all described bills.

    Counts come from a partial-then-final hash aggregate, so they are exact; the output
    keeps only the frequent ones.
    """
    described = bills.select(normal_description("descricao").alias("description")).where(
        F.col("description").isNotNull())
    counts = described.groupBy("description").agg(F.count(F.lit(1)).alias("n"))
    total = _one_row(counts.agg(F.sum("n").alias("_total")))
    return (counts.withColumn("_one", F.lit(1)).join(total, "_one")
            .where(F.col("n") > F.col("_total") * F.lit(share))
            .select("description", F.col("n").cast("double").alias("estimated_count")))


def build_distinct_counterparties_approx(payables: DataFrame, receivables: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct counterparties per (tipo, due month)."""
    rows = (payables.select(F.lit(PAYABLE).alias("tipo"), "data_vencimento", F.col("fornecedor.id").alias("party"))
            .unionByName(receivables.select(F.lit(RECEIVABLE).alias("tipo"), "data_vencimento",
                                            F.col("cliente.id").alias("party")))
            .where(F.col("party").isNotNull()))
    return (rows.groupBy("tipo", F.substring("data_vencimento", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("party", rsd).cast("double").alias("distinct_estimate")))


# --- queries over a folder of source tables ---------------------------------------------------

def silver_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bills to pay with supplier and one main category, one row per bill id."""
    return build_silver_payables(Sources(spark, source_dir).payables, run_stamp(spark))


def silver_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bills to receive with customer and one main category, one row per bill id."""
    return build_silver_receivables(Sources(spark, source_dir).receivables, run_stamp(spark))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed financial categories, one row per category id."""
    return build_silver_categories(Sources(spark, source_dir).categories, run_stamp(spark))


def earliest_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest due date of each customer over all raw receivables."""
    return build_earliest_due_date(Sources(spark, source_dir).receivables)


def parent_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category rows named as parent by at least one category row."""
    return build_parent_categories(Sources(spark, source_dir).categories)


def silver_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payables and receivables combined, with the parent of each bill's main category."""
    return build_silver_ledger(silver_payables(spark, source_dir), silver_receivables(spark, source_dir),
                               silver_categories(spark, source_dir))


def _bills(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return build_bills(src.payables, src.receivables)


def open_items_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open bills by how many days past due they are at the reference date."""
    return build_open_items_aging(_bills(spark, source_dir))


def receivable_collection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each due month's receivable amount that has been received."""
    return build_receivable_collection_rate(_bills(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receivable totals by year, month and category with subtotals."""
    return build_revenue_rollup(_bills(spark, source_dir))


def expense_by_parent_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly spend on bills to pay by the parent of each bill's category."""
    return build_expense_by_parent_category(_bills(spark, source_dir), Sources(spark, source_dir).categories)


def unknown_bill_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills referencing category ids missing from the categories table."""
    return build_unknown_bill_categories(_bills(spark, source_dir), Sources(spark, source_dir).categories)


def top_suppliers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten suppliers with the largest bills to pay, and their share of all spend."""
    return build_top_suppliers_by_spend(_bills(spark, source_dir), Sources(spark, source_dir).people)


def frequent_bill_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill descriptions that recur most often (more than 0.1% of described bills)."""
    return build_frequent_bill_descriptions(_bills(spark, source_dir))


def distinct_counterparties_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct suppliers and customers billed per due month."""
    src = Sources(spark, source_dir)
    return build_distinct_counterparties_approx(src.payables, src.receivables)


# --- reference SQL (DuckDB, over the source tables as views; `{loaded_at}` is the run's stamp) ---

def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def _silver_bills_sql(table: str, party: str) -> str:
    cols = ["descricao", "data_vencimento", "status", "total", "nao_pago", "pago", "data_criacao",
            "data_alteracao", "categoria_principal_id", "categoria_principal_nome", f"{party}_id",
            f"{party}_nome", "_loaded_at"]
    return f"""
WITH t AS (
  SELECT id, descricao, data_vencimento, status, CAST(total AS FLOAT) AS total, CAST(nao_pago AS FLOAT) AS nao_pago,
         CAST(pago AS FLOAT) AS pago, data_criacao, data_alteracao, categorias[1].id AS categoria_principal_id,
         categorias[1].nome AS categoria_principal_nome, {party}.id AS {party}_id, {party}.nome AS {party}_nome,
         '{{loaded_at}}' AS _loaded_at
  FROM {table} WHERE id IS NOT NULL AND data_criacao IS NOT NULL AND len(categorias) > 0)
SELECT id, {", ".join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST, {_asc(cols)}) AS rn FROM t)
WHERE rn = 1
"""


SILVER_PAYABLES_SQL = _silver_bills_sql("payables", "fornecedor")
SILVER_RECEIVABLES_SQL = _silver_bills_sql("receivables", "cliente")

_CAT_COLS = ["nome", "versao", "categoria_pai", "tipo", "entrada_dre", "considera_custo_dre", "_loaded_at"]

SILVER_CATEGORIES_SQL = f"""
WITH t AS (
  SELECT id, nome, TRY_CAST(versao AS INTEGER) AS versao, categoria_pai, tipo, entrada_dre, considera_custo_dre,
         '{{loaded_at}}' AS _loaded_at FROM categories)
SELECT id, {", ".join(_CAT_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY versao DESC NULLS LAST, {_asc(_CAT_COLS)}) AS rn FROM t)
WHERE rn = 1
"""

EARLIEST_DUE_DATE_SQL = """
SELECT cliente.id AS cliente_id, min(data_vencimento) AS proximo_vencimento
FROM receivables WHERE cliente.id IS NOT NULL GROUP BY cliente.id
"""

PARENT_CATEGORIES_SQL = """
SELECT * FROM categories c
WHERE EXISTS (SELECT 1 FROM categories p WHERE p.categoria_pai IS NOT NULL AND p.categoria_pai = c.id)
"""

SILVER_LEDGER_SQL = f"""
WITH pay AS ({SILVER_PAYABLES_SQL}), rec AS ({SILVER_RECEIVABLES_SQL}), cat AS ({SILVER_CATEGORIES_SQL}),
b AS (
  SELECT id, descricao, data_vencimento, status, total, nao_pago, pago, data_criacao, data_alteracao,
         categoria_principal_id, categoria_principal_nome, fornecedor_id, fornecedor_nome, _loaded_at, 'D' AS tipo,
         CAST(NULL AS VARCHAR) AS cliente_id, CAST(NULL AS VARCHAR) AS cliente_nome FROM pay
  UNION ALL
  SELECT id, descricao, data_vencimento, status, total, nao_pago, pago, data_criacao, data_alteracao,
         categoria_principal_id, categoria_principal_nome, NULL, NULL, _loaded_at, 'R', cliente_id, cliente_nome FROM rec)
SELECT c2.id AS categoria_pai_id, b.categoria_principal_id, b.id, b.descricao, b.data_vencimento, b.status,
       b.total, b.nao_pago, b.pago, b.data_criacao, b.data_alteracao, b.categoria_principal_nome, b.fornecedor_id,
       b.fornecedor_nome, b._loaded_at, b.tipo, b.cliente_id, b.cliente_nome, c2.nome AS categoria_pai_nome
FROM b LEFT JOIN cat c1 ON b.categoria_principal_id = c1.id LEFT JOIN cat c2 ON c1.categoria_pai = c2.id
"""

_BILL_TIE = ["descricao", "status", "total", "pago", "nao_pago", "data_vencimento", "data_criacao", "data_alteracao",
             "party_id", "category"]

BILLS_SQL = f"""
braw AS (
  SELECT 'D' AS tipo, id, descricao, status, total, pago, nao_pago, data_vencimento, data_criacao, data_alteracao,
         categorias, fornecedor.id AS party_id, categorias[1].id AS category FROM payables WHERE id IS NOT NULL
  UNION ALL
  SELECT 'R', id, descricao, status, total, pago, nao_pago, data_vencimento, data_criacao, data_alteracao,
         categorias, cliente.id, categorias[1].id FROM receivables WHERE id IS NOT NULL),
bills AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tipo, id
      ORDER BY data_alteracao DESC NULLS LAST, {_asc(_BILL_TIE)}) AS rn FROM braw) WHERE rn = 1)
"""

OPEN_ITEMS_AGING_SQL = f"""
WITH {BILLS_SQL},
a AS (SELECT tipo, nao_pago, DATE '2025-12-31' - TRY_CAST(substr(data_vencimento, 1, 10) AS DATE) AS days,
             data_vencimento FROM bills WHERE nao_pago > 0)
SELECT tipo, CASE WHEN data_vencimento IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'not_due'
                  WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
                  ELSE '90+' END AS bucket,
       count(*) AS bills, sum(nao_pago) AS amount
FROM a GROUP BY 1, 2
"""

RECEIVABLE_COLLECTION_RATE_SQL = f"""
WITH {BILLS_SQL}
SELECT substr(data_vencimento, 1, 7) AS month, count(*) AS bills, sum(total) AS due, sum(pago) AS received,
       CASE WHEN sum(total) <> 0 THEN sum(pago) / sum(total) END AS rate
FROM bills WHERE tipo = 'R' AND data_vencimento IS NOT NULL GROUP BY 1
"""

REVENUE_ROLLUP_SQL = f"""
WITH {BILLS_SQL},
r AS (SELECT substr(data_vencimento, 1, 4) AS year, substr(data_vencimento, 1, 7) AS month, category, total
      FROM bills WHERE tipo = 'R')
SELECT CAST(CASE grouping(year, month, category) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER)
         AS level, year, month, category, count(*) AS bills, sum(total) AS total
FROM r GROUP BY ROLLUP (year, month, category)
"""

EXPENSE_BY_PARENT_CATEGORY_SQL = f"""
WITH {BILLS_SQL},
cat AS (SELECT id, categoria_pai FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY versao DESC NULLS LAST,
          nome ASC NULLS LAST, categoria_pai ASC NULLS LAST, tipo ASC NULLS LAST, entrada_dre ASC NULLS LAST,
          considera_custo_dre ASC NULLS LAST) AS rn FROM categories WHERE id IS NOT NULL) WHERE rn = 1)
SELECT cat.categoria_pai AS parent_id, substr(b.data_vencimento, 1, 4) AS year, count(*) AS bills, sum(b.total) AS total
FROM bills b LEFT JOIN cat ON b.category = cat.id
WHERE b.tipo = 'D' AND b.category IS NOT NULL GROUP BY 1, 2
"""

UNKNOWN_BILL_CATEGORIES_SQL = f"""
WITH {BILLS_SQL},
l AS (SELECT tipo, id, c.id AS categoria_id, c.nome AS categoria_nome
      FROM (SELECT tipo, id, unnest(categorias) AS c FROM bills) WHERE c.id IS NOT NULL)
SELECT tipo, id, categoria_id, min(categoria_nome) AS categoria_nome FROM l
WHERE categoria_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
GROUP BY 1, 2, 3
"""

TOP_SUPPLIERS_BY_SPEND_SQL = f"""
WITH {BILLS_SQL},
per AS (SELECT party_id AS fornecedor_id, count(*) AS bills, sum(total) AS spend FROM bills
        WHERE tipo = 'D' AND party_id IS NOT NULL AND total IS NOT NULL GROUP BY 1),
names AS (SELECT id, nome FROM (SELECT id, nome, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST,
            nome ASC NULLS LAST) AS rn FROM people WHERE id IS NOT NULL) WHERE rn = 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC, fornecedor_id ASC) AS INTEGER) AS rank, * FROM per)
SELECT rank, fornecedor_id, names.nome AS supplier_name, bills, spend, spend / (SELECT sum(spend) FROM per) AS share
FROM ranked LEFT JOIN names ON ranked.fornecedor_id = names.id WHERE rank <= 10
"""

FREQUENT_BILL_DESCRIPTIONS_SQL = f"""
WITH {BILLS_SQL},
d AS (SELECT regexp_replace(trim(regexp_replace(lower(descricao), '\\s+', ' ', 'g')), '[0-9]', '#', 'g') AS description
      FROM bills WHERE descricao IS NOT NULL),
c AS (SELECT description, count(*) AS n FROM d GROUP BY 1)
SELECT description, CAST(n AS DOUBLE) AS estimated_count FROM c WHERE n > (SELECT sum(n) FROM c) * 0.001
"""


def build_ledger_monthly_by_category(ledger: DataFrame) -> DataFrame:
    """Bills and amounts per due month, kind and main category of the ledger: the table a
    monthly revenue/expense dashboard reads."""
    return (ledger.groupBy(F.substring("data_vencimento", 1, 7).alias("month"), "tipo",
                           "categoria_principal_id", "categoria_principal_nome")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum(F.col("total").cast("double")).alias("total"),
                 F.sum(F.col("pago").cast("double")).alias("pago"),
                 F.sum(F.col("nao_pago").cast("double")).alias("nao_pago")))


def ledger_monthly_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills, total, paid and unpaid per due month, kind and main category of the ledger."""
    return build_ledger_monthly_by_category(silver_ledger(spark, source_dir))


LEDGER_MONTHLY_BY_CATEGORY_SQL = f"""
WITH l AS ({SILVER_LEDGER_SQL})
SELECT substr(data_vencimento, 1, 7) AS month, tipo, categoria_principal_id, categoria_principal_nome,
       count(*) AS bills, sum(CAST(total AS DOUBLE)) AS total, sum(CAST(pago AS DOUBLE)) AS pago,
       sum(CAST(nao_pago AS DOUBLE)) AS nao_pago
FROM l GROUP BY 1, 2, 3, 4
"""


def build_customer_open_receivables(bills: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open receivables per customer and aging bucket: bills, open amount and the oldest due
    date, the worklist for collections. Bills without a customer form a NULL customer."""
    open_r = bills.where((F.col("tipo") == RECEIVABLE) & (F.col("nao_pago") > 0))
    return (open_r.groupBy(F.col("party_id").alias("cliente_id"), aging_bucket("data_vencimento", as_of).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("nao_pago").alias("open_amount"),
                 F.min("data_vencimento").alias("oldest_due")))


def customer_open_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open receivables per customer and days-past-due bucket at the reference date."""
    return build_customer_open_receivables(_bills(spark, source_dir))


CUSTOMER_OPEN_RECEIVABLES_SQL = f"""
WITH {BILLS_SQL},
a AS (SELECT party_id AS cliente_id, nao_pago, data_vencimento,
             DATE '2025-12-31' - TRY_CAST(substr(data_vencimento, 1, 10) AS DATE) AS days
      FROM bills WHERE tipo = 'R' AND nao_pago > 0)
SELECT cliente_id, CASE WHEN data_vencimento IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'not_due'
                        WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
                        ELSE '90+' END AS bucket,
       count(*) AS bills, sum(nao_pago) AS open_amount, min(data_vencimento) AS oldest_due
FROM a GROUP BY 1, 2
"""
