"""Sales: the Silver sales table, sales joined to customers, and sales reports.

"Sales" in the reports are sale_orders rows with an id, one per id: the version with the
greatest `data_alteracao`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import money, text_day
from strata.operators.ranking import value_rank
from strata.operators.relate import dedup_by_key, latest_by_key
from strata.operators.shape import threshold_filter, typed_projection
from strata.session import materialised, new_run_dir, run_stamp
from strata.sources.lake import Sources, layer_sink

CUSTOMER_FIELDS = ["id", "nome", "email", "telefone", "endereco", "cidade", "estado", "pais", "cep"]
HIGH_VALUE = 1000
RFM_AS_OF = "2026-01-01"
NO_DETAIL = "SEM_DETALHE"


def build_silver_sales(sale_orders: DataFrame, sale_details: DataFrame, loaded_at: str) -> DataFrame:
    """Every sale with customer, e-mail status and the status of its detail record (left
    join, unmatched details unused); one row per sale id, newest version first. Each side has one
    row per sale before they are joined."""
    details = dedup_by_key(sale_details.where(F.col("sales_id").isNotNull()).select(
        F.col("sales_id").alias("_sid"), F.col("venda.situacao.nome").alias("_sit_nome"),
        F.col("venda.situacao.descricao").alias("_sit_desc")), ["_sid"])
    # Rows equal in (id, data_alteracao) are copies.
    orders = latest_by_key(sale_orders, ["id"], ["data_alteracao"], tie_break=False)
    joined = orders.join(details, orders["id"] == details["_sid"], "left")
    specs = [("id", "string", "id"), (money("total"), None, "total"), ("id_legado", "int", "id_legado"),
             ("data", "string", "data"), ("criado_em", "string", "criado_em"),
             ("data_alteracao", "string", "data_alteracao"), ("tipo", "string", "tipo"),
             ("itens", "string", "itens_tipo"), ("condicao_pagamento", "boolean", "condicao_pagamento"),
             ("numero", "int", "numero")]
    specs += [(f"cliente.{f}", "string", f"cliente_{f}") for f in CUSTOMER_FIELDS]
    specs += [("_sit_nome", "string", "situacao_nome"), ("_sit_desc", "string", "situacao_descricao"),
              ("status_email.status", "string", "status_email_status"),
              ("status_email.enviado_em", "string", "status_email_enviado_em"),
              (F.lit(loaded_at), None, "_loaded_at")]
    return typed_projection(joined, specs)


def build_sales_with_customers(sale_orders: DataFrame, people: DataFrame) -> DataFrame:
    """Every pair of a sale row and a person row with the sale's customer id; repeats multiply.

    Customers holding many sales make hot join keys; adaptive execution splits such a
    partition of the sales side and replicates the matching people rows.
    """
    s = sale_orders.select(F.col("id").alias("sale_id"), F.col("cliente.id").alias("person_id"), "total", "data")
    p = people.select(F.col("id").alias("person_id"), "nome", "documento", "ativo")
    return s.join(p, "person_id", "inner").select("sale_id", "person_id", "total", "data", "nome", "documento",
                                                  "ativo")


def build_high_value_sales(sales_with_customers: DataFrame, bound: float = HIGH_VALUE) -> DataFrame:
    """Rows with a total strictly above `bound`."""
    return threshold_filter(sales_with_customers, "total", bound)


def build_sales(sale_orders: DataFrame) -> DataFrame:
    """Newest version of every sale with an id."""
    # Rows equal in (id, data_alteracao) are copies.
    return latest_by_key(sale_orders.where(F.col("id").isNotNull()), ["id"], ["data_alteracao"], tie_break=False)


def build_sales_monthly_by_state(sales: DataFrame) -> DataFrame:
    """Sales count and value per sale month and normalised customer state."""
    return (sales.groupBy(F.substring("data", 1, 7).alias("month"),
                          F.upper(F.trim(F.col("cliente.estado"))).alias("state"))
            .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total")))


def build_sale_status_summary(sales: DataFrame, sale_details: DataFrame) -> DataFrame:
    """Sales per month under each distinct detail status ('SEM_DETALHE' when none)."""
    statuses = (sale_details.where(F.col("sales_id").isNotNull())
                .select(F.col("sales_id").alias("id"), F.upper(F.trim(F.col("venda.situacao.nome"))).alias("status"))
                .where(F.col("status").isNotNull()).distinct())
    s = sales.select("id", "total", F.substring("data", 1, 7).alias("month"))
    joined = s.join(statuses, "id", "left").withColumn("status", F.coalesce(F.col("status"), F.lit(NO_DETAIL)))
    return (joined.groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("total")))


def _score(rank: str, n: str) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - 1) / F.col(n))).cast("int")


def build_customer_rfm(sales: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, with 1-5 scores where a
    customer's rank is 1 + the number of customers with a strictly smaller value."""
    s = sales.where(F.col("cliente.id").isNotNull() & F.col("total").isNotNull() & F.col("data").isNotNull())
    per = (s.groupBy(F.col("cliente.id").alias("cliente_id"))
           .agg(F.max(F.substring("data", 1, 10)).alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum("total").alias("monetary")))
    per = per.withColumn("recency_days",
                         F.datediff(F.lit(as_of).cast("date"), text_day("_last")).cast("int"))
    # Written once: a sum computed twice may differ in its last bit and miss its own rank.
    per = materialised(per.withColumn("_neg_recency", -F.col("recency_days")))
    ranked = value_rank(value_rank(value_rank(per, "_neg_recency", "_rr"), "frequency", "_fr"), "monetary", "_mr")
    n = F.broadcast(per.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1)))
    out = ranked.withColumn("_one", F.lit(1)).join(n, "_one")
    return out.select("cliente_id", "recency_days", "frequency", "monetary",
                      _score("_rr", "_n").alias("r_score"), _score("_fr", "_n").alias("f_score"),
                      _score("_mr", "_n").alias("m_score"))


def build_customer_cohorts(sales: DataFrame) -> DataFrame:
    """Distinct customers per first-sale month and months since it."""
    s = sales.where(F.col("cliente.id").isNotNull() & F.col("data").isNotNull())
    months = s.select(F.col("cliente.id").alias("c"), F.substring("data", 1, 7).alias("month")).distinct()
    first = months.groupBy("c").agg(F.min("month").alias("cohort"))
    def as_date(m):
        return text_day(F.concat(m, F.lit("-01")))
    joined = months.join(first, "c").withColumn(
        "month_offset", F.months_between(as_date(F.col("month")), as_date(F.col("cohort"))).cast("int"))
    return joined.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("customers"))


def build_sales_detail_gaps(sale_orders: DataFrame, sale_details: DataFrame) -> DataFrame:
    """Sale ids without detail rows and detail ids without a sale, with row counts."""
    sales = sale_orders.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    details = (sale_details.where(F.col("sales_id").isNotNull())
               .groupBy(F.col("sales_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")))
    no_detail = sales.join(details.select("id"), "id", "left_anti").select(
        F.lit("no_detail").alias("side"), "id", "rows")
    no_sale = details.join(sales.select("id"), "id", "left_anti").select(F.lit("no_sale").alias("side"), "id", "rows")
    return no_detail.unionByName(no_sale)


# --- queries over a folder of source tables ---------------------------------------------------

def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales with customer, e-mail status and detail status, one row per sale id."""
    src = Sources(spark, source_dir)
    return build_silver_sales(src.sale_orders, src.sale_details, run_stamp(spark))


def sales_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales joined to their customer's person rows; unknown customers drop.

    Writes the joined table and its high-value subset, and returns the joined table as written.
    """
    return spark.read.parquet(publish_sales_with_customers(spark, source_dir, new_run_dir(spark, "sales"))["sales_with_customers"])


def high_value_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of sales_with_customers whose total is above 1000."""
    src = Sources(spark, source_dir)
    return build_high_value_sales(build_sales_with_customers(src.sale_orders, src.people))


def publish_sales_with_customers(spark: SparkSession, source_dir: str, lake_root: str,
                                 layer: str = "trusted", reports_folder: str = "reports") -> dict[str, str]:
    """Write the joined table, then the high-value subset read back from it to a reports folder."""
    src = Sources(spark, source_dir)
    joined = layer_sink(build_sales_with_customers(src.sale_orders, src.people), lake_root, layer, "sales_with_customers")
    written = spark.read.parquet(joined)
    high = layer_sink(build_high_value_sales(written), lake_root, layer, "high_value_sales", folder=reports_folder)
    return {"sales_with_customers": joined, "high_value_sales": high}


def sales_monthly_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and value of sales per month and customer state."""
    return build_sales_monthly_by_state(build_sales(Sources(spark, source_dir).sale_orders))


def sale_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month by the status recorded in their detail records."""
    src = Sources(spark, source_dir)
    return build_sale_status_summary(build_sales(src.sale_orders), src.sale_details)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each buying customer, with 1-5 scores."""
    return build_customer_rfm(build_sales(Sources(spark, source_dir).sale_orders))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-sale month buying again in later months."""
    return build_customer_cohorts(build_sales(Sources(spark, source_dir).sale_orders))


def sales_detail_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without a detail record and detail records without a sale."""
    src = Sources(spark, source_dir)
    return build_sales_detail_gaps(src.sale_orders, src.sale_details)


# --- reference SQL (DuckDB, over the source tables as views; `{loaded_at}` is the run's stamp) ---

def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


_SALES_OUT = (["total", "id_legado", "data", "criado_em", "data_alteracao", "tipo", "itens_tipo",
               "condicao_pagamento", "numero"] + [f"cliente_{f}" for f in CUSTOMER_FIELDS]
              + ["situacao_nome", "situacao_descricao", "status_email_status", "status_email_enviado_em", "_loaded_at"])

SILVER_SALES_SQL = f"""
WITH d AS (SELECT sales_id, venda.situacao.nome AS sn, venda.situacao.descricao AS sd FROM sale_details
           WHERE sales_id IS NOT NULL),
t AS (
  SELECT s.id, CAST(s.total AS FLOAT) AS total, TRY_CAST(s.id_legado AS INTEGER) AS id_legado, s.data, s.criado_em,
         s.data_alteracao, s.tipo, s.itens AS itens_tipo, s.condicao_pagamento, TRY_CAST(s.numero AS INTEGER) AS numero,
         {", ".join(f"s.cliente.{f} AS cliente_{f}" for f in CUSTOMER_FIELDS)},
         d.sn AS situacao_nome, d.sd AS situacao_descricao, s.status_email.status AS status_email_status,
         s.status_email.enviado_em AS status_email_enviado_em, '{{loaded_at}}' AS _loaded_at
  FROM sale_orders s LEFT JOIN d ON s.id = d.sales_id)
SELECT id, {", ".join(_SALES_OUT)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST, {_asc(_SALES_OUT)}) AS rn
  FROM t) WHERE rn = 1
"""

SALES_WITH_CUSTOMERS_SQL = """
SELECT s.id AS sale_id, p.id AS person_id, s.total, s.data, p.nome, p.documento, p.ativo
FROM sale_orders s JOIN people p ON s.cliente.id = p.id
"""

HIGH_VALUE_SALES_SQL = f"SELECT * FROM ({SALES_WITH_CUSTOMERS_SQL}) WHERE total > 1000"

_SALE_TIE = ["id_legado", "numero", "total", "tipo", "itens", "condicao_pagamento", "data", "criado_em",
             "data_alteracao"]

SALES_SQL = f"""
sales AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
  ORDER BY data_alteracao DESC NULLS LAST, {_asc(_SALE_TIE)}) AS rn FROM sale_orders WHERE id IS NOT NULL) WHERE rn = 1)
"""

SALES_MONTHLY_BY_STATE_SQL = f"""
WITH {SALES_SQL}
SELECT substr(data, 1, 7) AS month, upper(trim(cliente.estado)) AS state, count(*) AS sales,
       coalesce(sum(total), 0) AS total
FROM sales GROUP BY 1, 2
"""

SALE_STATUS_SUMMARY_SQL = f"""
WITH {SALES_SQL},
st AS (SELECT DISTINCT sales_id AS id, upper(trim(venda.situacao.nome)) AS status FROM sale_details
       WHERE sales_id IS NOT NULL AND venda.situacao.nome IS NOT NULL)
SELECT substr(s.data, 1, 7) AS month, coalesce(st.status, 'SEM_DETALHE') AS status, count(*) AS sales,
       sum(s.total) AS total
FROM sales s LEFT JOIN st ON s.id = st.id GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = f"""
WITH {SALES_SQL},
p AS (SELECT cliente.id AS cliente_id, CAST(DATE '2026-01-01' - CAST(max(substr(data, 1, 10)) AS DATE) AS INTEGER)
             AS recency_days, count(*) AS frequency, sum(total) AS monetary
      FROM sales WHERE cliente.id IS NOT NULL AND total IS NOT NULL AND data IS NOT NULL GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY -recency_days) AS rr, rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM p)
SELECT cliente_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
"""

CUSTOMER_COHORTS_SQL = f"""
WITH {SALES_SQL},
m AS (SELECT DISTINCT cliente.id AS c, substr(data, 1, 7) AS month FROM sales
      WHERE cliente.id IS NOT NULL AND data IS NOT NULL),
f AS (SELECT c, min(month) AS cohort FROM m GROUP BY 1)
SELECT cohort, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER)
         AS month_offset, count(*) AS customers
FROM m JOIN f USING (c) GROUP BY 1, 2
"""

SALES_DETAIL_GAPS_SQL = """
WITH s AS (SELECT id, count(*) AS n FROM sale_orders WHERE id IS NOT NULL GROUP BY 1),
d AS (SELECT sales_id AS id, count(*) AS n FROM sale_details WHERE sales_id IS NOT NULL GROUP BY 1)
SELECT 'no_detail' AS side, id, n AS rows FROM s WHERE id NOT IN (SELECT id FROM d)
UNION ALL
SELECT 'no_sale', id, n FROM d WHERE id NOT IN (SELECT id FROM s)
"""
