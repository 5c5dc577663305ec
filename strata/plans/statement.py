"""Income statement: statement lines (items), their subitems, the line-to-category bridge and
the income statement computed from the bills whose category each line lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import composite_key, has_elements
from strata.operators.relate import dedup_by_key, union_strict
from strata.operators.shape import require_not_null, typed_projection
from strata.plans.bills import PAYABLE, RECEIVABLE, build_bills
from strata.session import run_stamp
from strata.sources.lake import Sources

ITEM = "item"
SUBITEM = "subitem"


def build_silver_statement_items(tree: DataFrame, loaded_at: str) -> DataFrame:
    """Top-level lines with an id; code defaults to '0'; has-subitems and has-categories flags."""
    lines = require_not_null(tree, "id")
    typed = typed_projection(lines, [
        ("id", "string", "id"), ("descricao", "string", "descricao"),
        (F.coalesce(F.col("codigo"), F.lit("0")), "string", "codigo"), ("posicao", "int", "posicao"),
        ("indica_totalizador", "boolean", "indica_totalizador"),
        ("representa_soma_custo_medio", "boolean", "representa_soma_custo_medio"),
        (has_elements("subitens"), None, "tem_subitens"),
        (has_elements("categorias_financeiras"), None, "tem_categorias_financeiras"),
        ("categorias_financeiras", None, "categorias_financeiras"),
        (F.lit(ITEM), None, "tipo"), (F.lit(loaded_at), None, "_loaded_at"),
    ])
    return dedup_by_key(typed, ["id"])


def build_silver_statement_subitems(tree: DataFrame, loaded_at: str) -> DataFrame:
    """Second-level lines of every row (NULL-id rows included) with their parent line's id."""
    subs = tree.select(F.col("id").alias("_parent"), F.explode("subitens").alias("s"))
    typed = typed_projection(subs, [
        ("s.id", "string", "id"), ("s.descricao", "string", "descricao"), ("s.codigo", "string", "codigo"),
        ("s.posicao", "int", "posicao"), ("s.indica_totalizador", "boolean", "indica_totalizador"),
        ("s.representa_soma_custo_medio", "boolean", "representa_soma_custo_medio"),
        ("_parent", "string", "parent_item_id"),
        (has_elements("s.categorias_financeiras"), None, "tem_categorias_financeiras"),
        ("s.categorias_financeiras", None, "categorias_financeiras"),
        (F.lit(SUBITEM), None, "tipo"), (F.lit(loaded_at), None, "_loaded_at"),
    ])
    return dedup_by_key(typed, ["id"])


NODE_COLUMNS = ["id", "parent_item_id", "descricao", "codigo", "posicao", "indica_totalizador",
                "representa_soma_custo_medio", "categorias_financeiras", "tipo"]


def build_statement_nodes(items: DataFrame, subitems: DataFrame) -> DataFrame:
    """Items (their own parent) and subitems in one list; none merged."""
    return union_strict(items.withColumn("parent_item_id", F.col("id")).select(*NODE_COLUMNS),
                        subitems.select(*NODE_COLUMNS))


def build_silver_statement_categories(nodes: DataFrame, loaded_at: str) -> DataFrame:
    """One row per category listed under a node, with `tipo-id-categoria` as record id."""
    rows = nodes.select("tipo", "id", "parent_item_id", F.explode("categorias_financeiras").alias("c"))
    return rows.select(
        F.col("c.id").alias("categoria_id"), F.col("c.codigo").alias("codigo"), F.col("c.nome").alias("nome"),
        F.col("c.ativo").alias("ativo"), F.col("tipo").alias("origem_tipo"), F.col("id").alias("origem_id"),
        F.col("parent_item_id").alias("origem_item_id"), F.lit(loaded_at).alias("_loaded_at"),
        composite_key("-", "tipo", "id", "c.id").alias("record_id"))


def node_categories(nodes: DataFrame) -> DataFrame:
    """Distinct (node_tipo, node_id, parent_item_id, category) for nodes with an id."""
    return (nodes.where(F.col("id").isNotNull())
            .select(F.col("tipo").alias("node_tipo"), F.col("id").alias("node_id"), "parent_item_id",
                    F.explode("categorias_financeiras.id").alias("category"))
            .where(F.col("category").isNotNull()).distinct())


def _category_totals(bills: DataFrame) -> DataFrame:
    """Bills summed per kind, category and due month, before statement lines copy them."""
    return (bills.where(F.col("data_vencimento").isNotNull() & F.col("category").isNotNull())
            .groupBy("tipo", "category", F.substring("data_vencimento", 1, 7).alias("month"))
            .agg(F.sum("total").alias("total")))


def _pnl(df: DataFrame, keys: list[str]) -> DataFrame:
    rec = F.sum(F.when(F.col("tipo") == RECEIVABLE, F.col("total")).otherwise(F.lit(0.0)))
    desp = F.sum(F.when(F.col("tipo") == PAYABLE, F.col("total")).otherwise(F.lit(0.0)))
    return (df.groupBy(*keys).agg(rec.alias("receitas"), desp.alias("despesas"))
            .withColumn("resultado", F.col("receitas") - F.col("despesas")))


def build_income_statement_monthly(bills: DataFrame, nodes: DataFrame) -> DataFrame:
    """Revenue and expense per statement node and due month, from the bills it maps."""
    joined = _category_totals(bills).join(node_categories(nodes), "category")
    out = _pnl(joined, ["node_tipo", "node_id", "parent_item_id", "month"])
    return out.select("node_tipo", "node_id", "parent_item_id", "month", "receitas", "despesas", "resultado")


def build_income_statement_rollup(bills: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per month: each subitem, each item with its subitems, and the total; a bill counts
    once per row even when several of the row's lines list its category."""
    mapping = node_categories(nodes)
    sub_map = mapping.where(F.col("node_tipo") == SUBITEM).select(
        F.lit(SUBITEM).alias("level"), F.col("node_id"), "category")
    item_map = mapping.where(F.col("parent_item_id").isNotNull()).select(
        F.lit(ITEM).alias("level"), F.col("parent_item_id").alias("node_id"), "category")
    total_map = mapping.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("node_id"),
                               "category")
    levels = sub_map.unionByName(item_map).unionByName(total_map).distinct()
    joined = _category_totals(bills).join(levels, "category")
    # A bill mapped to a row through several categories cannot happen (one category per
    # bill), and (level, node, category) is distinct, so each bill counts once per row.
    out = _pnl(joined, ["level", "node_id", "month"])
    return out.select("level", "node_id", "month", "receitas", "despesas", "resultado")


def build_statement_category_coverage(tree: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories the statement leaves unmapped, maps more than once, or maps but are unknown."""
    items = tree.where(F.col("id").isNotNull()).select(
        F.lit(ITEM).alias("t"), "id", F.col("categorias_financeiras.id").alias("cats"))
    subs = (tree.select(F.explode("subitens").alias("s"))
            .select(F.lit(SUBITEM).alias("t"), F.col("s.id").alias("id"),
                    F.col("s.categorias_financeiras.id").alias("cats"))
            .where(F.col("id").isNotNull()))
    mapped = (items.unionByName(subs).select("t", "id", F.explode("cats").alias("categoria_id"))
              .where(F.col("categoria_id").isNotNull()).distinct()
              .groupBy("categoria_id").agg(F.count(F.lit(1)).alias("nodes")))
    known = categories.where(F.col("id").isNotNull()).select(
        F.col("id").alias("categoria_id")).distinct().withColumn("_known", F.lit(True))
    both = known.join(mapped, "categoria_id", "full_outer")
    nodes = F.coalesce(F.col("nodes"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(nodes == 0, F.lit("unmapped"))
              .when(nodes > 1, F.lit("multiple")))
    return (both.select("categoria_id", status.alias("status"), nodes.alias("nodes"))
            .where(F.col("status").isNotNull()))


# --- queries over a folder of source tables ---------------------------------------------------

def silver_statement_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level income-statement lines, one row per line id."""
    return build_silver_statement_items(Sources(spark, source_dir).statement_tree, run_stamp(spark))


def silver_statement_subitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-level income-statement lines with their parent line id, one row per subitem id."""
    return build_silver_statement_subitems(Sources(spark, source_dir).statement_tree, run_stamp(spark))


def statement_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement items and subitems in one list."""
    return build_statement_nodes(silver_statement_items(spark, source_dir),
                                 silver_statement_subitems(spark, source_dir))


def silver_statement_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge from each statement line to each category listed under it."""
    return build_silver_statement_categories(statement_nodes(spark, source_dir), run_stamp(spark))


def income_statement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income statement per line and month from the bills each line maps."""
    src = Sources(spark, source_dir)
    return build_income_statement_monthly(build_bills(src.payables, src.receivables),
                                          statement_nodes(spark, source_dir))


def income_statement_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income statement per month at subitem, item and total level."""
    src = Sources(spark, source_dir)
    return build_income_statement_rollup(build_bills(src.payables, src.receivables),
                                         statement_nodes(spark, source_dir))


def statement_category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories unmapped, mapped more than once, or mapped but unknown."""
    src = Sources(spark, source_dir)
    return build_statement_category_coverage(src.statement_tree, src.categories)


# --- reference SQL (DuckDB, over the source tables as views; `{loaded_at}` is the run's stamp) ---

_ITEM_TIE = ["descricao", "codigo", "posicao", "indica_totalizador", "representa_soma_custo_medio", "tem_subitens",
             "tem_categorias_financeiras", "tipo", "_loaded_at"]
_SUB_TIE = ["descricao", "codigo", "posicao", "indica_totalizador", "representa_soma_custo_medio", "parent_item_id",
            "tem_categorias_financeiras", "tipo", "_loaded_at"]


def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


SILVER_STATEMENT_ITEMS_SQL = f"""
WITH t AS (
  SELECT id, descricao, coalesce(codigo, '0') AS codigo, CAST(posicao AS INTEGER) AS posicao, indica_totalizador,
         representa_soma_custo_medio, coalesce(len(subitens) > 0, false) AS tem_subitens,
         coalesce(len(categorias_financeiras) > 0, false) AS tem_categorias_financeiras, categorias_financeiras,
         'item' AS tipo, '{{loaded_at}}' AS _loaded_at
  FROM statement_tree WHERE id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_asc(_ITEM_TIE)}) AS rn FROM t) WHERE rn = 1
"""

SILVER_STATEMENT_SUBITEMS_SQL = f"""
WITH e AS (SELECT id AS parent, unnest(subitens) AS s FROM statement_tree WHERE len(subitens) > 0),
t AS (
  SELECT s.id AS id, s.descricao AS descricao, s.codigo AS codigo, CAST(s.posicao AS INTEGER) AS posicao,
         s.indica_totalizador AS indica_totalizador, s.representa_soma_custo_medio AS representa_soma_custo_medio,
         parent AS parent_item_id, coalesce(len(s.categorias_financeiras) > 0, false) AS tem_categorias_financeiras,
         s.categorias_financeiras AS categorias_financeiras, 'subitem' AS tipo, '{{loaded_at}}' AS _loaded_at
  FROM e)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_asc(_SUB_TIE)}) AS rn FROM t) WHERE rn = 1
"""

STATEMENT_NODES_SQL = f"""
WITH i AS ({SILVER_STATEMENT_ITEMS_SQL}), s AS ({SILVER_STATEMENT_SUBITEMS_SQL})
SELECT id, id AS parent_item_id, descricao, codigo, posicao, indica_totalizador, representa_soma_custo_medio,
       categorias_financeiras, tipo FROM i
UNION ALL
SELECT id, parent_item_id, descricao, codigo, posicao, indica_totalizador, representa_soma_custo_medio,
       categorias_financeiras, tipo FROM s
"""

SILVER_STATEMENT_CATEGORIES_SQL = f"""
WITH n AS ({STATEMENT_NODES_SQL}),
e AS (SELECT tipo, id, parent_item_id, unnest(categorias_financeiras) AS c FROM n WHERE len(categorias_financeiras) > 0)
SELECT c.id AS categoria_id, c.codigo AS codigo, c.nome AS nome, c.ativo AS ativo, tipo AS origem_tipo,
       id AS origem_id, parent_item_id AS origem_item_id, '{{loaded_at}}' AS _loaded_at,
       concat_ws('-', tipo, id, c.id) AS record_id
FROM e
"""

_NODE_CATS_SQL = f"""
n AS ({STATEMENT_NODES_SQL}),
nc AS (SELECT DISTINCT tipo AS node_tipo, id AS node_id, parent_item_id, c.id AS category
       FROM (SELECT tipo, id, parent_item_id, unnest(categorias_financeiras) AS c FROM n
             WHERE id IS NOT NULL AND len(categorias_financeiras) > 0) WHERE c.id IS NOT NULL)
"""


def _bills_sql() -> str:
    from strata.plans.bills import BILLS_SQL
    return BILLS_SQL


INCOME_STATEMENT_MONTHLY_SQL = f"""
WITH {_bills_sql()}, {_NODE_CATS_SQL},
mb AS (SELECT tipo, id, category, total, substr(data_vencimento, 1, 7) AS month FROM bills
       WHERE data_vencimento IS NOT NULL AND category IS NOT NULL)
SELECT node_tipo, node_id, parent_item_id, month,
       sum(CASE WHEN tipo = 'R' THEN total ELSE 0 END) AS receitas,
       sum(CASE WHEN tipo = 'D' THEN total ELSE 0 END) AS despesas,
       sum(CASE WHEN tipo = 'R' THEN total ELSE 0 END) - sum(CASE WHEN tipo = 'D' THEN total ELSE 0 END) AS resultado
FROM mb JOIN nc USING (category) GROUP BY 1, 2, 3, 4
"""

INCOME_STATEMENT_ROLLUP_SQL = f"""
WITH {_bills_sql()}, {_NODE_CATS_SQL},
mb AS (SELECT tipo, id, category, total, substr(data_vencimento, 1, 7) AS month FROM bills
       WHERE data_vencimento IS NOT NULL AND category IS NOT NULL),
lv AS (SELECT DISTINCT * FROM (
         SELECT 'subitem' AS level, node_id, category FROM nc WHERE node_tipo = 'subitem'
         UNION ALL SELECT 'item', parent_item_id, category FROM nc WHERE parent_item_id IS NOT NULL
         UNION ALL SELECT 'total', NULL, category FROM nc))
SELECT level, node_id, month,
       sum(CASE WHEN tipo = 'R' THEN total ELSE 0 END) AS receitas,
       sum(CASE WHEN tipo = 'D' THEN total ELSE 0 END) AS despesas,
       sum(CASE WHEN tipo = 'R' THEN total ELSE 0 END) - sum(CASE WHEN tipo = 'D' THEN total ELSE 0 END) AS resultado
FROM mb JOIN lv USING (category) GROUP BY 1, 2, 3
"""

STATEMENT_CATEGORY_COVERAGE_SQL = """
WITH nodes AS (
  SELECT 'item' AS t, id, categorias_financeiras AS cats FROM statement_tree WHERE id IS NOT NULL
  UNION ALL
  SELECT 'subitem', s.id, s.categorias_financeiras FROM (SELECT unnest(subitens) AS s FROM statement_tree)
  WHERE s.id IS NOT NULL),
m AS (SELECT categoria_id, count(*) AS nodes FROM (
        SELECT DISTINCT t, id, c.id AS categoria_id FROM (SELECT t, id, unnest(cats) AS c FROM nodes)
        WHERE c.id IS NOT NULL) GROUP BY 1),
k AS (SELECT DISTINCT id AS categoria_id FROM categories WHERE id IS NOT NULL),
b AS (SELECT coalesce(k.categoria_id, m.categoria_id) AS categoria_id, k.categoria_id IS NOT NULL AS known,
             CAST(coalesce(m.nodes, 0) AS BIGINT) AS nodes FROM k FULL OUTER JOIN m ON k.categoria_id = m.categoria_id)
SELECT * FROM (
  SELECT categoria_id, CASE WHEN NOT known THEN 'unknown' WHEN nodes = 0 THEN 'unmapped'
                            WHEN nodes > 1 THEN 'multiple' END AS status, nodes FROM b) WHERE status IS NOT NULL
"""
