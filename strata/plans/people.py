"""People of the ERP: Silver people and customers, contact normalisation, identity clusters,
snapshot comparison and version history.

"Persons" in the reports are people rows with an id, one per id: the version with the
greatest `data_alteracao` (rows equal in id and `data_alteracao` are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (array_first, clean_email, digits_only, flag_label, normal_city, text_day,
                                      value_if)
from strata.operators.graph import connected_components
from strata.operators.order_stats import next_in_order
from strata.operators.relate import dedup_by_key, global_sequence, latest_by_key
from strata.operators.shape import array_member_filter, require_not_null, typed_projection
from strata.plans.bills import build_earliest_due_date
from strata.session import run_stamp
from strata.sources.lake import Sources

CUSTOMER_ROLE = "Cliente"
ADDRESS_FIELDS = ["logradouro", "numero", "complemento", "bairro", "cidade"]
SNAPSHOT_CUTOFF = "2025-07-01"


def build_silver_people(people: DataFrame, loaded_at: str) -> DataFrame:
    """People with an id, their first role and a flat address; the newest version per id."""
    rows = require_not_null(people, "id")
    specs = [("id", "string", "id"), ("id_legado", "int", "id_legado"), ("uuid_legado", "string", "uuid_legado"),
             ("nome", "string", "nome"), ("documento", "string", "documento"), ("email", "string", "email"),
             ("telefone", "string", "telefone"), ("ativo", "boolean", "ativo"),
             ("data_criacao", "string", "data_criacao"), ("data_alteracao", "string", "data_alteracao"),
             ("tipo_pessoa", "string", "tipo_pessoa"), ("observacoes_gerais", "string", "observacoes_gerais"),
             (array_first("perfis"), "string", "perfis")]
    specs += [(f"endereco.{f}", "string", f"endereco_{f}") for f in ADDRESS_FIELDS]
    specs += [("endereco.estado", "string", "endereco_uf"), ("endereco.pais", "string", "endereco_pais"),
              ("endereco.cep", "string", "endereco_cep"), (F.lit(loaded_at), None, "_loaded_at")]
    # Rows equal in (id, data_alteracao) are copies.
    return latest_by_key(typed_projection(rows, specs), ["id"], ["data_alteracao"], tie_break=False)


def build_silver_customers(people: DataFrame, earliest_due: DataFrame, loaded_at: str) -> DataFrame:
    """Customers (role 'Cliente', exact) with status, next due date when active, and a number
    by creation date given before duplicates are removed; then the lowest-numbered row per id."""
    customers = array_member_filter(require_not_null(people, "id"), "perfis", CUSTOMER_ROLE)
    with_due = customers.join(earliest_due.withColumnRenamed("cliente_id", "id"), "id", "left")
    typed = typed_projection(with_due, [
        ("id", "string", "id"), ("id", "string", "cliente_id"), ("nome", "string", "cliente_nome"),
        (flag_label("ativo", "ATIVO", "INATIVO"), None, "status"),
        (value_if("ativo", F.col("proximo_vencimento")), "string", "proximo_vencimento"),
        ("data_criacao", "string", "data_inicio"), (F.lit(loaded_at), None, "_loaded_at"),
    ])
    numbered = global_sequence(typed, [F.col("data_inicio").asc_nulls_first()], "numero")
    numbered = numbered.withColumn("numero", F.col("numero").cast("int"))
    one = dedup_by_key(numbered, ["id"], [F.col("numero").asc()], tie_break=False)
    return one.select("id", "cliente_id", "cliente_nome", "status", "proximo_vencimento", "data_inicio",
                      "numero", "_loaded_at")


def build_customers_without_receivables(people: DataFrame, receivables: DataFrame) -> DataFrame:
    """Customer ids (with their row count) that no receivable names."""
    customers = array_member_filter(require_not_null(people, "id"), "perfis", CUSTOMER_ROLE)
    versions = customers.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    billed = receivables.where(F.col("cliente.id").isNotNull()).select(F.col("cliente.id").alias("id"))
    return versions.join(billed, "id", "left_anti")


def build_persons(people: DataFrame) -> DataFrame:
    """Newest version of every person with an id."""
    return latest_by_key(require_not_null(people, "id"), ["id"], ["data_alteracao"], tie_break=False)


def build_people_contacts_normalized(persons: DataFrame) -> DataFrame:
    """One normal form for document, e-mail, phone, city, state and postal code."""
    uf = F.upper(F.trim(F.col("endereco.estado")))
    return persons.select(
        "id", digits_only("documento").alias("documento"), clean_email("email").alias("email"),
        digits_only("telefone").alias("telefone"), normal_city("endereco.cidade").alias("city"),
        uf.alias("uf"), digits_only("endereco.cep").alias("cep"))


def build_people_identity_clusters(persons: DataFrame) -> DataFrame:
    """Persons linked by equal normalised document or e-mail, as connected components."""
    keys = persons.select(F.col("id").alias("node"), F.concat(F.lit("d:"), digits_only("documento")).alias("key")) \
        .unionByName(persons.select(F.col("id").alias("node"),
                                    F.concat(F.lit("e:"), clean_email("email")).alias("key")))
    nodes_only = persons.select(F.col("id").alias("node"), F.lit(None).cast("string").alias("key"))
    comps = connected_components(keys.unionByName(nodes_only))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"))


def build_people_snapshot_diff(people: DataFrame, cutoff: str = SNAPSHOT_CUTOFF) -> DataFrame:
    """Persons added, removed or changed (name, document, e-mail, active) between an old
    snapshot (versions before the cutoff) and the current one."""
    cols = ["nome", "documento", "email", "ativo"]
    rows = require_not_null(people, "id").select("id", "data_alteracao", *cols)
    old = latest_by_key(rows.where(F.col("data_alteracao") < cutoff), ["id"], ["data_alteracao"], tie_break=False)
    new = latest_by_key(rows, ["id"], ["data_alteracao"], tie_break=False)
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    both = o.join(n, "id", "full_outer")
    differs = None
    for c in cols:
        term = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = term if differs is None else differs | term
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return both.select("id", change.alias("change")).where(F.col("change").isNotNull())


def build_people_history(versions: DataFrame) -> DataFrame:
    """Validity intervals of each person's versions: from this version's `data_alteracao` to
    the next greater one of the same id (NULL and current for the latest).

    `versions` holds (id, valid_from, nome, ativo, email), one row per (id, valid_from).
    The next version is found in the global (id, valid_from) order, so a person with a
    very long history does not land in one task.
    """
    with_next = next_in_order(versions, ["id"], "valid_from", "valid_to")
    return with_next.select("id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                            "nome", "ativo", "email")


def people_versions(people: DataFrame) -> DataFrame:
    """One row per (id, data_alteracao) with an id; copies collapse to one."""
    rows = require_not_null(people, "id").select(
        "id", F.col("data_alteracao").alias("valid_from"), "nome", "ativo", "email")
    return dedup_by_key(rows, ["id", "valid_from"], tie_break=False)


def merge_people_history(history: DataFrame | None, people: DataFrame) -> DataFrame:
    """History after adding a batch of people rows: versions already recorded keep their
    values; new versions are added; validity intervals are recomputed, which closes the
    previously current row of an id that received a newer version."""
    incoming = people_versions(people)
    if history is None:
        return build_people_history(incoming)
    kept = history.select("id", "valid_from", "nome", "ativo", "email")
    new_only = incoming.join(kept.select("id", "valid_from"), ["id", "valid_from"], "left_anti")
    return build_people_history(kept.unionByName(new_only))


# --- queries over a folder of source tables ---------------------------------------------------

def silver_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed people with their first role and a flat address, one row per person id."""
    return build_silver_people(Sources(spark, source_dir).people, run_stamp(spark))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with status, next due date when active, start date and sequence number."""
    src = Sources(spark, source_dir)
    return build_silver_customers(src.people, build_earliest_due_date(src.receivables), run_stamp(spark))


def customers_without_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered as customers who have no bill to receive."""
    src = Sources(spark, source_dir)
    return build_customers_without_receivables(src.people, src.receivables)


def people_contacts_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's current contact and address data in one normal form."""
    return build_people_contacts_normalized(build_persons(Sources(spark, source_dir).people))


def people_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person records that are the same party through shared document or e-mail."""
    return build_people_identity_clusters(build_persons(Sources(spark, source_dir).people))


def people_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons added, removed or changed between the mid-2025 snapshot and now."""
    return build_people_snapshot_diff(Sources(spark, source_dir).people)


def people_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's versions with validity intervals."""
    return merge_people_history(None, Sources(spark, source_dir).people)


# --- reference SQL (DuckDB, over the source tables as views; `{loaded_at}` is the run's stamp) ---

def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


_PEOPLE_OUT = (["id_legado", "uuid_legado", "nome", "documento", "email", "telefone", "ativo", "data_criacao",
                "data_alteracao", "tipo_pessoa", "observacoes_gerais", "perfis"]
               + [f"endereco_{f}" for f in ADDRESS_FIELDS] + ["endereco_uf", "endereco_pais", "endereco_cep",
                                                               "_loaded_at"])

SILVER_PEOPLE_SQL = f"""
WITH t AS (
  SELECT id, TRY_CAST(id_legado AS INTEGER) AS id_legado, uuid_legado, nome, documento, email, telefone, ativo,
         data_criacao, data_alteracao, tipo_pessoa, observacoes_gerais, perfis[1] AS perfis,
         {", ".join(f"endereco.{f} AS endereco_{f}" for f in ADDRESS_FIELDS)},
         endereco.estado AS endereco_uf, endereco.pais AS endereco_pais, endereco.cep AS endereco_cep,
         '{{loaded_at}}' AS _loaded_at
  FROM people WHERE id IS NOT NULL)
SELECT id, {", ".join(_PEOPLE_OUT)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST, {_asc(_PEOPLE_OUT)}) AS rn
  FROM t) WHERE rn = 1
"""

_CUST_COLS = ["id", "cliente_id", "cliente_nome", "status", "proximo_vencimento", "data_inicio", "_loaded_at"]

SILVER_CUSTOMERS_SQL = f"""
WITH due AS (SELECT cliente.id AS cliente_id, min(data_vencimento) AS proximo_vencimento FROM receivables
             WHERE cliente.id IS NOT NULL GROUP BY 1),
c AS (
  SELECT p.id, p.id AS cliente_id, p.nome AS cliente_nome, CASE WHEN p.ativo THEN 'ATIVO' ELSE 'INATIVO' END AS status,
         CASE WHEN p.ativo THEN due.proximo_vencimento END AS proximo_vencimento, p.data_criacao AS data_inicio,
         '{{loaded_at}}' AS _loaded_at
  FROM people p LEFT JOIN due ON p.id = due.cliente_id
  WHERE p.id IS NOT NULL AND coalesce(list_contains(p.perfis, 'Cliente'), false)),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY data_inicio ASC NULLS FIRST, {_asc(_CUST_COLS)}) AS INTEGER) AS numero
      FROM c)
SELECT id, cliente_id, cliente_nome, status, proximo_vencimento, data_inicio, numero, _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY numero) AS rn FROM n) WHERE rn = 1
"""

CUSTOMERS_WITHOUT_RECEIVABLES_SQL = """
SELECT id, count(*) AS versions FROM people
WHERE id IS NOT NULL AND coalesce(list_contains(perfis, 'Cliente'), false)
  AND id NOT IN (SELECT cliente.id FROM receivables WHERE cliente.id IS NOT NULL)
GROUP BY id
"""

_PEOPLE_TIE = ["id_legado", "uuid_legado", "nome", "documento", "email", "telefone", "tipo_pessoa",
               "observacoes_gerais", "ativo", "data_criacao", "data_alteracao"]

PERSONS_SQL = f"""
persons AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
  ORDER BY data_alteracao DESC NULLS LAST, {_asc(_PEOPLE_TIE)}) AS rn FROM people WHERE id IS NOT NULL) WHERE rn = 1)
"""


def _digits(c: str) -> str:
    return f"nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '')"


PEOPLE_CONTACTS_NORMALIZED_SQL = f"""
WITH {PERSONS_SQL}
SELECT id, {_digits("documento")} AS documento, nullif(lower(trim(email)), '') AS email,
       {_digits("telefone")} AS telefone,
       trim(regexp_replace(upper(strip_accents(endereco.cidade)), '\\s+', ' ', 'g')) AS city,
       upper(trim(endereco.estado)) AS uf, {_digits("endereco.cep")} AS cep
FROM persons
"""

PEOPLE_SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT id, data_alteracao, nome, documento, email, ativo FROM people WHERE id IS NOT NULL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST,
        nome ASC NULLS LAST, documento ASC NULLS LAST, email ASC NULLS LAST, ativo ASC NULLS LAST) AS rn
      FROM r WHERE data_alteracao < '2025-07-01') WHERE rn = 1),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY data_alteracao DESC NULLS LAST,
        nome ASC NULLS LAST, documento ASC NULLS LAST, email ASC NULLS LAST, ativo ASC NULLS LAST) AS rn
      FROM r) WHERE rn = 1)
SELECT * FROM (
  SELECT coalesce(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
              WHEN o.nome IS DISTINCT FROM n.nome OR o.documento IS DISTINCT FROM n.documento
                OR o.email IS DISTINCT FROM n.email OR o.ativo IS DISTINCT FROM n.ativo THEN 'changed' END AS change
  FROM o FULL OUTER JOIN n ON o.id = n.id) WHERE change IS NOT NULL
"""

PEOPLE_HISTORY_SQL = """
WITH v AS (SELECT id, valid_from, nome, ativo, email FROM (
  SELECT id, data_alteracao AS valid_from, nome, ativo, email,
         row_number() OVER (PARTITION BY id, data_alteracao ORDER BY nome ASC NULLS LAST, ativo ASC NULLS LAST,
                            email ASC NULLS LAST) AS rn
  FROM people WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current, nome, ativo, email
FROM v
"""

PEOPLE_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {PERSONS_SQL},
k AS (SELECT id, 'd:' || {_digits("documento")} AS key FROM persons
      UNION ALL SELECT id, 'e:' || nullif(lower(trim(email)), '') FROM persons),
e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM k a JOIN k b ON a.key = b.key WHERE a.key IS NOT NULL),
reach(src, dst) AS (SELECT id, id FROM persons UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
c AS (SELECT src AS id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""


DUNNING_GRACE_DAYS = 15


def build_receivables_dunning_list(bills: DataFrame, people: DataFrame, as_of: str = "2025-12-31",
                                   grace_days: int = DUNNING_GRACE_DAYS) -> DataFrame:
    """Customers with receivables open more than `grace_days` past due at `as_of`, with their
    normalised contact data, for collection letters.

    Bills are summed per customer before the join, so a customer with many bills is one row
    on the join's left side; the contacts side is one row per person."""
    days = F.datediff(F.lit(as_of).cast("date"), text_day("data_vencimento"))
    overdue = bills.where((F.col("tipo") == "R") & (F.col("nao_pago") > 0) & F.col("party_id").isNotNull()
                          & (days > grace_days))
    per_customer = (overdue.withColumn("_days", days).groupBy(F.col("party_id").alias("id"))
                    .agg(F.count(F.lit(1)).alias("bills"), F.sum("nao_pago").alias("open_amount"),
                         F.min("data_vencimento").alias("oldest_due"), F.max("_days").alias("max_days_overdue")))
    persons = build_persons(people)
    contacts = build_people_contacts_normalized(persons).join(persons.select("id", "nome"), "id")
    return (per_customer.join(contacts, "id", "left")
            .select(F.col("id").alias("cliente_id"), "nome", "email", "telefone", "city", "uf", "bills",
                    "open_amount", "oldest_due", F.col("max_days_overdue").cast("int").alias("max_days_overdue")))


def receivables_dunning_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with receivables more than 15 days past due, with contact data for letters."""
    from strata.plans.bills import build_bills
    src = Sources(spark, source_dir)
    return build_receivables_dunning_list(build_bills(src.payables, src.receivables), src.people)


def _receivables_dunning_list_sql() -> str:
    from strata.plans.bills import BILLS_SQL
    return f"""
WITH {BILLS_SQL}, {PERSONS_SQL},
o AS (SELECT party_id AS id, nao_pago, data_vencimento,
             DATE '2025-12-31' - TRY_CAST(substr(data_vencimento, 1, 10) AS DATE) AS days
      FROM bills WHERE tipo = 'R' AND nao_pago > 0 AND party_id IS NOT NULL),
c AS (SELECT id, count(*) AS bills, sum(nao_pago) AS open_amount, min(data_vencimento) AS oldest_due,
             CAST(max(days) AS INTEGER) AS max_days_overdue FROM o WHERE days > 15 GROUP BY id)
SELECT c.id AS cliente_id, p.nome, nullif(lower(trim(p.email)), '') AS email,
       {_digits("p.telefone")} AS telefone,
       trim(regexp_replace(upper(strip_accents(p.endereco.cidade)), '\\s+', ' ', 'g')) AS city,
       upper(trim(p.endereco.estado)) AS uf, c.bills, c.open_amount, c.oldest_due, c.max_days_overdue
FROM c LEFT JOIN persons p ON c.id = p.id
"""


RECEIVABLES_DUNNING_LIST_SQL = _receivables_dunning_list_sql()
