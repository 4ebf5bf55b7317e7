"""Reports on matching the registry with public lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from firmscope.domain import (
    BENEFICIARY_LIST,
    INNOVATION_LISTS,
    LISTS_MATCHED_BY_NAME,
    PATENT_LIST,
)
from firmscope.operators import cleaning, matching, public_lists, quality, resolution
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs, new_output_path
from firmscope.storage.sinks import write_csv

_NAMES_TO_MATCH_SQL = f"""
    SELECT DISTINCT {sql.folded("nome")} AS name FROM entries
    WHERE lista IN ('INPI', 'EMBRAPII') AND id IS NULL AND name <> ''"""


def valid_id_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct valid IDs across all public lists."""
    return cleaning.distinct_valid_ids(Inputs(spark, folder)["list_entries"])


VALID_ID_SET_SQL = (
    f"{sql.WITH_VIEWS} SELECT DISTINCT id AS cnpj FROM entries WHERE id IS NOT NULL"
)


def flag_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """Flag registry rows that appear on the incentive's beneficiary list."""
    inputs = Inputs(spark, folder)
    ids = inputs.registry.select("cnpj")
    return matching.flag_beneficiaries(ids, inputs.listed(BENEFICIARY_LIST))


FLAG_BENEFICIARIES_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, {sql.listed("'MCTI'")} AS flag_lei_do_bem FROM registry
"""


def flag_innovators(spark: SparkSession, folder: str) -> DataFrame:
    """Flag registry rows that appear on any patent, funding or research-partner list."""
    inputs = Inputs(spark, folder)
    ids = inputs.registry.select("cnpj")
    return matching.flag_innovators(ids, inputs.listed(*INNOVATION_LISTS))


FLAG_INNOVATORS_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, {sql.listed(sql.INNOVATION_LISTS)} AS flag_inova FROM registry
"""


def match_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Label each row with its beneficiary list match type: ID, CNPJ root or null if unmatched."""
    inputs = Inputs(spark, folder)
    return matching.match_by_root(
        inputs.registry.select("cnpj"), inputs.listed(BENEFICIARY_LIST)
    )


MATCH_BY_ROOT_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, CASE WHEN {sql.listed("'MCTI'")} THEN 'id'
                  WHEN root IN (SELECT root FROM entries WHERE lista = 'MCTI') THEN 'root'
             END AS match_kind
FROM registry
"""


def match_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Label each row with its patent list match type: ID, legal name or null if unmatched."""
    inputs = Inputs(spark, folder)
    ids_and_names = inputs.registry.select("cnpj", "razao_social")
    return matching.match_by_name(ids_and_names, inputs.listed(PATENT_LIST))


MATCH_BY_NAME_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social,
       CASE WHEN {sql.listed("'INPI'")} THEN 'id'
            WHEN {sql.folded("razao_social")} IN ({_NAMES_TO_MATCH_SQL} AND lista = 'INPI') THEN 'name'
       END AS match_kind
FROM registry
"""


def union_innovation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write all innovation list IDs to a CSV for the enrichment step and return its contents."""
    merged = public_lists.lists_by_id(Inputs(spark, folder).listed(*INNOVATION_LISTS))
    serialized = merged.withColumn("listas", array_join("listas", ","))
    return write_csv(serialized, new_output_path(spark, "innovators"))


UNION_INNOVATION_LISTS_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, string_agg(DISTINCT lista, ',' ORDER BY lista) AS listas
FROM entries WHERE id IS NOT NULL AND lista IN ({sql.INNOVATION_LISTS}) GROUP BY id
"""


def list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each public list's match coverage against the registry."""
    inputs = Inputs(spark, folder)
    return public_lists.list_coverage(inputs["list_entries"], inputs.registry)


LIST_COVERAGE_SQL = f"""{sql.WITH_VIEWS}
SELECT lista, count(*) AS n_entries, count(*) - count(id) AS n_invalid, count(DISTINCT id) AS n_ids,
       count(DISTINCT id) FILTER (WHERE found = 'id') AS n_by_id,
       count(DISTINCT id) FILTER (WHERE found = 'root') AS n_by_root_only,
       count(DISTINCT id) FILTER (WHERE found IS NULL) AS n_outside
FROM (
    SELECT *, CASE WHEN id IN (SELECT id FROM registry) THEN 'id'
                   WHEN root IN (SELECT root FROM registry) THEN 'root' END AS found
    FROM entries
)
GROUP BY lista
"""


def list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shared registry establishment count and Jaccard similarity per pair of lists."""
    inputs = Inputs(spark, folder)
    return public_lists.list_overlap(inputs["list_entries"], inputs.registry)


LIST_OVERLAP_SQL = f"""{sql.WITH_VIEWS}, members AS (
    SELECT lista, id, count(*) OVER (PARTITION BY lista) AS size
    FROM entries SEMI JOIN registry USING (id) GROUP BY lista, id
)
SELECT a.lista AS lista_a, b.lista AS lista_b, count(*) AS n_both,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.id = b.id AND a.lista < b.lista
GROUP BY a.lista, b.lista, a.size, b.size
"""


def beneficiary_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and churned beneficiary companies per year."""
    return public_lists.yearly_turnover(Inputs(spark, folder).listed(BENEFICIARY_LIST))


BENEFICIARY_TURNOVER_SQL = f"""{sql.WITH_VIEWS}, listings AS (
    FROM entries WHERE lista = 'MCTI' AND root IS NOT NULL AND ano IS NOT NULL
), histories AS (
    SELECT ano, ano IN years AS is_listed, ano - 1 IN years AS was_listed, list_min(years) AS debut
    FROM (SELECT DISTINCT ano FROM listings)
    JOIN (SELECT list(ano) AS years FROM listings GROUP BY root) ON list_min(years) <= ano
)
SELECT ano, count(*) FILTER (WHERE is_listed) AS n_companies,
       count(*) FILTER (WHERE debut = ano) AS n_first,
       count(*) FILTER (WHERE is_listed AND was_listed) AS n_stayed,
       count(*) FILTER (WHERE is_listed AND NOT was_listed AND debut < ano) AS n_returned,
       count(*) FILTER (WHERE was_listed AND NOT is_listed) AS n_dropped
FROM histories GROUP BY ano
"""


def ambiguous_legal_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find legal names shared by multiple companies, which can cause false-positive matches."""
    inputs = Inputs(spark, folder)
    return quality.ambiguous_names(
        inputs.registry, inputs.listed(*LISTS_MATCHED_BY_NAME)
    )


AMBIGUOUS_LEGAL_NAMES_SQL = f"""{sql.WITH_VIEWS}
SELECT folded_name, count(DISTINCT root) AS n_companies, count(DISTINCT id) AS n_establishments,
       folded_name IN ({_NAMES_TO_MATCH_SQL}) AS used_in_matching
FROM (SELECT root, id, {sql.folded("razao_social")} AS folded_name FROM registry)
WHERE folded_name <> '' GROUP BY folded_name HAVING n_companies > 1
"""


def shared_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find phone numbers and email addresses shared by at least five companies."""
    return quality.shared_contacts(Inputs(spark, folder).registry)


SHARED_CONTACTS_SQL = f"""{sql.WITH_VIEWS}
SELECT kind, contact, count(DISTINCT root) AS n_companies, count(DISTINCT id) AS n_establishments
FROM (
    SELECT 'phone' AS kind, {sql.digits("telefone")} AS contact, root, id FROM registry
    UNION ALL
    SELECT 'email', {sql.trimmed("lower(email)")}, root, id FROM registry WHERE email LIKE '%@%'
)
WHERE contact <> '' GROUP BY ALL HAVING n_companies >= 5
"""


def fuzzy_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the closest registry name within edit distance 2 for unmatched entries with no ID."""
    inputs = Inputs(spark, folder)
    return resolution.fuzzy_name_matches(
        inputs.listed(*LISTS_MATCHED_BY_NAME), inputs.registry
    )


FUZZY_NAME_MATCHES_SQL = f"""{sql.WITH_VIEWS}, known AS (
    SELECT DISTINCT {sql.folded("razao_social")} AS candidate FROM establishments
    WHERE candidate <> ''
)
SELECT name AS nome, candidate, levenshtein(name, candidate)::INT AS distance
FROM ({_NAMES_TO_MATCH_SQL} EXCEPT FROM known)
JOIN known ON length(candidate) BETWEEN length(name) - 2 AND length(name) + 2
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, candidate) = 1
"""


def resolve_list_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Link list entries with no ID to registry companies and to each other by name."""
    inputs = Inputs(spark, folder)
    return resolution.resolve_entities(inputs["list_entries"], inputs.registry)
