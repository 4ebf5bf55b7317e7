"""Reports on the enrichment and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import enrichment, taxonomy
from firmscope.operators.enrichment import ENRICHMENT_OUTPUT_COLUMNS
from firmscope.plans.enrich import write_enriched
from firmscope.queries import sql
from firmscope.queries.inputs import (
    FALLBACK_SETTINGS,
    Inputs,
    fallback_lists,
    new_output_path,
    strict_lists,
)
from firmscope.sources import id_lists


def write_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched registry to Parquet, and return it with all its columns."""
    inputs = Inputs(spark, folder)
    lists = strict_lists(inputs["list_entries"])
    path = new_output_path(spark, "enriched")
    return write_enriched(inputs.registry, inputs["sector_rules"], lists, path)


WRITE_REGISTRY_SQL = (
    f"{sql.WITH_VIEWS} SELECT * EXCLUDE (id, root, secao) FROM enriched"
)


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched registry and count its current and potential beneficiaries."""
    return enrichment.enrichment_summary(write_registry(spark, folder))


ENRICHMENT_SUMMARY_SQL = f"""{sql.WITH_VIEWS}
SELECT count(*) AS total, count(pd_nivel) AS com_pd,
       count(nullif(flag_lei_do_bem, false)) AS ja_usam,
       count(score_lei_do_bem) FILTER (WHERE {sql.CANDIDATE}) AS potenciais
FROM enriched
"""


def enrich_with_fallback_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the registry, matching beneficiaries by company and innovators by ID, then by name."""
    inputs = Inputs(spark, folder)
    lists = fallback_lists(inputs["list_entries"])
    path = new_output_path(spark, "enriched")
    enriched_df = write_enriched(
        inputs.registry, inputs["sector_rules"], lists, path, FALLBACK_SETTINGS
    )
    return enriched_df.select("cnpj", "razao_social", *ENRICHMENT_OUTPUT_COLUMNS)


ENRICH_WITH_FALLBACK_MATCHING_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, pd_nivel, flag_lei_do_bem, flag_inova, {sql.SCORE} AS score_lei_do_bem
FROM (
    SELECT *,
        coalesce(root IN (SELECT root FROM entries WHERE lista = 'MCTI'), false) AS flag_lei_do_bem,
        {sql.listed(sql.INNOVATION_LISTS)} OR {sql.folded("razao_social")} IN (
            SELECT {sql.folded("nome")} AS name FROM entries
            WHERE lista IN ('INPI', 'EMBRAPII') AND id IS NULL AND name <> ''
        ) AS flag_inova
    FROM classified
)
"""


def classify_rd_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each row by R&D intensity."""
    return (
        Inputs(spark, folder).classified().select("cnpj", "cnae_principal", "pd_nivel")
    )


CLASSIFY_RD_INTENSITY_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, cnae_principal, pd_nivel FROM classified
"""


def score_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's eligibility score without writing any output."""
    return Inputs(spark, folder).enriched().select("cnpj", "score_lei_do_bem")


SCORE_ELIGIBILITY_SQL = f"{sql.WITH_VIEWS} SELECT cnpj, score_lei_do_bem FROM enriched"


def taxonomy_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each rule matches and the rows that would be reclassified without it."""
    inputs = Inputs(spark, folder)
    return taxonomy.rule_impact(inputs.registry, inputs["sector_rules"])


TAXONOMY_RULE_IMPACT_SQL = f"""{sql.WITH_VIEWS}, matched AS (
    SELECT dropped.*, (
        SELECT min(nivel) FROM rules other
        WHERE other <> dropped AND codigo = left(cnae_principal, if(tipo = 'classe', 4, 2))
    ) AS remaining
    FROM rules dropped
    JOIN establishments ON codigo = left(cnae_principal, if(tipo = 'classe', 4, 2))
    WHERE {sql.ACTIVE_NORMAL}
)
SELECT nivel, tipo, codigo, count(matched.codigo) AS n_matched,
       count(*) FILTER (WHERE nivel = 'alta' AND remaining = 'media') AS n_lowered,
       count(matched.codigo) FILTER (WHERE remaining IS NULL) AS n_lost
FROM rules LEFT JOIN matched USING (nivel, tipo, codigo) GROUP BY ALL
"""


def input_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the usable rules and the valid IDs in each list."""
    inputs = Inputs(spark, folder)
    return enrichment.input_summary(inputs["sector_rules"], inputs["list_entries"])


INPUT_SUMMARY_SQL = f"""{sql.WITH_VIEWS}
SELECT 'rule' AS kind, name, (SELECT count(*) FROM rules WHERE nivel || '/' || tipo = name) AS n
FROM (VALUES ('alta/divisao'), ('alta/classe'), ('media/divisao')) kinds(name)
UNION ALL
SELECT 'list', lista, count(DISTINCT id) FROM entries GROUP BY lista
"""


def id_list_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each list file's detected layout and its counts of skipped and invalid lines."""
    lines = Inputs(spark, folder)["list_lines"]
    layouts = id_lists.detect_layouts(lines.filter("line_no = 1"))
    return id_lists.parse_lines(lines, layouts).load_report()


ID_LIST_LOAD_REPORT_SQL = f"""{sql.WITH_DOWNLOADS}
SELECT file_name, delimiter, key_position, count(skipped) AS data_lines,
       count(*) FILTER (WHERE skipped) AS skipped_lines,
       count(*) FILTER (WHERE NOT skipped AND id IS NULL) AS invalid_lines,
       count(DISTINCT id) FILTER (WHERE NOT skipped) AS valid_ids
FROM layouts LEFT JOIN records USING (file_name) GROUP BY ALL
"""
