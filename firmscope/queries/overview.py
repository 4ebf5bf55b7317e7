"""Queries for the individual overview panels and the published overview document."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import MARKER_LABELS
from firmscope.operators import overview
from firmscope.operators.overview_document import flatten_overview_document
from firmscope.plans.publish import run_overview
from firmscope.queries.debt import DEBT_TOTALS_SQL, TOP_DEBTORS_SQL
from firmscope.queries.inputs import SNAPSHOT_DATE, Inputs, new_output_path
from firmscope.sources.tables import table_path

_ACTIVE = "establishments WHERE situacao = 'Ativa'"


def _breakdown_sql(column: str, alias: str, from_clause: str) -> str:
    return f"""
        SELECT {column} AS {alias}, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS total,
               row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS position
        FROM {from_clause} GROUP BY {column}"""


def _ranking_sql(column: str, alias: str, k: int) -> str:
    breakdown = _breakdown_sql(column, alias, _ACTIVE)
    return f"SELECT position, {alias}, n FROM ({breakdown}) WHERE position <= {k}"


def registry_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and active establishment counts."""
    return overview.registry_totals(Inputs(spark, folder).registry)


REGISTRY_TOTALS_SQL = f"""
SELECT count(*) AS total, (SELECT count(*) FROM {_ACTIVE}) AS total_ativas FROM establishments
"""


def count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments by registration status."""
    return overview.count_by_status(Inputs(spark, folder).registry)


COUNT_BY_STATUS_SQL = _breakdown_sql("situacao", "situacao", "establishments")


def count_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments by tax regime."""
    return overview.count_by_regime(Inputs(spark, folder).registry)


COUNT_BY_REGIME_SQL = _breakdown_sql("regime_tributario", "regime", _ACTIVE)


def count_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments by size class."""
    return overview.count_by_size(Inputs(spark, folder).registry)


COUNT_BY_SIZE_SQL = _breakdown_sql("porte", "porte", _ACTIVE)


def regime_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments by tax regime and size class, with subtotals and a total."""
    return overview.regime_by_size(Inputs(spark, folder).registry)


REGIME_BY_SIZE_SQL = f"""
SELECT ['cell', 'regime', 'porte', 'total'][grouping(regime_tributario, porte) + 1] AS scope,
       regime_tributario AS regime, porte, count(*) AS n
FROM {_ACTIVE} GROUP BY CUBE (regime_tributario, porte)
"""


def openings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments opened in each year since 1990."""
    return overview.openings_by_year(Inputs(spark, folder).registry)


OPENINGS_BY_YEAR_SQL = """
SELECT year(data_abertura)::INT AS ano, count(*) AS n
FROM establishments WHERE data_abertura >= DATE '1990-01-01' GROUP BY ano
"""


def capital_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count active establishments in five share capital buckets."""
    return overview.capital_histogram(Inputs(spark, folder).registry)


CAPITAL_HISTOGRAM_SQL = f"""
SELECT CASE WHEN coalesce(capital_social, 0) <= 10000 THEN 'Ate 10 mil'
            WHEN capital_social <= 100000 THEN '10 mil - 100 mil'
            WHEN capital_social <= 1000000 THEN '100 mil - 1 mi'
            WHEN capital_social <= 10000000 THEN '1 mi - 10 mi'
            ELSE 'Acima de 10 mi' END AS faixa, count(*) AS n
FROM {_ACTIVE} GROUP BY faixa
"""


def marker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count establishments flagged with each of the seven public-register markers."""
    return overview.marker_counts(Inputs(spark, folder).registry)


MARKER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS marker, count(*) AS n FROM establishments WHERE {flag}"
    for flag, label in MARKER_LABELS.items()
)


def top_legal_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 legal forms by active establishment count."""
    return overview.top_legal_forms(Inputs(spark, folder).registry)


TOP_LEGAL_FORMS_SQL = _ranking_sql("natureza", "natureza", 15)


def top_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 activities by active establishment count."""
    inputs = Inputs(spark, folder)
    return overview.top_activities(inputs.registry, inputs["activities"])


TOP_ACTIVITIES_SQL = f"""
SELECT position, cnae_principal, descricao, n
FROM ({_ranking_sql("cnae_principal", "cnae_principal", 30)})
LEFT JOIN activities ON codigo = cnae_principal
"""


def top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 municipalities by active establishment count."""
    return overview.top_municipalities(Inputs(spark, folder).registry)


TOP_MUNICIPALITIES_SQL = _ranking_sql("municipio_nome", "municipio", 30)


def overview_document(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the overview JSON document, read it back and flatten it to one row per metric."""
    paths = table_path(folder, "establishments"), table_path(folder, "activities")
    document = run_overview(
        spark, *paths, new_output_path(spark, "overview.json"), SNAPSHOT_DATE
    )
    return flatten_overview_document(document)


OVERVIEW_DOCUMENT_SQL = f"""
SELECT panel, label, label2, valor::DECIMAL(28, 2) AS valor
FROM (
    SELECT 'regime_x_porte', regime, porte, n FROM ({REGIME_BY_SIZE_SQL}) WHERE scope = 'cell'
    UNION ALL SELECT 'total', NULL, NULL, total FROM ({REGISTRY_TOTALS_SQL})
    UNION ALL SELECT 'total_ativas', NULL, NULL, total_ativas FROM ({REGISTRY_TOTALS_SQL})
    UNION ALL SELECT 'por_situacao', situacao, NULL, n FROM ({COUNT_BY_STATUS_SQL})
    UNION ALL SELECT 'por_regime', regime, NULL, n FROM ({COUNT_BY_REGIME_SQL})
    UNION ALL SELECT 'por_porte', porte, NULL, n FROM ({COUNT_BY_SIZE_SQL})
    UNION ALL SELECT 'por_natureza', natureza, NULL, n FROM ({TOP_LEGAL_FORMS_SQL})
    UNION ALL SELECT 'top_cnae', cnae_principal, NULL, n FROM ({TOP_ACTIVITIES_SQL})
    UNION ALL SELECT 'top_municipio', municipio, NULL, n FROM ({TOP_MUNICIPALITIES_SQL})
    UNION ALL SELECT 'por_ano', ano::VARCHAR, NULL, n FROM ({OPENINGS_BY_YEAR_SQL})
    UNION ALL SELECT 'capital_buckets', faixa, NULL, n FROM ({CAPITAL_HISTOGRAM_SQL})
    UNION ALL SELECT 'flags', marker, NULL, n FROM ({MARKER_COUNTS_SQL})
    UNION ALL SELECT 'pgfn', name, NULL, value FROM (UNPIVOT ({DEBT_TOTALS_SQL}) ON COLUMNS(*))
    UNION ALL SELECT 'pgfn_top', cnpj, NULL, divida FROM ({TOP_DEBTORS_SQL})
) figures(panel, label, label2, valor)
"""
