"""Reports on market structure."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import markets, sketches
from firmscope.queries.inputs import SNAPSHOT_DATE, Inputs


def local_niches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the location quotient for each municipality and activity division."""
    return markets.compute_location_quotients(Inputs(spark, folder).registry)


LOCAL_NICHES_SQL = """
SELECT *, n * sum(n) OVER ()
          / (sum(n) OVER (PARTITION BY municipio_nome) * sum(n) OVER (PARTITION BY divisao))
          AS quotient
FROM (
    SELECT municipio_nome, left(cnae_principal, 2) AS divisao, count(*) AS n
    FROM establishments
    WHERE situacao = 'Ativa' AND municipio_nome IS NOT NULL
      AND regexp_full_match(cnae_principal, '[0-9]{7}')
    GROUP BY ALL
)
"""


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-, three- and five-year survival rates by opening year and tax regime."""
    return markets.cohort_survival(Inputs(spark, folder).registry, SNAPSHOT_DATE)


COHORT_SURVIVAL_SQL = f"""
SELECT year(data_abertura)::INT AS ano, regime_tributario, years, count(*) AS n_observed,
       count(*) FILTER (WHERE situacao = 'Ativa' OR data_situacao > data_abertura + 365 * years)
           AS n_survived,
       n_survived / n_observed AS survival
FROM (SELECT *, unnest([1, 3, 5]) AS years FROM establishments)
WHERE year(data_abertura) >= 1990 AND (situacao = 'Ativa' OR data_situacao >= data_abertura)
  AND data_abertura + 365 * years <= DATE '{SNAPSHOT_DATE}'
GROUP BY ano, regime_tributario, years
"""


def approx_company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active company counts by municipality and tax regime, with subtotals."""
    return sketches.company_counts(Inputs(spark, folder).registry)


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate share capital quantiles by tax regime and size class."""
    return sketches.capital_quantiles(Inputs(spark, folder).registry)
