"""Reports that train a model and score the registry with it."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.models import propensity, revenue, sections, segments
from firmscope.queries.inputs import SNAPSHOT_DATE, Inputs


def predict_actual_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each establishment's probability of exceeding the presumed-profit revenue limit."""
    inputs = Inputs(spark, folder)
    return propensity.predict_actual_profit(inputs.registry, inputs["revenues"])


def estimate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the annual revenue of each establishment."""
    inputs = Inputs(spark, folder)
    return revenue.estimate_revenue(inputs.registry, inputs["revenues"])


def beneficiary_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Score Normal-regime establishments by similarity to current incentive beneficiaries."""
    inputs = Inputs(spark, folder)
    return propensity.score_beneficiary_lookalikes(
        inputs.registry, inputs["list_entries"], inputs["sector_rules"]
    )


def predict_section_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each establishment's activity section from its legal name."""
    inputs = Inputs(spark, folder)
    return sections.predict_sections(inputs.registry, inputs["activities"])


def segment_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active establishments into eight segments by capital, debt, partner count and age."""
    output_columns = ["cnpj", "capital_social", "divida", "qtd_socios", "data_abertura"]
    segmented = segments.segment_establishments(
        Inputs(spark, folder).registry, SNAPSHOT_DATE
    )
    return segmented.select(*output_columns, "segment")
