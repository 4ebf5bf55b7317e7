"""User-facing outputs: the overview document and CSV exports of search results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from firmscope.domain import MARKER_LABELS
from firmscope.operators.debt import DEBT_COLUMNS
from firmscope.operators.explorer import SearchFilters, explore
from firmscope.operators.overview_document import overview_document
from firmscope.sources.tables import (
    CORE_COLUMNS,
    read_with_schema,
    read_registry,
    cast_money_to_decimal,
)
from firmscope.storage.files import validate_output_path, write_text_file
from firmscope.storage.sinks import write_csv

OVERVIEW_COLUMNS = (
    *CORE_COLUMNS,
    *("razao_social", "natureza", "municipio_nome", "data_abertura"),
    *DEBT_COLUMNS,
    *MARKER_LABELS,
)

# Default export columns: identification, size and contact details.
EXPORT_COLUMNS = (
    "cnpj",
    "razao_social",
    "cnae_principal",
    "municipio_nome",
    "porte",
    "capital_social",
    "data_abertura",
    "telefone",
    "email",
    "divida",
)


def write_overview(
    registry: DataFrame, activities: DataFrame, path: str, as_of: date
) -> DataFrame:
    """Write the overview as a single JSON file of a few kilobytes, and read it back."""
    spark = registry.sparkSession
    document = overview_document(cast_money_to_decimal(registry), activities, as_of)
    (json_text,) = document.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).first()
    write_text_file(spark, path, json_text + "\n")
    return spark.read.schema(document.schema).json(path)


def run_overview(
    spark: SparkSession,
    registry_path: str,
    activities_path: str,
    output_path: str,
    as_of: date,
) -> DataFrame:
    """Publish the overview of the registry at ``registry_path``."""
    validate_output_path(spark, output_path, [registry_path, activities_path])
    registry = read_registry(
        spark, registry_path, required=dict.fromkeys(OVERVIEW_COLUMNS)
    )
    activities = read_with_schema(spark, "activities", activities_path)
    return write_overview(registry, activities, output_path, as_of)


def export_csv(
    df: DataFrame,
    filters: SearchFilters,
    path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Export all rows that match the search filters to CSV, and read the export back."""
    return write_csv(explore(df, filters).select(*columns), path)
