"""Readers for the Parquet input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, NumericType

from firmscope.sources.schemas import SCHEMAS

# Registry columns required for matching, classification and scoring.
CORE_COLUMNS = (
    "cnpj",
    "cnae_principal",
    "regime_tributario",
    "situacao",
    "porte",
    "capital_social",
    "flag_pgfn",
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table in an input directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Lazily read an input table with its declared schema, without opening any files yet."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``.

    Checks for missing columns first. Spark would otherwise fill them with nulls, and a job given
    the wrong path would publish a result with no matches.
    """
    actual_columns = spark.read.parquet(path).columns
    missing = [column for column in SCHEMAS[name].names if column not in actual_columns]
    if missing:
        raise SchemaError(
            f"{path} does not hold {name}: no column {', '.join(missing)}"
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_registry(
    spark: SparkSession, path: str, required: Iterable[str] = CORE_COLUMNS
) -> DataFrame:
    """Read all columns of a raw or enriched registry after validating the required ones.

    Numeric columns may have any numeric type, but a code stored as a number is rejected because
    it has lost its leading zeros.
    """
    registry = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in registry.schema}
    errors = []
    for name in required:
        expected = SCHEMAS["establishments"][name].dataType
        allowed_type = (
            NumericType if isinstance(expected, NumericType) else type(expected)
        )
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], allowed_type):
            actual = actual_types[name].simpleString()
            errors.append(f"{name} is {actual} instead of {expected.simpleString()}")
    if errors:
        raise SchemaError(f"{path} is not a usable registry: {'; '.join(errors)}")
    return registry


def cast_money_to_decimal(registry: DataFrame) -> DataFrame:
    """Cast floating-point monetary columns to decimal to avoid rounding errors in sums."""
    float_columns = {
        name for name, dtype in registry.dtypes if dtype in ("float", "double")
    }
    return registry.withColumns(
        {
            field.name: col(field.name).try_cast(field.dataType)
            for field in SCHEMAS["establishments"]
            if isinstance(field.dataType, DecimalType) and field.name in float_columns
        }
    )
