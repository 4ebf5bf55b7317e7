"""Parquet and CSV sinks. Each writer returns a DataFrame read back from its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmscope.storage.files import publishing

# Semicolon-delimited UTF-8 with quotes escaped by doubling, as Brazilian spreadsheets expect.
CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet. Fails if ``path`` exists, so inputs are never overwritten."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in parallel to a new directory of CSV files, each with a header."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.csv(staging_path, emptyValue="", **CSV_OPTIONS)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV in the export dialect. Without a schema, all columns are strings.

    Quoted fields may span multiple lines. Empty fields are read as null.
    """
    return spark.read.csv(path, schema=schema, multiLine=True, **CSV_OPTIONS)
