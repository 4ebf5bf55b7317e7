"""Input fingerprints that distinguish a job replay from a different run with the same name."""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from firmscope.operators.joins import union_all

# Name of the fingerprint file in an output directory. Spark's readers ignore it.
INPUTS_FILE = "_inputs"


def fingerprint(*inputs: object) -> str:
    """Return a short digest of DataFrames and settings, ignoring row order and partitioning.

    The DataFrames are scanned once, in a single job.
    """
    tables = {index: df for index, df in enumerate(inputs) if isinstance(df, DataFrame)}
    checksums = (
        sorted(union_all(map(_compute_checksum, tables, tables.values())).collect())
        if tables
        else []
    )
    metadata = [
        value.dtypes if index in tables else value for index, value in enumerate(inputs)
    ]
    return "f" + sha256(repr((metadata, checksums)).encode()).hexdigest()[:23]


def list_file_metadata(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List each file's path, size and modification time as a proxy for tables too large to hash."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime")


def _compute_checksum(place: int, df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38,0)")
    return df.agg(lit(place), count("*"), F.sum(row_hash)).toDF(
        "place", "rows", "checksum"
    )
