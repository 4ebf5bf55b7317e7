"""Jobs that ingest and audit the list files downloaded from publishers."""

import logging
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from firmscope.functions.columns import ColumnOrName
from firmscope.operators.joins import lookup
from firmscope.sources.id_lists import Paths, log_per_file, read_csv_files
from firmscope.storage.scratch import materialize

logger = logging.getLogger(__name__)


def ingest_lists(
    spark: SparkSession, paths: Paths, list_name: Column | None = None
) -> DataFrame:
    """Return each list's distinct valid IDs, with their ``key_column`` and record count.

    ``list_name`` is an expression that derives the list name from ``file_name``; it defaults to
    the file's parent folder. Logs the key columns and ID counts of each list.
    """
    downloads = read_csv_files(spark, paths)
    parent_folder = regexp_extract("file_name", "([^/]*)/[^/]*$", 1)
    key_columns_df = downloads.layouts.select("file_name", "key_column")
    ids_df = materialize(
        lookup(downloads.entries(), "file_name", key_columns_df, on="file_name")
        .groupBy(
            (parent_folder if list_name is None else list_name).alias("lista"), "cnpj"
        )
        .agg(
            F.min("key_column").alias("key_column"),
            F.sum("n_records").alias("n_records"),
        )
    )
    for name, key, id_count in sorted(
        ids_df.groupBy("lista", "key_column").count().collect()
    ):
        logger.info("%s: %d valid IDs from column %r", name, id_count, key)
    return ids_df


def audit_key_columns(
    spark: SparkSession,
    paths: Paths,
    group_by: ColumnOrName = "file_name",
    one_record_per_line: bool = False,
) -> DataFrame:
    """Count valid IDs per file and column, and warn if any column has more than the key column.

    Files with the same ``group_by`` value are treated as parts of one download.
    """
    downloads = read_csv_files(spark, paths, one_record_per_line=one_record_per_line)
    audit_df = materialize(downloads.audit_columns(group_by))
    better_keys = defaultdict(list)
    for row in sorted(audit_df.filter("better_than_key").collect()):
        better_keys[row.file_name].append(row.column_name)
    template = "{} has more valid IDs in {} than in the column taken as its key"
    log_per_file(
        logging.WARNING, [template.format(*item) for item in better_keys.items()]
    )
    return audit_df
