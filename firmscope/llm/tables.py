"""Corpus table schemas, loading and train/holdout splitting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from firmscope.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(corpus_dir, name))


def split_by_id(folds: int, held_out_fold: int) -> tuple[Column, Column]:
    """Return the training and ``held_out`` predicates, assigning folds by CRC-32 of ``doc_id``.

    Rows with a null ID match neither predicate.
    """
    fold = crc32(col("doc_id").cast("string")) % folds
    return fold != held_out_fold, fold.eqNullSafe(held_out_fold).alias("held_out")
