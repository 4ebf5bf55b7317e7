"""Corpus preprocessing: language identification, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Stages return only the ``documents`` columns; the last one
also adds the token columns. Empty input produces empty output, and rows are never dropped because
of nulls in ``doc_id``, ``lang``, ``source`` or ``n_chars``.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from firmscope.llm import language, pieces
from firmscope.llm.decontamination import drop_contaminated
from firmscope.llm.exact_dedup import drop_exact_duplicates
from firmscope.llm.simhash import drop_near_duplicates
from firmscope.llm.tables import DOCUMENT_COLUMNS, read_corpus
from firmscope.session import create_session
from firmscope.storage.scratch import drop_materialized, materialize
from firmscope.storage.sinks import write_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be identified using dictionaries trained on ``lang``.

    Drops texts that are null, empty, contain no letters or tie between languages. Duplicate rows
    are preserved.
    """
    dictionaries = language.train_dictionaries(docs)
    classified_df = language.identify_language(
        docs.select(*DOCUMENT_COLUMNS), dictionaries
    )
    return classified_df.filter("NOT lang_rejected").select(*DOCUMENT_COLUMNS)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the largest ID. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the row with the smallest ID per cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag, treating null text as empty."""
    model_path = pieces.default_model_path()
    return pieces.encode(
        docs.select(*DOCUMENT_COLUMNS), model_path, round_trip=True
    ).select(
        *DOCUMENT_COLUMNS,
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        expr("decoded = coalesce(text, '') AS lossless"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and released once the
    next stage's output has been written.
    """
    docs = read_corpus(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    write_table(run(create_session(), arguments.corpus), arguments.output)
