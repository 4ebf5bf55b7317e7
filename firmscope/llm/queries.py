"""Predefined reports over a corpus folder, each a function of ``(spark, folder)``.

Each report applies one operator with its default parameters to all documents. Reports that train a
model hold out one fold, so the model can be evaluated from the report itself. The SQL constants are
DuckDB reference queries for the parts of each result that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from firmscope.llm import language, language_model, pieces, quality, toxicity
from firmscope.llm.decontamination import find_contamination
from firmscope.llm.exact_dedup import DedupStream
from firmscope.llm.license_rules import BASE_PHRASES
from firmscope.llm.licenses import RULES, scan_licenses
from firmscope.llm.simhash import near_duplicate_groups
from firmscope.llm.tables import read_corpus, split_by_id
from firmscope.sources.tables import table_path
from firmscope.storage.scratch import create_scratch_dir


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, score margin and low-margin rejection flag."""
    docs = read_corpus(spark, folder)
    is_train, is_held_out = split_by_id(folds=4, held_out_fold=2)
    dictionaries = language.train_dictionaries(docs.filter(is_train))
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        is_held_out,
        "lang_pred",
        col("lang_margin").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    stream = DedupStream(
        spark, table_path(folder, "documents"), create_scratch_dir(spark)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        stream.start()
        .result()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the exact unigram and Bloom filter models."""
    docs = read_corpus(spark, folder)
    is_train, is_held_out = split_by_id(folds=10, held_out_fold=0)
    model = language_model.train_ngram_model(docs.filter(is_train))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


_CRC32_OF_ID = """xor(list_reduce(
    [ascii(digit)::BIGINT FOR digit IN split(doc_id::VARCHAR, '')],
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
    4294967295), 4294967295)"""

UNIGRAM_SCORES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_CRC32_OF_ID} % 10 AS fold,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT row, doc_id, fold,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE fold != 0 GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, coalesce(fold = 0, false) AS held_out, count(*) AS n_tokens, count(c) AS n_known,
       n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, fold, n
"""


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_corpus(spark, folder)
    return pieces.encode(docs, pieces.default_model_path(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses alongside the matches for the three baseline phrases.

    ``labels`` includes both, while ``licenses`` includes only the accepted detections.
    """
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if (rule.label, rule.keywords, rule.pattern) in BASE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scan_licenses(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        _listed(base_matches["label"]).alias("base_labels"),
        _listed(concat(base_matches["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
        _listed(col("licenses")).alias("licenses"),
    )


LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row
    FROM documents
), places AS (
    SELECT row, generate_subscripts(words, 1) - 1 AS start, unnest(words) AS first,
           unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM texts
), phrases AS (
    SELECT row, start, CASE WHEN first = 'general' THEN 'gpl' ELSE first END AS label
    FROM places
    WHERE first IN ('mit', 'apache') AND second = 'license'
       OR first = 'general' AND second = 'public' AND third = 'license'
)
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row, doc_id, len(words) AS n_words FROM texts) LEFT JOIN phrases USING (row)
GROUP BY row, doc_id, n_words
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade documents from 0 (harmless) to 2 (severe) with a model trained on ``labels.toxic``."""
    docs = read_corpus(spark, folder)
    labels = read_corpus(spark, folder, "labels")
    is_train, is_held_out = split_by_id(folds=10, held_out_fold=3)
    grades = labels.filter(is_train).withColumnRenamed("toxic", "grade")
    model = toxicity.fit_severity(
        toxicity.grade_by_markers(toxicity.sample_examples(docs, grades))
    )
    return toxicity.score_severity(docs, model).select(
        "doc_id",
        is_held_out,
        (col("severity_grade") > 0).alias("toxic"),
        col("toxicity").alias("score"),
        "severity_grade",
        "expected_severity",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, rejecting the same fraction that ``labels.quality`` marks as bad."""
    docs = read_corpus(spark, folder)
    is_train, is_held_out = split_by_id(folds=3, held_out_fold=1)
    labels = (
        read_corpus(spark, folder, "labels")
        .filter(is_train)
        .filter("quality IN (0, 1)")
    )
    ranker = quality.fit_ranker(docs, quality.pairs_from_labels(labels))
    (negative_fraction,) = labels.selectExpr("coalesce(avg(1 - quality), 0)").first()
    ranked = quality.rank_texts(docs, ranker).select("doc_id", "strength")
    return quality.threshold_by_quantile(ranked, negative_fraction).select(
        "doc_id",
        is_held_out,
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
        "strength",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _listed(labels: Column) -> Column:
    return concat_ws(",", array_sort(array_distinct(labels)))
