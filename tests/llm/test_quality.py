"""Tests for pairwise quality ranking and quantile thresholding. The noisy texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmscope.llm import queries
from firmscope.llm.quality import (
    STRENGTH_LIMIT,
    fit_ranker,
    pairs_from_labels,
    rank_texts,
    extract_text_features,
    threshold_by_quantile,
)
from firmscope.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, to_arrow_table, generate_text
from tests.support import collect_multiset, collect_by_key


def generate_noisy_text(seed, noise_level):
    """Generate text with symbols appended to ``noise_level`` out of every four words."""
    words = generate_text(seed).split(" ")
    return " ".join(
        word + "#$%" * (n % 4 < noise_level) for n, word in enumerate(words)
    )


@pytest.fixture
def preferences(spark):
    return lambda pairs: spark.createDataFrame(
        pairs, "better long, worse long"
    ).coalesce(1)


def test_ranker_learns_total_order_from_adjacent_pairs(documents, preferences):
    texts = [generate_noisy_text(n, n % 4) for n in range(200)]
    pairs = [(n, n + 1) for n in range(199) if n % 4 < 3]
    ranker = fit_ranker(documents(enumerate(texts)), preferences(pairs), penalty=0.1)
    unseen_docs = documents(
        (level, generate_noisy_text(f"new{level}", level)) for level in range(4)
    )
    strengths = collect_by_key(rank_texts(unseen_docs, ranker), "doc_id", "strength")
    assert strengths[0] > strengths[1] > strengths[2] > strengths[3]

    features = extract_text_features(pa.array(texts))
    feature_diffs = np.array(
        [features[better] - features[worse] for better, worse in pairs]
    )
    log_likelihood_gradient = (
        1 / (1 + np.exp(feature_diffs @ ranker.weights))
    ) @ feature_diffs
    assert log_likelihood_gradient == pytest.approx(0.1 * ranker.weights, abs=0.01)


def test_pairs_from_labels_are_bounded_and_cover_all_sampled_documents(spark):
    rows = [(n, int(n % 10 == 0)) for n in range(300)] + [
        (None, 1),
        (900, None),
        (901, 7),
    ]
    labels_df = spark.createDataFrame(to_arrow_table("labels", rows * 2))
    pairs = collect_multiset(pairs_from_labels(labels_df, sample_size=60, partners=2))
    better_counts, worse_counts = (
        Counter(doc_ids) for doc_ids in zip(*pairs.elements())
    )
    assert set(better_counts) == set(range(0, 300, 10)) and not any(
        n % 10 == 0 for n in worse_counts
    )
    assert (len(worse_counts), set(worse_counts.values()), set(pairs.values())) == (
        60,
        {2},
        {1},
    )


@pytest.mark.parametrize(
    ("quantile", "failing"), [(0, 0), (0.25, 20), (0.3, 30), (1, 100)]
)
def test_quantile_threshold_is_exact_and_includes_ties(spark, quantile, failing):
    ranked_df = spark.range(100, numPartitions=3).selectExpr(
        "double(id % 10) AS strength"
    )
    assert (
        threshold_by_quantile(ranked_df, quantile).filter("quality_score < 0.5").count()
        == failing
    )


def test_predicts_held_out_labels(spark, generated):
    labels_df = read_corpus(spark, generated, "labels")
    predictions_df = (
        queries.quality_scores(spark, generated)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = predictions_df.collect()
    positive_scores, negative_scores = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.98
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )


def test_handles_edge_case_rows(odd_docs, preferences):
    ranker = fit_ranker(
        odd_docs, preferences([(5, 4), (5, 4), (6, 1), (8, 8), (None, 2), (99, 3)])
    )
    ranked_df = rank_texts(odd_docs, ranker)
    assert ranked_df.columns == odd_docs.columns
    blank_doc_ids = collect_multiset(
        ranked_df.filter(f"strength = {-STRENGTH_LIMIT}"), "doc_id"
    )
    assert blank_doc_ids == {(doc_id,): 1 for doc_id in (1, 2, 3, None)}
    scored_df = threshold_by_quantile(ranked_df, 0.5).filter(
        "quality_score BETWEEN 0 AND 1"
    )
    assert scored_df.count() == len(EDGE_CASE_ROWS)


def test_ranker_without_training_pairs_assigns_zero_strength(documents, preferences):
    docs = documents([(1, generate_text(1)), (2, generate_noisy_text(2, 3))])
    assert collect_multiset(
        rank_texts(docs, fit_ranker(docs, preferences([]))), "strength"
    ) == {(0.0,): 2}
