"""Test the Bloom filter against exact counts and the n-gram model against a Python reference."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from firmscope.llm import language_model, queries
from firmscope.llm.bloom import (
    LogFrequencyFilter,
    Quantizer,
    build_shard,
    get_shard_ids,
)
from firmscope.llm.language_model import DOUBT, TRUST, score_texts, train_ngram_model
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, collect_by_key

TRAINING_TEXTS = [
    *(generate_text(n, 40) for n in range(60)),
    "",
    None,
    "a b a b a b",
    "a b a b a b",
]
EVAL_TEXTS = [*TRAINING_TEXTS[-8:], generate_text("new"), "never seen", "A  B\tA"]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def brute_force_log_probs(order):
    """Return each evaluation text's log10 probability, quantizing exact counts like the filter."""
    counts = Counter()
    for text in TRAINING_TEXTS:
        tokens = [None, *tokenize(text)]
        for stop in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[stop - n : stop]) for n in range(1, min(order, stop) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_quantized_count(ngram):
        count = counts[tuple(ngram)]
        return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2

    def interpolate_prob(prefix):
        prob = (get_quantized_count(prefix[-1:]) + 0.1) / (
            sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        )
        for n in range(2, min(order, len(prefix)) + 1):
            if context_count := get_quantized_count(prefix[-n:-1]):
                weight = TRUST * context_count / (context_count + DOUBT)
                prob = (
                    weight * get_quantized_count(prefix[-n:]) / context_count
                    + (1 - weight) * prob
                )
        return prob

    scores = {}
    for doc_id, text in enumerate(EVAL_TEXTS):
        tokens = [None, *tokenize(text)]
        stops = range(2, len(tokens) + 1)
        scores[doc_id] = sum(
            math.log10(interpolate_prob(tokens[:stop])) for stop in stops
        )
    return scores


@pytest.mark.parametrize("base", [2, 5])
def test_filter_never_underestimates_and_rarely_overestimates_counts(base):
    rng = np.random.default_rng(1)
    quantizer = Quantizer(base)
    keys = rng.integers(0, 1 << 64, 60_000, np.uint64)
    counts = rng.zipf(1.6, len(keys)).clip(max=1 << 40) * (np.arange(len(keys)) % 2)
    levels = quantizer.levels(counts)
    shard_ids = get_shard_ids(keys, 3)
    shard_bits = {
        n: build_shard(keys[shard_ids == n], levels[shard_ids == n], 10)
        for n in range(3)
    }
    estimated = LogFrequencyFilter(shard_bits, 3, quantizer).counts(keys)
    quantized = quantizer.counts(levels)
    assert (counts / base <= quantized).all() and (quantized <= counts * base).all()
    assert (estimated >= quantized).all() and (estimated > quantized).mean() < 0.025


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_filter_matches_brute_force_scores(documents, order):
    model = train_ngram_model(
        documents(enumerate(TRAINING_TEXTS)), order, bits_per_entry=4000
    )
    scores = collect_by_key(
        score_texts(documents(enumerate(EVAL_TEXTS)), model), "doc_id", "score"
    )
    assert scores == pytest.approx(brute_force_log_probs(order))


def test_sharded_scoring_matches_broadcast_scoring(documents, monkeypatch):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 500)
    model = train_ngram_model(documents(enumerate(TRAINING_TEXTS)), 3)
    docs = documents(enumerate(EVAL_TEXTS))
    assert model.shards > 10
    broadcast_rows = sorted(score_texts(docs, model).collect())
    sharded_rows = sorted(
        score_texts(docs, model, max_broadcast_bytes=0, common_words=15).collect()
    )
    assert np.array(sharded_rows) == pytest.approx(np.array(broadcast_rows))


def test_sharded_scoring_handles_edge_case_rows_across_batch_boundaries(
    odd_docs, configure, monkeypatch
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 20_000)
    model = train_ngram_model(odd_docs)
    broadcast_df = score_texts(odd_docs, model)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    sharded_df = score_texts(odd_docs, model, max_broadcast_bytes=0)
    columns = "doc_id", "n_tokens", "score"
    assert collect_multiset(sharded_df, *columns) == collect_multiset(
        broadcast_df, *columns
    )
    assert score_texts(odd_docs.limit(0), model, max_broadcast_bytes=0).collect() == []


def test_scores_block_with_no_matches_in_any_shard(documents):
    model = train_ngram_model(documents([(1, "a b")]))
    model_without_shards = replace(model, filter_shards=model.filter_shards.limit(0))
    scored_df = score_texts(
        documents([(1, "a b")]), model_without_shards, max_broadcast_bytes=-1
    )
    assert scored_df.first().score == pytest.approx(
        3 * math.log10(0.1 / model.smoothed_tokens)
    )


def test_shuffling_words_lowers_model_score_but_not_baseline(documents):
    words = TRAINING_TEXTS[0].split()
    docs = documents(
        [
            (1, TRAINING_TEXTS[0]),
            (2, " ".join(random.Random(1).sample(words, len(words)))),
        ]
    )
    model = train_ngram_model(documents(enumerate(TRAINING_TEXTS)))
    original, shuffled = sorted(score_texts(docs, model).collect())
    assert (
        original.base_score == pytest.approx(shuffled.base_score)
        and original.score > shuffled.score
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, generated):
    held_out_df = queries.language_model_scores(spark, generated).filter("held_out")
    baseline_score, model_score = (
        held_out_df.groupBy().sum("base_score", "score").first()
    )
    assert baseline_score < model_score < 0


def test_handles_edge_case_rows(odd_docs):
    scored_df = score_texts(odd_docs, train_ngram_model(odd_docs)).filter(
        "score BETWEEN -1e9 AND 0"
    )
    expected = Counter(
        (doc_id, *[len(tokenize(text))] * 2) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_multiset(scored_df, "doc_id", "n_tokens", "n_known") == expected


def test_empty_model_treats_all_tokens_as_unknown(documents):
    scored_df = score_texts(documents([(1, "a b")]), train_ngram_model(documents([])))
    assert tuple(scored_df.first()) == pytest.approx((1, 3, 0, 0, 0))
