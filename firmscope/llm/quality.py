"""Document quality scoring with a Bradley-Terry ranking model.

Each text has a strength, a linear function of its features. Text A is preferred over text B with
probability sigmoid(strength(A) - strength(B)), so the weights are fitted by minimizing logistic
loss on the feature differences of preference pairs. Pairs determine a ranking but no decision
threshold, which is set at a quantile of the corpus's strengths.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    exp,
    explode,
    expr,
)

from firmscope.llm.batches import to_utf8_bytes, map_texts
from firmscope.llm.fitting import minimize, sigmoid
from firmscope.llm.frames import bounded_sample
from firmscope.storage.scratch import held_briefly, materialize

# Each ratio is expanded into hinge features at these knots, so small values need not be penalized.
KNOTS = np.array([0.0, 0.05, 0.15, 0.3, 0.5])

# Strengths are clipped and rounded to bound the size of their exact histogram.
STRENGTH_LIMIT, STRENGTH_DECIMALS = 100.0, 3

_CHARACTER_CLASSES = [
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        string.punctuation.translate(str.maketrans("", "", ".,")),
    )
]


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature from ``extract_text_features``."""

    weights: np.ndarray


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of character class, repetition and length features per text."""
    ratios, lengths = map(
        np.array, zip(*map(_compute_text_stats, to_utf8_bytes(texts)))
    )
    hinge_features = np.maximum(ratios[:, :, None] - KNOTS, 0).reshape(len(texts), -1)
    return np.hstack([hinge_features, np.log1p(lengths) / 10])


def pairs_from_labels(
    labels: DataFrame, sample_size: int = 5000, partners: int = 4
) -> DataFrame:
    """Build (``better``, ``worse``) preference pairs from ``doc_id`` and a 0/1 ``quality`` label.

    Up to ``sample_size`` documents are sampled per class. Each positive is paired with enough
    negatives to give every document ``partners`` pairs. Rows with other labels or nulls are
    dropped.
    """
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter("quality IN (0, 1)")
    )
    sample = materialize(bounded_sample(valid_labels, sample_size, ["quality"]))
    n_pos, n_neg = sample.selectExpr(
        "count_if(quality = 1)", "count_if(quality = 0)"
    ).first()
    fanout = partners * math.ceil(max(n_neg, 1) / max(n_pos, 1))
    neg_indices = expr(
        f"transform(sequence(1, {fanout}), n -> (draw * {fanout} + n) % {max(n_neg, 1)})"
    )
    better = sample.filter("quality = 1").select(
        col("doc_id").alias("better"),
        explode(array_distinct(neg_indices)).alias("draw"),
    )
    worse = sample.filter("quality = 0").selectExpr("doc_id AS worse", "draw")
    return better.join(broadcast(worse), "draw").drop("draw")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 0.02,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct (``better``, ``worse``) ID pairs.

    Pairs with a null or unknown ID are ignored. If an ID has several texts, only one is used.
    With no pairs, the model assigns the same strength to all texts.
    """
    pairs = bounded_sample(preferences.select("better", "worse").dropna(), max_pairs)
    vectors = map_texts(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    with held_briefly(pairs) as pairs:
        ids = pairs.select(explode(array("better", "worse")).alias("doc_id"))
        paired_docs = docs.select("doc_id", "text").join(
            broadcast(ids), "doc_id", "left_semi"
        )
        features = paired_docs.select("doc_id", vectors.alias("features")).groupBy(
            "doc_id"
        )
        features = features.agg(F.min("features").alias("features")).toArrow()
        pairs = pairs.toArrow().sort_by("draw")
    n_features = extract_text_features(pa.array([""])).shape[1]
    matrix = pc.list_flatten(features["features"]).to_numpy().reshape(-1, n_features)
    indices = {
        side: pc.index_in(pairs[side], features["doc_id"])
        for side in ("better", "worse")
    }
    better, worse = (side.to_numpy() for side in pa.table(indices).drop_null().columns)
    differences = matrix[better] - matrix[worse]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = differences @ weights
        loss = np.logaddexp(0, -margins).sum() + penalty * weights @ weights / 2
        return loss, penalty * weights - sigmoid(-margins) @ differences

    return Ranker(minimize(loss_and_gradient, np.zeros(n_features)))


def rank_texts(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Score the full ``text`` of each row, adding or replacing the ``strength`` column.

    The score depends only on the text. Null or blank text gets the minimum strength.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        is_blank = [not text.strip() for text in to_utf8_bytes(texts)]
        strengths = np.where(
            is_blank, -np.inf, extract_text_features(texts) @ ranker.weights
        )
        return pa.array(
            strengths.clip(-STRENGTH_LIMIT, STRENGTH_LIMIT).round(STRENGTH_DECIMALS)
        )

    return docs.withColumn("strength", map_texts(score_batch, "double"))


def threshold_by_quantile(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add or replace ``quality_score``, the probability of outranking a text at the threshold.

    The threshold is the exact ``quantile`` of ``strength`` over all rows, including duplicates, so
    at most that fraction scores below 0.5. Rows equal to the threshold pass. ``ranked`` is
    materialized because it is read twice, so drop unneeded columns first.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must be between 0 and 1")
    materialized = materialize(ranked)
    histogram = materialized.groupBy("strength").count().toArrow().sort_by("strength")
    counts = histogram["count"].to_numpy()
    passing = histogram["strength"].to_numpy()[
        np.cumsum(counts) > quantile * counts.sum()
    ]
    threshold = float(passing.min(initial=STRENGTH_LIMIT + 1))
    return materialized.withColumn(
        "quality_score", 1 / (1 + exp(threshold - col("strength")))
    )


def _compute_text_stats(text: bytes) -> tuple[list[float], list[float]]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    size = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    ratios = [
        (len(text) - len(text.translate(None, chars))) / size
        for chars in _CHARACTER_CLASSES
    ]
    ratios += [
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - math.log1p(len(set(words))) / math.log1p(n_words),
        (len(lines) - len(set(lines))) / n_lines,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / size,
        sum(line[-1] not in b'.?!"' for line in lines) / n_lines,
    ]
    return ratios, [len(words), size / n_words, len(words) / n_lines]
