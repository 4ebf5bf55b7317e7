"""Toxicity severity scoring with cumulative-link ordinal regression.

The latent score s of a text is the sum of its word weights, which are shared across grades. Ordered
thresholds map the score to a grade: P(grade <= k) = sigmoid(threshold[k] - s). Features are binary
word-presence indicators and are not normalized by text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    size,
    sort_array,
    sqrt,
    when,
)

from firmscope.llm.batches import (
    tokenize_alphanumeric,
    lists,
    map_texts,
    make_struct_array,
)
from firmscope.llm.fitting import minimize, sigmoid
from firmscope.llm.frames import bounded_sample, text_or_empty, expand_struct
from firmscope.storage.scratch import materialize

MAX_GRADES = 16
MAX_WORD_LENGTH = 64
MARKER_PRECISION = 0.8


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ``weights`` for ``words``, and ``thresholds`` between the ascending ``grades``."""

    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def sample_examples(
    docs: DataFrame, grades: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Materialize the ``grade`` and distinct ``words`` of up to ``sample_size`` documents.

    ``grades`` has ``doc_id`` and an integer ``grade`` (0 is non-toxic). Rows with a null in either
    are dropped. Examples are deduplicated, and an ID with several texts uses the first in sort order.
    """
    sample = bounded_sample(grades.select("doc_id", "grade").dropna(), sample_size)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    words = sort_array(map_texts(_distinct_words, "array<string>")).alias("words")
    return materialize(deduplicated.select("grade", words).distinct())


def grade_by_markers(
    examples: DataFrame, severe_from: int = 4, max_features: int = 2048
) -> DataFrame:
    """Assign grade 2 to toxic examples that contain at least ``severe_from`` marker words.

    Markers are those of the ``max_features`` most predictive words that rarely occur in non-toxic
    examples. Use this heuristic when only binary labels are available.
    """
    mean_grades = _select_predictive_words(examples, max_features)
    markers = [word for word, grade in mean_grades.items() if grade >= MARKER_PRECISION]
    is_severe = (col("grade") > 0) & (
        size(_filter_to_vocabulary(markers)) >= severe_from
    )
    return examples.withColumn("grade", when(is_severe, 2).otherwise(col("grade")))


def fit_severity(
    examples: DataFrame, max_features: int = 2048, penalty: float = 0.5
) -> SeverityModel:
    """Fit the model on the ``max_features`` most predictive words with an L1 ``penalty``.

    If all examples share one grade, the model always predicts it. With no examples it predicts 0.
    """
    vocab = sorted(_select_predictive_words(examples, max_features))
    rows = examples.select("grade", _filter_to_vocabulary(vocab).alias("words")).sort(
        "grade", "words"
    )
    rows = rows.toArrow()
    grades, levels = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise ValueError(f"more than {MAX_GRADES} grades")
    if len(grades) < 2:
        return SeverityModel([], np.zeros(0), np.zeros(0), np.append(grades, 0)[:1])
    word_lists = rows["words"].combine_chunks()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    feature_indices = pc.index_in(
        word_lists.flatten(), pa.array(vocab, pa.string())
    ).to_numpy()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and threshold increments. Positive increments keep thresholds ordered."""
        weights, (first_threshold, *raw_increments) = np.split(params, [len(vocab)])
        return weights, np.append(
            first_threshold, np.logaddexp(0, raw_increments) + 1e-6
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        scores = np.bincount(row_indices, weights[feature_indices], len(levels))
        loss, score_grad, threshold_grad = _cumulative_link_loss(
            scores, levels, np.cumsum(increments)
        )
        magnitudes = np.sqrt(weights**2 + 1e-3)
        weight_grad = np.bincount(feature_indices, score_grad[row_indices], len(vocab))
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] *= sigmoid(params[len(vocab) + 1 :])
        gradient = np.append(
            weight_grad + penalty * weights / magnitudes, increment_grad
        )
        return loss + penalty * magnitudes.sum(), gradient

    weights, increments = unpack_params(
        minimize(compute_loss_and_gradient, np.zeros(len(vocab) + len(grades) - 1))
    )
    return SeverityModel(vocab, weights, np.cumsum(increments), grades)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each full ``text`` and add the results, overwriting columns with the same names.

    ``expected_severity`` is the mean predicted grade and ``severity_grade`` is the median (the lower
    grade on a tie). ``toxicity`` is the probability of a grade above 0. Null or empty text is scored
    as having no words. All rows are preserved, including duplicates.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenize_alphanumeric(pc.utf8_lower(texts))
        vocab_indices = pc.index_in(tokens.distinct, pa.array(model.words, pa.string()))
        feature_indices = vocab_indices.fill_null(-1).to_numpy()[tokens.codes]
        packed_pairs = np.unique(
            (tokens.owners << 32 | feature_indices)[feature_indices >= 0]
        )
        scores = np.bincount(
            packed_pairs >> 32, model.weights[packed_pairs & 0xFFFFFFFF], len(texts)
        )
        cdf = sigmoid(np.append(model.thresholds, np.inf) - scores[:, None])
        probabilities = np.diff(cdf, prepend=0)
        return make_struct_array(
            toxicity=np.minimum(probabilities @ (model.grades > 0), 1.0),
            severity_grade=model.grades[(cdf < 0.5).sum(axis=1)].astype(np.int32),
            expected_severity=probabilities @ model.grades,
        )

    predictions = map_texts(
        score_batch, "toxicity double, severity_grade int, expected_severity double"
    )
    return expand_struct(docs, predictions)


def _cumulative_link_loss(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[levels], bounds[levels + 1]
    gap_factor = -np.expm1(lower - upper)
    losses = (
        np.logaddexp(0, scores - upper)
        + np.logaddexp(0, lower - scores)
        - np.log(gap_factor)
    )
    p_above = sigmoid(scores - upper)
    p_below = sigmoid(lower - scores)
    gap_grad = 1 / gap_factor - 1
    bound_grad = np.bincount(levels, p_below + gap_grad, len(bounds))
    bound_grad -= np.bincount(levels + 1, p_above + gap_grad, len(bounds))
    return losses.sum(), p_above - p_below, bound_grad[1:-1]


def _select_predictive_words(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return smoothed mean grades for the words that deviate most significantly from the mean."""
    (mean_grade,) = examples.agg(avg("grade")).first()
    words = examples.select("grade", explode("words").alias("word"))
    words = words.filter(length("word") <= MAX_WORD_LENGTH).groupBy("word")
    word_stats = words.agg(count("*").alias("n"), F.sum("grade").alias("total")).filter(
        "n > 1"
    )
    deviation = F.abs(col("total") - col("n") * lit(mean_grade)) / sqrt("n")
    top_words = word_stats.orderBy(deviation.desc(), "word").limit(limit)
    return dict(top_words.selectExpr("word", "total / (n + 1)").collect())


def _filter_to_vocabulary(vocab: list[str]) -> Column:
    """Filter the ``words`` array to ``vocab``, whose entries must be alphanumeric."""
    sql_literals = ", ".join(f"'{word}'" for word in ["", *vocab])
    return expr(f"filter(words, word -> word IN ({sql_literals}))")


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = tokenize_alphanumeric(pc.utf8_lower(texts))
    packed_pairs = np.unique(tokens.owners << 32 | tokens.codes)
    return lists(
        tokens.distinct.take(packed_pairs & 0xFFFFFFFF), packed_pairs >> 32, len(texts)
    )
