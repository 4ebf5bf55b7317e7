"""Predict an establishment's activity section from the words in its legal name."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count_if,
    explode,
    get,
    lit,
    log,
    regexp_extract_all,
)

from firmscope.functions.text import fold
from firmscope.models.features import is_held_out
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.joins import lookup
from firmscope.operators.matching import attach_section
from firmscope.storage.scratch import materialize

# Pseudocount added to each word, distributed according to the section priors. This limits the
# influence of rare words such as surnames.
SMOOTHING = 20

# A task holds one count or score per section for each of its words or names. Partitions are sized
# by row count because Spark sizes them by compressed bytes, a poor estimate of that memory usage.
ROWS_PER_TASK = 200_000


def predict_sections(registry: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the actual ``secao`` and name-based ``predicted_secao`` for each row with a valid ID.

    Uses naive Bayes over words. The model is stored as a table and applied with a join because the
    vocabulary of company names grows with the registry and would become too large to broadcast.
    """
    examples = materialize(
        attach_section(filter_valid_ids(registry), activities).select(
            "cnpj",
            "razao_social",
            is_held_out().alias("held_out"),
            "secao",
            fold("razao_social").alias("name"),
        )
    )
    # Deduplicate names within each section so that companies with many branches do not dominate.
    train_df = (
        examples.filter("NOT held_out AND secao IS NOT NULL")
        .select("name", "secao")
        .distinct()
    )
    priors = _compute_priors(train_df) or _compute_priors(
        activities.dropna(subset="secao")
    )
    if not priors:
        return examples.drop("name").withColumn(
            "predicted_secao", lit(None).cast("string")
        )

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(examples.count() / ROWS_PER_TASK), parallelism)
    # A shuffle hash join avoids sorting the many names that share a skewed key such as "ltda".
    weights = _compute_word_weights(
        train_df.repartition(num_partitions, "name"), priors
    ).hint("shuffle_hash")
    words = examples.select("name").distinct().select("name", _explode_words())
    score_exprs = (
        F.sum(col("weights")[i]) + log(lit(p)) for i, p in enumerate(priors.values())
    )
    scores = array(*score_exprs)
    best_section = get(
        lit(list(priors)), array_position(scores, array_max(scores)).cast("int") - 1
    )
    # The join spreads a name's words across partitions, so map-side aggregation would not help.
    predictions = (
        lookup(words, "word", weights, on="word", how="inner")
        .repartition(num_partitions, "name")
        .groupBy("name")
        .agg(best_section.alias("predicted_secao"))
    )
    with_predictions = lookup(examples, "name", predictions, on="name").drop("name")
    return with_predictions.fillna({"predicted_secao": max(priors, key=priors.get)})


def _compute_priors(labelled: DataFrame) -> dict[str, float]:
    """Return each section's share of rows. At most about twenty sections are collected."""
    counts = dict(sorted(labelled.groupBy("secao").count().collect()))
    return {section: count / sum(counts.values()) for section, count in counts.items()}


def _compute_word_weights(train_df: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute the smoothed log(P(section | word) / P(section)) for each word and section.

    Weights are decimals so that sums and ties do not depend on row order.
    """

    def compute_weight(section: str, prior: float) -> Column:
        smoothed_count = count_if(col("secao") == section) + SMOOTHING * prior
        return log(smoothed_count / (F.count("*") + SMOOTHING) / prior).cast(
            "decimal(8,5)"
        )

    weights = array([compute_weight(*item) for item in priors.items()]).alias("weights")
    return train_df.select("secao", _explode_words()).groupBy("word").agg(weights)


def _explode_words() -> Column:
    words = regexp_extract_all("name", lit(r"\p{L}{2,}"), 0)
    return explode(array_distinct(words)).alias("word")
