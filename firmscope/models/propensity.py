"""Logistic regression models for the probability of high revenue and of using the incentive."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lit

from firmscope.domain import (
    BENEFICIARY_LIST,
    INNOVATION_LISTS,
    REGISTER_LISTS,
    REVENUE_LIMIT,
)
from firmscope.functions.columns import is_true
from firmscope.functions.conditions import is_normal_regime
from firmscope.models.features import (
    PRIOR_STRENGTH,
    repartition_deterministically,
    build_profiles,
    with_features,
)
from firmscope.operators.matching import revenue_by_id
from firmscope.operators.public_lists import lists_by_id
from firmscope.operators.taxonomy import classify_rd_intensity

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 40

# A fit has converged once an iteration reduces the loss by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


def predict_actual_profit(
    registry: DataFrame, revenues: DataFrame, revenue_limit: int = REVENUE_LIMIT
) -> DataFrame:
    """Predict each ID's ``probability`` of exceeding the revenue limit, with ``label`` if known."""
    label = (col("receita_anual") > revenue_limit).alias("label")
    labels = revenue_by_id(revenues).select("cnpj", label)
    return _probabilities(build_profiles(registry, labels))


def score_beneficiary_lookalikes(
    registry: DataFrame, entries: DataFrame, rules: DataFrame
) -> DataFrame:
    """Score each Normal-regime ID's ``propensity`` to use the incentive; ``label`` marks users."""
    list_by_column = {name: name for name in (*INNOVATION_LISTS, *REGISTER_LISTS)}
    list_by_column["label"] = BENEFICIARY_LIST
    eligible = classify_rd_intensity(registry.filter(is_normal_regime()), rules)
    examples = (
        build_profiles(eligible, lists_by_id(entries), extra=["pd_nivel"])
        .withColumns(
            {
                c: is_true(array_contains("listas", name))
                for c, name in list_by_column.items()
            }
        )
        .drop("listas")
    )
    return _probabilities(examples).withColumnRenamed("probability", "propensity")


def _probabilities(examples: DataFrame) -> DataFrame:
    """Train on the labelled examples outside the holdout set, then score all examples."""
    examples = with_features(examples, target="label")
    train_df = examples.filter("NOT held_out AND label IS NOT NULL")
    num_rows, num_positives = train_df.agg(count("*"), count_if("label")).first()
    if 0 < num_positives < num_rows:
        estimator = LogisticRegression(
            labelCol="target",
            regParam=PRIOR_STRENGTH / num_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        fit_input = train_df.select(
            "cnpj", "features", col("label").cast("double").alias("target")
        )
        model = estimator.fit(repartition_deterministically(fit_input, num_rows))
        losses = model.summary.objectiveHistory
        if (
            len(losses) > MAX_ITERATIONS
            and losses[-2] - losses[-1] > CONVERGENCE_TOLERANCE * losses[-1]
        ):
            logger.warning(
                "the fit had not settled after %d iterations", MAX_ITERATIONS
            )
        examples = model.transform(examples)
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_rows + 2))
    return examples.select(
        "cnpj", "held_out", "label", F.round(probability, 6).alias("probability")
    )
