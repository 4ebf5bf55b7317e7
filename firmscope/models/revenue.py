"""Annual revenue estimates for the full registry, trained on the subset with purchased data."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, greatest, least, lit, log

from firmscope.models.features import (
    PRIOR_STRENGTH,
    repartition_deterministically,
    build_profiles,
    with_features,
)
from firmscope.operators.matching import revenue_by_id


def estimate_revenue(registry: DataFrame, revenues: DataFrame) -> DataFrame:
    """Return a revenue ``estimate`` per ID using ridge regression on log revenue.

    ``receita_anual`` is the ID's highest positive revenue in the purchased data, if any. Estimates
    are clipped to the range seen in training.
    """
    labels = revenue_by_id(revenues.filter("receita_anual > 0")).select(
        "cnpj", "receita_anual"
    )
    examples = with_features(build_profiles(registry, labels), target="receita_anual")
    train_df = examples.filter("NOT held_out AND receita_anual IS NOT NULL").withColumn(
        "label", log("receita_anual")
    )
    num_rows, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label != max_label:
        estimator = LinearRegression(
            solver="normal", regParam=PRIOR_STRENGTH / num_rows, standardization=False
        )
        model = estimator.fit(
            repartition_deterministically(
                train_df.select("cnpj", "features", "label"), num_rows
            )
        )
        examples = model.transform(examples)
        log_revenue = least(greatest("prediction", lit(min_label)), lit(max_label))
    else:
        log_revenue = lit(min_label or 0.0)
    estimate = exp(F.round(log_revenue, 6)).alias("estimate")
    return examples.select("cnpj", "held_out", "receita_anual", estimate)
