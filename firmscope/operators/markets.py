"""Market structure metrics: geographic concentration of industries and cohort survival."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    inline,
    lit,
    struct,
    year,
)

from firmscope.functions.conditions import is_active, opened_since
from firmscope.functions.identifiers import (
    ACTIVITY_LENGTH,
    activity_division,
    is_digits,
)
from firmscope.operators.overview import FIRST_YEAR

DAYS_PER_YEAR = 365


def compute_location_quotients(registry: DataFrame) -> DataFrame:
    """Compute the location quotient per municipality and division; above 1 means specialised."""
    is_valid = col("municipio_nome").isNotNull() & is_digits(
        "cnae_principal", ACTIVITY_LENGTH
    )
    counts = (
        registry.filter(is_active() & is_valid)
        .groupBy("municipio_nome", activity_division().alias("divisao"))
        .agg(count("*").alias("n"))
    )
    shares = counts.withColumns(
        {
            "local_share": col("n")
            / F.sum("n").over(Window.partitionBy("municipio_nome")),
            "in_division": F.sum("n").over(Window.partitionBy("divisao")),
        }
    )
    overall_share = col("in_division") / counts.agg(F.sum("n")).scalar()
    return shares.select(
        *counts.columns, (col("local_share") / overall_share).alias("quotient")
    )


def cohort_survival(
    registry: DataFrame,
    as_of: date,
    horizons: Sequence[int] = (1, 3, 5),
    since: int = FIRST_YEAR,
) -> DataFrame:
    """Compute the survival rate at each horizon (in years) by opening year and tax regime.

    A row counts toward a horizon only if that horizon had elapsed by ``as_of``. Inactive rows
    whose closing date is missing or precedes the opening date are excluded.
    """

    def count_outcomes(years: int) -> Column:
        horizon_date = date_add("data_abertura", DAYS_PER_YEAR * years)
        observed = horizon_date <= as_of
        survived = is_active() | (col("data_situacao") > horizon_date)
        return struct(
            lit(years).alias("years"),
            count_if(observed).alias("n_observed"),
            count_if(observed & survived).alias("n_survived"),
        )

    has_known_outcome = is_active() | (col("data_situacao") >= col("data_abertura"))
    return (
        registry.withColumn("ano", year("data_abertura"))
        .filter(opened_since(since) & has_known_outcome)
        .groupBy("ano", "regime_tributario")
        .agg(array([count_outcomes(years) for years in horizons]).alias("outcomes"))
        .select("ano", "regime_tributario", inline("outcomes"))
        .filter("n_observed > 0")
        .withColumn("survival", col("n_survived") / col("n_observed"))
    )
