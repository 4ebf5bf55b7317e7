"""Outlier detection for debtors relative to their peer groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    log10,
    max_by,
    percentile,
    struct,
    when,
)

from firmscope.functions.columns import is_true
from firmscope.functions.identifiers import activity_division
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.debt import debt_by_id
from firmscope.operators.joins import lookup
from firmscope.operators.matching import revenue_by_id
from firmscope.storage.scratch import materialize

PEER_COLUMNS = ("divisao", "porte", "regime_tributario")

# Peer groups and their grouping columns, from most to least specific.
PEER_GROUPS = {
    "sector_size_regime": PEER_COLUMNS,
    "size_regime": PEER_COLUMNS[1:],
    "all_debtors": (),
}

# Debts are compared on a log scale with this many steps per power of ten.
STEPS_PER_DECADE = 100

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the spread, in steps, so that near-identical peers do not inflate z-scores.
MIN_SPREAD = 10


def score_debtors(
    registry: DataFrame,
    debts: DataFrame,
    revenues: DataFrame,
    threshold: float = 3.0,
    min_peers: int = 30,
    min_debt_to_revenue: float = 0.1,
) -> DataFrame:
    """Score each indebted registry ID by how far its debt lies above its peer median.

    Peers are the debtors in the most specific of ``PEER_GROUPS`` with at least ``min_peers``
    members. ``deviation`` is a robust z-score of log debt, based on the median and IQR so that
    outliers do not mask each other. A debtor is ``unusual`` at or above ``threshold``, unless its
    ratio of debt to annual revenue is known and below ``min_debt_to_revenue``.
    """
    debtors = materialize(_build_debtor_features(registry, debts, revenues))
    with_peer_stats = lookup(
        debtors, "traits", _compute_peer_stats(debtors, min_peers), on="traits"
    )
    q1, median, q3 = (col("peers.quartiles")[i] for i in range(3))
    spread = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))
    revenue = when(col("receita_anual") > 0, col("receita_anual").cast("double"))
    scored_df = with_peer_stats.select(
        "cnpj",
        "traits.*",
        "divida",
        "peers.peer_group",
        "peers.n_peers",
        F.pow(10.0, median / STEPS_PER_DECADE).alias("peer_median"),
        ((col("level") - median) / spread).alias("deviation"),
        (col("divida") / revenue).alias("debt_to_revenue"),
    )
    has_low_debt_ratio = is_true(col("debt_to_revenue") < min_debt_to_revenue)
    return scored_df.withColumn(
        "unusual", (col("deviation") >= threshold) & ~has_low_debt_ratio
    )


def _build_debtor_features(
    registry: DataFrame, debts: DataFrame, revenues: DataFrame
) -> DataFrame:
    """Return one row per indebted ID, with its peer attributes (``traits``) and log debt (``level``)."""
    peer_attributes = struct(
        activity_division().alias("divisao"), "porte", "regime_tributario"
    )
    profiles = (
        filter_valid_ids(registry)
        .groupBy("cnpj")
        .agg(F.max(peer_attributes).alias("traits"))
    )
    log_debt = F.round(log10("divida") * STEPS_PER_DECADE).cast("int").alias("level")
    return (
        profiles.join(debt_by_id(debts).filter("divida > 0"), "cnpj")
        .join(revenue_by_id(revenues), "cnpj", "left")
        .select("cnpj", "traits", "divida", "receita_anual", log_debt)
    )


def _compute_peer_stats(debtors: DataFrame, min_peers: int) -> DataFrame:
    """Return the peer group, group size and quartiles for each combination of ``traits``."""
    group_keys = explode(array([_group_key(name) for name in PEER_GROUPS])).alias(
        "group"
    )
    histogram = debtors.groupBy("traits", "level").count().select("*", group_keys)
    group_stats = histogram.groupBy("group").agg(
        F.sum("count").alias("n_peers"),
        percentile("level", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
    )
    is_eligible = (col("n_peers") >= min_peers) | (col("group.n_traits") == 0)
    most_specific = max_by(
        struct("group.peer_group", "n_peers", "quartiles"), "group.n_traits"
    )
    candidates = (
        histogram.select("traits", "group")
        .distinct()
        .join(group_stats.filter(is_eligible), "group")
    )
    return candidates.groupBy("traits").agg(most_specific.alias("peers"))


def _group_key(name: str) -> Column:
    group_cols = PEER_GROUPS[name]
    values = array(*(col("traits")[col_name] for col_name in group_cols)).cast(
        "array<string>"
    )
    n_traits = lit(len(group_cols)).alias("n_traits")
    return struct(lit(name).alias("peer_group"), n_traits, values.alias("values"))
