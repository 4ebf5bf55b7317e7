"""Approximate aggregations that use fixed-size sketches to avoid a full-table shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from firmscope.functions.columns import MONEY
from firmscope.functions.conditions import is_active
from firmscope.functions.identifiers import company_root
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.crosstabs import aggregate_with_margins

# Per-partition sketches are first merged in this many groups, so no single task merges them all.
MERGE_GROUPS = 512


def company_counts(registry: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct active companies per municipality and tax regime, with marginal totals.

    Each cell gets a HyperLogLog sketch of ``2 ** precision`` buckets, and the totals are unions
    of the cell sketches. The default precision gives a relative error of about 1%.
    """
    dimensions = {"municipio": "municipio_nome", "regime": "regime_tributario"}
    cell_sketches = (
        filter_valid_ids(registry.filter(is_active()))
        .groupBy(*dimensions.values(), _merge_group())
        .agg(hll_sketch_agg(company_root(), precision).alias("sketch"))
    )
    company_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("companies")
    return aggregate_with_margins(cell_sketches, dimensions, company_count)


def capital_quantiles(
    registry: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    sketch_size: int = 2000,
) -> DataFrame:
    """Estimate share-capital quantiles of active rows per tax regime and size class.

    Each quantile is an observed value in its group, taken from a KLL sketch of integer cents. The
    default ``sketch_size`` gives a rank error of about 0.15%.
    """
    group_columns = ["regime_tributario", "porte"]
    cents = (col("capital_social").cast(MONEY) * 100).cast("long")
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    return (
        registry.filter(is_active() & col("capital_social").isNotNull())
        .groupBy(*group_columns, _merge_group())
        .agg(kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"))
        .groupBy(group_columns)
        .agg(kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
        .select("*", explode(map_from_arrays(lit(list(percentiles)), quantiles)))
        .select(
            *group_columns,
            col("key").alias("percentile"),
            kll_sketch_get_n_bigint("sketch").alias("n"),
            (col("value").cast("decimal(18,0)") / 100).cast(MONEY).alias("capital"),
        )
    )


def frequent_debtors(debts: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all companies with at least ``min_support`` of the debt rows, and none below half that.

    A frequent-items sketch has a frequency error of at most ``3.5 / num_counters``. It is sized for
    an error of ``min_support / 4``, so a threshold of ``0.75 * min_support`` meets both guarantees.
    """
    num_counters = math.ceil(3.5 / (min_support / 4))
    merged_sketch = f"approx_top_k_combine(sketch, {num_counters})"
    frequent_items = expr(
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(2 / min_support)})"
    )
    return (
        filter_valid_ids(debts)
        .select(company_root().alias("root"))
        .groupBy(_merge_group())
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(root, {num_counters}) sketch"),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(lit("all"))
        .agg(F.sum("n").alias("total"), frequent_items.alias("items"))
        .select("total", inline("items"))
        .filter(col("count") >= col("total") * (0.75 * min_support))
        .selectExpr("item AS root", "count AS n_rows")
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
