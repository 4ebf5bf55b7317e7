"""Ranking and row numbering without a single-partition sort of the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from firmscope.storage.scratch import materialize

# Default of spark.sql.optimizer.windowGroupLimitThreshold. Up to this rank, Spark applies the
# per-group limit within each task before the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Only those rows go to a single partition."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Each input partition contributes at most ``k`` rows per group to the final ranking, regardless
    of skew. Spark pushes this limit down for a small ``k``; a larger ``k`` needs a pre-ranking pass.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(col("position") <= k)

    if k > WINDOW_GROUP_LIMIT_THRESHOLD:
        df = rank_and_limit(
            df.withColumn("_origin", spark_partition_id()), *keys, "_origin"
        )
    return rank_and_limit(df.drop("_origin"), *keys)


def add_row_numbers(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as ``position``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    return _with_positions(sorted_df, _compute_partition_offsets(sorted_df)).select(
        "position", *df.columns
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add row numbers and the running (``cumulative``) and grand (``overall``) totals of ``value_col``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    running_window = Window.partitionBy("_range").orderBy("_serial")
    cumulative = col("_sum_before") + F.sum(value_col).over(running_window)
    return _with_positions(
        sorted_df, _compute_partition_offsets(sorted_df, value_col)
    ).select("position", *df.columns, cumulative.alias("cumulative"), "overall")


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, then number them within each partition.

    Ties are broken by source partition ID, which spreads skewed keys over several partitions and
    is stable across task retries. Range boundaries are sampled, so the result is materialized:
    counting and numbering must see the same partitions.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    index_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(index_cols).drop("_origin"))


def _compute_partition_offsets(
    sorted_df: DataFrame, value_col: str | None = None
) -> DataFrame:
    """Return each partition's row-number and running-total offsets, plus the grand total."""
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"),
        F.min("_serial").alias("first_serial"),
        F.sum(value_col or lit(0)).alias("sum"),
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_before = F.sum("rows").over(running_window) - col("rows")
    return partition_stats.select(
        "_range",
        (rows_before + 1 - col("first_serial")).alias("_shift"),
        (F.sum("sum").over(running_window) - col("sum")).alias("_sum_before"),
        F.sum("sum").over(full_window).alias("overall"),
    )


def _with_positions(sorted_df: DataFrame, offsets: DataFrame) -> DataFrame:
    # The broadcast side has one row per shuffle partition, regardless of data volume.
    joined_df = sorted_df.join(broadcast(offsets), "_range")
    return joined_df.withColumn("position", col("_serial") + col("_shift"))
