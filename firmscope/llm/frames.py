"""Shared DataFrame helpers for derived columns, sampling and selective joins."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from firmscope.operators.joins import lookup

# Size of the join prefilter bitmap in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it at every reference."""
    return explode(array(expr))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = f"record_{uuid4().hex}"
    nested = df.withColumn(temp_col, struct_col)
    fields = nested.schema[temp_col].dataType.names
    return nested.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bounded_sample(
    df: DataFrame, size: int, group_cols: Sequence[str] = (), max_groups: int = 2
) -> DataFrame:
    """Sample up to ``size`` distinct rows per group for training, numbered from 0 in ``draw``.

    Rows are selected by a hash of their values, so the sample does not depend on partitioning or
    task retries. Each group is downsampled to about twice ``size`` before its rows are shuffled.
    Raises ``ValueError`` if there are more than ``max_groups`` groups.
    """
    group_key = xxhash64(lit(0), *group_cols)
    row_hash = xxhash64(*df.columns)
    approx_distinct = hll_sketch_estimate(hll_sketch_agg(row_hash))
    counts = df.groupBy(group_key).agg(approx_distinct).limit(max_groups + 1).collect()
    if len(counts) > max_groups:
        raise ValueError(
            f"more than {max_groups} different values of {', '.join(group_cols)}"
        )
    fractions = map_from_arrays(
        lit([key for key, _ in counts]).cast("array<bigint>"),
        lit([(2 * size + 50) / count for _, count in counts]).cast("array<double>"),
    )
    normalized_hash = pmod(row_hash, lit(1 << 53)) / (1 << 53)
    sampled = df.filter(normalized_hash < fractions[group_key]).distinct()
    window = Window.partitionBy(group_key).orderBy(normalized_hash, *df.columns)
    ranked = sampled.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    return ranked.withColumn("draw", col("draw") - 1)


def join_on_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Inner join ``df`` on ``key`` to the ``key`` column of ``keys_df``, which is scanned twice.

    Each match is returned as a ``row`` struct alongside the other columns of ``keys_df``. A
    fixed-size bitmap filters out most non-matching rows map-side, so their texts are not shuffled.
    With more keys, more false positives reach the exact join.
    """
    candidates = _flag_candidate_rows(df, key, keys_df).filter("suspect")
    return lookup(candidates, "key", keys_df, on="key", how="inner").drop(
        "key", "suspect"
    )


def anti_join_on_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``join_on_keys`` does not match, with their original columns."""
    flagged = _flag_candidate_rows(df, key, keys_df)
    false_positives = lookup(
        flagged.filter("suspect"), "key", keys_df.select("key"), on="key", how="anti"
    )
    return flagged.filter("NOT suspect").union(false_positives).select("row.*")


def _flag_candidate_rows(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    word_index = F.expr(f"shiftrightunsigned(xxhash64(key), 6) % {SIEVE_WORDS}")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    is_candidate = coalesce(col("bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = keyed.join(broadcast(bitmap), word_index == col("word"), "left")
    return joined.select("row", "key", is_candidate.alias("suspect"))
