"""Unions and skew-tolerant joins between a large table and a lookup table.

All functions are lazy. Spark's size estimates ignore filters, so a small table filtered from a
large source should be materialized first if it is to be broadcast in the initial plan.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, expr, lit
from pyspark.sql.types import StructType

from firmscope.functions.columns import ColumnOrName, to_column
from firmscope.functions.identifiers import valid_id


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup(
    df: DataFrame, key: ColumnOrName, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to the rows of ``table`` (usually one) whose ``on`` column equals ``key``.

    No broadcast is forced: Spark broadcasts ``table`` only if its size is under the session's
    threshold. Otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed
    partitions. AQE does that only if each side has its own shuffle directly below the join, which
    a table just aggregated by its key lacks. The redundant second join key forces that shuffle.
    """
    condition = expr("_key = _match AND hash(_key) = hash(_match)")
    keyed = df.withColumn("_key", to_column(key).cast(dict(table.dtypes)[on]))
    return keyed.join(table.withColumnRenamed(on, "_match"), condition, how).drop(
        "_key", "_match"
    )


def lookup_by_id(df: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    """Look up each row's valid ID in a table with one row per normalized ``cnpj``."""
    return lookup(df, valid_id(), table, on="cnpj", how=how)


def flag_members(
    df: DataFrame, key: ColumnOrName, sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one non-null flag per named set, true if the row's ``key`` is in that set.

    Each set is a single-column DataFrame that may contain duplicates and nulls. The sets are
    merged first, so ``df`` is joined only once. Existing columns with the same names are replaced.
    """
    if not sets:
        return df
    tagged = union_all(
        members.toDF("member").withColumn("bit", lit(1 << index))
        for index, members in enumerate(sets.values())
    )
    memberships = tagged.groupBy("member").agg(bit_or("bit").alias("_sets"))
    bitmask = coalesce("_sets", lit(0))
    flags = {
        name: bitmask.bitwiseAND(1 << index) != 0 for index, name in enumerate(sets)
    }
    return lookup(df, key, memberships, on="member").withColumns(flags).drop("_sets")
