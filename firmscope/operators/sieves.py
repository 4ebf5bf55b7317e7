"""Bloom filter pre-filtering, which drops non-matching rows before a join shuffles them.

The join keys are added to a Bloom filter stored as a table of slots: each key sets one bit in each
column of its slot. The table size is bounded, so it can be broadcast even when the keys cannot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from firmscope.functions.identifiers import normalize_valid_id

BIT_COLUMNS = ("_bits0", "_bits1", "_bits2", "_bits3")

# Keeps the false positive rate below 1%.
KEYS_PER_SLOT = 16

# Caps the filter at 32 MB. Excess keys raise the false positive rate, affecting only performance.
MAX_SLOTS = 1 << 20


def bloom_prefilter(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` appears in the same column of ``keys_df``, plus some false positives.

    Must be followed by an exact join. ``keys_df`` is counted eagerly, so it should be cheap to read.
    """
    bloom_filter, join_conditions = _build_bloom_filter(key, keys_df)
    # With an inner join, the optimizer would push a subsequent semi-join below this one.
    return df.join(bloom_filter, join_conditions, "left_semi")


def split_by_id(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a normalized ``cnpj`` in ``keys_df`` and rows that cannot.

    Each row is in exactly one output, and only the first needs an exact join. Both outputs scan
    ``df`` without shuffling it. ``keys_df`` is counted eagerly, as in ``bloom_prefilter``.
    """
    bloom_filter, join_conditions = _build_bloom_filter(
        "_key", keys_df.select(col("cnpj").alias("_key"))
    )
    with_key = df.withColumn("_key", normalize_valid_id())
    return (
        with_key.join(bloom_filter, join_conditions, "left_semi").drop("_key"),
        with_key.join(bloom_filter, join_conditions, "left_anti").drop("_key"),
    )


def _build_bloom_filter(key: str, keys_df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Build the Bloom filter table and the join conditions that test ``key`` for membership."""
    num_slots = min(keys_df.count() // KEYS_PER_SLOT + 1, MAX_SLOTS)
    value = col(key).cast(keys_df.schema[key].dataType)
    slot = pmod(F.hash(value), lit(num_slots))
    bitmasks = {
        name: _hash_bitmask(value, index) for index, name in enumerate(BIT_COLUMNS)
    }
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        *(bit_or(mask).alias(name) for name, mask in bitmasks.items())
    )
    bit_checks = [col(name).bitwiseAND(mask) != 0 for name, mask in bitmasks.items()]
    return broadcast(bloom_filter), [slot == col("_slot"), *bit_checks]


def _hash_bitmask(value: Column, index: int) -> Column:
    """Return a long with one bit set, at a position given by six bits of the value's hash."""
    bit_position = shiftright(xxhash64(value), 6 * index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
