"""Exact edit-distance similarity join between query names (``sought``) and known names.

If a known name is split into k + 1 segments, any name within k edits contains one of them unchanged
at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012), so segments can serve
as blocking keys. Common segments in company names, such as "comercio de" or "ltda", cause skew:
some blocks are oversized on both sides. Removing the shared segment from two similar names leaves
two similar remainders, so instead of being joined, an oversized block is split recursively by the
same rule, over the character range in which its names differ. No matches are lost, and the number
of comparisons in a block grows linearly with its size. Most segments of the known names match no
query name; a Bloom filter drops them before the shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count,
    explode,
    length,
    levenshtein,
    nullifzero,
    reverse,
    sequence,
    split,
    struct,
    zip_with,
)

from firmscope.operators.joins import lookup, union_all
from firmscope.operators.sieves import bloom_prefilter
from firmscope.storage.scratch import materialize, workspace

MAX_BLOCK_SIZE = 32

# Long names are slow to compare, so a block's load counts one name per this many characters.
TYPICAL_NAME_LENGTH = 50


def find_nearest_names(
    sought: DataFrame, known: DataFrame, max_edits: int = 2, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return the nearest ``find_similar_names`` match per ``name``, breaking ties lexicographically."""
    nearest = F.min(struct("distance", "candidate")).alias("nearest")
    per_name = (
        find_similar_names(sought, known, max_edits, crowd).groupBy("name").agg(nearest)
    )
    return per_name.select("name", "nearest.candidate", "nearest.distance")


def find_similar_names(
    sought: DataFrame, known: DataFrame, max_edits: int = 2, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Materialize all (``name``, ``candidate``, ``distance``) matches within ``max_edits``.

    Both inputs must have a ``name`` column of distinct values. A block is compared once either side
    has at most ``crowd`` names; this threshold affects only performance.
    """
    # The generator blocks filter pushdown below the distinct, so each distance is computed once.
    distance = explode(array(levenshtein("name", "candidate", max_edits)))
    with candidate_pairs(sought, known, max_edits, crowd) as pairs:
        return materialize(
            pairs.filter(levenshtein("rest", "candidate_rest", max_edits) >= 0)
            .select("name", "candidate")
            .distinct()
            .withColumn("distance", distance)
            .filter("distance >= 0")
        )


@contextmanager
def candidate_pairs(
    sought: DataFrame, known: DataFrame, k: int = 2, crowd: int = MAX_BLOCK_SIZE
) -> Iterator[DataFrame]:
    """Yield ``name`` and ``candidate`` pairs with their remainders, valid only inside the context.

    Any two names within k edits appear at least once with remainders that are also within k edits.
    """
    sought = _block_by_length(sought, slack=k)
    known = _block_by_length(known, slack=0)
    pairs = []
    with workspace() as store:
        while True:
            sought, known = store(
                _split_blocks(sought, k, shifted=True)
            ), _split_blocks(known, k, shifted=False)
            high_load_blocks = store(_find_high_load_blocks(sought, crowd))
            high_load_known = bloom_prefilter(known, "block", high_load_blocks)
            oversized_blocks = store(
                _find_oversized_blocks(high_load_blocks, high_load_known, k, crowd)
            )
            candidates = known.selectExpr(
                "block", "name AS candidate", "rest AS candidate_rest"
            )
            ready_to_join = _join_on_block(sought, oversized_blocks, "left_anti")
            pairs.append(
                _join_on_block(
                    ready_to_join,
                    bloom_prefilter(candidates, "block", ready_to_join),
                    "inner",
                )
            )
            if oversized_blocks.isEmpty():
                break
            sought = _join_on_block(sought, oversized_blocks, "inner").distinct()
            known = store(_join_on_block(high_load_known, oversized_blocks, "inner"))
        yield union_all(pairs).select("name", "rest", "candidate", "candidate_rest")


def _block_by_length(names: DataFrame, slack: int) -> DataFrame:
    """Assign each name to one block for every length within ``slack`` of its own.

    ``rest`` is the remainder still to be compared. Within a block, known remainders have length
    ``size`` and differ only in the ``span`` characters after a common prefix of length ``head``.
    """
    lengths = sequence(length("name") - slack, length("name") + slack)
    name_lengths = names.select("name", explode(lengths).alias("size")).filter(
        "size >= 0"
    )
    return name_lengths.selectExpr(
        "*", "size AS block", "name AS rest", "0 AS head", "size AS span"
    )


def _split_blocks(df: DataFrame, k: int, shifted: bool) -> DataFrame:
    """Explode each row into one sub-block per segment, removing that segment from ``rest``.

    The segments divide the span evenly. Some segment i has at most i edits before it and k - i
    after it, which bounds how far it can be shifted in a query name.
    """
    boundaries = [
        "0",
        *(f"int(head + {i} * span DIV {k + 1})" for i in range(1, k + 1)),
        "size",
    ]
    segment_specs = ", ".join(
        f"({i}, {shift}, {boundaries[i]} + {shift}, {boundaries[i + 1]} - {boundaries[i]})"
        for i in range(k + 1)
        for shift in (range(-i, i + 1) if shifted else [0])
    )
    return (
        df.selectExpr(
            "*", f"inline(array({segment_specs})) AS (segment, shift, start, width)"
        )
        .filter(f"abs(length(rest) - size - shift) <= {k} - segment")
        .filter("start >= 0 AND start + width <= length(rest)")
        .selectExpr(
            "name",
            "size - width AS size",
            "xxhash64(block, segment, substring(rest, start + 1, width)) AS block",
            "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
        )
    )


def _find_high_load_blocks(sought: DataFrame, crowd: int) -> DataFrame:
    load = F.sum(ceil(col("size") / TYPICAL_NAME_LENGTH)).alias("load")
    return sought.groupBy("block").agg(load).filter(col("load") > crowd).select("block")


def _find_oversized_blocks(
    high_load_blocks: DataFrame, known: DataFrame, k: int, crowd: int
) -> DataFrame:
    """Return the blocks to split again, with the ``head`` and ``span`` of their known remainders.

    A span of k characters or fewer cannot be split, but then the alphabet bounds the block size.
    """
    prefix_length = _common_prefix_length(col("rest"))
    suffix_length = _common_prefix_length(reverse("rest"))
    span = F.min("size") - prefix_length - suffix_length
    return (
        _join_on_block(known, high_load_blocks, "left_semi")
        .groupBy("block")
        .agg(count("*").alias("n"), prefix_length.alias("head"), span.alias("span"))
        .filter((col("n") > crowd) & (col("span") > k))
        .drop("n")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return the common prefix length of a group's strings, or null if they are all identical."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a == b
    )
    return nullifzero(array_position(char_matches, False)) - 1


def _join_on_block(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    return lookup(df, "block", lookup_df, on="block", how=how)
