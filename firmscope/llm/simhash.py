"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. That segment matches either exactly or with that bit replaced by
a wildcard. All these variants are used as join keys, and the candidate pairs are then verified.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from firmscope.llm.batches import to_utf8_bytes, map_texts
from firmscope.llm.frames import anti_join_on_keys, join_on_keys
from firmscope.operators.graphs import connected_components
from firmscope.operators.joins import lookup, union_all
from firmscope.storage.scratch import drop_materialized, held_briefly, materialize

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
ALL_BITS = -1


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full ``text`` as a signed integer.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. Text shorter than a
    shingle is treated as one shingle. Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hash_bytes = b"".join(
            _simhash(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(hash_bytes, np.int64))

    return map_texts(fingerprint_batch, "bigint")


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 128
) -> DataFrame:
    """Materialize all fingerprint pairs ``src`` < ``dst`` within Hamming distance ``max_distance``.

    Only buckets with up to ``max_bucket_size`` distinct fingerprints are self-joined. Larger ones
    are recursively reindexed on the unused bits, so the limit does not drop any pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    initial_exprs = [
        f"{ALL_BITS}L AS unused",
        f"{max_distance} AS budget",
        "0L AS bucket",
    ]
    pending = (
        fingerprints.select("fingerprint").distinct().selectExpr("*", *initial_exprs)
    )
    needs_split = expr(f"members > {max_bucket_size} AND bit_count(unused) > budget")
    levels = []
    split_specs = [(ALL_BITS, max_distance)]
    while split_specs:
        levels.append(
            _find_shared_signatures(_generate_signatures(pending, split_specs))
        )
        pending = levels[-1].filter(needs_split)
        split_specs = pending.select("unused", "budget").distinct().collect()
    index = union_all(levels).filter(~needs_split).select("bucket", "fingerprint")
    candidate_pairs = index.toDF("bucket", "src").join(
        index.toDF("bucket", "dst"), "bucket"
    )
    similar_pairs = candidate_pairs.filter(
        f"src < dst AND bit_count(src ^ dst) <= {max_distance}"
    )
    edges = materialize(similar_pairs.select("src", "dst").distinct())
    drop_materialized(*levels)
    return edges


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    A group is a connected component of rows linked by fingerprints within ``max_distance`` bits.
    Its ``component_id`` is its minimum ID, which is null only if all its IDs are null. Null or
    empty text, null IDs and duplicate rows get no special handling. Other columns are ignored, and
    empty input produces an empty result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select("key.doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the minimum ID is kept, with ties broken by a hash of the text.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        grouped.filter("group_size > 1").select("key", "group").distinct()
    )
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", xxhash64("row.text"))
    duplicates = join_on_keys(docs, _row_key(), duplicate_keys)
    deduplicated = duplicates.groupBy("group").agg(min_by("row", sort_key).alias("row"))
    return anti_join_on_keys(docs, _row_key(), duplicate_keys).union(
        deduplicated.select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(_row_key().alias("key"), fingerprint_col))
    edges = find_similar_pairs(fingerprints, max_distance)
    components = connected_components(edges)
    drop_materialized(edges)
    assignments = lookup(fingerprints, "fingerprint", components, on="node").select(
        "key", "fingerprint", coalesce("component", "fingerprint").alias("group")
    )
    group_stats = assignments.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id"), count("*").alias("group_size")
    )
    return lookup(assignments, "group", group_stats, on="group")


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _find_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Materialize the signatures that can link two fingerprints, with bucket size in ``members``.

    A wildcard bucket is kept only if it contains both values of the masked bit, since the exact
    segment match covers the other cases.
    """
    buckets = signatures.groupBy(col("bucket").alias("key")).agg(
        count("*").alias("members"), (F.min("hidden") != F.max("hidden")).alias("links")
    )
    with held_briefly(buckets.filter("links").drop("links")) as shared_buckets:
        matched = join_on_keys(signatures.drop("hidden"), col("bucket"), shared_buckets)
        return materialize(matched.select("row.*", "members"))


def _generate_signatures(
    df: DataFrame, split_specs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Generate all signature variants for each row.

    Each row's (``unused``, ``budget``) pair must be in ``split_specs``. ``hidden`` holds what can
    differ within a bucket: the masked bit for a wildcard variant, or the fingerprint for an exact
    segment.
    """
    cases = " ".join(
        f"WHEN unused = {unused}L AND budget = {budget} THEN array("
        + ", ".join(
            f"({segment}L, {wildcard}L)"
            for segment, wildcard in _iter_variant_masks(unused, budget)
        )
        + ")"
        for unused, budget in split_specs
    )
    # The rows are about to be exploded, so they must not be coalesced into a few partitions first.
    # Hash the key: the rows were just grouped by fingerprint, so Spark would skip a shuffle on it.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = df.repartition(n_partitions, xxhash64("fingerprint"))
    return shuffled.selectExpr(
        "*", f"inline(CASE {cases} END) AS (segment, wildcard)"
    ).selectExpr(
        "fingerprint",
        "xxhash64(bucket, segment, wildcard, fingerprint & segment & ~wildcard) AS bucket",
        "unused & ~segment AS unused",
        "budget - bit_count(wildcard) AS budget",
        "IF(wildcard = 0, fingerprint, fingerprint & wildcard) AS hidden",
    )


def _iter_variant_masks(unused_mask: int, budget: int) -> Iterator[tuple[int, int]]:
    """Yield masks for each segment of the unused bits: exact, then with each bit as a wildcard."""
    bits = [
        bit for bit in (*(1 << n for n in range(63)), -1 << 63) if unused_mask & bit
    ]
    n_segments = budget // 2 + 1
    for i in range(n_segments):
        segment = bits[i * len(bits) // n_segments : (i + 1) * len(bits) // n_segments]
        yield from (
            (sum(segment), wildcard) for wildcard in [0, *(segment if budget else [])]
        )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    hashes = np.fromiter(digests, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE]).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
