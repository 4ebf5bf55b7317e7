"""Test SimHash fingerprints, similar pairs and groups against a brute-force Python reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from firmscope.llm import queries
from firmscope.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_similar_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import collect_multiset, collect_by_key

ALL_BITS = (1 << 64) - 1


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(1, 4), (2, 1000), (2, 6), (3, 40)]
)
def test_similar_pairs_match_brute_force_regardless_of_bucket_splits(
    spark, max_distance, bucket_limit
):
    rng, fingerprints = random.Random(1), {0, -1}
    for centre in (0, -1, *(rng.getrandbits(63) for _ in range(3))):
        bit_masks = [1 << bit for bit in rng.sample(range(63), 12)] + [-1 << 63]
        fingerprints |= {
            centre ^ sum(rng.sample(bit_masks, rng.randrange(5))) for _ in range(120)
        }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*fingerprints, *fingerprints]})
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert collect_multiset(
        find_similar_pairs(fingerprints_df, max_distance, bucket_limit)
    ) == Counter(expected)


def test_groups_near_duplicates_transitively(spark, tmp_path):
    rng = random.Random(2)
    words = generate_text("chain", 700).split()
    texts = []
    for _ in range(60):
        words[rng.randrange(len(words))] = rng.choice(words)
        texts.append(" ".join(words))
    texts += [generate_text(n, n) for n in range(8)] + [
        None,
        " ",
        "É  A\x0bB",
        "É a b",
        "é a b",
        texts[3],
    ]
    rng.shuffle(texts)
    fingerprints = list(map(plain_simhash, texts))
    group_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if distance(fingerprints[left], fingerprints[right]) <= 2:
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    assert (
        max(
            distance(fingerprints[n], fingerprints[group_id])
            for n, group_id in enumerate(group_ids)
        )
        > 2
    )

    groups_df = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = {
        n: (f"{fingerprints[n]:016x}", g, group_ids.count(g))
        for n, g in enumerate(group_ids)
    }
    assert (
        collect_by_key(groups_df, "doc_id", "fingerprint", "component_id", "group_size")
        == expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(documents):
    docs = documents([(1, "one"), (2, "één twee"), (3, "one two three")])
    assert docs.filter(fingerprint() == xxhash64("text")).count() == 3


def test_groups_edge_case_rows(odd_docs):
    group_id_by_text = {None: 1, "": 1, EDGE_CASE_ROWS[2][1]: 1, generate_text(5): 5}
    expected = [
        (n, plain_simhash(text), group_id_by_text.get(text, n))
        for n, text, _ in EDGE_CASE_ROWS
    ]
    rows = near_duplicate_groups(odd_docs).collect()
    assert Counter((row[0], row[1] & ALL_BITS, row[2]) for row in rows) == Counter(
        expected
    )


def test_keeps_one_edge_case_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (1, 4, 5, 6, 6, None, -7, 8)
    )
    assert set(collect_multiset(deduped_df, "group", "key", "fingerprint")) == {
        ("extra",) * 3
    }
