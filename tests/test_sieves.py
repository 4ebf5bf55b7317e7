"""Tests for prefiltering rows with a Bloom filter before a join."""

import pytest
from pyspark.sql.functions import col, lit

from firmscope.operators import sieves
from tests.awkward import INVALID_IDS
from tests.support import collect_multiset, make_id, punctuated


@pytest.mark.parametrize(
    ("max_slots", "most_others"), [(sieves.MAX_SLOTS, 190), (1, 19_000)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, max_slots, most_others
):
    monkeypatch.setattr(sieves, "MAX_SLOTS", max_slots)
    keys_df = spark.range(-10_000, 10_000, 20).select(col("id").cast("int"))
    candidates = collect_multiset(
        sieves.bloom_prefilter(spark.range(-10_000, 10_000), "id", keys_df)
    )
    assert candidates >= collect_multiset(keys_df) and set(candidates.values()) == {1}
    assert len(candidates) <= 1000 + most_others


def test_bloom_prefilter_handles_duplicates_nulls_and_empty_key_set(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2), ("b", 3)], "key string, n int"
    )
    assert collect_multiset(sieves.bloom_prefilter(df, "key", df.filter("n < 3"))) == {
        ("a", 1): 2,
        (None, 2): 1,
    }
    assert sieves.bloom_prefilter(df, "key", df.filter("n > 3")).isEmpty()


@pytest.mark.parametrize(
    ("max_slots", "n_wanted"), [(sieves.MAX_SLOTS, 200), (1, 200), (1, 0)]
)
def test_split_by_id_does_not_drop_or_duplicate_rows(
    table, monkeypatch, max_slots, n_wanted
):
    def make_registry(ids):
        df = table("establishments", *({"cnpj": cnpj} for cnpj in ids))
        return df.withColumn("_id", lit("a column of its own"))

    monkeypatch.setattr(sieves, "MAX_SLOTS", max_slots)
    target_ids = [make_id(company) for company in range(n_wanted)]
    id_variants = [
        *target_ids,
        *target_ids,
        *map(punctuated, target_ids),
        *(f" '{cnpj}" for cnpj in target_ids),
    ]
    df = make_registry(
        [*id_variants, *INVALID_IDS, *(make_id(company, 2) for company in range(200))]
    )
    candidates_df, unmatched_df = sieves.split_by_id(df, make_registry(target_ids * 2))
    assert collect_multiset(candidates_df) >= collect_multiset(
        make_registry(id_variants)
    )
    assert collect_multiset(candidates_df) + collect_multiset(
        unmatched_df
    ) == collect_multiset(df)
