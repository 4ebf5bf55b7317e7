"""Tests for the DataFrame, batching and optimization helpers shared by operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif

from firmscope.llm import frames
from firmscope.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    map_texts,
    prepare_workers,
    slice_batch,
)
from firmscope.llm.fitting import minimize
from tests.support import collect_multiset


@pytest.mark.parametrize("sieve_words", [1, frames.SIEVE_WORDS])
def test_sparse_joins_are_exact_even_with_saturated_prefilter(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", sieve_words)
    df = spark.range(1000).selectExpr("nullif(id % 500, 7) AS key", "id AS row")
    keys_df = spark.range(0, 900, 3).toDF("key")
    joined_df = frames.join_on_keys(df, col("key"), keys_df).select("row.*")
    assert collect_multiset(joined_df) == collect_multiset(df.filter("key % 3 = 0"))
    assert collect_multiset(
        frames.anti_join_on_keys(df, col("key"), keys_df)
    ) + collect_multiset(joined_df) == collect_multiset(df)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn("rare", nullif(col("id") < 5, lit(True)))
    sample = collect_multiset(frames.bounded_sample(df, 400, ["rare"]))
    assert sample == collect_multiset(
        frames.bounded_sample(df.repartition(5), 400, ["rare"])
    )
    assert sorted(rank for _, _, rank in sample) == sorted([*range(400), *range(5)])
    assert np.mean([row_id for row_id, _, _ in sample]) == pytest.approx(
        10_000, rel=0.1
    )


def test_slices_are_bounded_and_preserve_all_texts():
    texts = pa.array(["", "x" * 3 * SLICE_BYTES, *["y" * 1000] * 3000, ""])
    slices = list(slice_batch(texts))
    assert pa.concat_arrays(slices) == texts
    assert all(
        sum(map(len, batch_slice.to_pylist()[1:])) <= SLICE_BYTES
        for batch_slice in slices
    )


@pytest.mark.parametrize("own_limit", [None, 100_000])
def test_batch_size_is_bounded_and_respects_session_override(
    spark, configure, own_limit
):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    configure({BATCH_BYTES_CONFIG_KEY: str(own_limit or 1)})
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    prepare_workers(spark)
    texts_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(count_batch_rows, "rows bigint")
    total_rows, max_batch_rows = batch_sizes_df.selectExpr(
        "sum(rows)", "max(rows)"
    ).first()
    assert total_rows == 1000
    assert max_batch_rows <= (own_limit or BATCH_BYTES) // 10_000 + 1


def test_invalid_utf8_does_not_fail_batch(spark):
    # Deliberately corrupted for the test.
    invalid_df = spark.range(0, 1, numPartitions=1).selectExpr(
        "string(x'61ff62') AS text"
    )
    upper_col = map_texts(
        lambda texts: pa.array(map(str.upper, texts.to_pylist())), "string"
    )
    assert invalid_df.select(upper_col).first()[0] == "A\N{REPLACEMENT CHARACTER}B"


def test_minimize_solves_rosenbrock_and_logs_non_convergence(caplog):
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert (
        minimize(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=0.01)
        and not caplog.text
    )
    minimize(rosenbrock, np.zeros(2), max_steps=2)
    assert "not converged" in caplog.text
