"""Test streaming deduplication against a Python reference across batches, crashes and collisions."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from firmscope.llm import exact_dedup
from firmscope.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tests.llm.corpus import to_arrow_table
from tests.support import collect_multiset, collect_by_key, list_scratch_tables

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "arriving 100%"
    source_dir.mkdir()
    return source_dir


def write_document_batch(source_dir, name, rows):
    pq.write_table(
        to_arrow_table("documents", rows),
        source_dir / f"{name}.parquet",
        row_group_size=7,
    )


def test_dedup_is_exact_despite_hash_collisions_late_duplicates_and_crash(
    spark, source, tmp_path, monkeypatch
):
    def length_digest(text):
        return length(text).cast("string").cast("binary")

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    rng = random.Random(1)
    original_write = exact_dedup.write_table
    texts = [
        None,
        "",
        "ab",
        "aB",
        "ba",
        "ab ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "abc",
    ]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(1000), 90)]
    stream = DedupStream(
        spark, str(source), str(tmp_path / "job"), digest=length_digest
    )
    tables_before = list_scratch_tables(spark)

    write_document_batch(source, "z", rows[:30])
    assert collect_multiset(
        stream.start().result(), *DEDUP_COLUMNS
    ) == brute_force_dedup(rows[:30])
    write_document_batch(source, "m", rows[30:60])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup, "write_table", write_then_fail)
        stream.start().result()
    write_document_batch(source, "a", rows[60:])
    assert collect_multiset(
        stream.start().result(), *DEDUP_COLUMNS
    ) == brute_force_dedup(rows)
    assert list_scratch_tables(spark) == tables_before


def test_state_stores_id_and_locator_and_rereads_text_from_source(
    spark, source, tmp_path
):
    stream = DedupStream(spark, str(source), str(tmp_path / "job"))
    write_document_batch(source, "first", [(7, "one"), (8, "two"), (9, "two")])
    assert collect_by_key(stream.start().result(), "doc_id", "first_id") == {
        7: 7,
        8: 8,
        9: 8,
    }
    offsets = (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets and '"batchWatermarkMs":0' in offsets

    (source / "first.parquet").rename(tmp_path / "elsewhere.parquet")
    write_document_batch(source, "second", [(10, "one")])
    with pytest.raises(StreamingQueryException, match="moved or changed"):
        stream.start().result()


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (2, 3, 4, 5, 6, 6, None, -7, 8)
    )
    assert set(collect_multiset(deduped_df, "key", "locator", "row", "`a.b`")) == {
        ("extra",) * 4
    }


def test_empty_source_returns_no_rows(spark, source, tmp_path):
    assert (
        DedupStream(spark, str(source), str(tmp_path / "job")).start().result().count()
        == 0
    )


def test_no_python_runs_on_executors(documents, written_plans):
    drop_exact_duplicates(documents([(1, "a"), (2, "a")]))
    assert written_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in written_plans
    )
