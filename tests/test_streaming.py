"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from firmscope.domain import DEBT_CATEGORIES
from firmscope.operators.cleaning import filter_invalid_ids
from firmscope.operators.debt import debt_by_id
from firmscope.operators.filings import get_current_states
from firmscope.queries import streams
from firmscope.sources.tables import read_table, table_path
from firmscope.streaming import jobs
from firmscope.streaming.filings import start_scoring
from firmscope.streaming.runner import read_stream, start_upserts
from firmscope.streaming.tables import AppendTable, UpsertTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    collect_multiset,
    make_timestamp,
    make_id,
    punctuated,
    run_sql,
    list_scratch_tables,
    measure_shuffle_bytes,
    write_tables,
)

CASES = {
    "registry_upsert": (["filings"], streams.STREAM_REGISTRY_UPSERT_SQL),
    "daily_filings": (["filings"], streams.STREAM_DAILY_FILINGS_SQL),
    "score_filings": (["filings"], streams.STREAM_SCORE_FILINGS_SQL),
    "debt_totals": (["debt_entries"], streams.STREAM_DEBT_TOTALS_SQL),
    "closed_debtors": (["filings", "debt_entries"], streams.STREAM_CLOSED_DEBTORS_SQL),
    "list_flags": (["list_entries"], streams.STREAM_LIST_FLAGS_SQL),
}


def write_incremental_batches(base_dir, streaming_tables, parts=3):
    """Write static tables once, and one randomized batch of each streaming table per iteration."""
    tables = generate_edge_case_tables(seed=1)
    for rows in tables.values():
        random.Random(10).shuffle(rows)
    for part in range(parts):
        for name, rows in tables.items():
            if name in streaming_tables or part == 0:
                path = Path(table_path(base_dir, name))
                path.mkdir(parents=True, exist_ok=True)
                batch_rows = rows[part::parts] if name in streaming_tables else rows
                pq.write_table(
                    to_arrow_table(name, batch_rows), path / f"{part}.parquet"
                )
        yield


@pytest.mark.parametrize("name", CASES)
def test_exactly_once_recovery_from_crash_after_batch_write(
    spark, tmp_path, monkeypatch, name
):
    tables = str(tmp_path / "tables")
    out = str(tmp_path / "out")
    (streaming_tables, reference_sql), start_job, original_append = (
        CASES[name],
        getattr(jobs, name),
        AppendTable.append,
    )

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    batches = write_incremental_batches(tables, streaming_tables)
    next(batches)
    start_job(spark, tables, out).result()
    next(batches)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_then_fail)
        start_job(spark, tables, out).result()
    next(batches)
    result_df = start_job(spark, tables, out).result()

    expected = run_sql(reference_sql, tables)
    assert expected.num_rows > 0
    assert_matches_sql(result_df.select(expected.column_names), reference_sql, tables)
    if name == "registry_upsert":
        quarantined_df = spark.read.parquet(f"{out}/quarantine").drop("batch")
        filings = read_table(spark, tables, "filings")
        assert collect_multiset(quarantined_df) == collect_multiset(
            filter_invalid_ids(filings)
        )
        assert collect_multiset(result_df) == collect_multiset(
            get_current_states(filings), *result_df.columns
        )


def totals_with_text_ids(spark, tables, out):
    debts = read_stream(spark, "debt_entries", table_path(tables, "debt_entries"))
    return start_upserts(debt_by_id(debts), ["cnpj"], out)


def test_debt_totals_shuffle_less_than_with_text_ids(spark, tmp_path):
    def measure_job_shuffle(start_job, out):
        return measure_shuffle_bytes(
            spark, lambda: start_job(spark, tables, str(tmp_path / out)).result()
        )

    rng = random.Random(2)
    entries = [
        {
            "inscricao_id": entry_id,
            "cnpj": make_id(rng.randrange(10**8), rng.randrange(100)),
        }
        | {
            "categoria": rng.choice(DEBT_CATEGORIES),
            "valor": Decimal(rng.randrange(1000)),
        }
        for entry_id in range(5000)
    ]
    tables = write_tables(tmp_path / "tables", debt_entries=entries)
    assert (
        0
        < measure_job_shuffle(jobs.debt_totals, "new")
        < 0.95 * measure_job_shuffle(totals_with_text_ids, "text")
    )


@pytest.mark.parametrize("begin", [jobs.debt_totals, totals_with_text_ids])
def test_debt_totals_with_edge_cases_resume_from_either_state_schema(
    spark, tmp_path, begin
):
    def write_batch(name, entries):
        columns = "inscricao_id", "cnpj", "categoria", "situacao_debito", "valor"
        arrow_table = to_arrow_table(
            "debt_entries", (dict(zip(columns, entry)) for entry in entries)
        )
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")

    tables = str(tmp_path / "tables")
    out = str(tmp_path / "out")
    source_dir = Path(table_path(tables, "debt_entries"))
    source_dir.mkdir(parents=True)
    zeros_id, nines_id = "0" * 14, "9" * 14
    entries = [
        (1, make_id(1), "fgts", "SUSPENSO", Decimal(5)),
        (2, zeros_id, None, None, None),
        (3, None, "fgts", None, Decimal(1)),
        (4, "n/d", "fgts", None, Decimal(1)),
        (5, make_id(1).lstrip("0"), "fgts", None, Decimal(1)),
    ]
    additional_entries = [
        (1, punctuated(make_id(1)), "fgts", "SUSPENSO", Decimal(5)),
        (1, nines_id, "previdenciario", "GARANTIDO", Decimal(-2)),
        *[(None, make_id(1), "outra", "", Decimal(7))] * 2,
    ]
    write_batch("first", entries * 2)
    begin(spark, tables, out).result()
    write_batch("second", entries + additional_entries)
    assert collect_multiset(jobs.debt_totals(spark, tables, out).result()) == {
        (make_id(1), 2, 12, 0, 0, 5, 1, 7, False): 1,
        (zeros_id, 1, 0, 0, 0, 0, 1, 0, False): 1,
        (nines_id, 1, -2, -2, 0, 0, 0, 0, True): 1,
    }


def test_running_job_processes_new_files(spark, tmp_path):
    tables = str(tmp_path / "tables")
    batches = write_incremental_batches(tables, ["filings"], parts=2)
    next(batches)
    job = jobs.daily_filings(spark, tables, str(tmp_path / "out"), every="1 second")
    try:
        job.queries[0].processAllAvailable()
        next(batches)
        job.queries[0].processAllAvailable()
        assert_matches_sql(job.read(), streams.STREAM_DAILY_FILINGS_SQL, tables)
    finally:
        job.stop()


def test_scoring_batches_do_not_leak_scratch_tables(
    spark, generated, tmp_path, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    (tmp_path / "in").mkdir()
    for filing_id in range(10):
        filing = {"filing_id": filing_id, "cnpj": make_id(filing_id)}
        pq.write_table(
            to_arrow_table("filings", [filing]), tmp_path / f"in/{filing_id}.parquet"
        )
    filings = read_stream(spark, "filings", str(tmp_path / "in"), max_batch_bytes=1)
    table_names = "sector_rules", "list_entries", "list_entries", "debt_entries"
    tables_before = list_scratch_tables(spark)
    lookup_dfs = [read_table(spark, generated, name) for name in table_names]
    assert (
        start_scoring(filings, *lookup_dfs, str(tmp_path / "out")).result().count()
        == 10
    )
    assert (
        len(list(tmp_path.glob("out/table/batch=*"))) == 10
        and list_scratch_tables(spark) == tables_before
    )


def test_single_entry_batch_reads_one_bucket_and_writes_one_row(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    tables = write_tables(
        tmp_path / "tables",
        establishments=[{"cnpj": make_id(company)} for company in range(200)],
        list_entries=[
            {"lista": "MCTI", "cnpj": make_id(7), "published_at": make_timestamp()}
        ],
    )
    flagged_df = jobs.list_flags(spark, tables, str(tmp_path / "out")).result()
    assert collect_multiset(flagged_df, "flag_lei_do_bem") == {
        (True,): 1,
        (False,): 199,
    }
    assert len(list(tmp_path.glob("out/registry/bucket*"))) > 20
    assert len(set(re.findall(r"out/registry[\w/=]*", written_plans[-1]))) == 1
    assert "out/registry/bucket" in written_plans[-1]
    assert spark.read.parquet(str(tmp_path / "out/table/snapshots")).count() == 1


def test_upsert_table_replaces_and_deletes_keys_across_snapshots(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], "value > 0", snapshot_every=2
    )
    assert table.read().count() == 0
    steps = [
        ([("a", 1), ("a", 2), (None, 1), ("b", 0)], [("a", 1), ("a", 2), (None, 1)]),
        ([("a", 3), ("b", 1)], [("a", 3), ("b", 1), (None, 1)]),
        ([(None, 2), ("b", 0)], [("a", 3), (None, 2)]),
        ([("a", 0), ("b", 4), ("b", 5)], [("b", 4), ("b", 5), (None, 2)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        for _ in range(2):
            table.upsert(spark.createDataFrame(changes, schema), batch_id)
        assert collect_multiset(table.read()) == dict.fromkeys(expected, 1)
    superseded_paths = [
        path.removeprefix(f"{tmp_path}/") for path in table.superseded()
    ]
    assert superseded_paths == [
        "snapshots/batch=0",
        "changes/batch=1",
        "changes/batch=2",
    ]
