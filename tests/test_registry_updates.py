"""Test that registry update jobs shuffle only potentially affected rows and preserve the rest."""

import random
from collections import Counter
from datetime import date

import pytest

from firmscope.domain import ACTIVE, CLOSED
from firmscope.operators.filings import get_current_states, upsert_states
from firmscope.operators.history import closing_dates, with_closing_dates
from firmscope.operators.matching import REGISTER_MARKERS, refresh_markers
from firmscope.plans.registry import run_closing_dates, run_marker_refresh
from firmscope.queries.inputs import Inputs
from firmscope.sources.tables import table_path
from firmscope.storage.sinks import write_table
from tests.awkward import INVALID_IDS
from tests.support import (
    collect_multiset,
    make_timestamp,
    make_id,
    punctuated,
    measure_shuffle_bytes,
    write_tables,
)

ROWS, NAME_BYTES = 2000, 2000


@pytest.fixture
def wide_rows(configure):
    """Disable automatic broadcast joins and return synthetic rows with long random names."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    return [
        {"cnpj": make_id(n), "razao_social": rng.randbytes(NAME_BYTES // 2).hex()}
        for n in range(ROWS)
    ]


def get_job_paths(folder, source_table, tmp_path):
    return (
        table_path(folder, "establishments"),
        table_path(folder, source_table),
        str(tmp_path / "out"),
    )


def test_small_filing_batch_avoids_full_registry_shuffle(spark, wide_rows, tmp_path):
    filings = [
        {
            "cnpj": make_id(n),
            "filing_id": n,
            "filed_at": make_timestamp(),
            "situacao": CLOSED,
        }
        for n in range(0, ROWS, 50)
    ]
    folder = write_tables(
        tmp_path / "tables", establishments=wide_rows, filings=filings
    )
    job_paths = get_job_paths(folder, "filings", tmp_path)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_closing_dates(spark, *job_paths)
    )
    assert 0 < shuffle_bytes < ROWS * NAME_BYTES / 4
    dates = collect_multiset(spark.read.parquet(job_paths[2]), "data_situacao")
    assert dates == {
        (make_timestamp().date(),): len(filings),
        (None,): ROWS - len(filings),
    }


def test_closing_dates_handle_edge_cases_with_and_without_filings(spark, tmp_path):
    early = date(2010, 5, 5)
    late = date(2020, 5, 5)
    filing_date = make_timestamp().date()
    # Each case is (ID, status, stored date, expected output date).
    no_filing_cases = [
        (make_id(1), ACTIVE, early, None),
        (make_id(2), None, early, None),
        (make_id(3), "", early, early),
        (make_id(4), CLOSED, None, None),
        (make_id(5), CLOSED, late, late),
        (punctuated(make_id(5)), CLOSED, early, late),
        (f" '{make_id(5)}", CLOSED, None, late),
        (make_id(5), "Inapta", early, early),
        *[(make_id(6), CLOSED, early, early)] * 2,
        *(
            (invalid_id, ACTIVE, early, early)
            for invalid_id in (None, None, "", "n/d", f"{make_id(1)}0")
        ),
    ]
    registry_rows = [row[:3] for row in no_filing_cases] + [
        (make_id(7), CLOSED, None),
        (make_id(8), CLOSED, late),
    ]
    filing_rows = [
        (make_id(7), "Inapta", make_timestamp()),
        (make_id(8), ACTIVE, None),
        (make_id(9), CLOSED, make_timestamp()),
        (make_id(10), CLOSED, None),
        (None, CLOSED, make_timestamp()),
    ]
    filings = [
        {"filing_id": filing_id, "cnpj": cnpj, "situacao": status, "filed_at": filed_at}
        for filing_id, (cnpj, status, filed_at) in enumerate(filing_rows)
    ]
    folder = write_tables(
        tmp_path / "tables",
        establishments=[
            dict(zip(("cnpj", "situacao", "data_situacao"), row))
            for row in registry_rows
        ],
        filings=filings * 2,
    )
    closings = run_closing_dates(spark, *get_job_paths(folder, "filings", tmp_path))
    expected_closings = [
        (ACTIVE, None),
        (None, None),
        ("", early),
        (CLOSED, None),
        (CLOSED, late),
    ]
    expected_closings += [
        (CLOSED, early),
        ("Inapta", None),
        (CLOSED, late),
        (CLOSED, filing_date),
        (None, None),
    ]
    assert collect_multiset(closings) == {
        (make_id(n), *closing): 1
        for n, closing in enumerate(expected_closings, start=1)
    }
    expected = [
        (cnpj, status, expected_date)
        for cnpj, status, _, expected_date in no_filing_cases
    ]
    expected += [(make_id(7), "Inapta", None), (make_id(8), ACTIVE, late)]
    expected += [(make_id(9), CLOSED, filing_date), (make_id(10), CLOSED, None)]
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_multiset(output_df, "cnpj", "situacao", "data_situacao") == Counter(
        expected
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_closing_dates_job_matches_full_recompute(spark, request, tmp_path, tables):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    registry = inputs.registry
    filings = inputs["filings"]
    run_closing_dates(spark, *get_job_paths(inputs.folder, "filings", tmp_path))
    merged = upsert_states(registry, get_current_states(filings))
    expected = with_closing_dates(merged, closing_dates(registry, filings))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.dtypes == expected.dtypes and collect_multiset(
        output_df
    ) == collect_multiset(expected)


def test_small_marker_refresh_avoids_full_registry_shuffle(spark, wide_rows, tmp_path):
    entries = [{"cnpj": make_id(n), "lista": "PAT"} for n in range(0, ROWS, 50)]
    non_marker_entries = [{"cnpj": make_id(n), "lista": "MCTI"} for n in range(ROWS)]
    folder = write_tables(
        tmp_path / "tables",
        establishments=wide_rows,
        list_entries=entries + non_marker_entries,
    )
    job_paths = get_job_paths(folder, "list_entries", tmp_path)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_marker_refresh(spark, *job_paths)
    )
    assert 0 < shuffle_bytes < ROWS * NAME_BYTES / 4
    flags = collect_multiset(spark.read.parquet(job_paths[2]), "flag_pat")
    assert flags == {(True,): len(entries), (False,): ROWS - len(entries)}


def test_refresh_clears_markers_for_unlisted_and_invalid_ids(spark, tmp_path):
    listed_ids = [make_id(1), make_id(1), punctuated(make_id(1)), f" '{make_id(1)}\n"]
    unlisted_ids = [make_id(1, 2), make_id(2), make_id(2), *INVALID_IDS]
    rows = [
        {"cnpj": cnpj} | dict.fromkeys(REGISTER_MARKERS, True)
        for cnpj in listed_ids + unlisted_ids
    ]
    entries = [{"cnpj": cnpj, "lista": "CEIS"} for cnpj in [*listed_ids, *INVALID_IDS]]
    entries += [{"cnpj": make_id(2), "lista": name} for name in (None, "ceis", "MCTI")]
    folder = write_tables(
        tmp_path / "tables", establishments=rows, list_entries=entries
    )
    refreshed = run_marker_refresh(
        spark, *get_job_paths(folder, "list_entries", tmp_path)
    )
    assert collect_multiset(refreshed, "cnpj", *REGISTER_MARKERS) == Counter(
        (
            cnpj,
            *(cnpj in listed_ids and flag == "flag_ceis" for flag in REGISTER_MARKERS),
        )
        for cnpj in listed_ids + unlisted_ids
    )


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_marker_refresh_job_matches_full_recompute(spark, request, tmp_path, tables):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    registry_path = str(tmp_path / "in")
    entries_path = table_path(inputs.folder, "list_entries")
    registry = inputs.registry.drop("flag_pat").withMetadata("porte", {"note": "kept"})
    expected = refresh_markers(
        write_table(registry, registry_path), inputs["list_entries"]
    )
    run_marker_refresh(spark, registry_path, entries_path, str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.schema == expected.schema.toNullable() and collect_multiset(
        output_df
    ) == collect_multiset(expected)
