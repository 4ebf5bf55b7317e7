"""End-to-end tests for the command-line interface."""

import logging
import re
import shlex

import pytest

from firmscope.cli import main
from firmscope.operators.enrichment import ScoreWeights
from firmscope.plans.enrich import Settings
from firmscope.storage.versions import VersionedTable
from tests.support import make_id

UPSERT_COMMAND = """upsert --table $OUT/live --release second --filings $DATA/filings.parquet
    --quarantine $OUT/rejects --municipalities $DATA/municipalities.parquet
    --legal-forms $DATA/legal_forms.parquet"""


@pytest.fixture(autouse=True)
def restored_log_level():
    """Restore the log level after each test, since the CLI sets it process-wide."""
    logger = logging.getLogger("firmscope")
    level = logger.level
    yield
    logger.setLevel(level)


@pytest.fixture
def run(spark, capsys, data_dir, tmp_path):
    """Return a function that runs a CLI command and parses the printed table into rows."""

    def run_command(command):
        command = command.replace("$DATA", str(data_dir / "sf0.001")).replace(
            "$OUT", str(tmp_path)
        )
        main(shlex.split(command))
        lines = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
        header, *rows = ([cell.strip() for cell in line.split("|")] for line in lines)
        return [dict(zip(header, row)) for row in rows]

    return run_command


def test_enrich_then_explore_and_export(spark, run, tmp_path):
    options = """--out $OUT/enriched --whole-companies --weights '{"large": 5}'"""
    (summary,) = run(f"enrich --registry $DATA/establishments.parquet {options}")
    source = """--registry $OUT/enriched --search '{"rd_levels": ["Alta", "Media"]}'"""
    page = run(
        f"explore {source} --sort score_lei_do_bem --descending --page 1 --columns cnpj"
    )
    assert [int(row["position"]) for row in page] == list(range(51, 101))
    assert page[0]["total_matches"] == summary["com_pd"]
    assert run(f"export {source} --out $OUT/niche") == [{"count": summary["com_pd"]}]

    run("publish --registry $OUT/enriched --table $OUT/live --release first")
    (new_summary,) = run(
        "republish --table $OUT/live --release second --beneficiaries $OUT/niche"
    )
    assert summary["ja_usam"] == "0" != new_summary["ja_usam"]
    stored_settings = Settings.of(VersionedTable(spark, str(tmp_path / "live")).live())
    assert stored_settings == Settings(
        whole_companies=True, weights=ScoreWeights(large=5)
    )


def test_release_can_be_validated_and_refreshed(run):
    (totals,) = run("release --tables $DATA --out $OUT/r --as-of 2026-09-30")
    registry = "--registry $OUT/r/registry"
    assert run(f"validate {registry} --out $OUT/invalid")
    debts = run(
        f"refresh-debt {registry} --entries $DATA/debt_entries.parquet --out $OUT/debt"
    )
    assert {"flag_pgfn": "true", "count": totals["cnpjs_com_divida"]} in debts
    assert len(
        run(
            f"refresh-markers {registry} --entries $DATA/list_entries.parquet --out $OUT/m"
        )
    )
    (overview,) = run(
        f"overview {registry} --activities $DATA/activities.parquet --out $OUT/o --as-of 2026-10-01"
    )
    assert (overview["gerado_em"], overview["total"]) == ("01/10/2026", totals["total"])


def test_upsert_of_already_applied_filings_leaves_rows_unchanged(run):
    (summary,) = run("build --tables $DATA --out $OUT/built --quarantine $OUT/bad")
    run("publish --registry $OUT/built --table $OUT/live --release first")
    assert run(UPSERT_COMMAND) == [{"action": "kept", "count": summary["total"]}]


def test_upsert_populates_lookup_labels_for_inserted_rows(spark, run, tmp_path):
    run(
        "publish --registry $DATA/establishments.parquet --table $OUT/live --release first"
    )
    run(UPSERT_COMMAND)
    inserted = (
        VersionedTable(spark, str(tmp_path / "live"))
        .live()
        .filter("action = 'inserted'")
    )
    assert (
        inserted.dropna(subset=["municipio_nome", "natureza"]).count()
        > 0.8 * inserted.count()
    )


def test_downloaded_lists_can_be_validated_before_ingestion(run, tmp_path):
    (tmp_path / "mcti").mkdir()
    (tmp_path / "mcti/2024.csv").write_text(
        f"ano;cnpj\n2024;{make_id(1)}\n2024;n/d\n1;2;3\n"
    )
    (report,) = run("check-lists --lists $OUT/mcti")
    assert list(report.values())[1:] == [";", "2", "3", "1", "1", "1"]
    assert [row["valid_ids"] for row in run("audit-lists --lists $OUT/mcti")] == [
        "0",
        "1",
    ]
    assert run("ingest-lists --lists $OUT/mcti --out $OUT/ids") == [
        {"lista": "mcti", "count": "1"}
    ]


def test_runs_reports_and_streaming_jobs_by_name(run, tmp_path):
    assert (
        len(run("report --name marker_counts --tables $DATA --save $OUT/markers")) == 7
    )
    assert (tmp_path / "markers" / "_SUCCESS").exists()
    assert run("stream --job daily-filings --tables $DATA --out $OUT/daily")


def test_unknown_filter_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("""explore --registry anywhere --search '{"colour": "red"}'""")
    assert "colour" in capsys.readouterr().err


def test_section_filter_requires_activity_labels(run, capsys):
    command = """explore --registry $DATA/establishments.parquet --search '{"sections": "A"}'"""
    with pytest.raises(SystemExit):
        run(command)
    assert "firmscope: filtering by section needs" in capsys.readouterr().err
    page = run(f"{command} --sections-from $DATA/activities.parquet --columns secao")
    assert {row["secao"] for row in page} == {"A"}
