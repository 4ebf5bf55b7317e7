"""End-to-end tests for the batch jobs, including recovery after an interruption."""

import csv
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from firmscope.operators.cleaning import filter_invalid_ids
from firmscope.operators.debt import DEBT_COLUMNS
from firmscope.operators.enrichment import (
    ENRICHMENT_OUTPUT_COLUMNS,
    ScoreWeights,
    enrich_registry,
)
from firmscope.operators.explorer import SearchFilters
from firmscope.operators.filings import get_current_states, upsert_states
from firmscope.operators.matching import REGISTER_MARKERS
from firmscope.plans import registry as registry_jobs
from firmscope.plans import release
from firmscope.plans.enrich import (
    Lists,
    Settings,
    republish,
    run_enrichment,
    write_enriched,
)
from firmscope.plans.publish import export_csv, write_overview
from firmscope.queries.inputs import FALLBACK_SETTINGS, Inputs, fallback_lists
from firmscope.queries.registry import REFRESH_END_TO_END_SQL
from firmscope.sources.tables import table_path
from firmscope.storage.sinks import write_table
from firmscope.storage.versions import VersionedTable
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    make_timestamp,
    make_id,
    punctuated,
    write_tables,
)

AS_OF = date(2026, 3, 31)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


def test_enrichment_from_files(spark, table, tmp_path, caplog):
    names = {
        make_id(1): "Sol",
        make_id(1, 2): "Sol",
        make_id(2): "Lua",
        make_id(3): "Már",
    }
    rows = (
        {"cnpj": c, "razao_social": n, "cnae_principal": "0711"}
        for c, n in names.items()
    )
    registry = table("establishments", *rows).withColumn("extra", lit(7))
    write_table(registry, str(tmp_path / "in"))
    (tmp_path / "rules").write_text(
        "nivel;tipo;codigo\nAlta;divisao;07\nMedia;classe;0711\n"
    )
    (tmp_path / "users").write_text(f"CNPJ;ano\n{punctuated(make_id(1))};2024\n")
    (tmp_path / "patents").write_text(f"titular,cnpj\nx,{make_id(2)}\nMAR,\n")

    def run_and_collect_scores(output_dir, *list_files, **options):
        paths = (
            str(tmp_path / name) for name in ("in", "rules", output_dir, *list_files)
        )
        enriched = run_enrichment(spark, *paths, **options)
        assert enriched.columns == [*registry.columns, *ENRICHMENT_OUTPUT_COLUMNS]
        scores = collect_by_key(enriched, "cnpj", "score_lei_do_bem")
        return [scores[cnpj] for cnpj in names]

    assert run_and_collect_scores("bare") == [25, 25, 25, 25]
    with caplog.at_level("INFO", logger="firmscope"):
        assert run_and_collect_scores("strict", "users", "patents") == [
            None,
            25,
            45,
            25,
        ]
    assert "users: taking IDs from column 'CNPJ'" in caplog.text
    assert "'beneficiaries': 1, 'innovators': 1, 'alta/divisao': 1" in caplog.text
    loose_scores = run_and_collect_scores(
        "loose", "users", "patents", whole_companies=True, innovator_name_hint="titular"
    )
    assert loose_scores == [None, None, 45, 45]
    assert "rules of no effect: media/classe/0711" in caplog.text
    with pytest.raises(ValueError, match="overlaps"):
        run_and_collect_scores("in")


def test_parses_ids_from_csv_with_quoted_newlines_and_leading_blank_lines(
    spark, table, tmp_path
):
    a, b, c, d = ids = [make_id(company) for company in range(4)]
    write_table(
        table("establishments", *({"cnpj": cnpj} for cnpj in ids)), str(tmp_path / "in")
    )
    (tmp_path / "users").mkdir()
    (tmp_path / "users/name.csv").write_text(f'ano;nome;cnpj\n2020;"Sol\nLua";{a}')
    (tmp_path / "users/remark.csv").write_text(f'cnpj;obs\n{b};"sucessora de\n{c}"')
    (tmp_path / "users/blank.csv").write_text(f"\nano;cnpj\n2020;{d}\n")
    registry_path, output_path, beneficiaries_path = (
        str(tmp_path / name) for name in ("in", "out", "users")
    )
    flags = collect_by_key(
        run_enrichment(spark, registry_path, None, output_path, beneficiaries_path),
        "cnpj",
        "flag_lei_do_bem",
    )
    assert flags == {a: True, b: True, c: False, d: True}


def test_republish_preserves_settings_unless_overridden(spark, inputs, tmp_path):
    def build_enriched(name, entries, settings):
        lists = fallback_lists(entries)
        path = str(tmp_path / name)
        return write_enriched(inputs.registry, rules, lists, path, settings)

    rules = inputs["sector_rules"]
    entries = inputs["list_entries"]
    settings = FALLBACK_SETTINGS.but(weights=ScoreWeights(innovation_signal=33))
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    versioned_table.publish(
        build_enriched("old", entries.filter("ano < 2020"), settings), "2024"
    )
    republish(versioned_table, "2025", rules, fallback_lists(entries))
    assert (
        collect_multiset(versioned_table.live())
        == collect_multiset(build_enriched("new", entries, settings))
        != collect_multiset(versioned_table.backup())
    )
    republish(versioned_table, "2026", rules, whole_companies=False)
    assert Settings.of(versioned_table.live()) == settings.but(whole_companies=False)


def test_republish_is_idempotent_and_preserves_backup(spark, inputs, tmp_path):
    rules = inputs["sector_rules"]
    lists = (inputs.listed("MCTI"), inputs.listed("INPI"))
    previous_release = enrich_registry(inputs.registry, rules)
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(previous_release, "2024")
    for _ in range(2):
        republish(versioned_table, "2025", rules, Lists(*lists))
    with pytest.raises(ValueError, match="other inputs"):
        republish(versioned_table, "2025", rules, Lists(*reversed(lists)))
    assert collect_multiset(versioned_table.live()) == collect_multiset(
        inputs.enriched()
    )
    assert collect_multiset(versioned_table.backup()) == collect_multiset(
        previous_release
    )


def test_upsert_is_independent_of_batching_and_order(spark, inputs, tmp_path):
    filings = inputs["filings"]
    lookup_tables = (inputs["municipalities"], inputs["legal_forms"])
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    quarantine_path = str(tmp_path / "bad")
    versioned_table.publish(inputs.registry, "snapshot")
    batch_filters = {
        "late": "filing_id >= 150",
        "early": "filing_id < 150",
        "again": "filing_id > 100",
    }
    for batch_name, condition in batch_filters.items():
        batch = filings.filter(condition)
        merged = registry_jobs.run_upsert(
            versioned_table, batch, batch_name, quarantine_path, *lookup_tables
        )
    assert collect_multiset(merged) == collect_multiset(
        upsert_states(inputs.registry, get_current_states(filings, *lookup_tables))
    )
    quarantined = (
        spark.read.parquet(quarantine_path)
        .filter("batch != 'again'")
        .drop("batch", "inputs")
    )
    assert collect_multiset(quarantined) == collect_multiset(
        filter_invalid_ids(filings)
    )


def test_upsert_skips_replayed_batch_and_rejects_conflicting_batch_name(
    spark, table, tmp_path
):
    def upsert(company, batch_name):
        filing = {
            "cnpj": make_id(company),
            "filing_id": company,
            "filed_at": make_timestamp(),
        }
        registry_jobs.run_upsert(
            versioned_table, table("filings", filing), batch_name, str(tmp_path / "bad")
        )

    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    versioned_table.publish(table("establishments"), "snapshot")
    for company, batch_name in [(1, "daily"), (2, "weekly"), (1, "daily")]:
        upsert(company, batch_name)
    with pytest.raises(
        ValueError, match="'daily' was already published from other inputs"
    ):
        upsert(3, "daily")
    assert (
        versioned_table.releases() == ["snapshot", "daily", "weekly"]
        and versioned_table.live().count() == 2
    )


def test_builds_sharing_quarantine_folder_quarantine_each_filing_once(spark, tmp_path):
    folders = [
        write_tables(tmp_path / name, filings=[{"cnpj": name}])
        for name in ("old", "new")
    ]
    for run_index, folder in enumerate([*folders, folders[1]]):
        sources = registry_jobs.RawSources.in_folder(folder)
        registry_jobs.run_build(
            spark, sources, str(tmp_path / f"out{run_index}"), str(tmp_path / "bad")
        )
    assert collect_multiset(spark.read.parquet(str(tmp_path / "bad")), "cnpj") == {
        ("old",): 1,
        ("new",): 1,
    }


def test_upsert_preserves_columns_not_sourced_from_filings(table):
    existing_row = {
        "cnpj": punctuated(make_id(1)),
        "email": "old@x.example",
        "divida": Decimal(5),
    }
    filing = {
        "cnpj": make_id(1),
        "filing_id": 1,
        "filed_at": make_timestamp(),
        "capital_texto": "9,00",
    }
    merged = upsert_states(
        table("establishments", existing_row),
        get_current_states(table("filings", filing)),
    )
    actual = collect_by_key(
        merged, "cnpj", "email", "divida", "capital_social", "action"
    )
    assert actual == {make_id(1): (None, 5, 9, "updated")}


@pytest.mark.parametrize(
    ("job", "source", "replaced"),
    [
        (registry_jobs.run_marker_refresh, "list_entries", REGISTER_MARKERS),
        (registry_jobs.run_debt_refresh, "debt_entries", ["flag_pgfn", *DEBT_COLUMNS]),
    ],
)
def test_refresh_preserves_unrelated_columns(
    spark, inputs, tmp_path, job, source, replaced
):
    paths = table_path(inputs.folder, "establishments"), table_path(
        inputs.folder, source
    )
    refreshed = job(spark, *paths, str(tmp_path / "out"))
    assert refreshed.columns == inputs.registry.columns
    assert collect_multiset(refreshed.drop(*replaced)) == collect_multiset(
        inputs.registry.drop(*replaced)
    )


def test_interrupted_release_resumes_after_last_completed_stage(
    spark, inputs, empty, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run(folder=inputs.folder, as_of=AS_OF):
        sources = release.ReleaseSources.in_folder(folder)
        return release.run_release(spark, sources, str(tmp_path), as_of)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "enrich_registry", raise_interrupted)
        run()
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "_inputs",
        "quarantine",
        "registry",
    }
    for overrides in ({"folder": empty}, {"as_of": date(2026, 4, 1)}):
        with pytest.raises(ValueError, match="other inputs"):
            run(**overrides)

    monkeypatch.setattr(release, "run_build", raise_interrupted)
    totals = run()
    assert_matches_sql(totals, REFRESH_END_TO_END_SQL, inputs.folder)
    assert (
        json.loads((tmp_path / "overview.json").read_text())["total"]
        == totals.first().total
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).drop("inputs")
    assert collect_multiset(quarantined) == collect_multiset(
        filter_invalid_ids(inputs["filings"])
    )


def test_overview_is_single_json_object_with_generation_date(
    spark, generated, tmp_path
):
    inputs = Inputs(spark, generated)
    path = tmp_path / "overview.json"
    write_overview(inputs.registry, inputs["activities"], str(path), AS_OF)
    document = json.loads(path.read_text(), parse_float=Decimal)

    def get_panel_values(panel, field="n"):
        return [item[field] for item in document[panel]]

    assert len(document) == 15 and document["gerado_em"] == "31/03/2026"
    assert sum(get_panel_values("por_situacao")) == document["total"]
    for panel in ("por_regime", "por_porte", "regime_x_porte", "capital_buckets"):
        assert sum(get_panel_values(panel)) == document["total_ativas"]
    for (
        panel
    ) in (
        "por_situacao por_regime por_porte por_natureza top_cnae top_municipio".split()
    ):
        assert get_panel_values(panel) == sorted(get_panel_values(panel), reverse=True)
    assert get_panel_values("por_ano", "ano") == sorted(
        get_panel_values("por_ano", "ano")
    )
    assert get_panel_values("pgfn_top", "divida") == sorted(
        get_panel_values("pgfn_top", "divida"), reverse=True
    )
    assert None in get_panel_values("por_situacao", "situacao")
    assert list(document["top_cnae"][0]) == ["cnae_principal", "descricao", "n"]
    debtor_fields = [
        "cnpj",
        "razao_social",
        "municipio_nome",
        "divida",
        "qtd_inscricoes_uniao",
    ]
    assert list(document["pgfn_top"][0]) == debtor_fields
    assert (len(document["flags"]), len(document["pgfn"])) == (7, 5)


def test_export_is_readable_by_standard_csv_parser(inputs, tmp_path):
    export_csv(
        inputs.registry,
        SearchFilters(),
        str(tmp_path / "out"),
        ["cnpj", "razao_social"],
    )
    names = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            names += [
                record["razao_social"] for record in csv.DictReader(file, delimiter=";")
            ]
    assert sorted(names) == sorted(
        row.razao_social or "" for row in inputs.registry.collect()
    )
