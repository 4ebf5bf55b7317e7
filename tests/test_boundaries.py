"""Boundary-value tests for filters and reports, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from firmscope.domain import ACTIVE, CLOSED, LARGE, MEI, NORMAL
from firmscope.operators import debt, filters, markets, ownership, quality, taxonomy
from firmscope.operators.eligibility import prospect_movements
from firmscope.operators.filings import get_current_states
from firmscope.operators.matching import attach_section
from firmscope.operators.public_lists import yearly_turnover
from firmscope.plans.registry import run_closing_dates
from firmscope.sources.tables import table_path
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_timestamp,
    make_id,
    write_tables,
)

CENT = Decimal("0.01")
SOFTWARE = "6201501"
FURNITURE = "3299099"
CLOTHES = "4781400"

# Each case is (filter name, arguments, input column, accepted values, rejected values).
FILTERS = [
    ("sector", ["A"], "cnae_principal", [SOFTWARE, "62"], [CLOTHES, "6", None]),
    ("activity", ["62"], "cnae_principal", [SOFTWARE, "62"], ["0162", "6", None]),
    ("activity", ["_"], "cnae_principal", ["_1"], [SOFTWARE]),
    ("legal_form", [["A", "B"]], "natureza", ["A", "B"], ["a", "AB", None]),
    ("head_office", ["Matriz"], "matriz_filial", ["Matriz"], ["Filial", None]),
    ("partners", [2, 5], "qtd_socios", [2, 5], [1, 6, None]),
    ("partners", [None, 0], "qtd_socios", [0], [1, None]),
    ("contact", [True], "email", ["x"], ["", " \t", None]),
    ("contact", [None, False], "telefone", ["", "\N{NO-BREAK SPACE}", None], ["0"]),
    ("regime", [MEI], "regime_tributario", [MEI], [NORMAL, None]),
    ("status", [[]], "situacao", [], [ACTIVE, None]),
    ("size", [LARGE], "porte", [LARGE], ["", None]),
    ("min_capital", [10], "capital_social", [10, 10 + CENT], [10 - CENT, None]),
    (
        "opened_since",
        [2020],
        "data_abertura",
        [date(2020, 1, 1)],
        [date(2019, 12, 31), None],
    ),
    ("municipality", ["VILA"], "municipio_nome", ["VILA"], ["VILA ALTA", "Vila", None]),
    ("debt", [5, 9], "divida", [5, 9 - CENT], [5 - CENT, 9, None]),
    (
        "rd_intensity",
        ["Media"],
        "cnae_principal",
        [FURNITURE],
        ["3250701", CLOTHES, None],
    ),
]


def test_null_marker_is_treated_as_false(table):
    df = table("establishments", *({"flag_pat": flag} for flag in (True, False, None)))
    assert set(
        collect_multiset(filters.filter_markers(df, flag_pat=False), "flag_pat")
    ) == {(False,), (None,)}
    assert set(
        collect_multiset(filters.filter_markers(df, flag_pat=True), "flag_pat")
    ) == {(True,)}


def test_cohort_survival_is_evaluated_at_day_365(table):
    base_row = {"data_abertura": date(2021, 1, 1), "situacao": CLOSED}
    df = table(
        "establishments",
        {**base_row, "situacao": ACTIVE},
        {**base_row, "data_situacao": date(2022, 1, 2)},
        {**base_row, "data_situacao": date(2022, 1, 1)},
        {**base_row, "data_situacao": date(2021, 1, 1)},
        {**base_row, "data_situacao": date(2020, 12, 31)},
        {"data_abertura": date(2021, 1, 2), "situacao": ACTIVE},
        {"data_abertura": date(1989, 12, 31), "situacao": ACTIVE},
    )
    assert collect_multiset(markets.cohort_survival(df, date(2022, 1, 1))) == {
        (2021, None, 1, 4, 2, 0.5): 1
    }


def test_rule_removal_impact_accounts_for_overlapping_rules(table):
    specs = [
        "alta classe 3250",
        "media divisao 32",
        "alta divisao 62",
        "alta classe 6201",
    ]
    rules = table(
        "sector_rules", *(dict(zip(taxonomy.RULE_KEY, spec.split())) for spec in specs)
    )
    base_row = {"situacao": ACTIVE, "regime_tributario": NORMAL}
    codes = ["3250701", "3250702", FURNITURE, SOFTWARE]
    df = table(
        "establishments", *({**base_row, "cnae_principal": code} for code in codes)
    )
    actual = collect_by_key(
        taxonomy.rule_impact(df, rules), "codigo", "n_matched", "n_lowered", "n_lost"
    )
    assert actual == {
        "3250": (2, 2, 0),
        "32": (3, 0, 1),
        "62": (1, 0, 0),
        "6201": (1, 0, 0),
    }


def test_yearly_turnover_counts_new_retained_returning_and_dropped_companies(table):
    years = {
        make_id(1): [2019, 2020],
        make_id(1, 2): [2020, 2021],
        make_id(2): [2019, 2021, 2023],
    }
    entries = table(
        "list_entries", *({"cnpj": c, "ano": y} for c in years for y in years[c])
    )
    count_columns = "n_companies", "n_first", "n_stayed", "n_returned", "n_dropped"
    assert collect_by_key(yearly_turnover(entries), "ano", *count_columns) == {
        2019: (2, 2, 0, 0, 0),
        2020: (1, 0, 1, 0, 1),
        2021: (2, 0, 1, 1, 0),
        2023: (1, 0, 0, 1, 0),
    }


def test_company_debt_includes_branches_outside_registry_and_deduplicates_entries(
    table,
):
    rows = [
        (1, 3, 5, "SUSPENSO"),
        (1, 3, 5, "SUSPENSO"),
        (2, 2, 4, None),
        (3, 2, 1, "GARANTIDO"),
    ]
    entries = (
        {
            "inscricao_id": n,
            "cnpj": make_id(1, branch),
            "valor": amount,
            "situacao_debito": status,
        }
        for n, branch, amount, status in rows
    )
    debts = table(
        "debt_entries", *entries, {"inscricao_id": 4, "cnpj": make_id(2), "valor": 9}
    )
    actual = debt.company_debt(table("establishments", {"cnpj": make_id(1)}), debts)
    assert collect_multiset(actual) == {("00000001", 2, 3, 10, 4, make_id(1, 2)): 1}


def test_contact_is_shared_when_used_by_at_least_five_companies(table):
    rows = [{"cnpj": make_id(n), "telefone": f"{' ' * n}(51) 1"} for n in range(5)]
    rows += [{"cnpj": make_id(n % 4, n), "email": " A@b.example"} for n in range(8)]
    registry = table("establishments", *rows)
    result = quality.with_direct_contacts(registry, quality.shared_contacts(registry))
    contacts = collect_multiset(result, "direct_phone", "direct_email")
    assert contacts == {(None, None): 5, (None, "a@b.example"): 8}


def test_potential_is_aggregated_by_group_with_ungrouped_companies_as_singletons(
    spark, table
):
    a, b, beneficiary, ungrouped, non_prospect = (
        make_id(company)[:8] for company in range(5)
    )
    groups = spark.createDataFrame(
        [(a, a, 3), (b, a, 3), (beneficiary, a, 3), (non_prospect, non_prospect, 1)],
        ["root", "group_id", "group_size"],
    )
    companies = spark.createDataFrame(
        [(a, 2, 80), (b, 1, 100), (ungrouped, 1, 70)],
        ["root", "n_prospects", "best_score"],
    )
    beneficiaries = table(
        "list_entries",
        *({"cnpj": make_id(*parts)} for parts in [(2, 1), (2, 2), (4, 1)]),
    )
    actual = ownership.group_potential(groups, companies, beneficiaries)
    assert set(collect_multiset(actual)) == {
        (a, 3, 2, 3, 100, 1),
        (ungrouped, 1, 1, 1, 70, 0),
    }


def test_closing_date_is_cleared_on_reopening_and_preserved_on_repeated_closure(
    spark, tmp_path
):
    initial_date = date(2010, 5, 5)
    histories = {
        1: [],
        2: ["Inapta"],
        3: [ACTIVE],
        4: [ACTIVE, None, "Inapta", CLOSED],
        5: [None],
    }
    closed_row = {"situacao": CLOSED, "data_situacao": initial_date}
    input_dir = write_tables(
        tmp_path / "tables",
        establishments=[
            {"cnpj": make_id(company), **closed_row} for company in histories
        ],
        filings=[
            {
                "cnpj": make_id(n),
                "filing_id": 9 * n + day,
                "filed_at": make_timestamp(days=day),
            }
            | {"situacao": status}
            for n, statuses in histories.items()
            for day, status in enumerate(statuses)
        ],
    )
    paths = (
        table_path(input_dir, "establishments"),
        table_path(input_dir, "filings"),
        f"{tmp_path}/out",
    )
    dates = [initial_date, initial_date, None, date(2026, 4, 3), None]
    expected = dict(zip(map(make_id, histories), dates))
    assert (
        collect_by_key(run_closing_dates(spark, *paths), "cnpj", "data_situacao")
        == expected
    )
    assert (
        collect_by_key(spark.read.parquet(paths[2]), "cnpj", "data_situacao")
        == expected
    )
