"""Tests for classification, matching, scoring and the funnel, using hand-computed cases."""

from decimal import Decimal

import pytest

from firmscope.domain import ACTIVE, LARGE, MEI, NORMAL, SIMPLES
from firmscope.operators import matching
from firmscope.operators.eligibility import (
    eligibility_funnel,
    prospects,
    rank_prospects,
)
from firmscope.operators.enrichment import enrich_registry
from firmscope.operators.taxonomy import classify_rd_intensity
from tests.support import collect_multiset, collect_by_key, make_id, punctuated

INPUT_COLUMNS = (
    "regime_tributario",
    "cnae_principal",
    "porte",
    "capital_social",
    "flag_pgfn",
)
SCORING_CASES = {
    "innovator, size counted once": (
        (NORMAL, "6201501", LARGE, 5_000_000, False),
        "Alta",
        100,
    ),
    "beneficiary": ((NORMAL, "6201501", LARGE, 5_000_000, False), "Alta", None),
    "class beats division": ((NORMAL, "3250701", None, 0, False), "Alta", 65),
    "rest of that division": ((NORMAL, "3299099", None, 0, False), "Media", 55),
    "capital on the edge": ((SIMPLES, "0111301", None, 1_000_000, False), "Media", 30),
    "capital just below": (
        (SIMPLES, "0111301", None, Decimal("999999.99"), False),
        "Media",
        15,
    ),
    "debt and no capital": ((NORMAL, "2121101", LARGE, None, True), "Alta", 70),
    "floor": ((MEI, "4781400", None, 0, True), None, 0),
    "all null": ((None,) * 5, None, 0),
    "punctuated code": ((MEI, "32.50-7/01", None, 0, False), "Media", 15),
}


@pytest.fixture
def cases(table):
    rows = (
        {
            "cnpj": make_id(index),
            "razao_social": name,
            **dict(zip(INPUT_COLUMNS, values)),
        }
        for index, (name, (values, _, _)) in enumerate(SCORING_CASES.items())
    )
    return table("establishments", *rows)


@pytest.fixture
def listing(table):
    return lambda *ids: table("list_entries", *({"cnpj": cnpj} for cnpj in ids))


def test_blank_rule_does_not_match_blank_code(table):
    rules = table("sector_rules", {"nivel": "Alta", "tipo": "divisao", "codigo": " "})
    classified = classify_rd_intensity(
        table("establishments", {"cnae_principal": ""}), rules
    )
    assert classified.first().pd_nivel is None


def test_flag_beneficiaries_ignores_duplicate_and_invalid_entries(table, listing):
    ids = [make_id(1), make_id(1), punctuated(make_id(1)), make_id(2)[1:], "", None]
    registry = table("establishments", *({"cnpj": cnpj} for cnpj in ids))
    flagged = matching.flag_beneficiaries(registry, listing(*ids))
    assert collect_multiset(flagged, "flag_lei_do_bem") == {(True,): 3, (False,): 3}
    assert collect_multiset(flagged, "cnpj") == collect_multiset(registry, "cnpj")


def test_union_id_lists_returns_distinct_normalized_ids(listing):
    result = matching.union_id_lists(
        listing(make_id(1), "n/d"), listing(punctuated(make_id(1)))
    )
    assert collect_multiset(result) == {(make_id(1),): 1}


def test_only_entries_without_id_match_by_name(table):
    names = ["Aço Sul", "Vidro Sul", " ", "Couro Sul"]
    registry = table(
        "establishments",
        *({"cnpj": make_id(i), "razao_social": n} for i, n in enumerate(names)),
    )
    entries = table(
        "list_entries",
        {"cnpj": "n/d", "nome": " ACO SUL"},
        {"cnpj": make_id(3), "nome": "Vidro Sul"},
        {"nome": ""},
    )
    actual = collect_by_key(
        matching.match_by_name(registry, entries), "razao_social", "match_kind"
    )
    assert actual == {
        "Aço Sul": "name",
        "Vidro Sul": None,
        " ": None,
        "Couro Sul": "id",
    }
