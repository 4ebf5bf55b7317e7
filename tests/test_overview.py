"""Test overview panels and debt metrics against manually computed results."""

from decimal import Decimal

from firmscope.domain import ACTIVE, CLOSED
from firmscope.operators import debt, overview
from firmscope.operators.matching import attach_labels
from tests.support import collect_multiset, collect_by_key, make_id, punctuated


def test_capital_buckets_include_upper_bound_and_null_capital(table):
    capitals = [
        None,
        Decimal(-1),
        Decimal(10_000),
        Decimal("10000.01"),
        Decimal("10000000.01"),
    ]
    rows = [{"situacao": ACTIVE, "capital_social": capital} for capital in capitals]
    registry = table("establishments", *rows, {"situacao": CLOSED})
    expected_default = {"Ate 10 mil": 3, "10 mil - 100 mil": 1, "Acima de 10 mi": 1}
    assert (
        collect_by_key(overview.capital_histogram(registry), "faixa", "n")
        == expected_default
    )
    custom_histogram = overview.capital_histogram(
        registry, [("none", 0), ("some", None)]
    )
    assert collect_by_key(custom_histogram, "faixa", "n") == {"none": 2, "some": 3}


def test_ranking_breaks_ties_by_label_with_nulls_last(table):
    legal_forms = ["b", "b", None, "a", "Z", "c"]
    registry = table(
        "establishments",
        *({"situacao": ACTIVE, "natureza": form} for form in legal_forms),
    )
    ranking = overview.top_legal_forms(registry, k=4)
    assert collect_by_key(ranking, "position", "natureza") == {
        1: "b",
        2: "Z",
        3: "a",
        4: "c",
    }


def test_debtors_are_deduplicated_unless_distinct_is_false(table):
    debts = [(make_id(1), 7), (punctuated(make_id(1)), 9), (make_id(2), 8), ("n/d", 99)]
    rows = (
        {"cnpj": cnpj, "flag_pgfn": True, "divida": Decimal(amount)}
        for cnpj, amount in debts
    )
    registry = table("establishments", *rows)
    assert collect_multiset(
        debt.debt_totals(registry), "cnpjs_com_divida", "total"
    ) == {(2, 17): 1}
    assert collect_by_key(debt.top_debtors(registry), "position", "divida") == {
        1: 9,
        2: 8,
    }
    with_duplicates = debt.top_debtors(registry, distinct=False)
    assert collect_by_key(with_duplicates, "position", "divida") == {1: 9, 2: 8, 3: 7}


def test_tax_regularity_requires_all_debts_suspended_or_guaranteed(table):
    statuses = [
        (1, "SUSPENSO"),
        (1, "GARANTIDO"),
        (2, "SUSPENSO"),
        (2, None),
        (3, "EM COBRANCA"),
    ]
    entries = [
        {"inscricao_id": entry_id, "cnpj": make_id(company), "situacao_debito": status}
        for entry_id, (company, status) in enumerate(statuses)
    ]
    regularity = debt.tax_regularity(table("debt_entries", *entries, *entries))
    expected = {
        make_id(1): (2, 0, True),
        make_id(2): (2, 1, False),
        make_id(3): (1, 1, False),
    }
    assert (
        collect_by_key(regularity, "cnpj", "n_entries", "n_blocking", "regular")
        == expected
    )


def test_attach_labels_matches_int_and_long_join_keys(spark):
    df = spark.createDataFrame([(1,), (2,)], "code int")
    labels = spark.createDataFrame([(1, "one")], "codigo long, nome string")
    labelled = attach_labels(df, labels, "code", label="nome")
    assert collect_by_key(labelled, "code", "label") == {1: "one", 2: None}
