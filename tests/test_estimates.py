"""Tests comparing sketches, sampling and outlier scores against exact results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import format_string

from firmscope.domain import ACTIVE, LARGE, NORMAL
from firmscope.operators import sketches
from firmscope.operators.outliers import score_debtors
from firmscope.operators.targeting import review_sample
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs
from tests.support import collect_multiset, collect_by_key, make_id, punctuated, run_sql


@pytest.fixture(params=["generated", "awkward"])
def inputs(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param))


def run_exact_query(inputs, query):
    table = run_sql(f"{sql.WITH_VIEWS} {query}", inputs.folder)
    return [tuple(row.values()) for row in table.to_pylist()]


def test_approximate_company_counts_are_within_tolerance_at_every_cube_level(inputs):
    expected = run_exact_query(
        inputs,
        """SELECT ['cell', 'municipio', 'regime', 'total']
                      [grouping(municipio_nome, regime_tributario) + 1],
                  municipio_nome, regime_tributario, count(DISTINCT root)
           FROM registry WHERE situacao = 'Ativa' AND id IS NOT NULL
           GROUP BY CUBE (municipio_nome, regime_tributario)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_multiset(sketches.company_counts(inputs.registry))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=1) for row in expected
    }


def test_capital_quantiles_are_input_values_within_rank_error(inputs):
    groups = defaultdict(list)
    for row in inputs.registry.filter(
        "situacao = 'Ativa' AND capital_social IS NOT NULL"
    ).collect():
        groups[row.regime_tributario, row.porte].append(row.capital_social)
    quantiles = sketches.capital_quantiles(inputs.registry.repartition(5)).collect()
    assert len(quantiles) == 5 * len(groups)
    for regime, size, percentile, n, capital in quantiles:
        values = groups[regime, size]
        assert n == len(values) and capital in values
        assert sum(value < capital for value in values) <= (percentile + 0.5) / 100 * n
        assert sum(value <= capital for value in values) >= (percentile - 0.5) / 100 * n


def test_finds_frequent_debtors_when_cardinality_exceeds_sketch_capacity(spark, table):
    heavy_hitters = {company: 50 + 5 * company for company in range(1, 60)}
    rows = [
        {"cnpj": punctuated(make_id(c, i % 3))}
        for c, n in heavy_hitters.items()
        for i in range(n)
    ]
    long_tail = spark.range(1000, 201_000, numPartitions=3).select(
        format_string("%08d000199", "id")
    )
    debts = (
        table("debt_entries", *rows, *[{"cnpj": "n/d"}, {}] * 500)
        .select("cnpj")
        .union(long_tail)
    )
    total = len(rows) + 200_000
    estimates = collect_by_key(
        sketches.frequent_debtors(debts.repartition(3)), "root", "n_rows"
    )
    expected = {f"{company:08d}": n for company, n in heavy_hitters.items()}
    assert {root for root, n in expected.items() if n >= 0.001 * total} <= set(
        estimates
    )
    for root, estimate in estimates.items():
        assert (
            expected[root] >= 0.0005 * total
            and abs(estimate - expected[root]) <= 0.0005 * total
        )


def test_review_sample_is_stratified_unbiased_and_deterministic(inputs):
    strata = dict(
        run_exact_query(
            inputs,
            f"""SELECT left(cnae_principal, 2), list(DISTINCT id ORDER BY id) FROM classified
                WHERE {sql.CANDIDATE} AND id IS NOT NULL GROUP BY ALL""",
        )
    )
    classified = inputs.classified()
    sample = collect_multiset(review_sample(classified))
    assert sample == collect_multiset(
        review_sample(classified.union(classified).repartition(7))
    )
    assert Counter(row[0] for row in sample) == {
        d: min(20, len(ids)) for d, ids in strata.items()
    }
    assert all(size == len(strata[division]) for division, _, size in sample)
    ranks = [
        (strata[division].index(cnpj) + 0.5) / size for division, cnpj, size in sample
    ]
    assert abs(np.mean(ranks) - 0.5) <= 1.2 / math.sqrt(len(ranks))


def test_debtors_are_scored_against_their_peer_group(table):
    rng = random.Random(9)
    retail_debt = {company: round(rng.uniform(500, 5000)) for company in range(60)}
    industrial_debt = {
        company: round(rng.uniform(1e6, 9e6)) for company in range(100, 160)
    }
    retail_debt |= {60: 4_000_000, 61: 4_000_000}
    amounts = {**retail_debt, **industrial_debt, 200: 4_000_000, 201: -5}
    company_attrs = {
        **dict.fromkeys([*retail_debt, 201], {"cnae_principal": "4781400"}),
        **dict.fromkeys(industrial_debt, {"cnae_principal": "2121101", "porte": LARGE}),
        200: {"cnae_principal": "9602501"},
    }
    base_row = {"situacao": ACTIVE, "regime_tributario": NORMAL}
    registry = [
        {"cnpj": make_id(c), **base_row, **attrs} for c, attrs in company_attrs.items()
    ]
    debts = [
        {"inscricao_id": c, "cnpj": make_id(c), "valor": Decimal(v)}
        for c, v in amounts.items()
    ]
    scored = score_debtors(
        table("establishments", *registry, *registry, {}),
        table("debt_entries", *debts, *debts, {"inscricao_id": -1}),
        table("revenues", {"cnpj": make_id(61), "receita_anual": Decimal(90_000_000)}),
    ).collect()

    outliers = {
        row.cnpj: (row.peer_group, row.n_peers) for row in scored if row.unusual
    }
    assert outliers == {
        make_id(60): ("sector_size_regime", 62),
        make_id(200): ("size_regime", 63),
    }
    assert len(scored) == len(amounts) - 1
    q1, median, q3 = np.percentile(np.log10(list(retail_debt.values())), [25, 50, 75])
    for row in scored:
        if row.divisao == "47":
            deviation = (math.log10(row.divida) - median) / ((q3 - q1) / 1.349)
            assert row.deviation == pytest.approx(deviation, rel=0.03, abs=0.05)


def test_every_debtor_in_registry_is_scored(inputs):
    expected = run_exact_query(
        inputs,
        """SELECT id, sum(valor) AS owed FROM debts SEMI JOIN registry USING (id)
           GROUP BY id HAVING owed > 0""",
    )
    scored = score_debtors(inputs.registry, inputs["debt_entries"], inputs["revenues"])
    assert collect_by_key(
        scored.dropna(subset=["deviation", "unusual"]), "cnpj", "divida"
    ) == dict(expected)
