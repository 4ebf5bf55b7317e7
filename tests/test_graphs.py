"""Tests comparing the graph algorithms against breadth-first search in Python."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from firmscope.operators import graphs, ownership
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_id,
    list_scratch_tables,
    list_scratch_inputs,
)


def root(number):
    return f"{number:08d}"


def shortest_path_lengths(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def stakes():
    """Build ownership edges for corporate (PJ) and individual (PF) partners.

    The graph has a long chain, cycles with and without an incoming edge, a hub for each
    partner type and random edges.
    """
    rng = random.Random(5)
    company_edges = [*pairwise(rng.sample(range(100, 140), 40)), (7, 7)]
    company_edges += [
        *pairwise([200, 201, 202, 200]),
        *pairwise([300, 301, 302, 303, 301]),
    ]
    company_edges += [(400, company) for company in range(401, 440)]
    company_edges += [(rng.randrange(80), rng.randrange(80)) for _ in range(70)]
    person_edges = [(400, company) for company in range(500, 530)] + [(1, 600)]
    person_edges += [
        (rng.randrange(40), rng.choice([*range(80), 500])) for _ in range(40)
    ]
    return {
        "PJ": [(root(owner), root(company)) for owner, company in company_edges],
        "PF": [(root(person), root(company)) for person, company in person_edges],
    }


@pytest.fixture
def partners(table, stakes):
    rows = [
        {"tipo_socio": partner_type, "socio_id": partner, "cnpj_raiz": company}
        for partner_type, edges in stakes.items()
        for partner, company in edges
    ]
    ignored = [
        {"tipo_socio": "PF", "cnpj_raiz": root(900)},
        {**rows[0], "tipo_socio": "other"},
    ]
    return table("partners", *rows, *rows[:20], *ignored)


@pytest.fixture(scope="module")
def links(stakes):
    adjacency = defaultdict(set)
    for owner, company in stakes["PJ"]:
        adjacency[owner].add(company)
        adjacency[company].add(owner)
    for person, company in stakes["PF"]:
        adjacency[company] |= {
            other for partner, other in stakes["PF"] if partner == person
        }
    return adjacency


def test_economic_groups(partners, links):
    groups = {company: shortest_path_lengths(links, company) for company in links}
    actual = collect_by_key(
        ownership.economic_groups(partners), "root", "group_id", "group_size"
    )
    assert actual == {
        company: (min(group), len(group)) for company, group in groups.items()
    }


def test_ultimate_owners(partners, stakes):
    holdings = defaultdict(set)
    for owner, subsidiary in stakes["PJ"]:
        holdings[owner] |= {subsidiary} - {owner}
    ultimate_owners = set(holdings).difference(*holdings.values())
    expected = [
        (company, ultimate_owner, depth)
        for ultimate_owner in ultimate_owners
        for company, depth in shortest_path_lengths(holdings, ultimate_owner).items()
        if depth
    ]
    assert collect_multiset(ownership.ultimate_owners(partners)) == dict.fromkeys(
        expected, 1
    )


def test_distance_to_nearest_beneficiary(partners, links, table):
    beneficiaries = [3, 11, 12, 100, 401, 402, 600]
    entries = table(
        "list_entries", *({"cnpj": make_id(n)} for n in [*beneficiaries, 900])
    )
    expected = {}
    for source in links.keys() & map(root, beneficiaries):
        for company, distance in shortest_path_lengths(links, source).items():
            expected[company] = min(
                expected.get(company, (distance, source)), (distance, source)
            )
    actual = ownership.beneficiary_distance(partners, entries)
    assert collect_by_key(actual, "root", "distance", "nearest_user") == expected


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, written_plans
):
    tables_before = list_scratch_tables(spark)
    chain = spark.range(2000).selectExpr("id src", "id + 1 dst")
    components = graphs.connected_components(chain)
    assert list(collect_multiset(components, "component").values()) == [2001]
    assert len(written_plans) < 20
    assert list_scratch_tables(spark) - tables_before == list_scratch_inputs(components)


@pytest.mark.parametrize("directed", [True, False])
def test_shortest_paths_converges_in_few_iterations_on_long_cycle(
    spark, written_plans, directed
):
    cycle = spark.range(999).selectExpr(
        "id AS src", "(id + 1) % 999 AS dst", "1 AS length"
    )
    tables_before = list_scratch_tables(spark)
    edges = cycle if directed else graphs.symmetrize_edges(cycle)
    paths = graphs.shortest_paths(edges, spark.range(1), nearest_only=not directed)
    expected = {
        node: node if directed else min(node, 999 - node) for node in range(999)
    }
    assert collect_by_key(paths, "node", "distance") == expected
    assert len(written_plans) < 30
    assert list_scratch_tables(spark) - tables_before == list_scratch_inputs(paths)
