"""Test fuzzy matching and entity resolution using synthetic misspellings."""

import random

import pytest

from firmscope.domain import ACTIVE, CLOSED
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.resolution import resolve_entities
from firmscope.operators.similarity import candidate_pairs, find_nearest_names
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    make_id,
    list_scratch_tables,
    get_shuffle_file_sizes,
    list_scratch_inputs,
    watching_writes,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(name, num_edits, alphabet, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


@pytest.fixture
def names(spark):
    return lambda values: spark.createDataFrame(
        [(value,) for value in values], "name string"
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 1000), (2, 0), (1, 1), (3, 4)])
def test_nearest_names_match_brute_force_for_any_block_split_threshold(
    names, max_edits, crowd
):
    rng = random.Random(6)
    alphabet = "abç \N{GRINNING FACE}"
    reference_names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(1, 13))) for _ in range(120)}
    )
    query_names = {
        add_typos(name, rng.randrange(6), alphabet, rng) for name in reference_names
    }
    nearest = {
        name: min((edit_distance(name, ref), ref) for ref in reference_names)
        for name in query_names
    }
    matches = find_nearest_names(
        names(query_names), names(reference_names), max_edits, crowd
    )
    expected = {name: best for name, best in nearest.items() if best[0] <= max_edits}
    assert collect_by_key(matches, "name", "distance", "candidate") == expected


def test_common_suffix_does_not_cause_all_pairs_comparison(names):
    rng = random.Random(7)
    company_names = [
        "".join(rng.choices("abcdefghij", k=12)) + " e filhos" for _ in range(4000)
    ]
    with candidate_pairs(
        names(company_names[:2000]), names(company_names[2000:])
    ) as pairs:
        assert pairs.count() < 2000 * 2000 / 100


def test_candidate_pairs_stay_bounded_for_long_names_differing_in_one_word(names):
    rng = random.Random(11)
    reference_names = [
        "".join(rng.choices("abcdefghij", k=12)) + " e filhos" * 150 for _ in range(200)
    ]
    expected = {name[:700] + "#" + name[700:]: name for name in reference_names[:100]}
    with candidate_pairs(names(expected), names(reference_names)) as pairs:
        assert pairs.count() < 20 * len(expected)
    assert (
        collect_by_key(
            find_nearest_names(names(expected), names(reference_names)),
            "name",
            "candidate",
        )
        == expected
    )


def test_resolves_entries_by_highest_priority_match_method(table):
    companies = {
        1: ("Aurora Têxtil S/A", ACTIVE),
        2: ("Brisa Comércio de Vidros Ltda - ME", ACTIVE),
        3: ("Cedro Móveis Ltda", ACTIVE),
        4: ("Cedro Móveis Ltda", CLOSED),
        5: ("Duna Turismo", ACTIVE),
        6: ("Duna Turismo", ACTIVE),
        7: ("Elo Redes", ACTIVE),
        8: ("Elo Redes", CLOSED),
        10: ("Marta Moveis Ltda", ACTIVE),
        11: ("Marte Moveis Ltda", ACTIVE),
        12: ("Ilha Comercio Atacadista Vidros Planos Ltda", ACTIVE),
        13: ("Jade Textil Ltda", ACTIVE),
    }
    expected = {
        " AURORA TEXTIL S/A": ("00000001", "same_name", 1),
        "Aurora  Têxtil S.A.": ("00000001", "same_words", 1),
        "Aurora Txtil S/A": ("00000001", "one_edit", 1),
        "Auroa Txtil S/A": ("00000001", "two_edits", 1),
        "Brisa Vidros Limitada": ("00000002", "dropped_words", 1),
        "Brisa": ("00000002", "dropped_words", 1),
        "Cedro Moveis": ("00000003", "same_words", 2),
        "Duna Turismo": ("name:duna turismo", "same_name", 2),
        "Elo Redes": ("00000008", "same_name", 2),
        "Gruta Minas": ("00000009", "same_words", 1),
        "Marto Moveis Ltda": ("name:marto moveis", "one_edit", 2),
        "Ilha Vidros Planos Ltda": ("00000012", "contained_words", 1),
        "Ilha Planos Vidros Ltda": ("name:ilha planos vidros", None, 0),
        "Jade Txtil Limitada": ("00000013", "respelled_words", 1),
        "Lago Pescados Finos Ltda": ("name:lago pescados finos", None, 0),
        "Lago Pescados Ltda": ("name:lago pescados finos", None, 0),
        "Lago Pezcados": ("name:lago pescados finos", None, 0),
        "Norte Sul": ("name:norte sul", None, 0),
        "Norte Sul Cargas": ("name:norte sul cargas", None, 0),
        "Norte Sul Viagens": ("name:norte sul viagens", None, 0),
        "Farol Pescados Ltda": ("name:farol pescados", None, 0),
        "FAROL PESCADOS S.A.": ("name:farol pescados", None, 0),
    }
    rows = (
        {"cnpj": make_id(company), "razao_social": name, "situacao": status}
        for company, (name, status) in companies.items()
    )
    registry = table("establishments", *rows)
    mentions = [
        {"lista": "INPI", "nome": name} for name in [*expected, *expected, None, " "]
    ]
    entries_with_ids = [
        {"cnpj": make_id(8, 2)},
        {"cnpj": make_id(9), "nome": "Gruta Minas Ltda"},
    ]
    resolved = resolve_entities(
        table("list_entries", *mentions, *entries_with_ids), registry
    )
    assert collect_multiset(
        resolved.filter("root IS NOT NULL AND NOT in_registry"), "root"
    ) == {("00000009",): 1}
    assert (
        collect_by_key(resolved, "nome", "entity_id", "method", "n_candidates")
        == expected
    )


def test_shuffle_volume_is_bounded_for_unmatched_companies(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(12)
    company_names = [rng.randbytes(16).hex(" ", 4) for _ in range(20_000)]
    rows = (
        {"cnpj": make_id(company), "razao_social": name}
        for company, name in enumerate(company_names)
    )
    expected = {
        company_names[1][1:]: "00000001",
        company_names[2][:9] + company_names[2][27:]: "00000002",
    }
    entries = table(
        "list_entries", *({"lista": "INPI", "nome": name} for name in expected)
    )
    existing_files = get_shuffle_file_sizes(spark)
    file_sizes = {}
    with watching_writes(lambda _: file_sizes.update(get_shuffle_file_sizes(spark))):
        resolved = resolve_entities(entries, table("establishments", *rows))
    file_sizes.update(get_shuffle_file_sizes(spark))
    assert collect_by_key(resolved, "nome", "root") == expected
    shuffle_bytes = sum(
        size for name, size in file_sizes.items() if name not in existing_files
    )
    assert 0 < shuffle_bytes / sum(map(len, company_names)) < 6


def test_edge_case_entries_are_not_dropped_or_duplicated(spark, awkward):
    inputs = Inputs(spark, awkward)
    existing_tables = list_scratch_tables(spark)
    resolved = resolve_entities(inputs["list_entries"], inputs.registry)
    assert list_scratch_tables(spark) - existing_tables == list_scratch_inputs(resolved)
    mentions_sql = f"""{sql.WITH_VIEWS}
        SELECT lista, nome, count(*) AS n_entries FROM entries
        WHERE id IS NULL AND {sql.has_text("nome")} GROUP BY ALL"""
    assert_matches_sql(
        resolved.select("lista", "nome", "n_entries"), mentions_sql, awkward
    )


def test_resolves_corrupted_names_with_high_precision_and_recall(
    spark, generated, table
):
    rng = random.Random(8)
    registry = Inputs(spark, generated).registry
    long_names_df = filter_valid_ids(registry).filter(
        "size(split(trim(razao_social), ' ')) > 3"
    )
    ground_truth = {}
    for cnpj, name in rng.sample(
        sorted(long_names_df.select("cnpj", "razao_social").collect()), 600
    ):
        words = name.split()
        del words[rng.randrange(1, len(words))]
        corrupted_names = [
            " ".join(words),
            add_typos(name, 2, "XYZ", rng),
            name.lower() + " - epp",
        ]
        ground_truth[rng.choice(corrupted_names)] = cnpj[:8]
    entries = table(
        "list_entries", *({"lista": "INPI", "nome": name} for name in ground_truth)
    )
    matches = collect_by_key(
        resolve_entities(entries, registry).dropna(subset="root"), "nome", "root"
    )
    num_correct = sum(ground_truth[name] == root for name, root in matches.items())
    assert num_correct >= 0.99 * len(matches) and num_correct >= 0.95 * len(
        ground_truth
    )
