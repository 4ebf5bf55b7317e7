"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from firmscope.llm import queries
from firmscope.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from firmscope.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, to_arrow_table, generate_text
from tests.support import collect_multiset, run_sql

QUESTION_TEMPLATE = (
    "{} carries {} {} of flour and {} carries {} {} more than {}. How many {} does {} carry if {} "
    "drops {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    *"Ana 12 kg Bruno 7 kg Ana kg Bruno Ana 12".split()
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    *"Zoë 1,250.5 pounds Li one pound Zoë pounds Li Zoë 1,250.5".split()
)
SCRAMBLED_QUESTION = QUESTION_TEMPLATE.format(
    *"Zoë 5 pounds Li 9 kg Omar tons Zoë Ivo 3".split()
)
PASSAGE = generate_text("passage", 40)
BENCHMARK_ITEMS = [
    *enumerate(
        [
            ORIGINAL_QUESTION,
            PASSAGE,
            "Which river crosses the old capital?",
            "Yes or no?",
        ],
        1,
    )
]


@pytest.fixture
def find(spark, documents):
    def run_detection(texts, items=BENCHMARK_ITEMS, **rule_options):
        docs = documents(
            (n, f"{generate_text(n)} {text} {generate_text(-n)}")
            for n, text in enumerate(texts)
        )
        benchmark_df = spark.createDataFrame(to_arrow_table("benchmark", items))
        return sorted(
            find_contamination(docs, benchmark_df, MatchRules(**rule_options)).collect()
        )

    return run_detection


def test_flags_benchmark_copies_without_false_positives(find):
    words = PASSAGE.split()
    expected = {
        ORIGINAL_QUESTION: ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", " |\n"): ([1], False),
        ORIGINAL_QUESTION.lower(): ([1], False),
        RENAMED_QUESTION: ([1], True),
        f"{SCRAMBLED_QUESTION} {RENAMED_QUESTION} {PASSAGE}": ([1, 2], True),
        SCRAMBLED_QUESTION: ([], False),
        RENAMED_QUESTION.replace("carries", "sells")
        .replace("many", "few")
        .replace("if", "as"): ([], False),
        " ".join([*words[:10], "changed", *words[11:22], "added", *words[22:]]): (
            [2],
            False,
        ),
        " ".join(words[20:33]): ([2], False),
        " ".join(words[20:32]): ([], False),
        "which river crosses the old capital": ([3], False),
        "Which river crosses the old town?": ([], False),
        "Yes or no?": ([], False),
        " ".join(["Name", "17", "kg"] * 20): ([], False),
    }
    rows = find(expected)
    assert (
        dict(zip(expected, ((row.item_ids, row.reparameterised) for row in rows)))
        == expected
    )
    assert all(row.contaminated == bool(row.item_ids) for row in rows)
    assert rows[0].matched_words == len(ORIGINAL_QUESTION.split())


def test_scrambled_question_matches_when_slot_consistency_check_is_disabled(find):
    assert find([SCRAMBLED_QUESTION], min_consistency=0)[0].item_ids == [1]


def test_handles_null_item_id_and_empty_benchmark(find):
    assert [tuple(row[1:3]) for row in find([PASSAGE], [(None, PASSAGE)])] == [
        (True, [])
    ]
    assert [tuple(row) for row in find([PASSAGE], [])] == [(0, False, [], 0, False)]


def test_flags_documents_with_13_gram_overlap(spark, generated):
    overlap_sql = r"""
        WITH texts AS (
            SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
            FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
        ), runs AS (
            SELECT doc_id, unnest([words[n:n + 12] FOR n IN range(1, len(words) - 11)]) AS run
            FROM texts
        )
        SELECT DISTINCT doc_id FROM runs
        WHERE doc_id IS NOT NULL AND run IN (SELECT run FROM runs WHERE doc_id IS NULL)"""
    expected = set(run_sql(overlap_sql, generated, SCHEMAS)["doc_id"].to_pylist())
    contaminated_df = queries.benchmark_contamination(spark, generated).filter(
        "contaminated"
    )
    assert expected and {row.doc_id for row in contaminated_df.collect()} == expected


def test_handles_edge_case_rows(spark, odd_docs, odd_corpus):
    benchmark_df = read_corpus(spark, odd_corpus, "benchmark")
    rows = find_contamination(odd_docs, benchmark_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [tuple(row) for row in rows if row.contaminated] == [
        (8, True, [1], 30, False)
    ]
    assert collect_multiset(
        drop_contaminated(odd_docs, benchmark_df), "*"
    ) == collect_multiset(odd_docs.filter("doc_id IS DISTINCT FROM 8"), "*")
