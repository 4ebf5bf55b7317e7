"""Test corpus reports against reference SQL and on edge-case and empty tables."""

import inspect
from collections import Counter

import pytest

from firmscope.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, assert_matches_sql
from tests.support import UNSCALABLE_OPERATORS

REPORTS = [
    name
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
REFERENCE_SQL = {
    "exact_duplicates": queries.EXACT_DUPLICATES_SQL,
    "language_model_scores": queries.UNIGRAM_SCORES_SQL,
    "document_licenses": queries.LICENSE_PHRASES_SQL,
}


@pytest.mark.parametrize("corpus", ["generated", "odd_corpus"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, request, name, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        getattr(queries, name)(spark, corpus_dir), REFERENCE_SQL[name], corpus_dir
    )


@pytest.mark.parametrize("name", sorted(set(REPORTS) - set(REFERENCE_SQL)))
def test_report_includes_all_edge_case_rows_and_uses_scalable_plans(
    spark, odd_corpus, written_plans, name
):
    rows = getattr(queries, name)(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.asDict().get("score", 0) <= 1 for row in rows)
    assert not any(map(UNSCALABLE_OPERATORS.search, written_plans))


@pytest.mark.parametrize("name", REPORTS)
def test_empty_corpus_returns_empty_report(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []
