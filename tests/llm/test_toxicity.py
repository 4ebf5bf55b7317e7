"""Tests for ordinal regression on severity-labelled texts. The 'abusive' words are synthetic."""

import random

import numpy as np
import pytest

from firmscope.llm import queries
from firmscope.llm.tables import read_corpus
from firmscope.llm.toxicity import (
    SeverityModel,
    fit_severity,
    grade_by_markers,
    sample_examples,
    score_severity,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset, collect_by_key

GRADE_BY_WORD = {"": 0, "grump": 1, "snarg": 2, "blorf": 5}


@pytest.fixture(scope="module")
def examples(spark, documents):
    def build_examples(graded_texts, **options):
        grades = [(n, grade) for n, (_, grade) in enumerate(graded_texts)]
        docs = documents(enumerate(text for text, _ in graded_texts))
        labels = spark.createDataFrame(grades, "doc_id long, grade int").coalesce(1)
        return sample_examples(docs, labels, **options)

    return build_examples


@pytest.fixture(scope="module")
def model(examples):
    words = random.Random(1).choices(list(GRADE_BY_WORD), k=400)
    graded = [
        (f"{generate_text(n, 20)} {word}", GRADE_BY_WORD[word])
        for n, word in enumerate(words)
    ]
    return fit_severity(examples(graded))


def test_ordinal_model_predicts_four_grades_with_increasing_thresholds(
    documents, model
):
    assert list(model.grades) == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    texts = [f"{generate_text(word, 20)} {word.upper()}!" for word in GRADE_BY_WORD]
    rows = sorted(score_severity(documents(enumerate(texts)), model).collect())
    assert [row.severity_grade for row in rows] == [0, 1, 2, 5]
    assert [row.expected_severity for row in rows] == pytest.approx(
        [0, 1, 2, 5], abs=0.3
    )
    assert [row.toxicity > 0.5 for row in rows] == [False, True, True, True]


def test_thresholds_match_cumulative_class_priors_without_informative_words(spark):
    df = spark.range(100).selectExpr(
        "int(id >= 50) + int(id >= 80) AS grade", "array('x') words"
    )
    thresholds = fit_severity(df).thresholds
    assert 1 / (1 + np.exp(-thresholds)) == pytest.approx([0.5, 0.8], abs=0.002)


def test_scoring_counts_each_word_once_regardless_of_position(documents):
    weights = np.log([3.0])
    thresholds = np.log([3.0, 9.0])
    model = SeverityModel(["grump"], weights, thresholds, np.array([0, 1, 2]))
    docs = documents(
        [(1, None), (2, "grumpy"), (3, "Grump, grump"), (4, f"{LONG_TEXT} grump")]
    )
    actual = collect_by_key(score_severity(docs, model), "doc_id", "expected_severity")
    assert actual == pytest.approx({1: 0.35, 2: 0.35, 3: 0.75, 4: 0.75})


def test_binary_labels_are_graded_by_marker_words(examples):
    texts = [(f"own{n} shared", 0) for n in range(40)]
    texts += [(f"mild{n} shared grump", 1) for n in range(10)]
    texts += [(f"harsh{n} shared grump snarg blorf", 1) for n in range(6)]
    graded = grade_by_markers(examples(texts), severe_from=3)
    assert collect_multiset(graded, "grade") == {(0,): 40, (1,): 10, (2,): 6}


def test_sample_is_capped_at_sample_size(examples):
    assert (
        examples([(f"word{n}", n % 2) for n in range(300)], sample_size=25).count()
        == 25
    )


@pytest.mark.parametrize(
    ("rows", "grade"), [([], 0), ([("a", 3), ("b", 3), ("c", None)], 3)]
)
def test_fewer_than_two_grades_produce_constant_model(documents, examples, rows, grade):
    scored = score_severity(documents([(1, "a")]), fit_severity(examples(rows)))
    assert collect_multiset(scored, "severity_grade", "expected_severity") == {
        (grade, grade): 1
    }


def test_holdout_recall_and_false_positive_rate(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = read_corpus(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    holdout = (
        queries.toxicity_grades(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    counts = collect_multiset(holdout, "truth", "toxic")
    assert counts[True, True] > 0.85 * (counts[True, True] + counts[True, False])
    assert counts[False, True] < 0.01 * counts[False, False]


def test_scoring_and_sampling_handle_edge_case_rows(odd_docs, model):
    scored = score_severity(odd_docs, model).filter("toxicity BETWEEN 0 AND 1")
    assert (
        scored.count() == len(EDGE_CASE_ROWS) and scored.columns.count("toxicity") == 1
    )
    assert set(collect_multiset(scored.filter("doc_id < 5"), "severity_grade")) == {
        (0,)
    }
    grades = odd_docs.selectExpr("doc_id", "int(doc_id > 5) AS grade", "key")
    assert collect_multiset(sample_examples(odd_docs, grades), "grade") == {
        (0,): 4,
        (1,): 2,
    }
