"""Tests for language identification, covering held-out accuracy and handcrafted cases."""

import pytest
from pyspark.sql.functions import col

from firmscope.llm import queries
from firmscope.llm.language import identify_language, train_dictionaries
from firmscope.llm.tables import read_corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key


@pytest.fixture(scope="module")
def training(documents):
    return documents(
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(40)
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training)


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, generated):
    labelled_df = read_corpus(spark, generated)
    predictions_df = queries.document_languages(spark, generated).join(
        labelled_df, "doc_id"
    )
    accuracy, rejection_rate, min_score, max_score = (
        predictions_df.filter("held_out")
        .selectExpr(
            "avg(int(lang = lang_pred))",
            "avg(int(rejected))",
            "min(score)",
            "max(score)",
        )
        .first()
    )
    assert (
        accuracy > 0.98 and rejection_rate < 0.01 and 0 <= min_score <= max_score <= 1
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Document 5 is held out because crc32("5") % 4 == 2.
    rows = [
        (1, generate_text(1), "north"),
        (5, generate_text(5, lang="south"), "south"),
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    expected = {1: (False, "north"), 5: (True, "north")}
    assert collect_by_key(predictions_df, "doc_id", "held_out", "lang_pred") == expected


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(
    documents, dictionaries
):
    lang_by_text = {
        generate_text("new", lang="east").upper().replace(" ", "!! "): "east",
        generate_text("new", 6, "south"): "south",
        generate_text("opening", 2000, "south") + LONG_TEXT: "north",
    }
    accepted_df = identify_language(
        documents(enumerate(lang_by_text)), dictionaries
    ).filter("NOT lang_rejected")
    assert collect_by_key(accepted_df, "doc_id", "lang_pred") == dict(
        enumerate(lang_by_text.values())
    )


def test_tie_predicts_alphabetically_first_language_and_is_rejected(
    documents, dictionaries
):
    identical_dictionaries = dict.fromkeys(["b", "a"], dictionaries["north"])
    predictions_df = identify_language(
        documents([(1, generate_text(1))]), identical_dictionaries
    )
    assert collect_multiset(
        predictions_df, "lang_pred", "lang_margin", "lang_rejected"
    ) == {("a", 0.0, True): 1}


@pytest.mark.parametrize("known", [["north"], ["north", "south"]])
def test_rejects_unknown_language(documents, dictionaries, known):
    docs = documents([(1, generate_text("new")), (2, "αβγ δεζη θικλμ νξο πρστυ φχψω")])
    predictions_df = identify_language(
        docs, {lang: dictionaries[lang] for lang in known}
    )
    assert collect_by_key(predictions_df, "doc_id", "lang_rejected") == {
        1: False,
        2: True,
    }


def test_handles_edge_case_rows(odd_docs, dictionaries):
    predictions_df = identify_language(odd_docs, dictionaries)
    assert (
        predictions_df.count() == len(EDGE_CASE_ROWS)
        and predictions_df.columns.count("lang_pred") == 1
    )
    undetermined = collect_multiset(
        predictions_df.filter("lang_pred = 'und'"),
        "doc_id",
        "lang_margin",
        "lang_rejected",
    )
    assert undetermined == {(doc_id, 0.0, True): 1 for doc_id in (1, 2, 3, 4, None)}
    assert set(train_dictionaries(odd_docs)) == {"", "north", "south"}


def test_empty_training_set_predicts_undetermined(documents):
    empty_dictionaries = train_dictionaries(documents([]))
    predictions_df = identify_language(
        documents([(1, generate_text(1))]), empty_dictionaries
    )
    assert collect_multiset(predictions_df, "lang_pred", "lang_rejected") == {
        ("und", True): 1
    }


def test_dictionaries_are_bounded_and_independent_of_partitioning(training):
    small_dictionaries = train_dictionaries(training, sample_size=5, words=20)
    assert {len(content.split()) for content in small_dictionaries.values()} == {20}
    assert small_dictionaries == train_dictionaries(
        training.union(training).repartition(5), 5, 20
    )
    with pytest.raises(ValueError, match="more than 10 different values of lang"):
        train_dictionaries(training.withColumn("lang", col("text")), max_languages=10)
