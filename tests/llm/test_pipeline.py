"""Test the pipeline end to end on a corpus that exercises every filtering stage."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from firmscope.llm.pieces import default_model_path
from firmscope.llm.tables import DOCUMENT_COLUMNS
from firmscope.storage.scratch import materialize
from tests.llm.corpus import (
    LEAKED_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    write_corpus,
)
from tests.support import UNSCALABLE_OPERATORS


def test_pipeline_filters_corpus_and_encodes_remaining_documents(
    spark, tmp_path, written_plans
):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows = [
        *clean_rows,
        (100, "1234 5678", "north"),
        (-1, clean_rows[0][1], "north"),
        (101, clean_rows[3][1].upper() + "\n", "north"),
        (102, f"{generate_text('host')} {LEAKED_TEXT}", "north"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, LEAKED_TEXT)])
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    expected = [
        (n, ids := tokenizer.encode(text), len(ids), True) for n, text, _ in clean_rows
    ]
    result_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", "ids", "n_tokens", "lossless"
    )
    assert sorted(map(tuple, result_df.collect())) == expected
    assert not any(map(UNSCALABLE_OPERATORS.search, written_plans))


def test_each_stage_handles_edge_case_rows(spark, odd_docs, odd_corpus):
    removed_ids_by_stage = {
        "language_id": [1, 2, 3, 4, None],
        "exact_dedup": [1, 5, None, None],
        "simhash_near_dedup": [2, 3, 5, None, None],
        "benchmark_decontamination": [8],
        "sentencepiece": [],
    }
    assert list(removed_ids_by_stage) == [name for name, _ in corpus_pipeline.STAGES]
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, odd_docs, odd_corpus))
        assert (
            tuple(output_df.columns[: 5 if name == "sentencepiece" else None])
            == DOCUMENT_COLUMNS
        )
        output_ids = Counter(row.doc_id for row in output_df.select("doc_id").collect())
        assert output_ids + Counter(removed_ids_by_stage[name]) == Counter(
            row[0] for row in EDGE_CASE_ROWS
        ), name


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
