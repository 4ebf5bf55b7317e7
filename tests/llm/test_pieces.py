"""Test token encoding and decoding against the sentencepiece reference implementation."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from firmscope.llm import pieces, queries
from firmscope.llm.tables import read_corpus
from tests.support import collect_multiset, collect_by_key

MODEL_PATH = pieces.default_model_path()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
CODEC = pieces.Codec(Path(MODEL_PATH).read_bytes())

# Small alphabets produce many merges and ties; omitting whitespace produces long words.
TEXTS = st.one_of(
    st.text(),
    st.text(" ▁\n\taeinst.=é中\U0001d518"),
    st.text("aeinst=", min_size=25, max_size=120),
    st.text(" a", max_size=90),
)
TOKEN_IDS = st.lists(
    st.one_of(st.integers(0, 300), st.integers(0, 31_999), st.just(28_705))
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_for_arbitrary_texts(texts):
    ids = CODEC.encode(pa.array(texts))
    expected = REFERENCE_TOKENIZER.encode(texts)
    assert ids.to_pylist() == expected
    assert CODEC.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in expected
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TOKEN_IDS, min_size=1, max_size=5))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    decoded = CODEC.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in ids
    ]


@pytest.mark.parametrize(
    "unit", [" ", "a", "=", "the", "中文", "\N{GRINNING FACE}\U0001d518"]
)
def test_encode_matches_reference_for_long_repeated_sequences(unit):
    texts = [unit * repeats for repeats in (*range(1, 70), 20_000)]
    assert CODEC.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_check_raises_on_id_or_text_mismatch():
    texts = pa.array(["one text"])
    with pytest.raises(RuntimeError, match="ids differ"):
        CODEC.check(texts, CODEC.encode(pa.array(["another"])))
    with pytest.raises(RuntimeError, match="texts differ"):
        CODEC.check(texts, CODEC.encode(texts), pa.array(["another"]))


@pytest.mark.parametrize("corpus", ["generated", "odd_corpus"])
def test_report_digests_match_reference(spark, request, corpus):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    corpus_dir = request.getfixturevalue(corpus)
    rows = collect_multiset(read_corpus(spark, corpus_dir), "doc_id", "text")
    expected = {build_expected_row(*row): count for row, count in rows.items()}
    assert collect_multiset(queries.piece_round_trips(spark, corpus_dir)) == expected


def test_stored_ids_decode_to_original_texts(odd_docs):
    decoded_df = pieces.decode(
        pieces.encode(odd_docs, MODEL_PATH, check=False), MODEL_PATH
    )
    assert decoded_df.columns == odd_docs.columns
    mismatched_df = decoded_df.filter(
        "decoded != replace(coalesce(text, ''), '▁', ' ')"
    )
    assert mismatched_df.count() == 0


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(spark):
    def decode(*sequences):
        encoded_df = spark.createDataFrame(
            list(enumerate(sequences)), "doc_id long, ids array<int>"
        )
        return collect_by_key(
            pieces.decode(encoded_df.coalesce(1), MODEL_PATH), "doc_id", "decoded"
        )

    assert decode(None, [], [1, None, *REFERENCE_TOKENIZER.encode("a b"), 2]) == {
        0: "",
        1: "",
        2: "a b",
    }
    for invalid_id in (-1, 32_000):
        with pytest.raises(PythonException, match="outside the vocabulary"):
            decode([invalid_id])
