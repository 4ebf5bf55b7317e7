"""SentencePiece encoding and decoding for byte-pair vocabularies with byte fallback."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from firmscope.llm.batches import to_utf8_bytes, lists, map_texts, make_struct_array
from firmscope.llm.frames import expand_struct
from firmscope.llm.piece_merging import GAP, MergeTable
from firmscope.shipping import ship_package

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
SPACE_MARKER = "▁"

# Tests how a model handles uppercase, repeated whitespace, compatibility forms and rare characters.
PROBE_TEXT = "  Unbelievable tokenizations:\tﬁne Ａ é   \U0001d518 12345 "


def default_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame, model_path: str, round_trip: bool = False, check: bool = True
) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column, without BOS or EOS tokens.

    If ``round_trip`` is set, the same pass also adds the ``decoded`` text. If ``check`` is set,
    each batch is validated against the sentencepiece library, and a mismatch fails the job.

    Null or empty text produces no IDs and decodes to an empty string. All rows are returned,
    including duplicates, and existing columns with the output names are replaced.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = load_codec(model.value)
        fields = {"ids": codec.encode(texts)}
        if round_trip:
            fields["decoded"] = codec.decode(fields["ids"])
        if check:
            codec.check(texts, **fields)
        return make_struct_array(**fields)

    result_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return expand_struct(docs, map_texts(encode_batch, result_schema))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column, adding or replacing the ``decoded`` column.

    A null array decodes to an empty string, and null or control IDs are skipped. Each invalid
    UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary ID fails the job.
    """
    model = _broadcast_model(encoded, model_path)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(load_codec(model.value).decode, batches)

    return encoded.withColumn(
        "decoded", decode_ids(coalesce(array_compact("ids"), array()))
    )


class Codec:
    """Batch encoder and decoder for a SentencePiece model.

    The model must not normalize text, apart from prepending a space, and no piece may cross a word
    boundary. Unsupported models raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        piece_ids = range(sp.get_piece_size())
        special_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = {
            sp.id_to_piece(i): i
            for i in piece_ids
            if not any(fn(i) for fn in special_checks)
        }
        self.merges = MergeTable(
            ids, [sp.get_score(piece_id) for piece_id in piece_ids]
        )
        self.byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.surfaces = pa.array(
            [self._surface(piece_id) for piece_id in piece_ids], pa.binary()
        )
        self.is_silent = np.array([sp.is_control(piece_id) for piece_id in piece_ids])
        self.opens_word = np.array(
            [sp.id_to_piece(i).startswith(SPACE_MARKER) for i in piece_ids]
        )
        spans_words = any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids)
        if spans_words or self.encode(pa.array([PROBE_TEXT]))[0].as_py() != sp.encode(
            PROBE_TEXT
        ):
            raise ValueError(
                "only byte-pair models with byte fallback and no normalisation work"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, running BPE once per distinct word in the batch."""
        words, text_indices = _split_before_spaces(texts)
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        characters = (
            b"".join(to_utf8_bytes(words.dictionary))
            .decode()
            .replace(" ", SPACE_MARKER)
        )
        symbols = self.merges.merge(characters, lengths)
        word_indices = np.repeat(np.arange(len(lengths)), lengths)[symbols != GAP]
        ids, id_counts = self._spell_unknown_in_bytes(symbols[symbols != GAP])
        per_word = lists(ids, np.repeat(word_indices, id_counts), len(lengths)).take(
            words.indices
        )
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            per_word.offsets.take(text_offsets), per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().to_numpy()
        text_indices = pc.list_parent_indices(ids).to_numpy()
        if ((flat_ids < 0) | (flat_ids >= self.merges.size)).any():
            raise ValueError("an id lies outside the vocabulary")
        keep_mask = ~self.is_silent[flat_ids]
        parts = lists(
            self.surfaces.take(flat_ids[keep_mask]), text_indices[keep_mask], len(ids)
        )
        has_prefix = np.append(self.opens_word[flat_ids[keep_mask]], False)[
            parts.offsets[:-1]
        ]
        texts = zip(to_utf8_bytes(pc.binary_join(parts, b"")), has_prefix.tolist())
        return pa.array(
            [_decode_utf8(text[offset:]) for text, offset in texts], pa.string()
        )

    def check(
        self, texts: pa.Array, ids: pa.ListArray, decoded: pa.Array | None = None
    ) -> None:
        """Raise ``RuntimeError`` if the IDs or decoded texts differ from sentencepiece's output."""
        expected = self.library.encode(texts.to_pylist(), num_threads=1)
        if not ids.equals(pa.array(expected, ids.type)):
            raise RuntimeError("the ids differ from those of the sentencepiece library")
        if decoded is not None and decoded.to_pylist() != [
            self.library.decode(token_ids) for token_ids in expected
        ]:
            raise RuntimeError(
                "the decoded texts differ from those of the sentencepiece library"
            )

    def _spell_unknown_in_bytes(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback and return the token IDs and the number of IDs per symbol."""
        codepoints = symbols - self.merges.size
        id_counts = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints, side="right"
        )
        utf8 = (
            codepoints[codepoints >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids >= self.merges.size] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, id_counts

    def _surface(self, piece_id: int) -> bytes:
        piece = self.library.id_to_piece(piece_id)
        if self.library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self.library.is_unknown(piece_id):
            return self.library.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()


@lru_cache(maxsize=2)
def load_codec(model: bytes) -> Codec:
    """Return the codec for a serialized model, cached per process."""
    return Codec(model)


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words, including leading spaces, and the index of each word's source text."""
    prefixed = [
        text and b" " + text.replace(SPACE_MARKER.encode(), b" ")
        for text in to_utf8_bytes(texts)
    ]
    data = b"".join(prefixed)
    text_ends = np.cumsum([len(text) for text in prefixed])
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_boundary = is_space & np.append(True, ~is_space[:-1])
    is_boundary[text_ends] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(
        text_ends, offsets[:-1], side="right"
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
