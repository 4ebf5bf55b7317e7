"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is
compressed with each dictionary and assigned the language that gives the smallest output.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    row_number,
    sort_array,
    struct,
)

from firmscope.llm.batches import map_texts, make_struct_array
from firmscope.llm.frames import bounded_sample, expand_struct

UNDETERMINED = "und"
MAX_WORD_BYTES = 48
COMPRESSION_LEVEL = 5

# Compress in independent blocks, or a long text would match itself instead of the dictionary.
BLOCK_BYTES = 2048

# zstandard stores a block uncompressed unless compression saves a few bytes. This padding always
# saves enough, so the small gains on very short texts remain measurable.
PADDING = bytes(32)

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\r", b"   ")
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()


def train_dictionaries(
    docs: DataFrame,
    sample_size: int = 2000,
    words: int = 16_384,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from its top ``words`` words by document frequency.

    Up to ``sample_size`` distinct texts per language are sampled and read in full. Rows with a null
    ``lang`` or ``text`` are ignored, and empty input yields no dictionaries. Raises ``ValueError``
    if there are more than ``max_languages`` languages, which bounds the later broadcast.
    """
    labelled = docs.select("lang", "text").dropna()
    sample = bounded_sample(labelled, sample_size, ["lang"], max_languages)
    word_col = explode(map_texts(_distinct_words, "array<binary>")).alias("word")
    doc_freqs = sample.select("lang", word_col).groupBy("lang", "word").count()
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = doc_freqs.withColumn("rank", rank).filter(col("rank") <= words)
    # References to the end of a dictionary are cheapest, so the most frequent words go last.
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    vocabularies = top_words.groupBy("lang").agg(sorted_words).collect()
    return {
        lang: b" ".join([b"", *entries, b""]) for lang, entries in sorted(vocabularies)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``lang_margin`` and ``lang_rejected`` columns.

    The margin, from 0 to 1, is the fraction of bytes the best language saves over the runner-up,
    or over no dictionary if there is only one language. Texts below ``min_margin`` are marked as
    rejected, but ``lang_pred`` still holds the best guess. Ties go to the first language by name.

    Only ``text`` is read, without truncation. If it is null or has no letters, or there are no
    dictionaries, the result is ``und`` with margin 0, marked as rejected. All rows are returned,
    including duplicates.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )
    prediction = map_texts(
        lambda texts: _identify_batch(texts, broadcast_dicts.value, min_margin),
        "lang_pred string, lang_margin double, lang_rejected boolean",
    )
    return expand_struct(docs, prediction)


def _identify_batch(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.Array:
    raw_dicts = [*dictionaries.values(), b"", b""][: max(2, len(dictionaries))]
    strings = texts.to_pylist()
    is_scorable = np.array(
        [bool(dictionaries) and any(map(str.isalpha, text)) for text in strings]
    )
    blocks = [_split_into_blocks(_normalize(text)) for text in strings]
    sizes = np.column_stack(
        [_compressed_sizes(blocks, raw_dict) for raw_dict in raw_dicts]
    )
    best, runner_up = np.sort(sizes)[:, :2].T if len(dictionaries) > 1 else sizes.T
    margins = np.maximum(1 - best / runner_up, 0) * is_scorable
    lang_ids = np.where(
        is_scorable, sizes[:, : max(1, len(dictionaries))].argmin(axis=1) + 1, 0
    )
    return make_struct_array(
        lang_pred=pa.array([UNDETERMINED, *dictionaries]).take(lang_ids),
        lang_margin=margins,
        lang_rejected=~is_scorable | (margins < min_margin),
    )


def _compressed_sizes(texts: list[list[bytes]], raw_dict: bytes) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(raw_dict, zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary).compress
    return [sum(len(compress(block)) for block in blocks) for blocks in texts]


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[i : i + BLOCK_BYTES] + PADDING for i in range(0, len(text), BLOCK_BYTES)
    ]


def _normalize(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(
        _WHITESPACE_TO_SPACES, _PUNCTUATION_AND_DIGITS
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, chunking long tokens (as in scripts without spaces)."""
    word_sets = [
        {
            word[i : i + MAX_WORD_BYTES]
            for word in set(_normalize(text).split())
            for i in range(0, len(word), MAX_WORD_BYTES)
        }
        for text in texts.to_pylist()
    ]
    return pa.array(word_sets, pa.list_(pa.binary()))
