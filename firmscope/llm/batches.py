"""Utilities for processing text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from firmscope.llm.frames import text_or_empty
from firmscope.shipping import ship_package

SLICE_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Just under two slices, because a batch includes the row that pushes it over the limit.
BATCH_BYTES = 2_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch limit to ``BATCH_BYTES`` if unset.

    Spark's default batches hold tens of megabytes of text. Each is copied several times in
    off-heap memory, where the allocators retain their peak allocation.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text() -> Column:
    """Sanitize ``text`` for Arrow: null becomes an empty string, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices of roughly ``SLICE_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1),
        len(texts),
    ]
    return (
        texts[start:stop]
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``sanitize_text`` column in an Arrow UDF, one slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_batch(texts))
        # Workers are reused across tasks and would otherwise retain freed buffers in later stages.
        pa.default_memory_pool().release_unused()

    prepare_workers(SparkSession.active())
    return arrow_udf(process_batches, return_type)(sanitize_text())


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a slice of texts, so each distinct word is processed once.

    The n-th word is ``distinct[codes[n]]``, and ``owners[n]`` is the row index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, tokenized_texts: pa.ListArray) -> "Words":
        """Dictionary-encode tokenized texts, dropping the empty strings produced by splitting."""
        words = tokenized_texts.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(tokenized_texts).to_numpy()[is_non_empty]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize texts into runs of Unicode letters, marks and digits."""
    return Words.of(pc.split_pattern_regex(texts, r"[^\pL\pM\pN]+"))


def to_utf8_bytes(strings: pa.Array) -> Iterable[bytes]:
    """Return the UTF-8 bytes of each string."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return mask.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def chain(hashes: np.ndarray, next_values: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each sequence hash with its next element to hash the extended sequence."""
    mixed = hashes * GOLDEN_RATIO + next_values
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))
