"""Detect benchmark contamination, including copies with different numbers, names or units.

Documents and benchmark items are split into sliding word windows (n-grams). Each window has two
forms: literal, ignoring case and punctuation, and a template with typed placeholders. Windows are
joined on these forms. A template match counts only if its slots are consistent: slots that share a
value in the item must also share a value in the document.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from firmscope.llm.batches import (
    tokenize_alphanumeric,
    to_numpy_mask,
    chain,
    hash_strings,
    lists,
    map_texts,
    make_struct_array,
)
from firmscope.llm.frames import anti_join_on_keys, text_or_empty
from firmscope.operators.joins import lookup
from firmscope.storage.scratch import held_briefly, materialize

PLACEHOLDERS = pa.array(["", "<number>", "<unit>", "<name>"])

# English number words, units without a plural s, and capitalised words that are not names.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inche ft foot feet yard mile acre hectare mg g kg milligram gram kilogram tonne ton oz
    ounce lb pound ml l milliliter liter millilitre litre pint quart gallon cup second minute hour
    day week month year mph kph volt watt kw kwh joule newton calorie degree kb mb gb tb byte
    percent cent dollar euro yen rupee peso usd eur gbp""".split()
SENTENCE_OPENERS = (
    """a after all an and as at before but by calculate each every find for from
    given he her his how i if in is it its let of on she so suppose that the their then there these
    they this to we what when where which who why with you""".split()
)

MIN_FIXED_WORDS = 3
SIEVE_WORDS = 1 << 21
WINDOWS_SCHEMA = "array<struct<key bigint, reading string, slots array<string>, start int, length int>>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item to a document.

    Windows are ``window`` words long, and a shorter item forms a single window. Items under
    ``min_item_words`` are too generic to indicate contamination. Matching windows must cover at
    least ``min_words`` of an item's words or a ``min_share`` fraction of them. Consistency is the
    smaller of the two sides' distinct slot value counts divided by the number of distinct value
    pairs, so a one-to-one mapping scores 1.
    """

    window: int = 8
    min_item_words: int = 5
    min_words: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.85


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Check each document's full ``text`` against the benchmark items (``item_id``, ``text``).

    Returns one row per input row, including duplicates and null IDs, with ``doc_id``,
    ``contaminated``, the sorted matching ``item_ids``, the highest ``matched_words`` of any item,
    and whether any match was ``reparameterised``. Items with identical text are reported under
    their smallest ID. An item with a null ID can match but is not listed. Null or empty texts and
    an empty benchmark produce no matches. Other columns are ignored.
    """
    keyed = docs.select("doc_id", _text_digest().alias("key"))
    return lookup(
        keyed, "key", _find_contaminated_texts(docs, benchmark, rules), on="key"
    ).select(
        "doc_id",
        col("matched_words").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    return anti_join_on_keys(
        docs, _text_digest(), _find_contaminated_texts(docs, benchmark, rules)
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Materialize one row per contaminated text, with its digest as ``key``."""
    with held_briefly(_build_item_windows(benchmark, rules)) as index:
        windows = _find_candidate_windows(docs, index)
        items = index.withColumnsRenamed(
            {"start": "item_start", "slots": "item_slots"}
        ).drop("key")
        matches = lookup(windows, "reading", items, on="reading", how="inner")
        return materialize(_aggregate_matches(matches, rules))


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    lengths = range(min(rules.min_item_words, rules.window), rules.window + 1)

    def extract_windows(texts: pa.Array) -> pa.Array:
        def is_max_length(
            keys: np.ndarray, length: int, word_counts: np.ndarray
        ) -> np.ndarray:
            return np.minimum(word_counts, rules.window) == length

        return _TextTemplates(texts).windows(lengths, is_max_length)

    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item = struct("item_id", xxhash64("text").alias("hash")).alias("item")
    return (
        items.select(item, map_texts(extract_windows, WINDOWS_SCHEMA).alias("windows"))
        .withColumn(
            "item_words", expr("array_max(windows.start) + get(windows.length, 0)")
        )
        .select("item", "item_words", inline("windows"))
    )


def _find_candidate_windows(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return the windows that may be in the index, once per distinct text.

    A fixed-size Bloom filter discards most other windows before they are exploded into rows.
    """
    lengths = [row.length for row in index.select("length").distinct().collect()]
    word_index = expr(f"shiftrightunsigned(key, 12) % {SIEVE_WORDS} AS word")
    bits = expr(
        "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(key >> 6 & 63)))"
    )
    entries = index.groupBy(word_index).agg(bits.alias("bits")).toArrow()
    bitmap = np.zeros(SIEVE_WORDS, np.uint64)
    bitmap[entries["word"].to_numpy()] = entries["bits"].to_numpy().view(np.uint64)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        keys: np.ndarray, length: int, word_counts: np.ndarray
    ) -> np.ndarray:
        masks = np.uint64(1) << (keys & 63) | np.uint64(1) << (keys >> 6 & 63)
        return bloom_filter.value[(keys >> 12) % SIEVE_WORDS] & masks == masks

    candidates = map_texts(
        lambda texts: _TextTemplates(texts).windows(lengths or [1], might_contain),
        WINDOWS_SCHEMA,
    )
    texts = docs.select(_text_digest().alias("digest"), "text")
    return texts.select("digest", inline(candidates)).drop("key", "length").distinct()


def _aggregate_matches(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Aggregate window matches by passage, then by benchmark item, then by text digest.

    A passage groups windows with the same document-to-item offset, so its size is bounded by the
    number of windows in the item.
    """
    offset = (col("start") - col("item_start")).alias("offset")
    is_literal = (size("slots") == 0).alias("literal")
    passages = matches.groupBy("digest", "item", "item_words", offset, is_literal).agg(
        _collect_array_union(
            expr("sequence(item_start, item_start + length - 1)")
        ).alias("words"),
        _collect_array_union(arrays_zip("item_slots", "slots")).alias("pairs"),
    )
    value_counts = (
        size(array_distinct(f"pairs.{side}")) for side in ("item_slots", "slots")
    )
    consistent = passages.filter(
        least(*value_counts) >= rules.min_consistency * size("pairs")
    )
    changed = exists("pairs", lambda pair: pair.item_slots != pair.slots)
    item_coverage = (
        consistent.select("*", explode("words").alias("word"))
        .groupBy("digest", "item", "item_words")
        .agg(
            size(collect_set("word")).alias("covered"),
            bool_or(changed).alias("changed"),
        )
    )
    min_covered_words = least(lit(rules.min_words), rules.min_share * col("item_words"))
    return (
        item_coverage.filter(col("covered") >= min_covered_words)
        .groupBy(col("digest").alias("key"))
        .agg(
            sort_array(collect_set("item.item_id")).alias("item_ids"),
            F.max("covered").alias("matched_words"),
            bool_or("changed").alias("reparameterised"),
        )
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


class _TextTemplates:
    """A batch of texts as lowercase tokens, each either a fixed word or a typed slot value."""

    def __init__(self, texts: pa.Array):
        tokens = tokenize_alphanumeric(
            pc.replace_substring_regex(texts, r"(\d)[.,](\d)", r"\1\2")
        )
        self.texts = len(texts)
        self.codes = tokens.codes
        self.owners = tokens.owners
        self.literal = pc.replace_substring(pc.utf8_lower(tokens.distinct), "ß", "ss")
        singular = pc.utf8_rtrim(self.literal, "s")
        is_number = _matches(self.literal, r"^\pN") | _is_in(self.literal, NUMBER_WORDS)
        is_unit = _is_in(singular, UNITS)
        is_name = _matches(tokens.distinct, r"^\p{Lu}.*\p{Ll}")
        is_name &= ~_is_in(self.literal, SENTENCE_OPENERS)
        slot_types = np.select([is_number, is_unit, is_name], [1, 2, 3])
        self.placeholders = PLACEHOLDERS.take(slot_types)
        self.template = pc.if_else(slot_types > 0, self.placeholders, self.literal)
        self.values = pc.if_else(is_unit, singular, self.literal)
        self.is_slot = (slot_types > 0)[self.codes]
        counts = np.bincount(self.owners, minlength=len(texts))
        self.text_words = counts[self.owners]
        self.positions = (
            np.arange(len(self.codes)) - (np.cumsum(counts) - counts)[self.owners]
        )

    def windows(
        self,
        lengths: Sequence[int],
        predicate: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
    ) -> pa.ListArray:
        """Return each text's windows that satisfy ``predicate``, as ``WINDOWS_SCHEMA``.

        The predicate receives the window hashes, the window length and the texts' word counts.
        """
        chunks, row_indices = [], []
        slots_before = np.append(0, np.cumsum(self.is_slot))
        for vocabulary in (self.literal, self.template):
            for length, keys in self._keys(vocabulary, lengths):
                word_counts = self.text_words[: len(keys)]
                is_valid = self.positions[: len(keys)] + length <= word_counts
                if vocabulary is self.template:
                    slot_counts = slots_before[length:] - slots_before[: len(keys)]
                    is_valid &= (slot_counts > 0) & (
                        length - slot_counts >= MIN_FIXED_WORDS
                    )
                starts = np.flatnonzero(is_valid & predicate(keys, length, word_counts))
                chunks.append(self._spell(vocabulary, keys, starts, length))
                row_indices.append(self.owners[starts])
        row_indices = np.concatenate(row_indices)
        sort_order = row_indices.argsort(kind="stable")
        return lists(
            pa.concat_arrays(chunks).take(sort_order),
            row_indices[sort_order],
            self.texts,
        )

    def _keys(
        self, vocabulary: pa.Array, lengths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window length with the hashes of the windows starting at every token."""
        keys = hashes = hash_strings(vocabulary)[self.codes]
        for length in range(1, max(lengths) + 1):
            keys = chain(keys[:-1], hashes[length - 1 :]) if length > 1 else hashes
            if length in lengths:
                yield length, keys

    def _spell(
        self, vocabulary: pa.Array, keys: np.ndarray, starts: np.ndarray, length: int
    ) -> pa.StructArray:
        token_indices = (starts[:, None] + np.arange(length)).ravel()
        codes = self.codes[token_indices]
        window_ids = np.arange(len(token_indices)) // length
        is_slot = self.is_slot[token_indices] & (vocabulary is self.template)
        slot_values = pc.binary_join_element_wise(
            self.placeholders.take(codes[is_slot]), self.values.take(codes[is_slot]), ""
        )
        return make_struct_array(
            key=keys[starts].view(np.int64),
            reading=pc.binary_join(
                lists(vocabulary.take(codes), window_ids, len(starts)), " "
            ),
            slots=lists(slot_values, window_ids[is_slot], len(starts)),
            start=self.positions[starts].astype(np.int32),
            length=np.full(len(starts), length, np.int32),
        )


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy_mask(pc.match_substring_regex(words, pattern))


def _is_in(words: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return to_numpy_mask(pc.is_in(words, pa.array(value_set)))
