"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. All
n-grams in the training data are inserted, without pruning. An exact unigram baseline is returned
alongside the model score for comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from firmscope.llm.batches import (
    Words,
    to_numpy_mask,
    chain,
    hash_strings,
    lists,
    map_texts,
    prepare_workers,
    sanitize_text,
    make_struct_array,
    slice_batch,
)
from firmscope.llm.bloom import (
    LogFrequencyFilter,
    Quantizer,
    build_shard,
    get_shard_ids,
)
from firmscope.llm.frames import expand_struct
from firmscope.operators.joins import lookup
from firmscope.storage.scratch import held_briefly, materialize

# Uppercase so it cannot collide with a lowercased word. Also serves as the start token.
END = "END"
PSEUDOCOUNT = 0.1

# A context seen c times is interpolated with the next lower order at weight TRUST * c / (c + DOUBT).
TRUST, DOUBT = 0.7, 50.0

NGRAMS_PER_SHARD = 1 << 22
SLICES_PER_TALLY = 6
LONGEST_COMMON_WORD_BYTES = 64
SCORES = "n_tokens bigint, n_known bigint, log_counts double, rare array<string>, score double"


@dataclass(frozen=True)
class NgramModel:
    """A trained model: materialized exact word counts and Bloom filter shards, plus metadata."""

    order: int
    quantizer: Quantizer
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int
    filter_shards: DataFrame
    shards: int

    @property
    def smoothed_tokens(self) -> float:
        """Training token count plus a pseudocount for each known word and the unknown token."""
        return self.tokens + PSEUDOCOUNT * (self.distinct_tokens + 1)


def train_ngram_model(
    docs: DataFrame, order: int = 2, base: int = 2, bits_per_entry: int = 10
) -> NgramModel:
    """Count n-grams up to ``order`` in each full ``text`` and build the Bloom filter from them.

    Counts are quantized to powers of ``base``. Ten bits per entry give a 2% false positive rate.
    Null texts are treated as empty, duplicate rows are all counted, and empty input produces an
    empty vocabulary. N-grams are pre-aggregated before the shuffle; each shard is built by one task.
    """
    if order < 1 or base < 2:
        raise ValueError("the order must be at least 1 and the base at least 2")
    prepare_workers(docs.sparkSession)
    texts = docs.select(sanitize_text())
    quantizer = Quantizer(base)
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_shards = order * n_tokens // NGRAMS_PER_SHARD + 1

    def build_filter_shard(group: pa.Table) -> pa.Table:
        keys, counts = (_flatten_to_numpy(group[name]) for name in ("keys", "counts"))
        keys, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
        bits = build_shard(
            keys, quantizer.levels(np.bincount(inverse, counts)), bits_per_entry
        )
        return pa.table({"shard": group["shard"][:1], "bits": [bits]})

    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order, n_shards),
        "shard int, keys array<bigint>, counts array<int>",
    )
    shards_df = materialize(
        partial_counts.groupBy("shard").applyInArrow(
            build_filter_shard, "shard int, bits binary"
        )
    )
    return NgramModel(
        order, quantizer, word_counts, n_tokens, vocab_size, shards_df, n_shards
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = 128 << 20,
    common_words: int = 1 << 19,
) -> DataFrame:
    """Score each full ``text``. A null or empty text is scored as a single end token.

    Returns one row per input row, including duplicates and null IDs, with ``doc_id``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``base_score`` (log10 probability from exact unigram counts
    with additive smoothing) and ``score`` (log10 probability from the filter's interpolated
    n-grams). Other input columns are ignored.

    The filter is broadcast if it fits in ``max_broadcast_bytes``; otherwise the n-grams are shuffled
    to its shards. Exact counts are broadcast for up to ``common_words`` of the most frequent words
    and joined for the rest. Neither limit affects the results.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", sanitize_text())
    scorer = sc.broadcast(_Scorer(model, common_words))
    (filter_bytes,) = model.filter_shards.selectExpr(
        "coalesce(sum(length(bits)), 0)"
    ).first()
    if filter_bytes <= max_broadcast_bytes:
        shard_rows = model.filter_shards.toLocalIterator(prefetchPartitions=True)
        bloom = sc.broadcast(
            LogFrequencyFilter(dict(shard_rows), model.shards, model.quantizer)
        )
        scores = map_texts(
            lambda chunk: scorer.value.score(chunk, bloom.value.counts), SCORES
        )
        scored_df = _add_row_ids(expand_struct(texts, scores).drop("text"))
        bloom.destroy()
    else:
        with held_briefly(_assign_block_ids(texts)) as blocks:
            cogrouped = blocks.groupBy("block").cogroup(
                _query_shards(blocks, model).groupBy("asker")
            )
            scored_df = _add_row_ids(
                cogrouped.applyInArrow(
                    lambda rows, lookup_results: scorer.value.score_block(
                        rows, lookup_results
                    ),
                    f"doc_id bigint, {SCORES}",
                )
            )
    scorer.destroy()
    return _add_rare_word_scores(scored_df, model)


class _Scorer:
    """The model state, excluding the Bloom filter, that a task needs to score a slice of texts."""

    def __init__(self, model: NgramModel, common_words: int):
        short_df = model.word_counts.filter(
            octet_length("word") <= LONGEST_COMMON_WORD_BYTES
        )
        common = short_df.filter(
            col("count") > _count_at_rank(short_df, common_words)
        ).toArrow()
        words = pa.concat_arrays([pa.array([""]), *common["word"].chunks])
        hashes = hash_strings(words)
        sort_indices = hashes.argsort()
        self.hashes = hashes[sort_indices]
        self.words = words.take(sort_indices)
        self.counts = np.append(0, common["count"].to_numpy())[sort_indices]
        self.order = model.order
        self.smoothed_tokens = model.smoothed_tokens
        self.quantizer = model.quantizer

    def score(
        self, texts: pa.Array, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return a ``SCORES`` struct per text, with uncommon words in ``rare`` for a later join."""
        tokens = _tokenize(texts)
        hashes = hash_strings(tokens.distinct)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        is_match = to_numpy_mask(pc.equal(self.words.take(indices), tokens.distinct))
        is_common = is_match[tokens.codes]
        counts = self.counts[indices][tokens.codes]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.owners, values)

        rare_words = tokens.distinct.take(tokens.codes[~is_common])
        return make_struct_array(
            n_tokens=np.bincount(tokens.owners),
            n_known=sum_per_text(is_common).astype(np.int64),
            log_counts=sum_per_text(np.log10(counts + PSEUDOCOUNT) * is_common),
            rare=lists(rare_words, tokens.owners[~is_common], len(texts)),
            score=sum_per_text(
                np.log10(self._probabilities(tokens, hashes, get_counts))
            ),
        )

    def score_block(self, rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Score a block of texts using its ``lookup_results`` from the filter shards."""
        keys, levels = (
            np.append(_flatten_to_numpy(lookup_results[name]), 0)
            for name in ("keys", "levels")
        )
        keys, first_indices = np.unique(keys.view(np.uint64), return_index=True)
        counts = self.quantizer.counts(levels[first_indices])

        def get_counts(query_keys: np.ndarray) -> np.ndarray:
            indices = keys.searchsorted(query_keys) % len(keys)
            return counts[indices] * (keys[indices] == query_keys)

        scores = self.score(rows["text"].combine_chunks(), get_counts)
        return pa.Table.from_struct_array(scores).add_column(
            0, "doc_id", rows["doc_id"]
        )

    def _probabilities(
        self,
        tokens: Words,
        hashes: np.ndarray,
        get_counts: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        counts = get_counts(hashes)[tokens.codes]
        probabilities = np.minimum((counts + PSEUDOCOUNT) / self.smoothed_tokens, 1)
        for keys, is_valid in list(_iter_ngram_keys(tokens, hashes, self.order))[1:]:
            context_counts = np.roll(counts, 1) * is_valid
            # An n-gram cannot outnumber its prefix or suffix; this cap removes most false positives.
            counts = np.minimum(counts, context_counts)
            query_keys, inverse = np.unique(keys[counts > 0], return_inverse=True)
            counts[counts > 0] = np.minimum(
                counts[counts > 0], get_counts(query_keys)[inverse]
            )
            weight = TRUST / (context_counts + DOUBT)
            probabilities = (
                weight * counts + (1 - weight * context_counts) * probabilities
            )
        return probabilities


def _count_at_rank(word_counts: DataFrame, rank: int) -> int:
    """Return the lowest count threshold exceeded by at most ``rank`` words."""
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    top_counts = histogram.orderBy(desc("count")).limit(rank + 1).toArrow()
    exceeds_rank = np.cumsum(top_counts["words"].to_numpy()) > rank
    return int(top_counts["count"].to_numpy()[exceeds_rank].max(initial=0))


def _add_row_ids(scored_df: DataFrame) -> DataFrame:
    """Add a ``row`` ID column and materialize the result so the IDs stay stable."""
    return materialize(scored_df.withColumn("row", monotonically_increasing_id()))


def _add_rare_word_scores(scored_df: DataFrame, model: NgramModel) -> DataFrame:
    rare_words_df = scored_df.select("row", explode("rare").alias("word"))
    rare_totals_df = (
        lookup(rare_words_df, "word", model.word_counts, on="word")
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(coalesce("count", lit(0)) + PSEUDOCOUNT)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    return scored_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(model.smoothed_tokens)).alias(
            "base_score"
        ),
        "score",
    )


def _assign_block_ids(texts: DataFrame) -> DataFrame:
    """Add a ``block`` ID shared by all rows in a slice. Materialize the result before use."""

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for chunk in slice_batch(batch["text"]):
                rows = batch.slice(start, len(chunk))
                start = start + len(chunk)
                yield rows.set_column(
                    0, "block", pa.repeat(rows["block"][0], len(rows))
                )

    indexed_df = texts.select(
        monotonically_increasing_id().alias("block"), col("doc_id").cast("long"), "text"
    )
    return indexed_df.mapInArrow(assign_ids, "block bigint, doc_id bigint, text string")


def _query_shards(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Return each block's n-gram ``keys`` with nonzero ``levels``; ``asker`` holds the block ID.

    Keys are deduplicated per block and packed into one query row per shard. Each shard sorts before
    its queries, which are then streamed, so a task holds only one shard in memory regardless of the
    number of shards or queries.
    """
    order = model.order
    n_shards = model.shards
    quantizer = model.quantizer

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in _split_batches_by_key(batches, "block"):
            keys = np.sort(pc.unique(_all_ngram_keys(rows["text"], order)).to_numpy())
            packed = _pack_by_shard(keys, n_shards)
            yield packed.append_column("asker", pa.repeat(block_id, len(packed)))

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for shard_id, rows in _split_batches_by_key(batches, "shard"):
            if bits := rows["bits"][0].as_py():
                shard_cache, rows = {
                    shard_id: LogFrequencyFilter({0: bits}, 1, quantizer)
                }, rows[1:]
            if shard_id in shard_cache and len(rows):
                keys = _flatten_to_numpy(rows["keys"])
                levels = shard_cache[shard_id].levels(keys.view(np.uint64))
                row_indices = pc.list_parent_indices(rows["keys"]).to_numpy()[
                    levels > 0
                ]
                hits = (
                    lists(values[levels > 0], row_indices, len(rows))
                    for values in (keys, levels)
                )
                yield pa.record_batch(
                    [rows["asker"], *hits], ["asker", "keys", "levels"]
                )

    queries_df = blocks.mapInArrow(
        build_queries, "shard int, keys array<bigint>, asker bigint"
    )
    return (
        queries_df.unionByName(model.filter_shards, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", isnull("bits"))
        .mapInArrow(
            probe_shards, "asker bigint, keys array<bigint>, levels array<tinyint>"
        )
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch wherever the integer key changes, yielding ``(key, rows)`` pairs."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        yield from (
            (int(keys[start]), batch[start:stop])
            for start, stop in pairwise(bounds)
            if stop > start
        )


def _pack_by_shard(
    keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and their values into lists, one row per shard, to reduce shuffle size."""
    shard_ids, starts = np.unique(get_shard_ids(keys, n_shards), return_index=True)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    columns = {"keys": keys.view(np.int64), **values}
    packed = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard_ids, **packed})


def _flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()


def _tokenize(texts: pa.Array) -> Words:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), END, " "
    )
    return Words.of(pc.ascii_split_whitespace(terminated))


def _iter_ngram_keys(
    tokens: Words, hashes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``, yield the key of the n-gram ending at each token and a validity mask.

    Rolling by one position puts an end token before each text's first word, as its start token.
    """
    keys = token_hashes = hashes[tokens.codes]
    lengths = np.bincount(tokens.owners)
    positions = (
        np.arange(len(token_hashes)) - (np.cumsum(lengths) - lengths)[tokens.owners]
    )
    for n in range(1, order + 1):
        keys = chain(np.roll(keys, 1), token_hashes) if n > 1 else token_hashes
        yield keys, positions >= n - 2


def _all_ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the keys of all n-grams of length 1 to ``order``."""
    tokens = _tokenize(texts)
    ngrams = _iter_ngram_keys(tokens, hash_strings(tokens.distinct), order)
    return np.concatenate([keys[is_valid] for keys, is_valid in ngrams])


def _iter_slice_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, ...]]:
    return batched(
        (chunk for batch in batches for chunk in slice_batch(batch["text"])),
        SLICES_PER_TALLY,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slice_group in _iter_slice_groups(batches):
        slice_counts = [
            pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
            for tokens in map(_tokenize, slice_group)
        ]
        grouped = pa.concat_tables(slice_counts).group_by("word", use_threads=False)
        word_counts = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from word_counts.to_batches()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for slice_group in _iter_slice_groups(batches):
        all_keys = np.concatenate(
            [_all_ngram_keys(texts, order) for texts in slice_group]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        yield _pack_by_shard(keys, n_shards, counts=counts.astype(np.int32))
