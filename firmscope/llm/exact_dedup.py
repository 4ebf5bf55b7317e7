"""Stateful streaming exact deduplication, using only DataFrame operations.

For every digest seen, the state stores the ID and locator (file and row) of the first document
with that digest. State is kept in RocksDB with no watermark, so duplicates are detected however
late they arrive. Texts are not stored in the state: when digests match, both texts are fetched by
locator and compared in full. Each micro-batch appends its decisions to a ledger. Source files must
not be moved.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    nullif,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from firmscope.llm.frames import anti_join_on_keys, join_on_keys, text_or_empty
from firmscope.operators.joins import lookup, create_empty_df
from firmscope.storage.files import exists, list_names
from firmscope.storage.scratch import held_briefly, materialize, create_scratch_dir
from firmscope.storage.sinks import write_table
from firmscope.streaming.runner import (
    MAX_BATCH_BYTES,
    StreamJob,
    start_query,
    stream_parquet,
)

SOURCE_SCHEMA = "doc_id bigint, text string"
LOCATOR = "struct<file: string, row: bigint>"

# ``first_id`` and ``origin`` come from the digest's state. ``variant`` is null if the text equals
# the one at ``origin``; otherwise it holds the text itself, to disambiguate hash collisions.
LEDGER_SCHEMA = f"""doc_id bigint, locator {LOCATOR}, digest binary,
    first_id bigint, origin {LOCATOR}, variant string"""


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates Parquet files arriving in ``source``, with checkpoint and ledger in ``folder``.

    Only ``doc_id`` and ``text`` are read. Texts are compared byte for byte, with null treated as
    empty. The result is exact for any ``digest`` function; a weak hash only hurts performance.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    max_batch_bytes: int = MAX_BATCH_BYTES

    def start(self, every: str | None = None) -> StreamJob:
        """Ingest new files, and keep polling if ``every`` is an interval such as '1 minute'."""
        source_df = stream_parquet(
            self.spark, SOURCE_SCHEMA, self.source, self.max_batch_bytes
        )
        incoming = source_df.select(
            self.digest(text_or_empty()).alias("digest"), "doc_id", _row_locator()
        )
        first_seen = F.min(struct("batch_time", "locator", "doc_id")).alias("first")
        timestamped = incoming.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(first_seen)
        origins = state.selectExpr(
            "digest", "first.doc_id AS first_id", "first.locator AS origin"
        )
        updates = incoming.unionByName(origins, allowMissingColumns=True)
        query = start_query(updates, self._record, f"{self.folder}/checkpoint", every)
        return StreamJob([query], self.decisions)

    def decisions(self) -> DataFrame:
        """Return one decision per row ingested so far, or no rows for an empty source.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, the
        ``first_id`` seen with that digest, and ``locator``. Exactly one row is kept per duplicate
        group: the one with the largest ID (nulls sort lowest), with ties going to the last locator.
        """
        group_key = struct("origin", "variant")
        row_key = struct("doc_id", "locator")
        ledger = self._ledger()
        groups = ledger.groupBy(group_key.alias("group")).agg(
            F.max(row_key).alias("keeper"), count("*").alias("group_size")
        )
        duplicate_groups = groups.filter("group_size > 1")
        canonical_row = coalesce("keeper", row_key)
        return lookup(ledger, group_key, duplicate_groups, on="group").select(
            "doc_id",
            canonical_row["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_row["locator"] == col("locator")).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the source without the rows marked as duplicates, preserving all columns."""
        dropped = (
            self.decisions().filter("NOT kept").select(col("locator").alias("key"))
        )
        return anti_join_on_keys(
            self.spark.read.parquet(self.source), _row_locator(), materialize(dropped)
        )

    def _ledger(self) -> DataFrame:
        if not list_names(self.spark, f"{self.folder}/ledger"):
            return create_empty_df(self.spark, LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            f"{self.folder}/ledger/batch-*"
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger idempotently, skipping batches already written."""
        path = f"{self.folder}/ledger/batch-{batch_id:09d}"
        if exists(self.spark, path):
            return
        origins = batch_df.filter("origin IS NOT NULL").select(
            "digest", "first_id", "origin"
        )
        incoming = batch_df.filter("origin IS NULL").select(
            "doc_id", "locator", "digest"
        )
        with held_briefly(lookup(incoming, "digest", origins, on="digest")) as joined:
            first_seen = joined.filter("locator = origin").withColumn(
                "variant", lit(None)
            )
            candidates = joined.filter("locator != origin")
            with held_briefly(self._fetch_texts(candidates)) as texts:
                write_table(
                    first_seen.unionByName(_compare_bytes(candidates, texts)), path
                )

    def _fetch_texts(self, candidates: DataFrame) -> DataFrame:
        """Read the texts at each candidate's ``locator`` and ``origin``, pruning other files."""
        locators = candidates.select(
            explode(array("locator", "origin")).alias("key")
        ).distinct()
        file_paths = [
            row.file for row in locators.select("key.file").distinct().collect()
        ]
        source_df = self.spark.read.schema(SOURCE_SCHEMA).parquet(self.source)
        pruned = source_df.filter(col("_metadata.file_path").isin(file_paths))
        texts = pruned.select(_row_locator(), text_or_empty().alias("text"))
        return join_on_keys(texts, col("locator"), locators).select("row.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame with ``DedupStream``, preserving all columns.

    The rows are first staged in the shared scratch directory, since a locator must point to a file.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark)
    docs.withColumn("doc_id", col("doc_id").cast("long")).write.parquet(
        f"{scratch_dir}/source"
    )
    stream = DedupStream(spark, f"{scratch_dir}/source", scratch_dir)
    stream.start().result()
    return stream.survivors()


def _compare_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = lookup(candidates, "locator", texts.toDF("at", "own"), on="at")
    pairs = lookup(pairs, "origin", texts.toDF("at", "first"), on="at")
    is_missing = col("own").isNull() | col("first").isNull()
    error_message = concat(lit("a source file was moved or changed: "), "origin.file")
    variant = when(is_missing, raise_error(error_message)).otherwise(
        nullif("own", "first")
    )
    return pairs.select(*candidates.columns, variant.alias("variant"))


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
