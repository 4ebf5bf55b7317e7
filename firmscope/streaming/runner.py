"""Read tables as streams and run checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmscope.sources.schemas import SCHEMAS
from firmscope.storage.files import is_file
from firmscope.storage.scratch import held_briefly
from firmscope.streaming.tables import UpsertTable

# Arbitrarily late records must be processed, so state cannot be evicted by a watermark. RocksDB
# keeps state on disk instead of on the heap, checkpoints only changes, and shares one memory budget
# across an executor's partitions. Disabling fallocate avoids reserving 4 MB of disk per partition.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
MAX_BATCH_BYTES = 64 << 30
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries and a ``read`` function for their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Await termination and return the output table. If any query fails, all are stopped."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    q for q in active_queries if not q.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Restarting the job in the same directory resumes from checkpoints."""
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Call ``stream_parquet`` with the declared schema for ``table_name``."""
    return stream_parquet(spark, SCHEMAS[table_name], path, max_batch_bytes)


def stream_parquet(
    spark: SparkSession,
    schema: StructType | str,
    path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``.

    Micro-batches are capped at ``max_batch_bytes``, but always include at least one file.
    """
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``write_batch``.

    ``every`` is a trigger interval such as '1 minute'; if omitted, the query processes all
    available data and stops. A restart may replay the last batch with the same ID. Each batch is
    materialized first, so state is updated exactly once regardless of what ``write_batch`` does.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_briefly(batch_df, spark) as materialized_df:
            write_batch(materialized_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _apply_state_store_defaults(spark):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def start_upserts(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    folder: str,
    every: str | None = None,
    keep: str = "true",
) -> StreamJob:
    """Start a job that writes a streaming aggregation to an ``UpsertTable`` in ``folder``."""
    table = UpsertTable(
        stream_df.sparkSession, f"{folder}/table", stream_df.schema, key_cols, keep
    )
    query = start_query(stream_df, table.upsert, f"{folder}/checkpoint", every)
    return StreamJob([query], table.read)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_STORE_DEFAULTS`` for any keys not set on the session."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
