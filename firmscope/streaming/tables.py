"""Parquet tables with idempotent micro-batch writes: replayed batches are skipped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import LongType, StructField, StructType

from firmscope.operators.joins import lookup, create_empty_df
from firmscope.storage.files import list_names
from firmscope.storage.sinks import write_table


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by ``batch``."""

    spark: SparkSession
    folder: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in list_names(self.spark, self.folder)
        )

    def path(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self.folder}/batch={batch_id}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch atomically, unless it is already committed."""
        if batch_id not in self.batches():
            write_table(df.select(self.schema.names), self.path(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        paths = list(map(self.path, self.batches() if batch_ids is None else batch_ids))
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )


class UpsertTable:
    """A merge-on-read table where each batch replaces all earlier rows with the same key.

    A batch writes only its own rows, so its cost is independent of table size. Reads merge recent
    batches into the latest snapshot, and the result is compacted into a new snapshot every
    ``snapshot_every`` batches. Key matching is null-safe. A row that fails the SQL predicate
    ``keep`` acts as a tombstone and deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        keep: str = "true",
        snapshot_every: int = 20,
    ) -> None:
        self._snapshots = AppendTable(spark, f"{folder}/snapshots", schema)
        self._changes = AppendTable(spark, f"{folder}/changes", schema)
        self._key = key
        self._keep = keep
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, writing a new snapshot when one is due."""
        snapshot_ids, _ = self._current()
        if not snapshot_ids:
            self._snapshots.append(df.filter(self._keep), batch_id)
        elif batch_id > snapshot_ids[0]:
            self._changes.append(df, batch_id)
            if batch_id - snapshot_ids[0] >= self._snapshot_every:
                self._snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with all subsequent changes."""
        snapshot_ids, change_ids = self._current()
        df = self._snapshots.read(snapshot_ids)
        if change_ids:
            changes = self._changes.read(change_ids)
            key = struct(*self._key)
            latest_batches = changes.groupBy(key.alias("key")).agg(
                F.max("batch").alias("_newest")
            )
            df = lookup(df.union(changes), key, latest_batches, on="key")
            df = df.filter("_newest IS NULL OR batch = _newest")
        return df.filter(self._keep).drop("batch", "_newest")

    def superseded(self) -> list[str]:
        """Return the directories ``read`` no longer needs, for a retention policy to expire."""
        snapshot_ids, change_ids = self._current()
        return [
            table.path(batch_id)
            for table, active_ids in (
                (self._snapshots, snapshot_ids),
                (self._changes, change_ids),
            )
            for batch_id in table.batches()
            if batch_id not in active_ids
        ]

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (zero or one) and of subsequent changes."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if [batch_id] > snapshot_ids
        ]
