"""A write-once, hash-bucketed table for looking up a few keys at a time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from firmscope.operators.joins import lookup, create_empty_df
from firmscope.storage.files import exists, list_names
from firmscope.storage.sinks import write_table

# Enough for one state's registry. Aim for about a gigabyte per bucket.
NUM_BUCKETS = 32


@dataclass(frozen=True)
class BucketedTable:
    """Stores ``rows`` in ``folder``, hash-partitioned and sorted within buckets by ``key``."""

    rows: DataFrame
    key: str
    folder: str
    buckets: int

    def store(self) -> None:
        """Write the rows unless the table already exists. Large buckets span multiple files."""
        if not exists(self.rows.sparkSession, self.folder):
            bucketed_df = self.rows.withColumn(self._partition, self._bucket())
            bucketed_df = bucketed_df.hint("rebalance", self._partition)
            sorted_df = bucketed_df.sortWithinPartitions(self._partition, self.key)
            write_table(sorted_df, self.folder, [self._partition])
        elif not all(name.startswith(f"{self._partition}=") for name in self._stored()):
            raise ValueError(
                f"{self.folder} was not written with {self.buckets} buckets"
            )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._read(self._stored())

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return stored rows matching the key column of ``keys``, pruning all other buckets."""
        distinct_keys = keys.select(self.key).distinct()
        bucket_rows = distinct_keys.select(self._bucket()).distinct().collect()
        partitions = {f"{self._partition}={bucket}" for (bucket,) in bucket_rows}
        df = self._read([name for name in self._stored() if name in partitions])
        return lookup(df, self.key, distinct_keys, on=self.key, how="left_semi")

    @property
    def _partition(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.buckets))

    def _stored(self) -> list[str]:
        return list_names(self.rows.sparkSession, self.folder)

    def _read(self, partitions: list[str]) -> DataFrame:
        spark = self.rows.sparkSession
        schema = self.rows.schema
        paths = [f"{self.folder}/{name}" for name in partitions]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
