"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from firmscope.storage.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmscope-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/scratch-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using ``spark`` if provided.

    Writing to Parquet truncates the lineage like a checkpoint. It also enables downstream column
    pruning and lets Spark plan joins from the actual size instead of an inherited estimate.
    """
    spark = spark or df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    try:
        df.write.parquet(f"{scratch_dir}/rows")
    except Exception:
        _delete_scratch_dir(spark, scratch_dir)
        raise
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        if df not in _materialized_paths:
            raise ValueError(
                "only a result of materialize can be discarded, and only once"
            )
        _delete_scratch_dir(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def held_briefly(
    df: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` and drop it on exit, so long-running jobs do not leak scratch files."""
    materialized_df = materialize(df, spark)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose results are all dropped on exit.

    An already materialized DataFrame is not copied, but is still dropped on exit.
    """
    tracked_dfs = []

    def materialize_and_track(df: DataFrame) -> DataFrame:
        tracked_dfs.append(df if df in _materialized_paths else materialize(df))
        return tracked_dfs[-1]

    try:
        yield materialize_and_track
    finally:
        drop_materialized(*tracked_dfs)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
