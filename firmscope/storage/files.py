"""Path utilities and atomic publishing for any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def check_no_overlap(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is inside an input path."""
    target = resolve_hadoop_path(spark, output)[1].toString().rstrip("/") + "/"
    for path in inputs:
        source = resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"output {output} overlaps input {path}")


def validate_output_path(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Fail fast if the output path overlaps an input or already exists."""
    check_no_overlap(spark, output, inputs)
    if exists(spark, output):
        raise FileExistsError(f"{output} already exists")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` when the block succeeds.

    Readers never see partial output, so a restarted job can treat an existing output as a
    completed step. An existing ``path`` is never overwritten.
    """
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    staging_path = f"{target.getParent().toString()}/_pending-{uuid4().hex}"
    _, staging_hadoop_path = resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        if fs.exists(target) or not fs.rename(staging_hadoop_path, target):
            raise OSError(f"could not publish {staging_path} as {path}")
    except Exception:
        fs.delete(staging_hadoop_path, True)
        raise


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 text file."""
    write_file(spark, path, text.encode("utf-8"))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small binary file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
