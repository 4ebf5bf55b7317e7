"""Distribute this package to executors that do not have it installed."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from firmscope.storage.files import write_file
from firmscope.storage.scratch import create_scratch_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors, once per SparkContext, so tasks can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was already submitted with the application.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        zip_path = f"{create_scratch_dir(spark)}/{package_dir.name}.zip"
        write_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)
