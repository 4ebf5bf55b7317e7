"""Helpers for building small inputs and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from firmscope.sources.schemas import SCHEMAS
from firmscope.sources.tables import table_path
from firmscope.storage.scratch import get_checkpoint_dir

Rows = Iterable[Mapping[str, object]]

# Physical operators that compare every pair of rows or evaluate Python UDFs row by row.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def make_id(company: int, branch: int = 1) -> str:
    """Build a synthetic 14-digit establishment ID (CNPJ)."""
    return f"{company:08d}{branch:04d}99"


def punctuated(plain_id: str) -> str:
    """Format a digits-only ID as ``XX.XXX.XXX/XXXX-XX``."""
    return "{}{}.{}{}{}.{}{}{}/{}{}{}{}-{}{}".format(*plain_id)


def make_timestamp(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2026-04-01 00:00 UTC."""
    return datetime(2026, 4, 1, tzinfo=UTC) + timedelta(**offset)


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping a unique key to one column's value, or to a tuple for several."""
    rows = df.select(key_column, *value_columns).collect()
    mapping = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(mapping) == len(rows), f"{key_column} is not unique"
    return mapping


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after a collect, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call ``inspect`` with the physical plan before each Parquet or CSV write, in any thread."""

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args: object, **kwargs: object):
            inspect(physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` in a local session and return the number of shuffle bytes written."""
    before = get_shuffle_file_sizes(spark)
    file_sizes = {}
    with watching_writes(lambda _: file_sizes.update(get_shuffle_file_sizes(spark))):
        job()
    file_sizes.update(get_shuffle_file_sizes(spark))
    return sum(size for name, size in file_sizes.items() if name not in before)


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the scratch tables currently in the shared checkpoint directory."""
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    return {path.parent.name for path in checkpoint_dir.glob("scratch-*/rows")}


def list_scratch_inputs(df: DataFrame) -> set[str]:
    """Return the scratch tables that ``df`` reads, named as in ``list_scratch_tables``."""
    return set(re.findall(r"scratch-\w+", " ".join(df.inputFiles())))


def run_sql(query: str, folder: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a query in DuckDB with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    assert_same_rows(df.toArrow(), run_sql(query, folder))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        matches = (
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected
