"""Shared fixtures for documents and corpus directories."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LEAKED_TEXT,
    EDGE_CASE_ROWS,
    to_arrow_table,
    write_corpus,
)


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text, ...)`` tuples."""
    return lambda rows: spark.createDataFrame(
        to_arrow_table("documents", rows)
    ).coalesce(3)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        (1, 0, 1),
        (2, None, None),
        (4, 0, 0),
        (5, 1, 0),
        (5, 1, 0),
        (6, 1, 1),
        (6, 0, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_ROWS,
        labels=[*labels, (None, 1, 1), (99, 1, 1)],
        benchmark=[
            (2, LEAKED_TEXT),
            (1, LEAKED_TEXT),
            (3, None),
            (4, ""),
            (None, None),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_corpus: str) -> DataFrame:
    """Return the edge-case documents with extra columns that collide with operator columns."""
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


@pytest.fixture(autouse=True)
def few_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})
