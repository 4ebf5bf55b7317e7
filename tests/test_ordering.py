"""Test distributed ranking and pagination against results sorted in Python."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, col, desc

from firmscope.operators.explorer import (
    SearchFilters,
    explore,
    explore_page,
    sort_order,
)
from firmscope.operators.ordering import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    add_row_numbers,
    add_running_total,
    top_k_per_group,
)
from firmscope.operators.paging import SAMPLE_ROWS, SortKey, paginate
from firmscope.operators.saved_searches import saved_search_pages
from firmscope.queries.explorer import SAVED_SEARCH_PAGES_SQL
from firmscope.queries.inputs import Inputs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    physical_plan,
    write_tables,
)

# A third of the values are identical, simulating skew from a heavily duplicated row.
VALUES = [*random.Random(3).choices(range(1000), k=2000), *[500] * 1000]


@pytest.fixture
def numbers(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.createDataFrame(
        [(value,) for value in VALUES], "value long"
    ).repartition(12)


def test_numbers_all_rows_and_spreads_ties_across_partitions(numbers):
    numbered = add_row_numbers(numbers, [desc("value")])
    expected = dict(enumerate(sorted(VALUES, reverse=True), start=1))
    assert collect_by_key(numbered, "position", "value") == expected
    partition_sizes = (
        numbers.sparkSession.read.parquet(*numbered.inputFiles())
        .groupBy("_range")
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < len(VALUES) / 4


def test_running_totals_accumulate_across_partitions(numbers):
    totals = add_running_total(numbers, [asc("value")], "value")
    expected = dict(
        enumerate(((n, sum(VALUES)) for n in accumulate(sorted(VALUES))), start=1)
    )
    assert collect_by_key(totals, "position", "cumulative", "overall") == expected


@pytest.mark.parametrize("page", [0, 19, 20, 30, 39, 40, 59, 60])
def test_paginate_returns_shallow_and_deep_pages(numbers, page):
    expected = list(enumerate(sorted(VALUES), start=1))[page * 50 : page * 50 + 50]
    page_df = paginate(numbers, [SortKey("value")], page)
    assert collect_by_key(page_df, "position", "value") == dict(expected)


@pytest.mark.parametrize("page", [0, 20, 1000, 1199])
def test_paginate_uses_bounded_sort_without_writes_at_any_offset(
    spark, written_plans, page
):
    df = spark.range(59_990, numPartitions=5).selectExpr(
        "nullif(id * 7 % 11, 3) AS kind", "id"
    )
    values = [(None if n * 7 % 11 == 3 else n * 7 % 11, n) for n in range(59_990)]
    values.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    page_df = paginate(df, [SortKey("kind", descending=True), SortKey("id")], page)
    (limit,) = re.findall(r"TakeOrderedAndProject\(limit=(\d+)", physical_plan(page_df))
    assert int(limit) <= SAMPLE_ROWS + 50 and written_plans == []
    expected = list(enumerate(values, start=1))[page * 50 : page * 50 + 50]
    assert collect_by_key(page_df, "position", "kind", "id") == dict(expected)


def test_deep_saved_search_pages_share_scans_without_writes(
    spark, tmp_path, written_plans
):
    tables = generate_edge_case_tables()
    sort_columns = [
        "divida",
        "data_abertura",
        "flag_pat",
        "razao_social",
        "cnpj",
        "porte",
    ]
    tables["establishments"] *= 3
    tables["saved_searches"] = [
        {
            "search_id": n,
            "ordem_coluna": column,
            "ordem_desc": n % 2 == 0,
            "pagina": 20 + 8 * n,
        }
        for n, column in enumerate(sort_columns)
    ] + [{"search_id": 9, "nome": "a", "pagina": 25}]
    inputs = Inputs(spark, write_tables(tmp_path, **tables))
    pages = saved_search_pages(
        inputs.registry, inputs["saved_searches"], inputs["activities"]
    )
    assert_matches_sql(pages, SAVED_SEARCH_PAGES_SQL, inputs.folder)
    assert written_plans == []


def test_paginate_rejects_negative_page(numbers):
    with pytest.raises(ValueError):
        paginate(numbers, [SortKey("value")], -1)


@pytest.mark.parametrize("k", [3, WINDOW_GROUP_LIMIT_THRESHOLD + 1])
def test_returns_top_k_rows_per_group(numbers, k):
    ranked = top_k_per_group(
        numbers.withColumn("odd", col("value") % 2), ["odd"], ["value"], k
    )
    expected = {
        (value, parity, position): 1
        for parity in (0, 1)
        for position, value in enumerate(
            sorted(v for v in VALUES if v % 2 == parity)[:k], start=1
        )
    }
    assert collect_multiset(ranked) == expected


def test_explorer_pages_do_not_duplicate_or_skip_tied_rows(spark, awkward):
    registry = Inputs(spark, awkward).registry
    filters = SearchFilters(statuses="Ativa", name="a")
    columns = ["cnpj", "razao_social", "divida"]
    order = sort_order("porte", descending=True)
    matches = collect_multiset(explore(registry, filters), *columns)
    pages = [
        explore_page(registry.repartition(2 + page), filters, order, page, 200, columns)
        for page in range(3)
    ]
    assert (
        collect_multiset(pages[0], *columns)
        + collect_multiset(pages[1], *columns)
        + collect_multiset(pages[2], *columns)
        == matches
    )
    assert pages[1].first().total_matches == matches.total()


def test_saved_search_pages_match_sql_with_small_arrow_batches(
    spark, awkward, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    inputs = Inputs(spark, awkward)
    pages = saved_search_pages(
        inputs.registry.repartition(3), inputs["saved_searches"], inputs["activities"]
    )
    assert_matches_sql(pages, SAVED_SEARCH_PAGES_SQL, awkward)


def test_empty_search_returns_all_rows_unchanged(spark, awkward):
    registry = Inputs(spark, awkward).registry
    assert collect_multiset(
        explore(registry, SearchFilters(name=" ", markers={"flag_pat": None}))
    ) == collect_multiset(registry)


def test_search_filters_reject_unknown_marker():
    with pytest.raises(ValueError, match="flag_pgnf"):
        SearchFilters(markers={"flag_pgnf": True})
