"""Test each report against its equivalent SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmscope.queries import catalog, equivalent_sql
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    physical_plan,
    watching_writes,
)

REPORTS = catalog()


def assert_scalable(plan):
    assert not UNSCALABLE_OPERATORS.search(plan)


def check(spark, name, folder):
    report_df = REPORTS[name](spark, folder)
    reference_sql = equivalent_sql(REPORTS[name])
    assert_scalable(physical_plan(report_df))
    if reference_sql:
        assert_matches_sql(report_df, reference_sql, folder)
    else:
        assert report_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since each uses only one core on tables this small."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with watching_writes(assert_scalable):
        yield {
            (name, tables): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (name, tables)
        for name, report in REPORTS.items()
        for tables in (
            ["generated", "awkward", "empty"] if equivalent_sql(report) else ["empty"]
        )
    ],
)
def test_report(outcomes, name, tables):
    outcomes[name, tables].result()
