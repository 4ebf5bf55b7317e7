"""Deep pagination without sorting or materializing the preceding rows.

A cursor seeks to its offset iteratively. Each iteration picks a pivot from a small random sample
and counts the rows before it exactly, in two scans of the sort and filter columns. This leaves
about a seventh of the distance. The last few hundred rows are fetched with a top-k query.
Sampling affects only performance, not the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    get,
    lit,
    max_by,
    rand,
    struct,
)

from firmscope.functions.columns import any_of
from firmscope.operators.joins import union_all
from firmscope.operators.ordering import top_k

PAGE_SIZE = 50

# Rows sampled per iteration, and the fraction of the distance to target (below 1 to avoid overshoot).
SAMPLE_ROWS, STRIDE = 500, 0.85


class SortKey(NamedTuple):
    """A column to sort by. Nulls come last in both directions."""

    column: str
    descending: bool = False

    def ordering(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        return (desc_nulls_last if self.descending else asc_nulls_last)(self.column)


@dataclass(frozen=True)
class Cursor:
    """A request for positions ``offset + 1`` through ``last`` of a ``listing`` sorted by ``order``.

    ``passed`` counts the rows already skipped, and the ``ahead`` predicate selects the rest.
    """

    listing: int
    ahead: Column
    order: Sequence[SortKey]
    offset: int
    last: int
    passed: int = 0

    @property
    def reach(self) -> int:
        """Number of remaining rows to fetch, up to and including position ``last``."""
        return self.last - self.passed


# Returns each cursor's next ``reach`` rows, with its index (``_cursor``) and a 1-based ``position``.
Fetch = Callable[[DataFrame, Sequence[Cursor]], DataFrame]


def paginate(
    df: DataFrame, sort_keys: Sequence[SortKey], page: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the zero-indexed ``page``, with each row's global ``position``."""
    if page < 0 or page_size < 1:
        raise ValueError(f"there is no page {page} of size {page_size}")
    cursor = Cursor(0, lit(True), sort_keys, page * page_size, (page + 1) * page_size)
    return read_pages(df, [cursor], _fetch_per_cursor).select("position", *df.columns)


def read_pages(df: DataFrame, cursors: Sequence[Cursor], fetch: Fetch) -> DataFrame:
    """Return each cursor's page, with ``_listing`` and ``position``, sharing scans across cursors."""
    ready_cursors = []
    for seed in count():
        ready_cursors += [
            cursor for cursor in cursors if cursor.offset - cursor.passed <= SAMPLE_ROWS
        ]
        pending_cursors = [
            cursor for cursor in cursors if cursor.offset - cursor.passed > SAMPLE_ROWS
        ]
        if not pending_cursors:
            break
        cursors = list(_advance_cursors(df, pending_cursors, fetch, seed))

    def get_cursor_field(field: str) -> Column:
        values = lit([getattr(cursor, field) for cursor in ready_cursors]).cast(
            "array<bigint>"
        )
        return get(values, "_cursor")

    page_cols = {
        "_listing": get_cursor_field("listing"),
        "position": get_cursor_field("passed") + col("position"),
    }
    is_on_page = col("position").between(
        get_cursor_field("offset") + 1, get_cursor_field("last")
    )
    return (
        fetch(df, ready_cursors)
        .withColumns(page_cols)
        .filter(is_on_page)
        .drop("_cursor")
    )


def _fetch_per_cursor(df: DataFrame, cursors: Sequence[Cursor]) -> DataFrame:
    def fetch_rows(index: int, cursor: Cursor) -> DataFrame:
        order_by = [key.ordering() for key in cursor.order]
        return top_k(df.filter(cursor.ahead), order_by, cursor.reach).withColumn(
            "_cursor", lit(index)
        )

    return union_all(map(fetch_rows, count(), cursors))


def _advance_cursors(
    df: DataFrame, cursors: Sequence[Cursor], fetch: Fetch, seed: int
) -> Iterator[Cursor]:
    """Advance the cursors by one iteration. A cursor whose pivot overshoots is yielded unchanged."""
    sample_cursors = []
    for cursor in cursors:
        is_sampled = col("_chance") < SAMPLE_ROWS / (
            STRIDE * (cursor.offset - cursor.passed)
        )
        sample_cursors.append(
            Cursor(
                cursor.listing, cursor.ahead & is_sampled, cursor.order, 0, SAMPLE_ROWS
            )
        )
    sort_cols = dict.fromkeys(key.column for cursor in cursors for key in cursor.order)
    remaining_df = df.filter(any_of(cursor.ahead for cursor in cursors))
    samples = fetch(
        remaining_df.withColumn("_chance", rand(seed)), sample_cursors
    ).groupBy("_cursor")
    pivots = dict(samples.agg(max_by(struct(*sort_cols), "position")).collect())
    predicates = [
        _pivot_predicates(pivots.get(index), cursor.order)
        for index, cursor in enumerate(cursors)
    ]
    count_exprs = (
        array(
            *(
                count_if(cursor.ahead & predicate)
                for predicate in (lit(True), is_tied, is_after)
            )
        )
        for cursor, (is_tied, is_after) in zip(cursors, predicates)
    )
    counts = remaining_df.agg(*count_exprs).first()
    for cursor, (is_tied, is_after), (n_remaining, n_tied, n_after) in zip(
        cursors, predicates, counts
    ):
        pivot_end = cursor.passed + n_remaining - n_after
        page_cursor = replace(cursor, passed=cursor.offset)
        if cursor.passed + n_remaining <= cursor.offset:
            yield replace(page_cursor, ahead=lit(False))
        elif pivot_end - n_tied > cursor.offset:
            yield cursor
        else:
            # Any number of rows may tie with the pivot. Equal sort keys make them interchangeable.
            if pivot_end > cursor.offset:
                yield replace(
                    page_cursor,
                    ahead=cursor.ahead & is_tied,
                    last=min(pivot_end, cursor.last),
                )
            if pivot_end < cursor.last:
                yield replace(cursor, ahead=cursor.ahead & is_after, passed=pivot_end)


def _pivot_predicates(
    pivot: Row | None, sort_keys: Sequence[SortKey]
) -> tuple[Column, Column]:
    """Return predicates for rows tied with and after the pivot. With no pivot, all rows sort after."""
    if pivot is None:
        return lit(False), lit(True)
    is_tied, is_after = lit(True), lit(False)
    for name, descending in reversed(sort_keys):
        column, value = col(name), pivot[name]
        is_equal = column.eqNullSafe(value)
        is_tied = is_equal & is_tied
        is_after = is_equal & is_after
        if value is not None:
            is_after |= column.isNull() | (
                column < value if descending else column > value
            )
    return is_tied, is_after
