"""Small helpers for composing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

ColumnOrName = Column | str

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(flag: ColumnOrName) -> Column:
    """Return the boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum decimal amounts exactly, so the total does not depend on partitioning."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort keys with nulls last, the convention for all listings."""
    return [asc_nulls_last(column) for column in columns]
