"""Shared filter predicates for registry rows and debt entries."""

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firmscope.domain import ACTIVE, NON_BLOCKING_STATUSES, NORMAL
from firmscope.functions.columns import is_true


def is_active() -> Column:
    """Check whether the establishment's registration status is active."""
    return col("situacao") == ACTIVE


def is_normal_regime() -> Column:
    """Check whether the tax regime is Normal, the only one eligible for the incentive."""
    return col("regime_tributario") == NORMAL


def is_research_sector() -> Column:
    """Check whether a classified establishment is in an R&D-intensive sector."""
    return col("pd_nivel").isNotNull()


def is_candidate() -> Column:
    """Match active establishments under the Normal regime in an R&D-intensive sector."""
    return is_active() & is_normal_regime() & is_research_sector()


def is_blocking() -> Column:
    """Check whether a debt blocks incentive eligibility. Unknown statuses count as blocking."""
    return ~is_true(col("situacao_debito").isin(*NON_BLOCKING_STATUSES))


def opened_since(year: int) -> Column:
    """Check whether the establishment opened in or after ``year``.

    Compares against a date where possible to enable Parquet predicate pushdown.
    """
    if MINYEAR <= year <= MAXYEAR:
        return col("data_abertura") >= date(year, 1, 1)
    return F.year("data_abertura") >= year
