"""Aggregations for individual overview panels. They count rows and treat null as its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
    year,
)

from firmscope.domain import MARKER_LABELS
from firmscope.functions.conditions import is_active, opened_since
from firmscope.operators.crosstabs import aggregate_with_margins
from firmscope.operators.matching import attach_description
from firmscope.operators.ordering import top_k

Bands = Sequence[tuple[str, int | None]]

# Share-capital bands: label and inclusive upper bound in R$. The last band is unbounded.
CAPITAL_BANDS = (
    ("Ate 10 mil", 10_000),
    ("10 mil - 100 mil", 100_000),
    ("100 mil - 1 mi", 1_000_000),
    ("1 mi - 10 mi", 10_000_000),
    ("Acima de 10 mi", None),
)

FIRST_YEAR = 1990
TOP_LEGAL_FORMS = 15
TOP_ACTIVITIES = 30
TOP_MUNICIPALITIES = 30


def capital_band(bands: Bands = CAPITAL_BANDS) -> Column:
    """Return the label of a row's capital band, treating null capital as 0."""
    capital = coalesce("capital_social", lit(0))
    bounded_cases = (
        when(capital <= upper_bound, label) for label, upper_bound in bands[:-1]
    )
    return coalesce(*bounded_cases, lit(bands[-1][0]))


def registry_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the total and active row counts."""
    return df.agg(
        count("*").alias("total"), count_if(is_active()).alias("total_ativas")
    )


def count_by_status(df: DataFrame) -> DataFrame:
    """Count all rows by registration status, with the ``total`` and each status's ``position``."""
    return _breakdown(df, "situacao")


def count_by_regime(df: DataFrame) -> DataFrame:
    """Count active rows by tax regime, with the ``total`` and each regime's ``position``."""
    return _breakdown(_filter_active(df), "regime")


def count_by_size(df: DataFrame) -> DataFrame:
    """Count active rows by size class, with the ``total`` and each class's ``position``."""
    return _breakdown(_filter_active(df), "porte")


def regime_by_size(df: DataFrame) -> DataFrame:
    """Cross-tabulate active rows by tax regime and size class, with margins and a total even if 0."""
    counts = _count_by(_filter_active(df), "regime", "porte")
    crosstab = aggregate_with_margins(
        counts, {"regime": "regime", "porte": "porte"}, F.sum("n").alias("n")
    )
    zero_total = df.sparkSession.range(1).select(
        lit("total").alias("scope"), lit(0).alias("n")
    )
    with_total = crosstab.unionByName(zero_total, allowMissingColumns=True)
    return with_total.groupBy("scope", "regime", "porte").agg(F.sum("n").alias("n"))


def openings_by_year(df: DataFrame, start_year: int = FIRST_YEAR) -> DataFrame:
    """Count rows of any status by opening year, from ``start_year`` onwards."""
    years = df.filter(opened_since(start_year)).select(
        year("data_abertura").alias("ano")
    )
    return _count_by(years, "ano")


def capital_histogram(df: DataFrame, bands: Bands = CAPITAL_BANDS) -> DataFrame:
    """Count active rows by share-capital band."""
    return _count_by(
        _filter_active(df).select(capital_band(bands).alias("faixa")), "faixa"
    )


def marker_counts(df: DataFrame) -> DataFrame:
    """Count rows of any status flagged with each public-register marker."""
    counts = df.agg(
        *(count_if(flag).alias(label) for flag, label in MARKER_LABELS.items())
    )
    return counts.unpivot([], None, "marker", "n")


def top_legal_forms(df: DataFrame, k: int = TOP_LEGAL_FORMS) -> DataFrame:
    """Return the ``k`` most frequent legal forms among active rows."""
    return _top_k_by_count(df, "natureza", k)


def top_activities(
    df: DataFrame, activities: DataFrame, k: int = TOP_ACTIVITIES
) -> DataFrame:
    """Return the ``k`` most frequent activity codes among active rows, with their descriptions."""
    with_descriptions = attach_description(
        _top_k_by_count(df, "cnae_principal", k), activities
    )
    return with_descriptions.select("position", "cnae_principal", "descricao", "n")


def top_municipalities(df: DataFrame, k: int = TOP_MUNICIPALITIES) -> DataFrame:
    """Return the ``k`` municipalities with the most active rows."""
    return _top_k_by_count(df, "municipio", k)


def _filter_active(df: DataFrame) -> DataFrame:
    short_names = {"regime_tributario": "regime", "municipio_nome": "municipio"}
    return (
        df.filter(is_active())
        .drop(*short_names.values())
        .withColumnsRenamed(short_names)
    )


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _order_by_count_desc(key: str) -> list[Column]:
    return [desc("n"), asc_nulls_last(key)]


def _top_k_by_count(df: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(_count_by(_filter_active(df), key), _order_by_count_desc(key), k)


def _breakdown(df: DataFrame, key: str) -> DataFrame:
    """Count and rank a low-cardinality key; the unpartitioned windows get one row per value."""
    rank_window = Window.orderBy(*_order_by_count_desc(key))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_by(df, key).withColumns(
        {
            "total": F.sum("n").over(full_window),
            "position": row_number().over(rank_window),
        }
    )
