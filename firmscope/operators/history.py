"""Reconstruct tax regime periods and closing dates from filings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from firmscope.domain import ACTIVE
from firmscope.functions.columns import is_true
from firmscope.functions.conditions import is_active
from firmscope.functions.fields import tax_regime, to_utc_date
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.joins import lookup, lookup_by_id

REGIME_COLUMN = "regime_tributario"


def tax_regime_history(
    filings: DataFrame, slice_size: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return one validity period per ID and run of consecutive filings with the same regime.

    An ID may have too many filings for a single task. Runs are therefore first computed within
    time slices of ``slice_size``, and only the first and last run of each slice are shuffled by
    ID to be merged across slices. ``slice_size`` does not affect the result.
    """
    runs = _runs_within_slices(filings, slice_size)
    is_boundary = col("opens_slice") | col("valid_to").isNull()
    columns = ["cnpj", "valid_from", "valid_to", REGIME_COLUMN, "n_filings"]
    merged_runs = _merge_runs_across_slices(runs.filter(is_boundary))
    return (
        runs.filter(~is_boundary)
        .select(columns)
        .unionByName(merged_runs.select(columns))
    )


def closing_dates(
    registry: DataFrame, filings: DataFrame, flag_changes: bool = False
) -> DataFrame:
    """Return each valid ID's latest ``situacao`` and, if inactive, its ``data_situacao``.

    An ID's history starts with its latest-dated registry row and continues with its filings.
    Reopening clears the closing date, while a transition between inactive statuses preserves it.
    Both tables are aggregated by ID first, so their join needs no extra shuffle and has no skew.

    ``flag_changes`` adds ``may_change``. It is false for an ID that has no filings and a single
    registry row that already holds the correct date.
    """
    latest_first = struct(
        isnull("data_situacao"),
        -unix_date("data_situacao"),
        isnull("situacao"),
        "situacao",
    )
    stored = min_by(struct("situacao", "data_situacao"), latest_first).alias("stored")
    snapshot = (
        filter_valid_ids(registry)
        .groupBy("cnpj")
        .agg(stored, count("*").alias("n_rows"))
    )
    stored_status = col("stored.situacao")
    stored_date = col("stored.data_situacao")
    latest_status = when(col("n_states") > 0, col("last")).otherwise(stored_status)
    stayed_closed = (stored_status != ACTIVE) & ~is_true("filed_active")
    closing_date = when(stayed_closed, stored_date).otherwise(col("closed_on"))
    closings = (
        snapshot.join(_summarize_filed_statuses(filings), "cnpj", "full")
        .withColumn("situacao", latest_status)
        .withColumn("data_situacao", when(~is_active(), closing_date))
    )
    date_changed = ~col("data_situacao").eqNullSafe(stored_date)
    may_change = isnotnull("n_states") | (col("n_rows") > 1) | date_changed
    flags = [may_change.alias("may_change")] if flag_changes else []
    return closings.select("cnpj", "situacao", "data_situacao", *flags)


def with_closing_dates(registry: DataFrame, closings: DataFrame) -> DataFrame:
    """Set ``data_situacao`` from ``closing_dates`` on rows that have their ID's latest status."""
    joined = lookup_by_id(
        registry, closings.select("cnpj", struct("*").alias("_closing"))
    )
    is_match = isnotnull("_closing") & col("situacao").eqNullSafe(
        col("_closing.situacao")
    )
    date = when(is_match, col("_closing.data_situacao")).otherwise(col("data_situacao"))
    return joined.withColumn("data_situacao", date).drop("_closing")


def _summarize_filed_statuses(filings: DataFrame) -> DataFrame:
    """Return each valid ID's ``last`` filed status and first inactive date since last active.

    The date is computed with two aggregations to avoid collecting a full history in one task.
    """
    states = (
        filter_valid_ids(filings)
        .groupBy("cnpj", "filed_at")
        .agg(max_by("situacao", "filing_id").alias("situacao"))
    )
    active = (
        states.filter(is_active())
        .groupBy("cnpj")
        .agg(F.max("filed_at").alias("last_active"))
    )
    is_final_closure = ~is_active() & ~is_true(col("filed_at") < col("last_active"))
    return (
        lookup(states, "cnpj", active, on="cnpj")
        .groupBy("cnpj")
        .agg(
            count("filed_at").alias("n_states"),
            max_by("situacao", "filed_at").alias("last"),
            bool_or(isnotnull("last_active")).alias("filed_active"),
            F.min(when(is_final_closure, to_utc_date("filed_at"))).alias("closed_on"),
        )
    )


def _runs_within_slices(filings: DataFrame, slice_size: timedelta) -> DataFrame:
    """Compute regime runs within each time slice; ``valid_to`` is null for a slice's last run."""
    latest_options = (
        max_by(option, "filing_id") for option in ("opcao_mei", "opcao_simples")
    )
    regimes = (
        filter_valid_ids(filings)
        .groupBy("cnpj", col("filed_at").alias("valid_from"))
        .agg(tax_regime(*latest_options).alias(REGIME_COLUMN))
        .withColumn(
            "slice", floor(unix_seconds("valid_from") / slice_size.total_seconds())
        )
    )
    window = Window.partitionBy("cnpj", "slice").orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = regimes.withColumns(
        {
            "continues": is_true(lag(REGIME_COLUMN).over(window) == col(REGIME_COLUMN)),
            "place": count("*").over(window),
            "end": count("*").over(unbounded_window) + 1,
        }
    ).filter("NOT continues")
    return run_starts.withColumns(
        {
            "opens_slice": col("place") == 1,
            "valid_to": lead("valid_from").over(window),
            "n_filings": coalesce(lead("place").over(window), "end") - col("place"),
        }
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge the first run of each slice into the previous run if they have the same regime."""
    window = Window.partitionBy("cnpj").orderBy("valid_from")
    continues = col("opens_slice") & is_true(
        lag(REGIME_COLUMN).over(window) == col(REGIME_COLUMN)
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window))
    return (
        runs.withColumns({"continues": continues, "valid_to": valid_to})
        .withColumn("period", count_if(~col("continues")).over(window))
        .groupBy("cnpj", "period", REGIME_COLUMN)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_filings").alias("n_filings"),
        )
    )
