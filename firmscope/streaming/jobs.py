"""Entry points that run the streaming jobs against the input directory ``tables``.

Each job stores its table and checkpoints in ``out`` and resumes from there on restart.
"""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import BENEFICIARY_LIST, PATENT_LIST
from firmscope.operators.enrichment import enrich_registry
from firmscope.operators.matching import filter_list_entries
from firmscope.sources.tables import read_table, table_path
from firmscope.streaming.debts import start_closed_debtors, start_debt_totals
from firmscope.streaming.filings import (
    start_daily_filings,
    start_registry_upsert,
    start_scoring,
)
from firmscope.streaming.lists import start_list_flags
from firmscope.streaming.runner import StreamJob, read_stream

TriggerInterval = str | None


def registry_upsert(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Start the job that upserts each establishment's latest state."""
    return start_registry_upsert(
        _read_table_stream(spark, tables, "filings"), out, every
    )


def daily_filings(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Start the job that counts filings by day and status."""
    return start_daily_filings(_read_table_stream(spark, tables, "filings"), out, every)


def score_filings(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Start the job that scores each filing."""
    entries = read_table(spark, tables, "list_entries")
    return start_scoring(
        _read_table_stream(spark, tables, "filings"),
        rules=read_table(spark, tables, "sector_rules"),
        beneficiaries=filter_list_entries(entries, BENEFICIARY_LIST),
        innovators=filter_list_entries(entries, PATENT_LIST),
        debts=read_table(spark, tables, "debt_entries"),
        folder=out,
        every=every,
    )


def debt_totals(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Start the job that aggregates debt totals per debtor."""
    return start_debt_totals(
        _read_table_stream(spark, tables, "debt_entries"), out, every
    )


def closed_debtors(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Start the job that tracks closed establishments with blocking debt."""
    filings = _read_table_stream(spark, tables, "filings")
    debts = _read_table_stream(spark, tables, "debt_entries")
    return start_closed_debtors(filings, debts, out, every)


def list_flags(
    spark: SparkSession, tables: str, out: str, every: TriggerInterval = None
) -> StreamJob:
    """Enrich the registry without lists, then start the job that applies incoming list entries."""
    unflagged_df = enrich_registry(
        read_table(spark, tables, "establishments"),
        read_table(spark, tables, "sector_rules"),
    )
    return start_list_flags(
        _read_table_stream(spark, tables, "list_entries"), unflagged_df, out, every
    )


def _read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_stream(spark, name, table_path(tables, name))


STREAM_JOBS = {
    "registry-upsert": registry_upsert,
    "daily-filings": daily_filings,
    "score-filings": score_filings,
    "debt-totals": debt_totals,
    "closed-debtors": closed_debtors,
    "list-flags": list_flags,
}
