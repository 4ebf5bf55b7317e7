"""Streaming jobs for federal debt entries. See ``filings`` for ``folder`` and ``every``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lpad, struct, when

from firmscope.domain import CLOSED
from firmscope.functions.columns import money_sum
from firmscope.functions.conditions import is_blocking
from firmscope.functions.identifiers import ID_LENGTH
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.debt import debt_by_id, deduplicate_entries
from firmscope.operators.filings import RECENCY_COLUMNS
from firmscope.storage.files import exists, write_text_file
from firmscope.streaming.runner import StreamJob, start_upserts


def start_debt_totals(
    debts: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Start a job that maintains each debtor's total, breakdown and compliance status."""
    totals = debt_by_id(debts, _resolve_state_id_type(debts.sparkSession, folder))
    padded_id = lpad(col("cnpj").cast("string"), ID_LENGTH, "0")
    return start_upserts(totals.withColumn("cnpj", padded_id), ["cnpj"], folder, every)


def start_closed_debtors(
    filings: DataFrame, debts: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Start a job that tracks IDs with blocking debt whose latest filing status is closed.

    Both streams are unioned into one aggregation with one state row per ID. A stream-stream join
    would retain every record in state and emit every filing-debt pair for each ID.
    """
    filing = struct(*RECENCY_COLUMNS, "situacao").alias("filing")
    statuses = filter_valid_ids(filings).select("cnpj", filing)
    blocking_debts = deduplicate_entries(debts.filter(is_blocking()), "valor")
    state_by_id = (
        statuses.unionByName(blocking_debts, allowMissingColumns=True)
        .groupBy("cnpj")
        .agg(
            F.max("filing").alias("latest"),
            bool_or(col("filing.situacao") == CLOSED).alias("ever_closed"),
            count("inscricao_id").alias("n_blocking"),
            money_sum("valor").alias("blocking_total"),
        )
    )
    # Only these IDs can have been written to the table, so no others can need deleting.
    updates = state_by_id.filter("ever_closed AND n_blocking > 0").select(
        "cnpj",
        when(col("latest.situacao") == CLOSED, col("latest.filed_at")).alias(
            "closed_at"
        ),
        "n_blocking",
        "blocking_total",
    )
    return start_upserts(updates, ["cnpj"], folder, every, keep="closed_at IS NOT NULL")


def _resolve_state_id_type(spark: SparkSession, folder: str) -> str:
    """Return the state store's ID type, which cannot change once a checkpoint exists.

    New jobs use longs and write a marker file. Checkpoints without the marker use strings.
    """
    marker_path = f"{folder}/_numeric_ids"
    if not exists(spark, marker_path):
        if exists(spark, f"{folder}/checkpoint"):
            return "string"
        write_text_file(spark, marker_path, "")
    return "long"
