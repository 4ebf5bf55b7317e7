"""Streaming jobs for tax-office filings.

Each job stores its table and checkpoints in ``folder`` and resumes from there on restart.
``every`` is the trigger interval; if omitted, the job processes all available data and stops.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, unix_micros
from pyspark.sql.types import StructType

from firmscope.functions.fields import to_utc_date
from firmscope.operators.cleaning import filter_valid_ids, filter_invalid_ids
from firmscope.operators.enrichment import score_eligibility
from firmscope.operators.filings import (
    FILING_STATE_COLUMNS,
    RECENCY_COLUMNS,
    get_latest_filings,
    parse_filings,
)
from firmscope.operators.joins import lookup, union_all
from firmscope.operators.taxonomy import classify_rd_intensity
from firmscope.storage.buckets import NUM_BUCKETS, BucketedTable
from firmscope.storage.scratch import create_scratch_dir
from firmscope.streaming.runner import StreamJob, start_query, start_upserts
from firmscope.streaming.tables import AppendTable

SCORING_INPUT_COLUMNS = (
    "cnae_principal",
    "porte",
    "regime_tributario",
    "capital_social",
)
SCORED_SCHEMA = (
    "filing_id long, cnpj string, pd_nivel string, "
    "flag_lei_do_bem boolean, flag_inova boolean, score_lei_do_bem int"
)


def start_registry_upsert(
    filings: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Start a job that upserts each ID's latest state, in the schema ``upsert_states`` expects.

    Filings without a valid ID are written to ``folder``/quarantine.
    """
    states = get_latest_filings(
        parse_filings(filings).select("cnpj", *RECENCY_COLUMNS, *FILING_STATE_COLUMNS)
    )
    upsert_job = start_upserts(states, ["cnpj"], folder, every)
    quarantine = AppendTable(
        filings.sparkSession, f"{folder}/quarantine", filings.schema
    )
    quarantine_query = start_query(
        filter_invalid_ids(filings),
        quarantine.append,
        f"{folder}/quarantine_checkpoint",
        every,
    )
    return StreamJob([*upsert_job.queries, quarantine_query], upsert_job.read)


def start_daily_filings(
    filings: DataFrame,
    folder: str,
    every: str | None = None,
    late_threshold: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Start a job that counts filings by UTC day and status.

    Late-arriving filings update the counts for the day they were filed.
    """
    delay_micros = unix_micros("received_at") - unix_micros("filed_at")
    is_late = delay_micros > late_threshold // timedelta(microseconds=1)
    counts = (
        filings.withColumns({"dia": to_utc_date("filed_at"), "late": is_late})
        .select("filing_id", "dia", "situacao", "late")
        .dropDuplicates(["filing_id"])
        .groupBy("dia", "situacao")
        .agg(count("*").alias("n"), count_if("late").alias("n_late"))
    )
    return start_upserts(counts, ["dia", "situacao"], folder, every)


def start_scoring(
    filings: DataFrame,
    rules: DataFrame,
    beneficiaries: DataFrame,
    innovators: DataFrame,
    debts: DataFrame,
    folder: str,
    every: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Start a job that deduplicates, classifies and scores filings.

    The lists and debts are snapshotted at startup into a bucketed lookup table with one row per
    ID. Each micro-batch reads only the buckets for its IDs and persists only its scored rows.
    """
    spark = filings.sparkSession
    sources = {
        "flag_lei_do_bem": beneficiaries,
        "flag_inova": innovators,
        "flag_pgfn": debts,
    }
    id_flags = union_all(
        filter_valid_ids(entries).select("cnpj", lit(flag).alias("flag"))
        for flag, entries in sources.items()
    )
    flags = id_flags.groupBy("cnpj").agg(
        *(bool_or(col("flag") == f).alias(f) for f in sources)
    )
    flag_table = BucketedTable(
        flags, "cnpj", f"{create_scratch_dir(spark)}/flags", num_buckets
    )
    flag_table.store()
    output_table = AppendTable(
        spark, f"{folder}/table", StructType.fromDDL(SCORED_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = lookup(batch_df, "cnpj", flag_table.matching(batch_df), on="cnpj")
        classified_df = classify_rd_intensity(
            flagged_df.fillna(False, list(sources)), rules
        )
        output_table.append(score_eligibility(classified_df), batch_id)

    deduplicated_df = (
        parse_filings(filter_valid_ids(filings))
        .select("filing_id", "cnpj", *SCORING_INPUT_COLUMNS)
        .dropDuplicates(["filing_id"])
    )
    query = start_query(deduplicated_df, score_batch, f"{folder}/checkpoint", every)
    return StreamJob([query], lambda: output_table.read().drop("batch"))
