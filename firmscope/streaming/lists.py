"""Incrementally update the enriched registry from the stream of list entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from firmscope.domain import BENEFICIARY_LIST, PATENT_LIST
from firmscope.functions.identifiers import valid_id
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.enrichment import score_eligibility
from firmscope.operators.joins import lookup
from firmscope.operators.matching import filter_list_entries
from firmscope.storage.buckets import NUM_BUCKETS, BucketedTable
from firmscope.streaming.runner import StreamJob, start_query
from firmscope.streaming.tables import UpsertTable

FLAG_LISTS = {"flag_lei_do_bem": BENEFICIARY_LIST, "flag_inova": PATENT_LIST}


def start_list_flags(
    entries: DataFrame,
    enriched_df: DataFrame,
    folder: str,
    every: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Start a job that sets list flags and ``flagged_since`` and rescores rows as entries arrive.

    ``enriched_df`` is written once, on the first run, as a bucketed base table. Each micro-batch
    reads only the buckets for its IDs and writes only the updated rows, which are merged on read.
    """
    initial_df = enriched_df.withColumns(
        {"flagged_since": lit(None).cast("timestamp"), "plain_id": valid_id()}
    )
    registry = BucketedTable(initial_df, "plain_id", f"{folder}/registry", num_buckets)
    registry.store()
    table = UpsertTable(
        entries.sparkSession, f"{folder}/table", initial_df.schema, ["plain_id"]
    )

    def read_merged() -> DataFrame:
        flagged_df = table.read()
        flagged_ids = flagged_df.select("plain_id").distinct()
        unchanged_df = lookup(
            registry.read(), "plain_id", flagged_ids, on="plain_id", how="left_anti"
        )
        return unchanged_df.unionByName(flagged_df).drop("plain_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The aggregates are cumulative per ID, so they can be applied directly to the base rows.
        base_df = registry.matching(batch_df.withColumnRenamed("cnpj", "plain_id"))
        matched_df = lookup(base_df, "plain_id", batch_df, on="cnpj", how="inner")
        column_updates = {
            flag: col(flag) | col(f"listed.{flag}") for flag in FLAG_LISTS
        }
        column_updates["flagged_since"] = col("listed.since")
        table.upsert(
            score_eligibility(matched_df.withColumns(column_updates)), batch_id
        )

    flags_agg = struct(
        *(
            bool_or(col("lista") == name).alias(flag)
            for flag, name in FLAG_LISTS.items()
        ),
        F.min("published_at").alias("since"),
    )
    valid_entries = filter_valid_ids(filter_list_entries(entries, *FLAG_LISTS.values()))
    flags_by_id = valid_entries.groupBy("cnpj").agg(flags_agg.alias("listed"))
    query = start_query(flags_by_id, upsert_batch, f"{folder}/checkpoint", every)
    return StreamJob([query], read_merged)
