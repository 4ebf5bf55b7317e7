"""The end-to-end release pipeline: build the registry, explorer table and overview."""

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import BENEFICIARY_LIST, DEBT_CATEGORIES, PATENT_LIST
from firmscope.functions.text import fold
from firmscope.operators.enrichment import enrich_registry, release_summary
from firmscope.operators.filings import RECENCY_COLUMNS
from firmscope.operators.matching import attach_section, filter_list_entries
from firmscope.plans.publish import run_overview
from firmscope.plans.registry import RawSources, run_build
from firmscope.sources.tables import read_registry
from firmscope.storage.files import (
    exists,
    list_names,
    read_text_file,
    check_no_overlap,
    write_text_file,
)
from firmscope.storage.provenance import INPUTS_FILE, list_file_metadata, fingerprint
from firmscope.storage.sinks import write_table

logger = logging.getLogger(__name__)

# Columns of the full registry that no explorer filter or listing uses.
NOT_EXPLORED = (*DEBT_CATEGORIES, "qtd_inscricoes_uniao", *RECENCY_COLUMNS)

# The most common explorer filter columns. Sorting by them lets Parquet readers skip most pages.
CLUSTERED_BY = ("situacao", "regime_tributario", "municipio_nome")


@dataclass(frozen=True)
class ReleaseSources(RawSources):
    """Paths of the raw sources, plus the sector taxonomy and the activity lookup table."""

    sector_rules: str
    activities: str


def run_release(
    spark: SparkSession, sources: ReleaseSources, folder: str, as_of: date
) -> DataFrame:
    """Publish ``registry``, ``explorer`` and ``overview.json`` in a folder; return control totals.

    An output appears only when it is complete. After a stop, run the release again with the same
    folder: the stages whose output exists are skipped. If the source files or the date have changed
    in between, ``ValueError`` is raised, since the outputs would not belong together.
    """
    check_no_overlap(spark, folder, astuple(sources))
    _claim_output_folder(
        spark, folder, fingerprint(list_file_metadata(spark, astuple(sources)), as_of)
    )
    registry_path = f"{folder}/registry"
    explorer_path = f"{folder}/explorer"
    overview_path = f"{folder}/overview.json"
    quarantine_path = f"{folder}/quarantine"
    stages = {
        registry_path: lambda: run_build(
            spark, sources, registry_path, quarantine_path
        ),
        explorer_path: lambda: _write_explorer_table(
            spark, sources, registry_path, explorer_path
        ),
        overview_path: lambda: run_overview(
            spark, registry_path, sources.activities, overview_path, as_of
        ),
    }
    for output_path, run_stage in stages.items():
        if exists(spark, output_path):
            logger.info("%s is already published", output_path)
        else:
            run_stage()
    return release_summary(read_registry(spark, explorer_path))


def _claim_output_folder(spark: SparkSession, folder: str, inputs: str) -> None:
    stored_fingerprint = read_text_file(spark, f"{folder}/{INPUTS_FILE}")
    if stored_fingerprint is None and not list_names(spark, folder):
        write_text_file(spark, f"{folder}/{INPUTS_FILE}", inputs)
    elif stored_fingerprint != inputs:
        raise ValueError(f"{folder} holds a release from other inputs")


def _write_explorer_table(
    spark: SparkSession, sources: ReleaseSources, registry_path: str, output_path: str
) -> None:
    entries = sources.read(spark, "list_entries")
    explorer_df = read_registry(spark, registry_path).drop(*NOT_EXPLORED)
    explorer_df = explorer_df.withColumn("folded_name", fold("razao_social"))
    enriched_df = enrich_registry(
        attach_section(explorer_df, sources.read(spark, "activities")),
        sources.read(spark, "sector_rules"),
        filter_list_entries(entries, BENEFICIARY_LIST),
        filter_list_entries(entries, PATENT_LIST),
    )
    write_table(enriched_df.sortWithinPartitions(*CLUSTERED_BY), output_path)
