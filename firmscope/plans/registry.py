"""Jobs that build, validate and update the stored registry."""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import REGISTER_LISTS
from firmscope.operators.cleaning import filter_valid_ids, filter_invalid_ids
from firmscope.operators.debt import attach_debt
from firmscope.operators.filings import (
    assemble_registry,
    get_current_states,
    upsert_states,
)
from firmscope.operators.history import closing_dates, with_closing_dates
from firmscope.operators.joins import create_empty_df
from firmscope.operators.matching import filter_list_entries, refresh_markers
from firmscope.operators.quality import invalid_rows
from firmscope.operators.sieves import split_by_id
from firmscope.sources.tables import (
    CORE_COLUMNS,
    read_with_schema,
    read_registry,
    table_path,
)
from firmscope.storage.files import validate_output_path, exists, check_no_overlap
from firmscope.storage.provenance import list_file_metadata, fingerprint
from firmscope.storage.scratch import held_briefly, materialize
from firmscope.storage.sinks import write_table
from firmscope.storage.versions import VersionedTable


@dataclass(frozen=True)
class RawSources:
    """Paths of the Parquet source tables used to build a registry."""

    filings: str
    municipalities: str
    legal_forms: str
    debt_entries: str
    list_entries: str
    partners: str

    @classmethod
    def in_folder(cls, folder: str) -> "RawSources":
        """Build the source paths from the default table names under ``folder``."""
        return cls(*(table_path(folder, field.name) for field in fields(cls)))

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return read_with_schema(spark, table_name, getattr(self, table_name))


def run_build(
    spark: SparkSession, sources: RawSources, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write a registry with one row per valid ID in the filings, and return it.

    Filings without a valid ID are quarantined in a subfolder keyed by the fingerprint of their
    source files, so builds can share the quarantine folder and reruns add no duplicates.
    """
    validate_output_path(spark, output_path, [*astuple(sources), quarantine_path])
    check_no_overlap(spark, quarantine_path, astuple(sources))
    filings, municipalities, legal_forms, debts, entries, partners = (
        sources.read(spark, field.name) for field in fields(RawSources)
    )
    _quarantine_invalid_filings(
        filings,
        quarantine_path,
        fingerprint(list_file_metadata(spark, [sources.filings])),
    )
    states = get_current_states(filings, municipalities, legal_forms)
    return write_table(assemble_registry(states, debts, entries, partners), output_path)


def run_upsert(
    table: VersionedTable,
    filings: DataFrame,
    batch_id: str,
    quarantine_folder: str,
    municipalities: DataFrame | None = None,
    legal_forms: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch of filings into the live registry as a new version, and return the result.

    Without the lookup tables, municipality and legal form keep their stored values. A batch that
    was already applied is skipped; reusing its ID with different filings raises ``ValueError``.
    """
    input_fingerprint = fingerprint(filings, municipalities, legal_forms)
    if not table.holds(batch_id, input_fingerprint):
        _quarantine_invalid_filings(
            filings, f"{quarantine_folder}/batch={batch_id}", input_fingerprint
        )
        live_df = read_registry(table.spark, table.path())
        with held_briefly(
            get_current_states(filings, municipalities, legal_forms)
        ) as states:
            table.publish(upsert_states(live_df, states), batch_id, input_fingerprint)
    return table.live()


def run_closing_dates(
    spark: SparkSession, registry_path: str, filings_path: str, output_path: str
) -> DataFrame:
    """Upsert the filings, add closing dates and write the registry; return ``closing_dates`` per ID.

    Only rows for IDs that may change are shuffled; the rest bypass the shuffle.
    """
    validate_output_path(spark, output_path, [registry_path, filings_path])
    registry = read_registry(
        spark, registry_path, required=[*CORE_COLUMNS, "data_situacao"]
    )
    filings = read_with_schema(spark, "filings", filings_path)
    closing_dates_df = materialize(closing_dates(registry, filings, flag_changes=True))
    changes_df = closing_dates_df.filter("may_change").drop("may_change")
    affected_df, unaffected_df = split_by_id(registry, changes_df)
    with held_briefly(get_current_states(filings)) as states:
        updated_df = with_closing_dates(upsert_states(affected_df, states), changes_df)
        passthrough_df = upsert_states(
            unaffected_df, create_empty_df(spark, states.schema)
        )
        write_table(updated_df.unionByName(passthrough_df), output_path)
    return closing_dates_df.drop("may_change")


def run_validation(
    spark: SparkSession, registry_path: str, output_path: str
) -> DataFrame:
    """Validate a registry's schema, then write its invalid rows with their ``reasons``."""
    validate_output_path(spark, output_path, [registry_path])
    return write_table(invalid_rows(read_registry(spark, registry_path)), output_path)


def run_marker_refresh(
    spark: SparkSession, registry_path: str, entries_path: str, output_path: str
) -> DataFrame:
    """Write the registry with its six register markers refreshed from the current lists.

    Only rows that may match a register entry are shuffled; the rest bypass the shuffle.
    """
    validate_output_path(spark, output_path, [registry_path, entries_path])
    entries = read_with_schema(spark, "list_entries", entries_path)
    registry = read_registry(spark, registry_path, required=["cnpj"])
    candidate_df, unmatched_df = split_by_id(
        registry, filter_valid_ids(filter_list_entries(entries, *REGISTER_LISTS))
    )
    refreshed_df = refresh_markers(candidate_df, entries)
    cleared_df = refresh_markers(unmatched_df, create_empty_df(spark, entries.schema))
    return write_table(refreshed_df.unionByName(cleared_df), output_path)


def run_debt_refresh(
    spark: SparkSession, registry_path: str, debts_path: str, output_path: str
) -> DataFrame:
    """Write the registry with its debt columns refreshed from the current release."""
    validate_output_path(spark, output_path, [registry_path, debts_path])
    debts = read_with_schema(spark, "debt_entries", debts_path)
    registry = read_registry(spark, registry_path, required=["cnpj"])
    return write_table(attach_debt(registry, debts), output_path)


def _quarantine_invalid_filings(
    filings: DataFrame, folder: str, input_fingerprint: str
) -> None:
    path = f"{folder}/inputs={input_fingerprint}"
    if not exists(filings.sparkSession, path):
        write_table(filter_invalid_ids(filings), path)
