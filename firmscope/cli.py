"""Command-line interface with one subcommand per job. Each prints a summary of its result."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firmscope.operators.enrichment import ScoreWeights, enrichment_summary
from firmscope.operators.explorer import SearchFilters, explore_page, sort_order
from firmscope.operators.matching import attach_section
from firmscope.operators.overview import marker_counts, registry_totals
from firmscope.operators.paging import PAGE_SIZE
from firmscope.plans import registry as registry_jobs
from firmscope.plans.enrich import (
    Lists,
    Settings,
    load_rules,
    republish,
    run_enrichment,
)
from firmscope.plans.lists import audit_key_columns, ingest_lists
from firmscope.plans.publish import EXPORT_COLUMNS, export_csv, run_overview
from firmscope.plans.release import ReleaseSources, run_release
from firmscope.queries import catalog
from firmscope.session import create_session
from firmscope.sources.id_lists import read_csv_files
from firmscope.sources.tables import read_with_schema, read_registry
from firmscope.storage.sinks import write_table
from firmscope.storage.versions import VersionedTable
from firmscope.streaming.jobs import STREAM_JOBS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

DISPLAY_COLUMNS = (
    "cnpj",
    "razao_social",
    "situacao",
    "municipio_nome",
    "porte",
    "capital_social",
)


def parse_search(text: str) -> SearchFilters:
    """Parse a JSON object into ``SearchFilters``."""
    try:
        return SearchFilters(**json.loads(text, parse_float=Decimal))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def parse_weights(text: str) -> dict[str, int]:
    """Parse and validate a JSON object of ``ScoreWeights`` overrides."""
    try:
        ScoreWeights(**(overrides := json.loads(text)))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return overrides


OPTIONS = {
    "registry": {"required": True, "help": "Parquet registry"},
    "tables": {
        "required": True,
        "help": "folder of input tables named <table>.parquet",
    },
    "table": {"required": True, "help": "folder of a versioned registry"},
    "release": {"required": True, "help": "name of the version to publish"},
    "out": {"required": True, "help": "where to write"},
    "quarantine": {"required": True, "help": "where filings without valid ID go"},
    "filings": {"required": True, "help": "Parquet filings"},
    "entries": {"required": True, "help": "Parquet entries of the current release"},
    "activities": {"required": True, "help": "Parquet activity labels"},
    "as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date stamp, yyyy-mm-dd",
    },
    "rules": {"help": "';'-separated sector taxonomy; the standard one if left out"},
    "beneficiaries": {"nargs": "+", "help": "CSV lists of the incentive's users"},
    "innovators": {
        "nargs": "+",
        "help": "CSV lists of patent holders and funded firms",
    },
    "lists": {
        "required": True,
        "nargs": "+",
        "help": "CSV list downloads or folders of them",
    },
    "one-record-per-line": {
        "action": "store_true",
        "help": "split huge lists between tasks",
    },
    "municipalities": {"required": True, "help": "Parquet municipality labels"},
    "legal-forms": {"required": True, "help": "Parquet legal-form labels"},
    "whole-companies": {
        "action": argparse.BooleanOptionalAction,
        "help": "match beneficiaries by company root",
    },
    "weights": {"type": parse_weights, "help": "points per criterion as a JSON object"},
    "name-column": {"help": "match innovators without ID by the name in this column"},
    "search": {
        "type": parse_search,
        "default": SearchFilters(),
        "help": "filters as a JSON object",
    },
    "sections-from": {"help": "Parquet activity labels, for searching by section"},
    "sort": {"help": "column to sort by; status and name if left out"},
    "descending": {"action": "store_true", "help": "reverse the order of --sort"},
    "page": {"type": int, "default": 0, "help": "page to show, from 0"},
    "columns": {"nargs": "+", "help": "columns to include"},
    "job": {"required": True, "choices": sorted(STREAM_JOBS), "help": "streaming job"},
    "every": {"help": "keep running, with a batch at this interval, like '1 minute'"},
    "name": {
        "required": True,
        "choices": sorted(catalog()),
        "metavar": "NAME",
        "help": "report",
    },
    "save": {"help": "also write the whole result to this new Parquet folder"},
}
MATCHING_OPTIONS = "rules beneficiaries innovators whole-companies name-column weights one-record-per-line"

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


@_register_command("enrich", f"registry out {MATCHING_OPTIONS}")
def _enrich(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify, match and score a registry."""
    paths = args.registry, args.rules, args.out, args.beneficiaries, args.innovators
    enriched_df = run_enrichment(
        spark,
        *paths,
        whole_companies=bool(args.whole_companies),
        innovator_name_hint=args.name_column,
        weights=ScoreWeights(**args.weights or {}),
        one_record_per_line=args.one_record_per_line,
    )
    return enrichment_summary(enriched_df)


@_register_command("check-lists", "lists one-record-per-line")
def _check_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report how each list file is parsed and how many of its records are dropped."""
    csv_files = read_csv_files(
        spark, args.lists, one_record_per_line=args.one_record_per_line
    )
    return csv_files.load_report().orderBy("file_name")


@_register_command("audit-lists", "lists one-record-per-line")
def _audit_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the valid IDs in every column of each list file."""
    audit_df = audit_key_columns(
        spark, args.lists, one_record_per_line=args.one_record_per_line
    )
    return audit_df.orderBy("file_name", "position")


@_register_command("ingest-lists", "lists out")
def _ingest_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest valid IDs from list files, treating each directory as one list."""
    return (
        write_table(ingest_lists(spark, args.lists), args.out).groupBy("lista").count()
    )


@_register_command("overview", "registry activities out as-of")
def _overview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the overview panels as one JSON file."""
    overview_df = run_overview(
        spark, args.registry, args.activities, args.out, args.as_of
    )
    return overview_df.select("gerado_em", "total", "total_ativas")


def _load_searchable_registry(spark: SparkSession, args: Arguments) -> DataFrame:
    registry = read_registry(spark, args.registry)
    if args.sections_from:
        return attach_section(
            registry, read_with_schema(spark, "activities", args.sections_from)
        )
    return registry


@_register_command(
    "explore", "registry search sections-from sort descending page columns"
)
def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one page of the rows that match a search."""
    order = sort_order(args.sort, args.descending) if args.sort else None
    registry = _load_searchable_registry(spark, args)
    columns = args.columns or DISPLAY_COLUMNS
    return explore_page(
        registry, args.search, order, args.page, columns=columns
    ).orderBy("position")


@_register_command("export", "registry search sections-from out columns")
def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export all rows that match a search as CSV."""
    registry = _load_searchable_registry(spark, args)
    columns = args.columns or EXPORT_COLUMNS
    return export_csv(registry, args.search, args.out, columns).groupBy().count()


@_register_command("validate", "registry out")
def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the rows that would fail matching, classification or scoring."""
    return (
        registry_jobs.run_validation(spark, args.registry, args.out)
        .groupBy("reasons")
        .count()
    )


@_register_command("build", "tables out quarantine")
def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a registry from raw filings, debts, lists and partners."""
    sources = registry_jobs.RawSources.in_folder(args.tables)
    return registry_totals(
        registry_jobs.run_build(spark, sources, args.out, args.quarantine)
    )


@_register_command("release", "tables out as-of")
def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build, enrich and summarize a registry in a single run; rerun to resume."""
    return run_release(
        spark, ReleaseSources.in_folder(args.tables), args.out, args.as_of
    )


@_register_command("refresh-markers", "registry entries out")
def _refresh_markers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh a registry's marker columns from the current register lists."""
    paths = args.registry, args.entries, args.out
    return marker_counts(registry_jobs.run_marker_refresh(spark, *paths))


@_register_command("refresh-debt", "registry entries out")
def _refresh_debt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh a registry's debt columns from the current release."""
    paths = args.registry, args.entries, args.out
    return registry_jobs.run_debt_refresh(spark, *paths).groupBy("flag_pgfn").count()


@_register_command("publish", "registry table release")
def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a registry as the live version of a versioned table."""
    table = VersionedTable(spark, args.table)
    table.publish(read_registry(spark, args.registry), args.release)
    return registry_totals(table.live())


@_register_command("republish", f"table release {MATCHING_OPTIONS}")
def _republish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Re-enrich the live version, reusing its stored settings unless overridden."""
    table = VersionedTable(spark, args.table)
    settings = Settings.of(table.live()).but(name_column=args.name_column)
    paths = args.beneficiaries, args.innovators
    republish(
        table,
        args.release,
        load_rules(spark, args.rules),
        Lists.from_downloads(
            spark, *paths, settings.name_column, args.one_record_per_line
        ),
        whole_companies=args.whole_companies,
        name_column=args.name_column,
        weights=replace(settings.weights, **args.weights) if args.weights else None,
    )
    return enrichment_summary(table.live())


@_register_command(
    "upsert", "table release filings quarantine municipalities legal-forms"
)
def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert filings into the live version."""
    table = VersionedTable(spark, args.table)
    filings = read_with_schema(spark, "filings", args.filings)
    municipalities = read_with_schema(spark, "municipalities", args.municipalities)
    legal_forms = read_with_schema(spark, "legal_forms", args.legal_forms)
    merged_df = registry_jobs.run_upsert(
        table, filings, args.release, args.quarantine, municipalities, legal_forms
    )
    return merged_df.groupBy("action").count()


@_register_command("date-closings", "registry filings out")
def _compute_closing_dates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge filings into a registry and compute the date each establishment became inactive."""
    closing_dates = registry_jobs.run_closing_dates(
        spark, args.registry, args.filings, args.out
    )
    return closing_dates.groupBy("situacao").count()


@_register_command("stream", "job tables out every")
def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume a streaming job."""
    return STREAM_JOBS[args.job](spark, args.tables, args.out, args.every).result()


@_register_command("report", "name tables save")
def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined report on a directory of input tables."""
    report_df = catalog()[args.name](spark, args.tables)
    return write_table(report_df, args.save) if args.save else report_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmscope", description="Business-registry analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    report_parser = subparsers.choices["report"]
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}: {report.__doc__}" for name, report in catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        args.run(spark, args).show(PAGE_SIZE, truncate=60)
    except (AnalysisException, OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {str(error).partition(os.linesep)[0]}\n")
