"""The enrichment job: classify, match and score a registry, and publish the result."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmscope.operators.cleaning import distinct_valid_ids, filter_invalid_ids
from firmscope.operators.enrichment import ScoreWeights, enrich_registry, input_summary
from firmscope.operators.joins import create_empty_df, union_all
from firmscope.operators.taxonomy import RULE_KEY, ignored_rules
from firmscope.sources.id_lists import Paths, normalize_paths, read_csv_files
from firmscope.sources.tables import read_registry
from firmscope.sources.taxonomy import read_taxonomy, standard_taxonomy
from firmscope.storage.files import validate_output_path
from firmscope.storage.provenance import fingerprint
from firmscope.storage.scratch import workspace
from firmscope.storage.sinks import write_table
from firmscope.storage.versions import VersionedTable

logger = logging.getLogger(__name__)

MAX_RULES_IN_WARNING = 20
SCORE = "score_lei_do_bem"


@dataclass(frozen=True)
class Settings:
    """Matching and scoring settings, stored in the metadata of the registry's score column.

    ``whole_companies`` matches beneficiaries by company root. ``name_column`` identifies the legal
    name column in the innovator lists; when it is set, entries without a valid ID match by name.
    """

    whole_companies: bool = False
    name_column: str = ""
    weights: ScoreWeights = ScoreWeights()

    @classmethod
    def of(cls, registry: DataFrame) -> "Settings":
        """Read the settings from a registry's column metadata, falling back to the defaults."""
        metadata = registry.schema[SCORE].metadata if SCORE in registry.columns else {}
        metadata = metadata.get("settings", {})
        return cls(
            **{**metadata, "weights": ScoreWeights(**metadata.get("weights", {}))}
        )

    def but(self, **overrides: object) -> "Settings":
        """Return a copy with the overrides applied, ignoring ``None`` values."""
        return replace(
            self, **{key: val for key, val in overrides.items() if val is not None}
        )


@dataclass(frozen=True)
class Lists:
    """The list entries to match against. All fields are optional.

    Fallback matching by name uses ``named_innovators`` if provided, otherwise ``innovators``.
    """

    beneficiaries: DataFrame | None = None
    innovators: DataFrame | None = None
    named_innovators: DataFrame | None = None

    @classmethod
    def from_downloads(
        cls,
        spark: SparkSession,
        beneficiary_paths: Paths,
        innovator_paths: Paths,
        name_column: str = "",
        one_record_per_line: bool = False,
    ) -> "Lists":
        """Read each list from any number of CSV files or folders in any layout."""

        def read_entries(paths: Paths, name_hint: str | None) -> DataFrame | None:
            if not paths:
                return None
            return read_csv_files(
                spark, paths, "cnpj", name_hint, one_record_per_line
            ).entries()

        return cls(
            read_entries(beneficiary_paths, None),
            read_entries(innovator_paths, name_column or None),
        )


def run_enrichment(
    spark: SparkSession,
    registry_path: str,
    rules_path: str | None,
    output_path: str,
    beneficiary_paths: Paths = None,
    innovator_paths: Paths = None,
    *,
    whole_companies: bool = False,
    innovator_name_hint: str | None = None,
    weights: ScoreWeights = ScoreWeights(),
    one_record_per_line: bool = False,
) -> DataFrame:
    """Add the four enrichment columns to a Parquet registry, write it to a new folder and return it.

    ``rules_path`` is a semicolon-delimited CSV; ``None`` selects the standard taxonomy. Each list
    is optional and accepts any number of CSV files or folders. See ``Settings`` and
    ``read_csv_files`` for the options.
    """
    inputs = (registry_path, rules_path, beneficiary_paths, innovator_paths)
    validate_output_path(
        spark,
        output_path,
        [path for paths in inputs for path in normalize_paths(paths)],
    )
    registry = read_registry(spark, registry_path)
    rules = load_rules(spark, rules_path)
    settings = Settings(whole_companies, innovator_name_hint or "", weights)
    lists = Lists.from_downloads(
        spark, *inputs[2:], settings.name_column, one_record_per_line
    )
    return write_enriched(registry, rules, lists, output_path, settings)


def write_enriched(
    registry: DataFrame,
    rules: DataFrame,
    lists: Lists,
    path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Enrich and write a registry like ``run_enrichment``, but from DataFrame inputs."""
    with _enriched(registry, rules, lists, settings) as enriched_df:
        return write_table(enriched_df, path)


def republish(
    table: VersionedTable,
    release: str,
    rules: DataFrame,
    lists: Lists = Lists(),
    *,
    whole_companies: bool | None = None,
    name_column: str | None = None,
    weights: ScoreWeights | None = None,
) -> None:
    """Re-enrich the live table and publish a new version, keeping the previous one as the backup.

    Unspecified ``Settings`` are inherited from the live table. The job is idempotent per
    ``release``, so it is safe to retry; reusing a release with other inputs raises ``ValueError``.
    """
    overrides = {
        "whole_companies": whole_companies,
        "name_column": name_column,
        "weights": weights,
    }
    input_fingerprint = fingerprint(rules, *vars(lists).values(), overrides)
    if not table.holds(release, input_fingerprint):
        live_df = read_registry(table.spark, table.path())
        with _enriched(
            live_df, rules, lists, Settings.of(live_df).but(**overrides)
        ) as enriched_df:
            table.publish(enriched_df, release, input_fingerprint)


def load_rules(spark: SparkSession, path: str | None) -> DataFrame:
    """Load the taxonomy at ``path``, warning about ignored rules, or the standard one if ``None``."""
    if path is None:
        return standard_taxonomy(spark)
    taxonomy = read_taxonomy(spark, path)
    ignored_df = ignored_rules(taxonomy)
    rule_labels = list(
        map("/".join, ignored_df.orderBy(RULE_KEY).take(MAX_RULES_IN_WARNING + 1))
    )
    if len(rule_labels) > MAX_RULES_IN_WARNING:
        rule_labels[-1] = f"and {ignored_df.count() - MAX_RULES_IN_WARNING} more"
    if rule_labels:
        logger.warning("%s has rules of no effect: %s", path, ", ".join(rule_labels))
    return taxonomy


@contextmanager
def _enriched(
    registry: DataFrame, rules: DataFrame, lists: Lists, settings: Settings
) -> Iterator[DataFrame]:
    """Yield the enriched registry, which must be written before the context exits.

    Side inputs of any size are read once and materialized for the duration of the context. This
    gives Spark accurate size statistics, so it broadcasts small lists without shuffling the registry.
    """
    list_dfs = {"beneficiaries": lists.beneficiaries, "innovators": lists.innovators}
    list_dfs = {
        name: entries for name, entries in list_dfs.items() if entries is not None
    }
    fallback_df = (
        lists.innovators if lists.named_innovators is None else lists.named_innovators
    )
    with workspace() as materialize:
        rules = materialize(rules.select(RULE_KEY))
        ids = {
            name: materialize(distinct_valid_ids(entries))
            for name, entries in list_dfs.items()
        }
        _log_inputs(rules, ids)
        if settings.name_column and fallback_df is not None:
            ids["named_innovators"] = materialize(
                filter_invalid_ids(fallback_df).select("cnpj", "nome")
            )
        options = {
            "whole_companies": settings.whole_companies,
            "weights": settings.weights,
        }
        enriched_df = enrich_registry(registry, rules, **ids, **options)
        yield enriched_df.withMetadata(SCORE, {"settings": asdict(settings)})


def _log_inputs(rules: DataFrame, ids_by_list: dict[str, DataFrame]) -> None:
    """Log the number of rules and valid IDs. Counting is skipped unless INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        tagged_dfs = [
            df.withColumn("lista", lit(name)) for name, df in ids_by_list.items()
        ]
        entries = union_all(
            [
                create_empty_df(rules.sparkSession, "cnpj string, lista string"),
                *tagged_dfs,
            ]
        )
        counts = {row.name: row.n for row in input_summary(rules, entries).collect()}
        logger.info(
            "usable rules and valid IDs: %s", dict.fromkeys(ids_by_list, 0) | counts
        )
