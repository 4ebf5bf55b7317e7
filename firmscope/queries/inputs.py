"""Input table readers and derived DataFrames shared across reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import (
    BENEFICIARY_LIST,
    INNOVATION_LISTS,
    LISTS_MATCHED_BY_NAME,
    PATENT_LIST,
)
from firmscope.operators.eligibility import EvidenceSources
from firmscope.operators.enrichment import enrich_registry
from firmscope.operators.matching import filter_list_entries
from firmscope.operators.taxonomy import classify_rd_intensity
from firmscope.plans.enrich import Lists, Settings
from firmscope.sources.tables import read_table
from firmscope.storage.scratch import create_scratch_dir

# As-of date of the registry snapshot.
SNAPSHOT_DATE = date(2026, 3, 31)

# Per the documented methodology, match beneficiaries by company and innovators also by name.
FALLBACK_SETTINGS = Settings(whole_companies=True, name_column="nome")


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``folder``; use ``inputs["name"]`` to read a table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def registry(self) -> DataFrame:
        """The registry snapshot."""
        return self["establishments"]

    def listed(self, *list_names: str) -> DataFrame:
        """Return the entries of the given public lists."""
        return filter_list_entries(self["list_entries"], *list_names)

    def classified(self) -> DataFrame:
        """Return the registry classified by R&D intensity."""
        return classify_rd_intensity(self.registry, self["sector_rules"])

    def enriched(self) -> DataFrame:
        """Return the registry enriched from the beneficiary and patent lists."""
        lists = self.listed(BENEFICIARY_LIST), self.listed(PATENT_LIST)
        return enrich_registry(self.registry, self["sector_rules"], *lists)

    def evidence(self) -> EvidenceSources:
        """Return the evidence sources for the eligibility funnel."""
        return EvidenceSources(
            taxonomy=self["sector_rules"],
            debts=self["debt_entries"],
            revenues=self["revenues"],
            beneficiaries=self.listed(BENEFICIARY_LIST),
            innovators=self.listed(*INNOVATION_LISTS),
        )


def strict_lists(entries: DataFrame) -> Lists:
    """Extract the beneficiary and patent lists from ``entries``."""
    return Lists(
        filter_list_entries(entries, BENEFICIARY_LIST),
        filter_list_entries(entries, PATENT_LIST),
    )


def fallback_lists(entries: DataFrame) -> Lists:
    """Extract the beneficiary list, all innovation lists and the subset that may match by name."""
    groups = [BENEFICIARY_LIST], INNOVATION_LISTS, LISTS_MATCHED_BY_NAME
    return Lists(*(filter_list_entries(entries, *list_names) for list_names in groups))


def new_output_path(spark: SparkSession, name: str) -> str:
    """Create a scratch directory and return an unused path inside it."""
    return f"{create_scratch_dir(spark)}/{name}"
