"""Eligibility funnel that filters the registry down to potential users of the incentive.

The incentive is open to companies that are taxed on actual profit, do research and are in good
standing with the tax authority. None of this is public, so each stage uses a proxy. The result
is an estimate and does not establish legal eligibility.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from firmscope.domain import HIGH_CAPITAL, LARGE, REVENUE_LIMIT
from firmscope.functions.columns import any_of, is_true
from firmscope.functions.conditions import (
    is_active,
    is_blocking,
    is_normal_regime,
    is_research_sector,
)
from firmscope.functions.identifiers import company_root
from firmscope.operators.cleaning import (
    count_company_establishments,
    distinct_company_roots,
    filter_valid_ids,
)
from firmscope.operators.enrichment import score_eligibility
from firmscope.operators.joins import lookup, union_all
from firmscope.operators.matching import flag_registers
from firmscope.operators.ordering import add_row_numbers
from firmscope.operators.paging import SortKey, paginate
from firmscope.operators.taxonomy import classify_rd_intensity

STAGE_LABELS = (
    "All establishments",
    "Active and under the Normal regime",
    "Likely taxed on actual profit",
    "In a research-intensive sector",
    "Without blocking federal debt",
    "Not yet using the incentive",
)
SCREENED_COLUMNS = (
    "cnpj situacao regime_tributario porte capital_social cnae_principal".split()
)


@dataclass(frozen=True)
class ProfitProxy:
    """Proxy criteria for taxation on actual profit. Meeting any one criterion is sufficient."""

    revenue_limit: int = REVENUE_LIMIT
    min_capital: int = HIGH_CAPITAL
    use_size: bool = True
    financial_divisions: Sequence[str] = ("64",)

    def by_revenue(self) -> Column:
        """Return the revenue condition, which requires purchased ``receita_anual`` data."""
        return col("receita_anual") > self.revenue_limit

    def by_registry(self) -> Column:
        """Return the condition on registry columns: capital, financial sector or size class."""
        conditions = [col("capital_social") >= self.min_capital]
        conditions += [
            col("cnae_principal").startswith(code) for code in self.financial_divisions
        ]
        if self.use_size:
            conditions.append(col("porte") == LARGE)
        return any_of(conditions)


@dataclass(frozen=True)
class EvidenceSources:
    """Funnel inputs other than the registry. A missing source flags no rows."""

    taxonomy: DataFrame
    debts: DataFrame | None = None
    revenues: DataFrame | None = None
    beneficiaries: DataFrame | None = None
    innovators: DataFrame | None = None


def flag_likely_actual_profit(
    df: DataFrame, proxy: ProfitProxy = ProfitProxy()
) -> DataFrame:
    """Add a non-null ``likely_actual_profit`` flag, also using revenue if the column is present."""
    is_likely = proxy.by_registry()
    if "receita_anual" in df.columns:
        is_likely |= proxy.by_revenue()
    return df.withColumn("likely_actual_profit", is_true(is_likely))


def eligibility_funnel(
    registry: DataFrame, evidence: EvidenceSources, proxy: ProfitProxy = ProfitProxy()
) -> DataFrame:
    """Count, for each of the six stages, the registry rows that pass it and all earlier stages."""
    screened = _screen_establishments(
        registry, replace(evidence, innovators=None), proxy
    )
    stage_conditions = {2: lit(True), **_cumulative_stage_conditions(proxy)}
    return _count_stages(registry, {1: lit(True)}).unionByName(
        _count_stages(screened, stage_conditions)
    )


def prospects(
    registry: DataFrame, evidence: EvidenceSources, proxy: ProfitProxy = ProfitProxy()
) -> DataFrame:
    """Return the registry rows that pass every funnel stage, enriched and scored."""
    eligible = _screen_establishments(registry, evidence, proxy).filter(
        _cumulative_stage_conditions(proxy)[6]
    )
    return score_eligibility(eligible.drop("_high_revenue", "_blocked"))


def rank_prospects(scored: DataFrame, k: int | None = None) -> DataFrame:
    """Rank ``prospects`` for outreach, innovators first, then by score. Limit to ``k`` if given."""
    outreach_df = scored.select(
        "cnpj", "razao_social", "pd_nivel", "flag_inova", "score_lei_do_bem"
    )
    sort_keys = [
        SortKey("flag_inova", descending=True),
        SortKey("score_lei_do_bem", descending=True),
        *map(SortKey, ("cnpj", "razao_social", "pd_nivel")),
    ]
    if k is None:
        return add_row_numbers(outreach_df, [key.ordering() for key in sort_keys])
    return paginate(outreach_df, sort_keys, 0, k)


def company_potential(
    registry: DataFrame, evidence: EvidenceSources, proxy: ProfitProxy = ProfitProxy()
) -> DataFrame:
    """Return companies with at least one prospect and no establishment using the incentive."""
    companies = (
        filter_valid_ids(prospects(registry, evidence, proxy))
        .groupBy(company_root().alias("root"))
        .agg(
            count_distinct("cnpj").alias("n_prospects"),
            F.max("score_lei_do_bem").alias("best_score"),
            bool_or("flag_inova").alias("flag_inova"),
        )
    )
    if evidence.beneficiaries is not None:
        companies = companies.join(
            distinct_company_roots(evidence.beneficiaries), "root", "left_anti"
        )
    return count_company_establishments(registry).join(companies, "root")


def proxy_sensitivity(
    registry: DataFrame,
    evidence: EvidenceSources,
    capital_thresholds: Sequence[int] = (100_000, 1_000_000, 10_000_000, 100_000_000),
    proxy: ProfitProxy = ProfitProxy(),
) -> DataFrame:
    """Count stages 3 and 6 per capital threshold, with and without the size class, in one pass."""
    variants = []
    for threshold, use_size in product(capital_thresholds, (True, False)):
        conditions = _cumulative_stage_conditions(
            replace(proxy, min_capital=threshold, use_size=use_size)
        )
        variant = struct(
            lit(threshold).cast("long").alias("min_capital"),
            lit(use_size).alias("use_porte"),
            count_if(conditions[3]).alias("n_likely"),
            count_if(conditions[6]).alias("n_potential"),
        )
        variants.append(variant)
    screened = _screen_establishments(
        registry, replace(evidence, innovators=None), proxy
    )
    return screened.agg(array(variants).alias("variants")).select(inline("variants"))


def prospect_movements(
    registry: DataFrame,
    states: DataFrame,
    evidence: EvidenceSources,
    proxy: ProfitProxy = ProfitProxy(),
) -> DataFrame:
    """Return the IDs that enter or leave the final stage, given ``get_current_states`` output.

    ``stage_before`` and ``stage_after`` are the highest stage reached by any row of the ID, or 0 if
    it has no rows. Only IDs with filings are screened, and old and new rows share one evidence join.
    """
    old_rows = lookup(
        filter_valid_ids(registry), "cnpj", states.select("cnpj"), "cnpj", "left_semi"
    )
    combined = union_all(
        df.select(*SCREENED_COLUMNS, lit(is_new).alias("is_new"))
        for df, is_new in ((old_rows, False), (states, True))
    )
    later_stages_passed = sum(
        is_true(cond).cast("int")
        for cond in _cumulative_stage_conditions(proxy).values()
    )
    stage = when(_is_operating(), 2 + later_stages_passed).otherwise(1)
    version_filters = {"stage_before": ~col("is_new"), "stage_after": col("is_new")}
    stages = (
        _join_evidence(combined, replace(evidence, innovators=None), proxy)
        .groupBy("cnpj")
        .agg(
            *(
                F.max(when(cond, stage).otherwise(0)).alias(name)
                for name, cond in version_filters.items()
            )
        )
    )
    was_prospect, is_prospect = (
        col(name) == len(STAGE_LABELS) for name in version_filters
    )
    movement = when(is_prospect, "entered").otherwise("left").alias("movement")
    return stages.filter(was_prospect != is_prospect).select(
        "cnpj", movement, *version_filters
    )


def _is_operating() -> Column:
    return is_active() & is_normal_regime()


def _screen_establishments(
    registry: DataFrame, evidence: EvidenceSources, proxy: ProfitProxy
) -> DataFrame:
    """Keep the rows that pass stage 2 and add the columns required by later stages."""
    return _join_evidence(registry.filter(_is_operating()), evidence, proxy)


def _join_evidence(
    df: DataFrame, evidence: EvidenceSources, proxy: ProfitProxy
) -> DataFrame:
    """Classify R&D intensity, then add the evidence flags with a single join on ID."""
    revenues = evidence.revenues
    debts = evidence.debts
    flag_sources = {
        "flag_lei_do_bem": evidence.beneficiaries,
        "flag_inova": evidence.innovators,
        "_high_revenue": (
            None if revenues is None else revenues.filter(proxy.by_revenue())
        ),
        "_blocked": None if debts is None else debts.filter(is_blocking()),
    }
    return flag_registers(classify_rd_intensity(df, evidence.taxonomy), flag_sources)


def _cumulative_stage_conditions(proxy: ProfitProxy) -> dict[int, Column]:
    """Map each of stages 3 to 6 to the condition that a screened row passes all stages up to it."""
    conditions = [
        col("_high_revenue") | proxy.by_registry(),
        is_research_sector(),
        ~col("_blocked"),
        ~col("flag_lei_do_bem"),
    ]
    return dict(enumerate(accumulate(conditions, and_), start=3))


def _count_stages(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    stage_counts = [
        struct(
            lit(stage).alias("stage"),
            lit(STAGE_LABELS[stage - 1]).alias("label"),
            count_if(condition).alias("n"),
        )
        for stage, condition in conditions.items()
    ]
    return df.agg(array(stage_counts).alias("stages")).select(inline("stages"))
