"""Reports for prioritizing prospects by municipality, sector, score and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    xxhash64,
    year,
)

from firmscope.domain import REVENUE_LIMIT
from firmscope.functions.conditions import is_active, is_candidate, is_research_sector
from firmscope.functions.identifiers import activity_division, company_root, valid_id
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.crosstabs import aggregate_with_margins
from firmscope.operators.matching import attach_section
from firmscope.operators.ordering import top_k_per_group

SCORE = "score_lei_do_bem"


def top_prospects_per_municipality(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Return each municipality's ``k`` highest-scoring active IDs that do not use the incentive."""
    max_scores = (
        filter_valid_ids(_scored_active(enriched))
        .groupBy("municipio_nome", "cnpj")
        .agg(F.max(SCORE).alias(SCORE))
    )
    ranked = top_k_per_group(
        max_scores, ["municipio_nome"], [desc(SCORE), asc("cnpj")], k
    )
    return ranked.select("municipio_nome", "position", "cnpj", SCORE)


def score_distribution(enriched: DataFrame) -> DataFrame:
    """Count the active rows and companies at or above each score threshold.

    Each company is counted only at its highest score, so distinct counts are additive like rows.
    """
    per_company = (
        _scored_active(enriched)
        .groupBy(company_root(valid_id()).alias("root"), SCORE)
        .count()
    )
    is_best = col(SCORE) == F.max(SCORE).over(Window.partitionBy("root"))
    per_score = (
        per_company.withColumn("is_best", is_best & col("root").isNotNull())
        .groupBy(SCORE)
        .agg(F.sum("count").alias("n"), count_if("is_best").alias("companies"))
    )
    # An unpartitioned window is safe here because there is only one row per score.
    cumulative_window = Window.orderBy(desc(SCORE))
    return per_score.select(
        SCORE,
        "n",
        F.sum("n").over(cumulative_window).alias("n_at_least"),
        F.sum("companies").over(cumulative_window).alias("companies_at_least"),
    )


def uptake_by_place_and_sector(enriched: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute candidates, beneficiaries and uptake by municipality and section, with marginal totals."""
    counts = aggregate_with_margins(
        attach_section(enriched.filter(is_candidate()), activities),
        {"municipio": "municipio_nome", "secao": "secao"},
        count("*").alias("candidatas"),
        count_if("flag_lei_do_bem").alias("ja_usam"),
    )
    candidate_count = col("candidatas")
    beneficiary_count = col("ja_usam")
    return counts.withColumns(
        {
            "potenciais": candidate_count - beneficiary_count,
            "uptake": beneficiary_count / candidate_count,
        }
    )


def annual_potential(
    classified: DataFrame,
    revenues: DataFrame,
    beneficiaries: DataFrame,
    revenue_limit: int = REVENUE_LIMIT,
) -> DataFrame:
    """Return research-sector IDs above the revenue limit per reported year, with a ``used`` flag.

    A revenue figure is valid from its year until the ID's next figure. Periods at or below the
    limit are dropped before the rest are exploded into the small set of reported years.
    """
    reported_years = beneficiaries.agg(collect_set("ano")).scalar()
    next_year = lead("ano_receita").over(
        Window.partitionBy("cnpj").orderBy("ano_receita")
    )
    revenue_periods = (
        filter_valid_ids(revenues.dropna(subset=["ano", "receita_anual"]))
        .groupBy("cnpj", col("ano").alias("ano_receita"))
        .agg(F.max("receita_anual").alias("receita_anual"))
        .withColumn("superseded", next_year)
        .filter(col("receita_anual") > revenue_limit)
    )
    opening_years = (
        filter_valid_ids(classified.filter(is_research_sector()))
        .groupBy("cnpj")
        .agg(year(F.min("data_abertura")).alias("opened"))
    )
    incentive_usage = (
        filter_valid_ids(beneficiaries)
        .select("cnpj", "ano", lit(True).alias("used"))
        .distinct()
    )
    return (
        revenue_periods.join(opening_years, "cnpj")
        .withColumn("years", reported_years)
        .withColumn("ano", explode("years"))
        .filter(
            "ano >= opened AND ano >= ano_receita AND (superseded IS NULL OR ano < superseded)"
        )
        .join(incentive_usage, ["cnpj", "ano"], "left")
        .select("ano", "cnpj", "ano_receita", "receita_anual", "used")
        .fillna({"used": False})
    )


def review_sample(
    classified: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` candidate IDs from each activity division for manual review.

    The IDs with the smallest hashes are selected, so sampling is uniform and deterministic.
    """
    candidates = (
        filter_valid_ids(classified.filter(is_candidate()))
        .select(activity_division().alias("divisao"), "cnpj")
        .distinct()
    )
    stratum_sizes = candidates.groupBy("divisao").agg(count("*").alias("stratum_size"))
    hash_order = [xxhash64(lit(seed), "divisao", "cnpj"), col("cnpj")]
    sample = top_k_per_group(candidates, ["divisao"], hash_order, sample_size).drop(
        "position"
    )
    return sample.join(stratum_sizes, "divisao")


def _scored_active(enriched: DataFrame) -> DataFrame:
    return enriched.filter(is_active() & col(SCORE).isNotNull())
