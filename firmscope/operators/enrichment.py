"""Score each establishment's eligibility for the R&D tax incentive (Lei do Bem)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from firmscope.domain import HIGH, HIGH_CAPITAL, LARGE, MEDIUM
from firmscope.functions.columns import is_true, money_sum, sum_or_zero
from firmscope.functions.conditions import is_active, is_candidate, is_normal_regime
from firmscope.functions.identifiers import valid_id
from firmscope.operators.joins import lookup
from firmscope.operators.matching import flag_by_name, flag_by_root, flag_registers
from firmscope.operators.taxonomy import classify_rd_intensity, rule_counts
from firmscope.sources.tables import CORE_COLUMNS

ENRICHMENT_OUTPUT_COLUMNS = (
    "pd_nivel",
    "flag_lei_do_bem",
    "flag_inova",
    "score_lei_do_bem",
)
ENRICHMENT_INPUT_COLUMNS = (*CORE_COLUMNS, "razao_social")


@dataclass(frozen=True)
class ScoreWeights:
    """Points per criterion. The defaults give scores from 0 to 100."""

    normal_regime: int = 40
    high_intensity: int = 25
    medium_intensity: int = 15
    innovation_signal: int = 20
    large: int = 15
    federal_debt: int = -10


def score_eligibility(
    df: DataFrame,
    weights: ScoreWeights = ScoreWeights(),
    high_capital: int = HIGH_CAPITAL,
) -> DataFrame:
    """Set ``score_lei_do_bem`` to the sum of the weights of the criteria met, floored at 0.

    ``df`` must already be classified and flagged. Beneficiaries get a null score because they
    already use the incentive. A criterion that evaluates to null contributes no points.
    """
    criteria = [
        (is_normal_regime(), weights.normal_regime),
        (col("pd_nivel") == HIGH, weights.high_intensity),
        (col("pd_nivel") == MEDIUM, weights.medium_intensity),
        (col("flag_inova"), weights.innovation_signal),
        (
            (col("porte") == LARGE) | (col("capital_social") >= high_capital),
            weights.large,
        ),
        (col("flag_pgfn"), weights.federal_debt),
    ]
    raw_score = sum(
        when(condition, points).otherwise(0) for condition, points in criteria
    )
    score = when(~is_true("flag_lei_do_bem"), greatest(raw_score, lit(0)))
    return df.withColumn("score_lei_do_bem", score)


def enrich_registry(
    df: DataFrame,
    rules: DataFrame,
    beneficiaries: DataFrame | None = None,
    innovators: DataFrame | None = None,
    *,
    whole_companies: bool = False,
    named_innovators: DataFrame | None = None,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Append ``ENRICHMENT_OUTPUT_COLUMNS`` to every row, replacing any from a previous run.

    Lists match on the full ID, and an omitted list flags no rows. Two looser matches are
    optional. With ``whole_companies``, one listed establishment makes its whole company a
    beneficiary. Entries of ``named_innovators`` that lack a valid ID match by legal name.
    """
    by_root = whole_companies and beneficiaries is not None
    id_lists = {
        "flag_lei_do_bem": None if by_root else beneficiaries,
        "flag_inova": innovators,
    }
    flagged = flag_registers(
        classify_rd_intensity(df.drop(*ENRICHMENT_OUTPUT_COLUMNS), rules), id_lists
    )
    if by_root:
        flagged = flag_by_root(flagged, beneficiaries, "flag_lei_do_bem")
    if named_innovators is not None:
        flagged = (
            flag_by_name(flagged, named_innovators, "_named")
            .withColumn("flag_inova", col("flag_inova") | col("_named"))
            .drop("_named")
        )
    return score_eligibility(flagged, weights)


def enrichment_summary(enriched: DataFrame) -> DataFrame:
    """Return one row of counts: total, in an R&D sector, beneficiaries and potential users."""
    return enriched.agg(count("*").alias("total"), *_uptake_counts())


def release_summary(enriched: DataFrame) -> DataFrame:
    """Return one row of control totals for comparing registry releases."""
    return enriched.agg(
        count("*").alias("total"),
        count_if(is_active()).alias("total_ativas"),
        *_uptake_counts(),
        sum_or_zero("score_lei_do_bem").alias("score_total"),
        count_if("flag_pgfn").alias("cnpjs_com_divida"),
        money_sum("divida").alias("divida_total"),
    )


def release_changes(live: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare a republished registry with its backup, adding ``previous_score`` and ``change``.

    ``change`` is 'new_user' for a new beneficiary, else 'new_signal' for a new innovator. There
    is no primary key, so the join key is ``ENRICHMENT_INPUT_COLUMNS``: rows with the same inputs
    have the same enrichment results.
    """
    join_key = struct(*ENRICHMENT_INPUT_COLUMNS)
    previous_results = backup.groupBy(join_key.alias("row")).agg(
        F.max("score_lei_do_bem").alias("previous_score"),
        bool_or("flag_lei_do_bem").alias("_was_user"),
        bool_or("flag_inova").alias("_had_signal"),
    )
    change = when(col("flag_lei_do_bem") & ~is_true("_was_user"), "new_user").when(
        col("flag_inova") & ~is_true("_had_signal"), "new_signal"
    )
    joined = lookup(live, join_key, previous_results, on="row")
    return joined.withColumn("change", change).drop("_was_user", "_had_signal")


def input_summary(taxonomy: DataFrame, entries: DataFrame) -> DataFrame:
    """Count usable rules per kind and distinct valid IDs per list, as a pre-run check."""
    list_counts = entries.groupBy(col("lista").alias("name")).agg(
        count_distinct(valid_id()).alias("n")
    )
    rule_summary = rule_counts(taxonomy).select(lit("rule").alias("kind"), "*")
    return rule_summary.unionByName(list_counts.withColumn("kind", lit("list")))


def _uptake_counts() -> list[Column]:
    return [
        count("pd_nivel").alias("com_pd"),
        count_if("flag_lei_do_bem").alias("ja_usam"),
        count_if(is_candidate() & ~col("flag_lei_do_bem")).alias("potenciais"),
    ]
