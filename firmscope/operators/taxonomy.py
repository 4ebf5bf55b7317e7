"""Classification of establishments by the R&D intensity of their sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from firmscope.domain import HIGH, MEDIUM
from firmscope.functions.columns import any_of
from firmscope.functions.conditions import is_active, is_normal_regime
from firmscope.functions.identifiers import activity_class, activity_division
from firmscope.functions.text import normalize_keyword, trim_whitespace
from firmscope.operators.joins import lookup

RULE_KEY = ["nivel", "tipo", "codigo"]

# The (level, kind) pairs supported by classification.
RULE_KINDS = (("alta", "divisao"), ("alta", "classe"), ("media", "divisao"))


def taxonomy_rules(taxonomy: DataFrame) -> DataFrame:
    """Normalize a manually maintained taxonomy and return its distinct valid rules."""
    return _normalize_rules(taxonomy).filter(_is_usable()).distinct()


def ignored_rules(taxonomy: DataFrame) -> DataFrame:
    """Return the distinct rules ignored because of an unsupported level or kind, or a blank code."""
    return _normalize_rules(taxonomy).filter(~_is_usable()).distinct()


def rule_counts(taxonomy: DataFrame) -> DataFrame:
    """Count the valid rules of each kind (e.g. 'alta/divisao') as ``n``, including zero counts."""
    counts = {"/".join(kind): count_if(_is_kind(*kind)) for kind in RULE_KINDS}
    totals = taxonomy_rules(taxonomy).agg(
        *(n.alias(name) for name, n in counts.items())
    )
    return totals.unpivot([], list(counts), "name", "n")


def classify_rd_intensity(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``pd_nivel``: 'Alta' for a high-intensity class or division, 'Media' for a medium division.

    ``rules`` may be a raw taxonomy. Rules are aggregated per division, so a single join handles
    both class and division rules.
    """
    is_class = col("tipo") == "classe"
    division = when(is_class, activity_division("codigo")).otherwise(col("codigo"))
    per_division = (
        _normalize_rules(rules)
        .filter(_is_usable())
        .groupBy(division.alias("division"))
        .agg(
            collect_set(when(is_class, col("codigo"))).alias("_high_classes"),
            bool_or(_is_kind("alta", "divisao")).alias("_high"),
            bool_or(_is_kind("media", "divisao")).alias("_medium"),
        )
    )
    is_high = col("_high") | array_contains("_high_classes", activity_class())
    return (
        lookup(df, activity_division(), per_division, on="division")
        .withColumn("pd_nivel", when(is_high, HIGH).when(col("_medium"), MEDIUM))
        .drop("_high_classes", "_high", "_medium")
    )


def rule_impact(registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Report the active Normal-regime rows each rule matches and the effect of removing only it.

    ``n_lowered`` rows would be downgraded from 'Alta' to 'Media'; ``n_lost`` would be unclassified.
    """
    rules = taxonomy_rules(taxonomy)
    class_counts = (
        registry.filter(is_active() & is_normal_regime())
        .groupBy(activity_class().alias("class"))
        .agg(count("*").alias("n"))
        .withColumns({"classe": col("class"), "divisao": activity_division("class")})
        .unpivot(["class", "n"], ["classe", "divisao"], "tipo", "codigo")
    )
    is_high = col("nivel") == "alta"
    class_window = Window.partitionBy("class")
    matches = class_counts.join(rules, ["tipo", "codigo"]).withColumns(
        {
            "only_rule": count("*").over(class_window) == 1,
            "only_high_rule": is_high & (count_if(is_high).over(class_window) == 1),
        }
    )
    is_downgraded = col("only_high_rule") & ~col("only_rule")
    impact = matches.groupBy(RULE_KEY).agg(
        F.sum("n").alias("n_matched"),
        F.sum(when(is_downgraded, col("n"))).alias("n_lowered"),
        F.sum(when(col("only_rule"), col("n"))).alias("n_lost"),
    )
    return rules.join(impact, RULE_KEY, "left").fillna(0)


def _normalize_rules(taxonomy: DataFrame) -> DataFrame:
    code = trim_whitespace(coalesce("codigo", lit("")))
    return taxonomy.select(
        normalize_keyword("nivel"), normalize_keyword("tipo"), code
    ).toDF(*RULE_KEY)


def _is_kind(level: str, kind: str) -> Column:
    return (col("nivel") == level) & (col("tipo") == kind)


def _is_usable() -> Column:
    return any_of(_is_kind(*kind) for kind in RULE_KINDS) & (col("codigo") != "")
