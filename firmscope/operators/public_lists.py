"""Coverage, overlap and year-over-year turnover of the public lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    sort_array,
    when,
)

from firmscope.functions.columns import is_true, sum_or_zero
from firmscope.functions.identifiers import company_root, valid_id
from firmscope.operators.cleaning import distinct_valid_ids, filter_valid_ids
from firmscope.operators.joins import flag_members


def lists_by_id(entries: DataFrame) -> DataFrame:
    """Collect the names of the lists containing each valid ID into the sorted array ``listas``."""
    list_names = sort_array(collect_set("lista")).alias("listas")
    return filter_valid_ids(entries).groupBy("cnpj").agg(list_names)


def list_coverage(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each list's IDs that match the registry exactly, by company root only, or not at all."""
    registry_ids = filter_valid_ids(registry.select("cnpj"))
    entry_counts = entries.groupBy("lista", valid_id().alias("cnpj")).count()
    with_id_match = flag_members(entry_counts, "cnpj", {"by_id": registry_ids})
    flagged_df = flag_members(
        with_id_match, company_root(), {"by_root": registry_ids.select(company_root())}
    )
    has_valid_id = col("cnpj").isNotNull()
    return flagged_df.groupBy("lista").agg(
        F.sum("count").alias("n_entries"),
        sum_or_zero(when(~has_valid_id, col("count"))).alias("n_invalid"),
        count("cnpj").alias("n_ids"),
        count_if("by_id").alias("n_by_id"),
        count_if(col("by_root") & ~col("by_id")).alias("n_by_root_only"),
        count_if(has_valid_id & ~col("by_root")).alias("n_outside"),
    )


def list_overlap(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the number of shared registry IDs and the Jaccard similarity for each pair of lists.

    IDs are pre-aggregated by combination of lists, so the number of exploded pairs depends on
    the lists rather than on the number of IDs.
    """
    memberships = lists_by_id(entries).join(
        distinct_valid_ids(registry), "cnpj", "left_semi"
    )
    exploded_df = (
        memberships.groupBy("listas")
        .count()
        .select("*", explode("listas").alias("lista_a"))
    )
    pair_counts = (
        exploded_df.withColumn("lista_b", explode("listas"))
        .groupBy("lista_a", "lista_b")
        .agg(F.sum("count").alias("n_both"))
    )
    # A list's largest intersection is with itself, so the maximum is its size.
    size_a, size_b = (
        F.max("n_both").over(Window.partitionBy(c)) for c in ("lista_a", "lista_b")
    )
    jaccard = col("n_both") / (size_a + size_b - col("n_both"))
    return pair_counts.withColumn("jaccard", jaccard).filter("lista_a < lista_b")


def yearly_turnover(entries: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned companies for each reported year of a list."""
    company_years = (
        filter_valid_ids(entries.filter("ano IS NOT NULL"))
        .select(company_root().alias("root"), "ano")
        .distinct()
    )
    year = col("ano").cast("long")
    year_gap = year - lag("ano").over(Window.partitionBy("root").orderBy("ano"))
    yearly_counts = (
        company_years.withColumn("gap", year_gap)
        .groupBy("ano")
        .agg(
            count("*").alias("n_companies"),
            count_if(col("gap").isNull()).alias("n_first"),
            count_if(col("gap") == 1).alias("n_stayed"),
            count_if(col("gap") > 1).alias("n_returned"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per year.
    year_window = Window.orderBy("ano")
    is_consecutive = is_true(year - lag("ano").over(year_window) == 1)
    n_dropped = lag("n_companies").over(year_window) - col("n_stayed")
    return yearly_counts.withColumn(
        "n_dropped", when(is_consecutive, n_dropped).otherwise(0)
    )
