"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from firmscope.operators.cleaning import add_match_keys
from firmscope.operators.debt import attach_debt
from firmscope.operators.enrichment import enrich_registry
from firmscope.operators.filters import filter_name, filter_status
from firmscope.operators.matching import attach_revenue, match_by_name, refresh_markers
from firmscope.plans.enrich import Lists, write_enriched
from firmscope.queries import catalog
from firmscope.queries.inputs import Inputs
from firmscope.storage.sinks import write_table
from tests.support import make_id, physical_plan, list_scratch_tables

REPORTS = catalog()

# Lower the thresholds so Spark plans the small test tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def inputs(spark, generated, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return Inputs(spark, generated)


def get_report_plan(inputs, name):
    return physical_plan(REPORTS[name](inputs.spark, inputs.folder))


@pytest.mark.parametrize(
    ("join", "hot_id"),
    [
        (
            lambda df, i: enrich_registry(df, i["sector_rules"], i["list_entries"]),
            make_id(1),
        ),
        (lambda df, i: attach_debt(df, i["debt_entries"]), make_id(1)),
        (lambda df, i: attach_revenue(df, i["revenues"]), None),
        (lambda df, i: refresh_markers(df, i["list_entries"]), "n/d"),
        (lambda df, i: match_by_name(df, i["list_entries"]), make_id(1)),
    ],
    ids=["enrichment", "debt", "revenue", "markers", "names"],
)
def test_skewed_join_key_is_distributed_across_partitions(
    inputs, configure, join, hot_id
):
    configure(LARGE_SCALE_CONF)
    is_hot = pmod(F.hash("cnpj"), lit(3)) == 0
    skewed_df = inputs.registry.withColumn(
        "cnpj", when(is_hot, hot_id).otherwise(col("cnpj"))
    )
    joined_df = join(skewed_df.repartition(16), inputs).withColumn(
        "task", spark_partition_id()
    )
    partition_ids = joined_df.toArrow()["task"].to_pandas()
    assert len(partition_ids) == inputs.registry.count()
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_small_lists_from_large_source_are_broadcast(inputs, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    tables_before = list_scratch_tables(inputs.spark)
    REPORTS["write_registry"](inputs.spark, inputs.folder)
    plan = written_plans[-1]
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert (
        "list_entries" not in plan
        and list_scratch_tables(inputs.spark) == tables_before
    )


def test_lookup_tables_of_unknown_size_are_broadcast(
    spark, inputs, written_plans, tmp_path
):
    rules = spark.createDataFrame(
        [("Alta", "divisao", "62")], ["nivel", "tipo", "codigo"]
    )
    beneficiaries = spark.createDataFrame([(make_id(1),)], ["cnpj"])
    write_enriched(inputs.registry, rules, Lists(beneficiaries), str(tmp_path / "out"))
    plan = written_plans[-1]
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("threshold", ["-1", "20k", "1g"])
def test_building_joins_triggers_no_spark_jobs(spark, inputs, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    sc = spark.sparkContext
    job_group = f"building at {threshold}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        attach_debt(inputs.registry, inputs["debt_entries"])
        refresh_markers(inputs.registry, inputs["list_entries"])
        for name in (
            "score_eligibility",
            "eligibility_funnel",
            "list_coverage",
            "match_by_name",
        ):
            get_report_plan(inputs, name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []


def test_filter_after_name_search_is_pushed_down(inputs):
    plan = physical_plan(filter_status(filter_name(inputs.registry, "aço"), "Ativa"))
    assert "EqualTo(situacao,Ativa)" in plan and plan.count("ArrowEvalPython") == 1


def test_name_search_uses_precomputed_normalized_name(inputs, tmp_path):
    stored_df = write_table(add_match_keys(inputs.registry), str(tmp_path / "registry"))
    matched_df = filter_name(stored_df, "INDÚSTRIA")
    plan = physical_plan(matched_df)
    assert "StringContains(folded_name,industria)" in plan and "Python" not in plan
    assert matched_df.count() == filter_name(inputs.registry, "industria").count() > 0


@pytest.mark.parametrize(
    "name",
    ["score_eligibility", "eligibility_funnel", "lookup_records", "list_coverage"],
)
def test_broadcast_is_not_forced_on_unbounded_tables(inputs, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_report_plan(inputs, name)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_activity", "StringStartsWith(cnae_principal,64)"),
        ("filter_regime", "In(regime_tributario"),
        ("filter_status", "In(situacao"),
        ("filter_size", "EqualTo(porte,Demais)"),
        ("filter_min_capital", "GreaterThanOrEqual(capital_social,1000000.00)"),
        ("filter_opened_since", "GreaterThanOrEqual(data_abertura,2020-01-01)"),
        ("openings_by_year", "GreaterThanOrEqual(data_abertura,1990-01-01)"),
        ("cohort_survival", "GreaterThanOrEqual(data_abertura,1990-01-01)"),
        ("filter_municipality", "In(municipio_nome"),
        ("filter_debt", "GreaterThanOrEqual(divida,100000.00)"),
        ("filter_markers", "Or(IsNull(flag_pgfn),Not(EqualTo(flag_pgfn,true)))"),
        ("niche_by_activity_and_form", "EqualTo(matriz_filial,Matriz)"),
        ("exclude_beneficiaries", "EqualTo(situacao,Ativa)"),
        ("score_distribution", "EqualTo(situacao,Ativa)"),
        ("uptake_by_place_and_sector", "EqualTo(situacao,Ativa)"),
        ("eligibility_funnel", "GreaterThan(receita_anual,78000000.00)"),
    ],
)
def test_filters_are_pushed_down_to_parquet(inputs, name, pushed):
    assert pushed in get_report_plan(inputs, name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("count_by_status", "situacao"),
        ("search_by_name", "cnpj razao_social situacao municipio_nome"),
        ("ambiguous_legal_names", "cnpj razao_social lista nome"),
        ("tax_regularity", "inscricao_id cnpj situacao_debito"),
    ],
)
def test_unused_columns_are_pruned(inputs, name, columns):
    schemas = " ".join(
        re.findall(r"ReadSchema: struct<(.*)>", get_report_plan(inputs, name))
    )
    assert set(re.findall(r"(\w+):", schemas)) == set(columns.split())


@pytest.mark.parametrize(
    "name", ["top_prospects_per_municipality", "top_debtors", "prospect_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(inputs, name):
    assert re.search(r"WindowGroupLimit .* Partial", get_report_plan(inputs, name))
