"""Test model accuracy on a holdout set of companies."""

import re
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, substring, upper, when

from firmscope.domain import ACTIVE
from firmscope.functions.identifiers import valid_id
from firmscope.models.propensity import (
    score_beneficiary_lookalikes,
    predict_actual_profit,
)
from firmscope.models.revenue import estimate_revenue
from firmscope.models.sections import predict_sections
from firmscope.models.segments import segment_establishments
from firmscope.queries import models
from firmscope.queries.inputs import SNAPSHOT_DATE, Inputs
from tests.support import collect_multiset, collect_by_key, make_id, physical_plan


@pytest.fixture
def inputs(spark, generated):
    return Inputs(spark, generated)


def is_holdout_company():
    return substring(valid_id(), 8, 1).isin("0", "1")


def compute_holdout_auc(df, score_col):
    holdout_pdf = df.where("held_out AND label IS NOT NULL").toPandas()
    ranks = holdout_pdf[score_col].rank()
    is_positive = holdout_pdf.label.astype(bool)
    assert min(is_positive.sum(), (~is_positive).sum()) >= 30
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_same_scores(left_df, right_df, score_col):
    assert collect_by_key(left_df, "cnpj", score_col) == collect_by_key(
        right_df, "cnpj", score_col
    )


def test_predicts_high_revenue_without_label_leakage(inputs):
    predictions = predict_actual_profit(inputs.registry, inputs["revenues"])
    assert compute_holdout_auc(predictions, "probability") >= 0.85
    masked_predictions = predict_actual_profit(
        inputs.registry, inputs["revenues"].where(~is_holdout_company())
    )
    assert_same_scores(predictions, masked_predictions, "probability")


def test_identifies_beneficiaries_without_label_leakage(inputs):
    entries = inputs["list_entries"]
    rules = inputs["sector_rules"]
    predictions = score_beneficiary_lookalikes(inputs.registry, entries, rules)
    assert compute_holdout_auc(predictions, "propensity") >= 0.72
    masked_entries = entries.where((col("lista") != "MCTI") | ~is_holdout_company())
    masked_predictions = score_beneficiary_lookalikes(
        inputs.registry, masked_entries, rules
    )
    assert_same_scores(predictions, masked_predictions, "propensity")


def test_estimates_revenue_without_label_leakage(inputs):
    predictions = estimate_revenue(inputs.registry, inputs["revenues"])
    pdf = predictions.dropna().toPandas()
    log_revenue = np.log(pdf.receita_anual.astype(float))
    is_holdout = pdf.held_out
    model_mse = ((np.log(pdf.estimate) - log_revenue)[is_holdout] ** 2).mean()
    baseline_mse = (
        (log_revenue[~is_holdout].mean() - log_revenue[is_holdout]) ** 2
    ).mean()
    assert np.sqrt(model_mse / baseline_mse) <= 0.75
    masked_predictions = estimate_revenue(
        inputs.registry, inputs["revenues"].where(~is_holdout_company())
    )
    assert_same_scores(predictions, masked_predictions, "estimate")


def test_predicts_sections_without_label_leakage(inputs):
    predictions = predict_sections(inputs.registry, inputs["activities"])
    pdf = predictions.dropna(subset="secao").toPandas()
    holdout_pdf = pdf[pdf.held_out]
    majority_class = pdf[~pdf.held_out].secao.mode()[0]
    assert (holdout_pdf.predicted_secao == holdout_pdf.secao).mean() >= (
        holdout_pdf.secao == majority_class
    ).mean() + 0.2
    masked_code = when(~is_holdout_company(), col("cnae_principal"))
    reformatted_name = concat(upper("razao_social"), lit(" "))
    masked_registry = inputs.registry.withColumns(
        {"cnae_principal": masked_code, "razao_social": reformatted_name}
    )
    masked_predictions = predict_sections(masked_registry, inputs["activities"])
    assert collect_multiset(
        masked_predictions, "cnpj", "predicted_secao"
    ) == collect_multiset(predictions, "cnpj", "predicted_secao")


def test_section_scoring_limits_rows_per_task(inputs, configure, monkeypatch):
    expected = collect_multiset(predict_sections(inputs.registry, inputs["activities"]))
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("firmscope.models.sections.ROWS_PER_TASK", 100, raising=False)
    predictions = predict_sections(inputs.registry, inputs["activities"])
    plan = physical_plan(predictions)
    exchange_match = re.search(
        r"partial_sum.*\n.*Exchange hashpartitioning\(name#\d+, (\d+)\)", plan
    )
    assert exchange_match and int(exchange_match[1]) >= expected.total() / 100
    assert re.search(r"ShuffledHashJoin .*Inner, BuildRight", plan)
    assert collect_multiset(predictions) == expected


def test_segments_are_compact(inputs):
    pdf = models.segment_establishments(inputs.spark, inputs.folder).toPandas()
    pdf["age"] = (
        pd.Timestamp(SNAPSHOT_DATE) - pd.to_datetime(pdf.data_abertura)
    ).dt.days
    raw_features = pdf[["capital_social", "divida", "qtd_socios", "age"]].astype(float)
    features = np.log1p(raw_features.fillna(0).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == list(range(8))
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    table, caplog, distinct
):
    capitals = [0] * 500 + [10**9, 1000, 1001, 1002, 1003, 1004, 1005][: distinct - 1]
    rows = (
        {"situacao": ACTIVE, "capital_social": Decimal(capital)} for capital in capitals
    )
    segmented = segment_establishments(table("establishments", *rows), date(2026, 1, 1))
    actual = collect_by_key(segmented.distinct(), "segment", "capital_social")
    assert actual == dict(enumerate(sorted(set(capitals))))
    assert (f"only {distinct} of 8 segments could be filled" in caplog.text) == (
        distinct < 8
    )


@pytest.mark.parametrize(
    ("report", "is_sound"),
    [
        (models.predict_actual_profit, "probability BETWEEN 0 AND 1"),
        (
            models.beneficiary_lookalikes,
            "propensity BETWEEN 0 AND 1 AND label IS NOT NULL",
        ),
        (models.estimate_revenue, "estimate BETWEEN 0.001 AND 1e17"),
        (models.predict_section_from_name, "predicted_secao IN ('A', 'C', 'F', 'H')"),
        (models.segment_establishments, "segment BETWEEN 0 AND 7"),
    ],
)
def test_every_edge_case_row_gets_a_valid_prediction(spark, awkward, report, is_sound):
    assert set(
        collect_multiset(report(spark, awkward).selectExpr(f"{is_sound} AS sound"))
    ) == {(True,)}


@pytest.mark.parametrize("amounts", [[], [100], [100, 200]])
def test_falls_back_to_constant_estimate_with_too_few_labels(table, amounts):
    registry = table(
        "establishments", *({"cnpj": make_id(company)} for company in range(5))
    )
    revenue_rows = (
        {"cnpj": make_id(2 + i), "receita_anual": Decimal(amount)}
        for i, amount in enumerate(amounts)
    )
    revenues = table("revenues", *revenue_rows)
    ((probability,),) = collect_multiset(
        predict_actual_profit(registry, revenues), "probability"
    )
    ((estimate,),) = collect_multiset(estimate_revenue(registry, revenues), "estimate")
    assert 0 < probability <= 0.5 and 0 < estimate < 200
