"""Tests for secret detection. All keys, tokens and hashes are synthetic."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit

from firmscope.llm.forest import train_forest
from firmscope.llm.secrets import (
    classify_candidates,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import collect_multiset, physical_plan


def generate_labelled_texts(seed, count):
    """Yield (doc_id, text, lang, path) rows: secrets for odd IDs, hard negatives for even IDs."""
    rng = random.Random(seed)
    for doc_id in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 41))
        )
        digest = f"{rng.getrandbits(128):032x}"
        words = generate_text(f"{seed}{doc_id}", 10).split()
        secrets = [(f'token = "{digest}"', "app/.env"), (key, "app/main.py")]
        hard_negatives = [
            (f'checksum = "{digest}"', "app/.env"),
            (f'token = "{digest}"', "tests/fixtures.py"),
            (f'token = "{"_".join(words[1:7])}"', "app/.env"),
            ("".join(words[1:9]), "app/main.py"),
        ]
        snippet, path = rng.choice(secrets if doc_id % 2 else hard_negatives)
        yield doc_id, " ".join([*words[:5], snippet, *words[5:]]), None, path


@pytest.fixture(scope="module")
def findings(documents):
    candidates_df = find_candidates(documents(generate_labelled_texts("training", 800)))
    return candidates_df.withColumn("is_secret", col("doc_id") % 2 == 1)


@pytest.fixture(scope="module")
def model(findings):
    return fit_secret_model(findings)


def test_context_path_and_lexical_features_filter_false_positives(documents, model):
    secrets_df = scan_secrets(documents(generate_labelled_texts("unseen", 300)), model)
    misclassified_ids = {row.doc_id for row in secrets_df.collect()} ^ set(
        range(1, 300, 2)
    )
    assert len(misclassified_ids) <= 3
    assert not re.search("Python|Arrow|Pandas|UDF", physical_plan(secrets_df))


def test_candidates_include_character_offsets_and_context(documents):
    name = "aws_secret_access_key"
    value = "Zm9vYmFy/YmF6+cXV4MTIzNDU2Nzg5MA=="
    text = f"é\N{GRINNING FACE} {name}={value}\nsee https://a.example, pwd: 'hunter2' ({value} x"
    rows = sorted(find_candidates(documents([(1, text, None, "notes")] * 2)).collect())
    assert [row.candidate for row in rows] == [name, value, "hunter2", value]
    for row in rows:
        assert text[row.start :].startswith(row.candidate + row.after) and row.after
        assert text[: row.start].endswith(row.before) and row.before
    assert rows[1].before == f"{name}="


def test_finding_masks_secret_value(documents, model):
    key = "q7XbP2mZk9RtW4vLc8NdY3hJ"
    docs = documents([(None, f"{LONG_TEXT} {key}", None, "app/main.py")])
    (row,) = scan_secrets(docs, model).collect()
    digest = sha256(key.encode()).hexdigest()
    assert row[:6] == (None, "app/main.py", len(LONG_TEXT) + 1, 24, "q7Xb****", digest)


def test_handles_very_long_candidate_and_many_candidates_per_document(documents, model):
    docs = documents([(1, "aB3" * 70_000), (2, "key=abcdef " * 5000)])
    classified_df = classify_candidates(find_candidates(docs), model).where(
        "probability BETWEEN 0 AND 1"
    )
    assert collect_multiset(classified_df, "doc_id") == {(1,): 1, (2,): 5000}


def test_handles_edge_case_rows(odd_docs, documents, model):
    assert (
        scan_secrets(odd_docs, model).count()
        == scan_secrets(documents([]), model).count()
        == 0
    )
    null_columns = {
        name: lit(None).cast("string")
        for name in ("path", "before", "after", "is_secret")
    }
    candidates_df = odd_docs.withColumns(
        {**null_columns, "candidate": left("text", lit(30))}
    )
    classified_df = classify_candidates(candidates_df, model).where(
        "is_secret IS NOT NULL"
    )
    assert classified_df.columns == [*candidates_df.columns, "probability"]
    assert classified_df.count() == odd_docs.count()


@pytest.mark.parametrize(
    ("kept", "outcome"), [("false", True), ("NOT is_secret", False)]
)
def test_empty_or_single_class_training_set_gives_constant_prediction(
    findings, kept, outcome
):
    classified_df = classify_candidates(
        findings, fit_secret_model(findings.where(kept))
    )
    assert set(collect_multiset(classified_df, "is_secret")) == {(outcome,)}


def test_sql_forest_matches_mllib_probabilities(spark):
    training_df = spark.range(400, numPartitions=1).selectExpr(
        "array(sin(id), cos(id * 3), id % 7) AS features",
        "sin(id) + cos(id * id) > 0.2 AS label",
    )
    vectors_df = training_df.select(
        "*", array_to_vector("features").alias("x"), expr("int(label) AS y")
    )
    classifier = RandomForestClassifier(
        featuresCol="x", labelCol="y", numTrees=5, maxDepth=4, seed=1
    )
    expected_df = (
        classifier.setFeatureSubsetStrategy("onethird")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    sql_probability = train_forest(training_df, trees=5, depth=4).probability(
        "features"
    )
    assert (
        expected_df.agg(
            F.max(F.abs(sql_probability - vector_to_array("probability")[1]))
        ).first()[0]
        < 1e-12
    )
