"""Tests for the rule ensemble on held-out documents and synthetic data labelled by a known rule."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, when

from pagetide.llm import plans
from pagetide.llm.corpus import held_out, read_table
from pagetide.llm.quality_classifier import score_documents, train_quality_classifier
from pagetide.llm.rule_ensemble import RuleEnsemble, Settings
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def points(seed):
    """Generate random features, labelled by the rule ``(a > 0.5 and b <= 0.4) or c > 0.9``."""
    features = dict(zip("abcdef", np.random.default_rng(seed).random((6, 2000))))
    return features, (
        (features["a"] > 0.5) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    ).astype(int)


def test_held_out_documents_are_classified_accurately(
    spark, sample_dir, sample_quality, capsys
):
    scored_df = plans.quality_classifier(spark, sample_dir)
    rows = as_tuples(scored_df)
    assert len(rows) == 1000
    for doc_id, is_held_out, score, predicted in rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    test_rows = [row for row in rows if row[1] and row[0] in sample_quality]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in test_rows
                    if sample_quality[row[0]] == label
                ]
            )
            > 0.9
        )
    scored_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(plans.quality_classifier(spark, str(path)) for path in (tmp_path, sample_dir))
    )


def test_sparse_model_recovers_known_rule_and_compiles_to_spark_expression(spark):
    model = RuleEnsemble.fit(*points(0), Settings(penalty=0.005))
    assert 0 < len(model.weights) == len(model.describe()) <= 25
    assert any(len(rule) > 1 for rule in model.weights)

    features, labels = points(1)
    features_df = spark.createDataFrame(pa.table(features))
    scores = (
        features_df.select(model.probability(struct(*features))).toArrow()[0].to_numpy()
    )
    log_odds = model.intercept + sum(
        weight * np.all([condition.holds(features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5) == labels) > 0.98


def test_training_rows_are_bounded_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(
        RuleEnsemble, "fit", lambda statistics, labels, settings: len(labels)
    )
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(50)] * 3
    )
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(50)], LABELS_SCHEMA
    )
    assert train_quality_classifier(docs, labels, max_training_rows=10) == 10


def test_hot_key_is_deduplicated_to_one_training_example(spark, monkeypatch):
    monkeypatch.setattr(
        RuleEnsemble, "fit", lambda statistics, *_: sorted(statistics["n_words"])
    )
    hot_key_rows = [(1, f"copy {i}") for i in range(200)]
    docs = documents(
        spark, [(doc_id, "word " * doc_id) for doc_id in range(20)] + hot_key_rows
    )
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(20)], LABELS_SCHEMA
    )
    assert train_quality_classifier(docs, labels, max_training_rows=20) == list(
        range(20)
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    rows = [(doc_id, int(doc_id in (7, 8, 10, 13))) for doc_id in range(15)]
    rows += [(None, 1), (7, None), (7, 1), (8, 5), (11, 1), (99, 0)]
    labels = with_conflicting_columns(spark.createDataFrame(rows, LABELS_SCHEMA))
    scored_rows = as_tuples(
        score_documents(odd_docs, train_quality_classifier(odd_docs, labels))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1] == scores[2] < 0.3 and scores[11] < 0.3 < scores[7]


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, rows, score
):
    model = train_quality_classifier(
        odd_docs, spark.createDataFrame(rows, LABELS_SCHEMA)
    )
    (actual,) = {row["score"] for row in score_documents(odd_docs, model).collect()}
    assert actual == pytest.approx(score)


def test_empty_input_returns_no_rows(spark, no_docs):
    model = train_quality_classifier(
        no_docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert score_documents(no_docs, model).isEmpty()
