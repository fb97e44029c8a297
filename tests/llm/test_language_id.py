"""Tests for language identification on held-out, short, unknown-language and edge-case texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from pagetide.llm import plans, subword_model
from pagetide.llm.corpus import held_out, read_table
from pagetide.llm.language_id import (
    identify_languages,
    filter_by_language_id,
    train_language_model,
)
from pagetide.llm.subword_model import SubwordModel, SubwordHasher
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words

DOCUMENTS_WITH_LETTERS = [
    row for row in EDGE_CASE_DOCUMENTS if any(map(str.isalpha, row[1] or ""))
]


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir):
    return train_language_model(
        read_table(spark, sample_dir, "documents").filter(~held_out())
    )


@pytest.fixture(scope="module")
def unseen_rows(sample_rows):
    return [
        row for row in sample_rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]


def test_held_out_documents_are_identified_and_accepted(spark, sample_dir, unseen_rows):
    predictions = {
        row["doc_id"]: row for row in plans.language_id(spark, sample_dir).collect()
    }
    assert len(predictions) == 1000
    held_out_ids = {row["doc_id"] for row in unseen_rows}
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in unseen_rows
            ]
        )
        > 0.98
    )
    assert np.mean([row["accepted"] for row in predictions.values()]) > 0.99


def test_predictions_ignore_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn("lang", when(held_out(), "xx").otherwise(col("lang")))
    masked_df.drop("source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(plans.language_id(spark, str(path)) for path in (tmp_path, sample_dir))
    )


def test_single_word_scores_are_calibrated(sample_model, unseen_rows):
    predictions = [
        (sample_model.predict(word), row["lang"])
        for row in unseen_rows
        for word in split_words(row["text"])[20:30]
        if word.isalpha()
    ]
    scores = np.array([prediction.score for prediction, _ in predictions])
    is_correct = np.array(
        [prediction.lang_pred == lang for prediction, lang in predictions]
    )
    assert abs(scores.mean() - is_correct.mean()) < 0.08
    assert is_correct[scores > 0.95].mean() > 0.95 > is_correct[scores < 0.7].mean()


# Synthetic sentences in scripts that do not appear in the sample data.
@pytest.mark.parametrize(
    "text", ["Это совсем другой язык. " * 20, "これは別の言語で書かれた文です。" * 20]
)
def test_unknown_language_gets_known_label_but_is_rejected(sample_model, text):
    prediction = sample_model.predict(text)
    assert prediction.lang_pred in sample_model.labels and not prediction.accepted


def test_model_uses_entire_long_text_and_learns_rare_language(spark):
    rows = [(doc_id, generate_text(doc_id, 40), "ka") for doc_id in range(600)]
    rows += [
        (doc_id, generate_text(doc_id, 40, "vr"), "vr") for doc_id in range(600, 610)
    ]
    model = train_language_model(documents(spark, rows), max_training_rows=60)
    assert (
        model.predict(
            generate_text(1, 8000) + " " + generate_text(2, 30_000, "vr")
        ).lang_pred
        == "vr"
    )
    assert model.predict(generate_text(3, 5)).lang_pred == "ka"


def test_training_rows_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(SubwordModel, "fit", lambda labels, *_: len(labels))
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(300)]
    )
    assert 10 < train_language_model(docs, max_training_rows=30) <= 30


def test_subword_ids_are_independent_of_chunk_size(monkeypatch):
    def get_subword_ids():
        return sorted(np.concatenate(list(SubwordHasher().ids(generate_text(1, 100)))))

    expected = get_subword_ids()
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr(subword_model, "_CHARS_AT_ONCE", chunk_size)
        assert get_subword_ids() == expected


def test_edge_case_rows_are_undetermined_only_without_letters(odd_docs):
    result_df = identify_languages(odd_docs, train_language_model(odd_docs))
    expected = [
        (
            (doc_id, "ka", 1.0)
            if (doc_id, text) in DOCUMENTS_WITH_LETTERS
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(result_df.drop("accepted"), expected)


def test_filter_with_no_training_labels_drops_only_texts_without_letters(odd_docs):
    filtered_df = filter_by_language_id(
        odd_docs, train_language_model(odd_docs.withColumn("lang", lit(None)))
    )
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df,
        [row for row in as_tuples(odd_docs) if row[:2] in DOCUMENTS_WITH_LETTERS],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert identify_languages(no_docs, train_language_model(no_docs)).isEmpty()
