"""Tests for quality rules against Python and SQL reference implementations and sample labels."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pagetide.llm import plans, plans_sql
from pagetide.llm.corpus import read_table
from pagetide.llm.quality_rules import (
    PUNCTUATION_TOKEN,
    QualityThresholds,
    fit_references,
    evaluate_documents,
    filter_by_quality_rules,
)
from pagetide.llm.text_statistics import CHARACTER_CLASSES
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_sql_on_documents,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(100, 130)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(documents(spark, CLEAN_DOCUMENTS))


@pytest.fixture(scope="module")
def verdicts(spark, references):
    def evaluate(rows, thresholds=QualityThresholds()):
        evaluated_df = evaluate_documents(
            documents(spark, rows), references, thresholds
        )
        return [row["kept"] for row in evaluated_df.orderBy("doc_id").collect()]

    return evaluate


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, key in enumerate(trigrams)
        if trigram_counts[key] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeat_positions) > len(words)


def plain_class(character):
    category = unicodedata.category(character)
    if character in "#*$%&|<>":
        return "symbol"
    if not split_words(character):
        return "space"
    cased_classes = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}
    major_classes = {"L": "uncased", "M": "uncased", "N": "digit", "P": "punctuation"}
    return cased_classes.get(category) or major_classes.get(category[0], "other")


def reference_jensen_shannon_distance(p, q):
    def entropy(values):
        return -sum(value * np.log2(value) for value in values if value > 0)

    mixture = (np.array(p) + q) / 2
    return np.sqrt(entropy(mixture) - (entropy(p) + entropy(q)) / 2)


def test_sample_counts_match_sql_and_filter_agrees_with_labels(
    spark, sample_dir, sample_quality
):
    actual = plans.quality_rules(spark, sample_dir).toArrow()
    docs = read_table(spark, sample_dir, "documents")
    expected = run_sql_on_documents(plans_sql.BASE_QUALITY_COUNTS, docs)
    assert_same_rows(actual.select(BASE_COLUMNS), expected)
    passed_rows = [row for row in actual.to_pylist() if not row["base_failed"]]
    confusion_matrix = Counter(
        (sample_quality.get(row["doc_id"]), row["kept"]) for row in passed_rows
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 10 * max(confusion_matrix[0, True], 1)


def test_counts_for_edge_case_and_random_rows_match_python_reference(
    spark, odd_docs, references
):
    rng, fragments = random.Random(0), ["a", "b", "😀#", " ", " ", "\n", "\r\n", " "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    for docs, input_rows in (
        (odd_docs, EDGE_CASE_DOCUMENTS),
        (documents(spark, rows), rows),
    ):
        evaluated_df = evaluate_documents(docs, references).select(BASE_COLUMNS)
        assert_same_rows(evaluated_df, [reference_counts(*row) for row in input_rows])


def test_fitted_distributions_and_distances_match_python_reference(spark, references):
    (reference,) = references
    corpus_counts = Counter(
        word for _, text in CLEAN_DOCUMENTS for word in split_words(text)
    )
    assert reference.word_shares["ta"] == pytest.approx(
        corpus_counts["ta"] / corpus_counts.total()
    )

    text = generate_text(1, 80) + " ǅ 日本 é ½ 42 | -- € #1 x"
    class_counts = Counter(map(plain_class, text))
    word_counts = Counter(
        word if any(map(str.isalnum, word)) else PUNCTUATION_TOKEN
        for word in split_words(text)
    )
    doc_freqs = [
        word_counts[word] / word_counts.total() for word in reference.word_shares
    ]
    reference_freqs = list(reference.word_shares.values())
    actual = evaluate_documents(documents(spark, [(1, text)]), references).first()
    assert actual["character_distance"] == pytest.approx(
        reference_jensen_shannon_distance(
            [class_counts[c] / len(text) for c in CHARACTER_CLASSES],
            reference.class_shares,
        )
    )
    assert actual["word_distance"] == pytest.approx(
        reference_jensen_shannon_distance(
            [*doc_freqs, 1 - sum(doc_freqs)],
            [*reference_freqs, 1 - sum(reference_freqs)],
        )
    )


def test_rejects_outliers_in_character_or_word_distribution(verdicts):
    words = split_words(generate_text(1, 2000))
    with_digits = [
        word if len(word) < 4 else f"{word}{len(word) ** 7}" for word in words
    ]
    keywords = [word for word in words if len(word) > 5]
    rows = [
        (doc_id, " ".join(doc_words))
        for doc_id, doc_words in enumerate([words, with_digits, keywords])
    ]
    assert verdicts(rows) == [True, False, False]


def test_duplicated_spam_does_not_dominate_reference_distribution(spark):
    spam_text = " ".join(
        f"{word}$$$ buy" for word in split_words(generate_text(1, 300))
    )
    docs = documents(
        spark, CLEAN_DOCUMENTS + [(doc_id, spam_text) for doc_id in range(90)]
    )
    filtered_df = filter_by_quality_rules(docs, fit_references(docs))
    assert_same_rows(filtered_df.select("doc_id", "text"), CLEAN_DOCUMENTS)


def test_distribution_checks_skip_short_texts(verdicts):
    rows = [(1, generate_text(1, 15).upper()), (2, generate_text(1, 150).upper())]
    assert verdicts(rows, QualityThresholds(min_words=1)) == [True, False]


def test_clean_text_passes_with_wrong_missing_or_rare_language(verdicts):
    rows = [
        (1, generate_text(1, 900), None),
        (2, generate_text(2, 900), "vr"),
        (3, generate_text(3, 900, "vr"), "vr"),
    ]
    assert verdicts(rows) == [True] * 3


@pytest.mark.parametrize("lang", ["ka", None])
def test_fit_and_filter_handle_edge_case_rows_and_preserve_columns(odd_docs, lang):
    docs = odd_docs.withColumn("lang", lit(lang))
    filtered_df = filter_by_quality_rules(docs, fit_references(docs))
    assert filtered_df.columns == docs.columns
    ids = {doc_id for (doc_id,) in as_tuples(filtered_df.select("doc_id"))}
    assert {7, 8, 13, None} <= ids <= {7, 8, 9, 10, 13, None}
    assert (9 in ids) == (lang is None)


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_documents(no_docs, fit_references(no_docs)).isEmpty()


def test_evaluation_plan_has_no_python_udf_or_shuffle(
    spark, sample_dir, references, capsys
):
    evaluate_documents(read_table(spark, sample_dir, "documents"), references).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
