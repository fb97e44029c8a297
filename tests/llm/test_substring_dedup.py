"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import random

import numpy as np
import pytest

from pagetide.llm import plans, plans_sql, substring_dedup
from pagetide.llm.corpus import read_table
from pagetide.llm.count_min import CountMin
from pagetide.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_sql_on_documents,
    split_words,
)

BROADCAST_AND_SHUFFLE = pytest.mark.parametrize(
    "broadcast_bytes", [2**30, 0], ids=["broadcast", "shuffled"]
)


def reference_substring_dedup(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    first_id_by_ngram = {
        ngram: doc_id
        for doc_id, text in reversed(sorted_rows)
        for ngram in get_ngrams(text)
    }
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if first_id_by_ngram[ngram] != doc_id
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        yield doc_id, [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ], len(removed_positions)


def assert_matches_reference(docs, rows, window, broadcast_bytes):
    result_rows = as_tuples(find_repeated_passages(docs, window, broadcast_bytes))
    actual = [
        (doc_id, split_words(text), n_removed)
        for doc_id, text, _, n_removed in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, window), key=repr
    )


def test_sample_matches_sql_reference(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    expected = run_sql_on_documents(plans_sql.WORDS_LEFT_AFTER_SUBSTRING_DEDUP, docs)
    assert sum(expected["n_removed"].to_pylist()) > 10_000
    assert_same_rows(plans.substring_dedup(spark, sample_dir), expected)


@BROADCAST_AND_SHUFFLE
def test_edge_case_rows_match_brute_force(odd_docs, broadcast_bytes):
    assert_matches_reference(odd_docs, EDGE_CASE_DOCUMENTS, 50, broadcast_bytes)


@BROADCAST_AND_SHUFFLE
@pytest.mark.parametrize("window", [1, 2, 7])
def test_dense_duplicates_across_chunks_match_brute_force(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 100)
    rng = random.Random(window)
    ids = rng.sample(range(-100, 100), 80)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "b", "ab"], k=rng.randrange(40))))
        for doc_id in ids
    ]
    assert_matches_reference(documents(spark, rows), rows, window, broadcast_bytes)


def test_removes_passages_of_at_least_fifty_words_and_preserves_whitespace(spark):
    shared_words = split_words(generate_text(1, 50))
    rows = [
        (1, " ".join(shared_words)),
        (2, "Before,\n\t" + "  ".join(shared_words) + " and\nafter"),
        (3, " ".join(shared_words[:49])),
        (4, f"{generate_text(2, 60)} {generate_text(2, 60)}"),
    ]
    expected = [(doc_id, text, [], 0) for doc_id, text in rows if doc_id != 2]
    expected.append((2, "Before,\n\tand\nafter", [(1, 51)], 50))
    assert_same_rows(find_repeated_passages(documents(spark, rows)), expected)


def test_map_side_aggregation_deduplicates_repeated_rows():
    def aggregate_copies(n_copies):
        row = substring_dedup._CandidateWindows(
            1, 2, generate_text(1, 60).encode().split(), np.arange(11)
        )
        return [
            batch.to_pylist()
            for batch in substring_dedup._group_locally([row] * n_copies, 50)
        ]

    assert (
        aggregate_copies(1000) == aggregate_copies(1)
        and sum(map(len, aggregate_copies(1))) == 11
    )


def test_removal_keeps_all_columns_and_drops_only_emptied_documents(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    emptied_rows = [EDGE_CASE_DOCUMENTS[11], (None, generate_text(2, 90))]
    expected = [
        (12, "# $5 <b> a|b") if row[0] == 12 else row for row in EDGE_CASE_DOCUMENTS
    ]
    expected = [(*row, "my removed") for row in expected if row not in emptied_rows]
    assert_same_rows(deduped_df.select("doc_id", "text", "removed"), expected)


@BROADCAST_AND_SHUFFLE
def test_empty_input_returns_no_rows(no_docs, broadcast_bytes):
    assert find_repeated_passages(
        no_docs, max_broadcast_bytes=broadcast_bytes
    ).isEmpty()


def test_texts_are_shuffled_once_when_broadcast_is_disabled(
    spark, sample_dir, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs = read_table(spark, sample_dir, "documents")
    find_repeated_passages(docs, max_broadcast_bytes=0).explain("formatted")
    assert capsys.readouterr().out.count("documents.parquet") == 1


@pytest.mark.parametrize("is_overfull", [False, True])
def test_count_min_sketch_has_no_false_negatives_even_when_saturated(
    spark, is_overfull
):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 100_000)
    key_arrays = [
        keys[:60_000],
        keys[:500],
        keys[:0],
        keys[59_000:],
        *[keys[-1:]] * 600,
    ]
    is_duplicate = np.isin(keys, [*keys[:500], *keys[59_000:60_000], keys[-1]])
    keys_df = spark.createDataFrame(
        [(row_keys.tolist(),) for row_keys in key_arrays], "keys array<bigint>"
    )
    sketch = CountMin(shards=1) if is_overfull else CountMin.sized_for(keys_df)

    merged_counts = sketch.count(keys_df.repartition(2))
    is_candidate = sketch.may_repeat(sketch.load(merged_counts), keys)

    assert (
        is_candidate[is_duplicate].all()
        and (is_candidate[~is_duplicate].mean() > 0.03) == is_overfull
    )
    assert_same_rows(
        sketch.repeated_keys(merged_counts, keys_df),
        [(key,) for key in keys[is_candidate]],
    )
