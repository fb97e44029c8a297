"""Tests for each corpus pipeline stage on injected bad documents and edge-case rows."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pagetide.workspace import materialize
from tests.comparing import as_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_removes_only_its_injected_defects(spark, library):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["ka", "vr"] * 40)
    ]
    long_text = generate_text(90, 3000)
    passage = " ".join(split_words(clean_rows[0][1])[70:130])
    # Map synthetic text to Cyrillic, a script that no labelled document uses.
    cyrillic_text = generate_text(93, 60).translate(
        {codepoint: codepoint + 975 for codepoint in range(97, 123)}
    )
    injected_rows = [
        (100, " ".join(f"{word}$$$" for word in split_words(generate_text(91, 200)))),
        (101, "Too short."),
        (102, cyrillic_text, None),
        (103, long_text),
        (104, f"{long_text} more"),
        (105, clean_rows[1][1], "vr"),
        (106, f"{generate_text(94, 100)} {passage} {generate_text(95, 100)}"),
    ]
    docs = documents(spark, clean_rows + injected_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_conflicting_columns(docs)

    *filtered_dfs, pieces = run_stages(spark, docs).values()

    expected_texts = {row[0]: row[1] for row in clean_rows + injected_rows}
    for result_df, dropped_ids in zip(
        filtered_dfs[:3], [(100, 101), (102,), (104, 105)], strict=True
    ):
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        assert dict(as_tuples(result_df.select("doc_id", "text"))) == expected_texts
    expected_texts[106] = f"{generate_text(94, 100)} {generate_text(95, 100)}"
    final_rows = as_tuples(filtered_dfs[3].select("doc_id", "text", "n_chars"))
    assert sorted(final_rows) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert all(result_df.dtypes == docs.dtypes for result_df in filtered_dfs)
    token_counts = dict(as_tuples(pieces.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(library.encode(text).ids) + 1
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("table", "ids"), [("odd_docs", {7, 8, 13, None}), ("no_docs", set())]
)
def test_pipeline_handles_edge_case_and_empty_inputs(spark, request, table, ids):
    pieces = run_stages(spark, request.getfixturevalue(table))["sequence_packing"]
    assert {row["doc_id"] for row in pieces.collect()} == ids


@pytest.mark.parametrize(
    ("stage", "rows"),
    [
        ("quality_rules", 8),
        ("language_id", 16),
        ("simhash_dedup", 12),
        ("substring_dedup", 19),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, stage, rows):
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, odd_docs, "unused")
    assert result_df.dtypes == odd_docs.dtypes and len(result_df.collect()) == rows


def test_pipeline_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, sample_dir, sample_quality
):
    retained_ids = {
        row["doc_id"] for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    bad_ids, good_ids = (
        {doc_id for doc_id, quality in sample_quality.items() if quality == label}
        for label in (0, 1)
    )
    assert len(retained_ids & bad_ids) <= 0.05 * len(bad_ids) and len(
        retained_ids & good_ids
    ) >= 0.8 * len(good_ids)
