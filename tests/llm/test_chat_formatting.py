"""Test turn spans and loss masks with templates that are opaque to the formatter.

All conversations in this module are synthetic.
"""

import hashlib
import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import chat_formatting
from pagetide.llm.chat_formatting import (
    audit_conversations,
    format_conversations,
    render_incrementally,
)
from pagetide.llm.chat_templates import Turn, marked_turns, parse_marked_turns, unescape
from pagetide.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    "\r",
    "a",
    "b",
    "😀",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=6).map("".join)
DIALOGUE = [
    Turn("system", "Be brief."),
    Turn("user", ' a "b" '),
    Turn("assistant", "<think>hm</think>a"),
    Turn("user", "Why?"),
    Turn("assistant", "<think>well</think>b"),
]


def forgetful(turns):
    """Render a conversation, stripping the reasoning from every turn except the last."""
    history = [
        Turn(role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
    ]
    return "".join(f"[{role}] {text}\n" for role, text in [*history, *turns[-1:]])


def get_span_texts(parts):
    return [
        part.text[span.text_start : span.text_end]
        for part in parts
        for span in part.spans
    ]


def make_long_conversation(spark, num_turns):
    turns = [
        Turn(("user", "assistant")[index % 2], f"Turn {index} <|")
        for index in range(num_turns)
    ]
    rows = [(1, 3 * index - 20, *turn) for index, turn in enumerate(turns)]
    return turns, spark.createDataFrame(rows[::-1], SCHEMA)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(turns=st.lists(st.builds(Turn, TEXTS, TEXTS), min_size=1, max_size=5))
def test_text_cannot_inject_turns_or_shift_spans(turns):
    (part,) = render_incrementally(marked_turns, turns)
    assert parse_marked_turns(part.text) == turns
    assert part.text.count("<|") == 2 * len(turns)
    assert list(map(unescape, get_span_texts([part]))) == [turn.text for turn in turns]
    assert [part.text[s.start : s.end] for s in part.spans] == [
        marked_turns([t]) for t in turns
    ]


def test_spans_match_template_that_trims_quotes_and_skips_turns():
    def template(turns):
        visible_turns = [turn for turn in turns if turn.role != "system"]
        return "<s>" + "".join(
            json.dumps({role: text.strip()}) for role, text in visible_turns
        )

    parts = render_incrementally(template, DIALOGUE[:3])
    assert [part.text for part in parts] == [template(DIALOGUE[:3])]
    assert get_span_texts(parts) == ["", r"a \"b\"", "<think>hm</think>a"]


def test_rewritten_history_starts_a_new_example(spark):
    parts = render_incrementally(forgetful, DIALOGUE)
    assert get_span_texts(parts) == [turn.text for turn in DIALOGUE]
    turns_df = spark.createDataFrame(
        [(1, index, *turn) for index, turn in enumerate(DIALOGUE)], SCHEMA
    )
    assert_same_rows(
        format_conversations(turns_df, forgetful).select(
            "part", "text", "rewrites_history"
        ),
        [(0, forgetful(DIALOGUE[:3]), False), (1, forgetful(DIALOGUE), True)],
    )


@pytest.mark.parametrize("part_turns", [4, 64])
def test_long_conversation_parts_concatenate_to_full_rendering(spark, part_turns):
    def template(turns):
        return "<s>" + " / ".join(f"{role}: {text}" for role, text in turns)

    turns, turns_df = make_long_conversation(spark, 400)
    parts = format_conversations(turns_df, template, part_turns=part_turns)
    parts = parts.orderBy("segment", "part").collect()
    assert len(parts) == math.ceil(len(turns) / part_turns) > 5
    assert "".join(part["text"] for part in parts) == template(turns)
    assert not any(part["needs_history"] or part["rewrites_history"] for part in parts)
    loss_texts = [
        part["text"][span["text_start"] : span["text_end"]]
        for part in parts
        for span in part["turns"]
        if span["loss"]
    ]
    assert loss_texts == [turn.text for turn in turns[1::2]]


def test_segment_gets_full_context_with_sparse_turn_numbers(spark):
    def template(turns):
        lagged_texts = [""] * chat_formatting.CONTEXT_TURNS + [
            turn.text for turn in turns
        ]
        return "".join(
            f"{turn.text} (after {lagged});"
            for turn, lagged in zip(turns, lagged_texts)
        )

    turns, turns_df = make_long_conversation(spark, 20)
    parts = format_conversations(turns_df, template, part_turns=3).orderBy(
        "segment", "part"
    )
    assert "".join(part["text"] for part in parts.collect()) == template(turns)


def test_splits_large_conversation_with_tied_and_duplicate_turns(
    spark, settings, monkeypatch
):
    def materialize_spy(df, purpose):
        return materialized.setdefault(purpose, materialize(df, purpose))

    materialized = {}
    monkeypatch.setattr(chat_formatting, "materialize", materialize_spy)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns_df = spark.range(0, 6400, 1, 8).selectExpr(
        *(
            "cast(NULL AS bigint) AS conv_id",
            "cast(NULL AS bigint) AS turn",
            "'user' AS role",
        ),
        "if(id % 4 = 0, string(id), 'again') AS text",
    )
    parts = (
        format_conversations(turns_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )

    turns = sorted(Turn(row["role"], row["text"]) for row in turns_df.collect())
    expected = [
        marked_turns(turns[start : start + 64]) for start in range(0, len(turns), 64)
    ]
    assert sorted((part["segment"], part["text"]) for part in parts) == list(
        enumerate(expected)
    )
    assert len({part["task"] for part in parts}) > 2
    partition_counts = materialized["sorted-turns"].groupBy("range").count().collect()
    assert max(row["count"] for row in partition_counts) < len(turns) / 2


def test_flags_template_that_needs_full_history(spark):
    def template(turns):
        return "".join(f"{index}. {turn.text}\n" for index, turn in enumerate(turns))

    parts = format_conversations(make_long_conversation(spark, 40)[1], template)
    assert not parts.filter("needs_history").isEmpty()


def test_edge_case_turns_round_trip_in_sort_order(spark):
    conversations = {
        1: [
            (0, "user", None),
            (0, "user", "b"),
            (0, "user", "b"),
            (None, "assistant", "last"),
        ],
        2: [
            (5, None, "no role"),
            (5, "assistant", ""),
            (2**62, "assistant", "<|im_end|>\\n"),
        ],
        3: [(0, "assistant", "long " * 200_000)],
        4: [(7, "assistant", f"{index:03}") for index in range(150)],
        None: [(-70, "user", "no id"), (70, "two\nlines", "x")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    parts = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )

    def build_expected_row(conv_id):
        turns = [
            Turn(role or "", text or "") for _, role, text in conversations[conv_id]
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        formatted_chars = len(marked_turns(turns))
        return (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            formatted_chars,
            False,
        )

    assert_same_rows(
        audit_conversations(parts), list(map(build_expected_row, conversations))
    )
    assert_same_rows(
        parts.filter("whole").select("conv_id"), [(1,), (2,), (3,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
