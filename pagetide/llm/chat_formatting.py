"""Format conversations with any chat template and compute their loss masks.

The template is treated as a black box and applied to successive prefixes of the conversation. The
text appended by each turn is that turn's span. Re-rendering the turn with placeholder text locates
its content within the span. If a rendering does not start with the previous one, the template has
rewritten history, for example by dropping the reasoning from earlier responses. The current
training example then ends and a new one begins, so each turn is trained on once, in its original
context.

Rendering every prefix takes quadratic time, so long conversations are split into segments with a
fixed number of turns. Segments are rendered in parallel, each with a few prior turns as context.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.chat_templates import (
    Template,
    Turn,
    marked_turns,
    parse_marked_turns,
    unescape,
)
from pagetide.llm.corpus import decodable_text
from pagetide.llm.tasks import batch_udf, map_rows
from pagetide.workspace import materialize

PART_TURNS = 64
CONTEXT_TURNS = 4
LOSS_ROLES = ("assistant",)

_PARTS = (
    "conv_id bigint, segment bigint, part bigint, text string,"
    " turns array<struct<role: string, start: bigint, end: bigint,"
    " text_start: bigint, text_end: bigint, loss: boolean>>,"
    " whole boolean, rewrites_history boolean, needs_history boolean"
)
_AUDIT = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, rewrites_history boolean"
)


class Span(NamedTuple):
    """Offsets of a turn and of its text content within a part, in code points."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


@dataclass
class Part:
    """A chunk of formatted text that continues the previous part unless ``rewrites_history``."""

    text: str = ""
    spans: list[Span] = field(default_factory=list)
    rewrites_history: bool = False


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = LOSS_ROLES,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Apply a chat template to ``(conv_id, turn, role, text)`` rows, returning one row per part.

    A conversation with at most ``part_turns`` turns, regardless of numbering, yields a single part
    flagged ``whole``, unless history is rewritten. Other parts are ordered by ``(segment, part)``.
    The ``turns`` column holds each turn's :class:`Span` and its ``loss`` mask flag. A part flagged
    ``rewrites_history`` starts a new training example and repeats the history before its spans.
    ``needs_history`` means the template depends on more than ``CONTEXT_TURNS`` prior turns, so a
    later part would differ from an unsplit rendering; increase ``part_turns`` for such templates.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. Rows are not
    deduplicated. Null roles and texts become empty strings, rows with a null ``conv_id`` form one
    conversation, and extra columns are ignored.
    """
    require_positive(part_turns=part_turns)

    def render_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*key, is_unsplit), segment_rows in groupby(rows, itemgetter(0, 1, 2)):
            context, segment_turns = [], []
            for *_, is_primary, role, text in segment_rows:
                (segment_turns if is_primary else context).append(Turn(role, text))
            parts = render_incrementally(template, segment_turns, context)
            is_whole = is_unsplit and len(parts) == 1
            needs_history = _needs_longer_context(template, [*context, *segment_turns])
            for index, part in enumerate(parts):
                spans = [(*span, span.role in loss_roles) for span in part.spans]
                yield *key, index, part.text, spans, is_whole, part.rewrites_history, needs_history

    role = make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role")
    normalized_df = turns.select(
        col("conv_id").cast("long"), "turn", role, decodable_text()
    )
    sorted_df = (
        _assign_segments(normalized_df, part_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", *_turn_order())
        .select("conv_id", "segment", "uncut", "own", "role", "text")
    )
    return map_rows(sorted_df, render_segments, _PARTS)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Parse parts rendered with the default template into per-conversation counts and digests.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. They
    match the input only if no text can be mistaken for a marker and the mask is exact. Hashing is
    sequential, so the parts of a long conversation are streamed through one task. Single-part
    conversations are audited without shuffling their text.
    """

    def audit_single_part(text: str | None, *metadata: object) -> tuple | None:
        return None if text is None else _audit_conversation([(text, *metadata)])

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, audit), group in groupby(rows, itemgetter(0, 1)):
            yield conv_id, *(
                audit.values()
                if audit
                else _audit_conversation(row[2:] for row in group)
            )

    is_whole = col("whole")
    text = col("text")
    metadata_cols = ["turns", "rewrites_history"]
    audit_col = batch_udf(audit_single_part, f"struct<{_AUDIT}>")(
        when(is_whole, text), *metadata_cols
    )
    sorted_df = (
        parts.select(
            "conv_id",
            "segment",
            "part",
            audit_col,
            when(~is_whole, text),
            *metadata_cols,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "part")
    )
    return map_rows(
        sorted_df.drop("segment", "part"), audit_partition, f"conv_id bigint, {_AUDIT}"
    )


def render_incrementally(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> list[Part]:
    """Render the text ``turns`` append to ``context``, splitting it at each history rewrite."""
    history = list(context)
    previous = template(history) if history else ""
    parts, part_start = [Part()], len(previous)
    for turn in turns:
        rendered = template([*history, turn])
        text_start, text_end = _locate_text(template, history, turn, rendered)
        start = _common_prefix_length(previous, rendered)
        if start < len(previous):
            parts, part_start = [*parts, Part(rewrites_history=True)], 0
            start = text_start
        offsets = (start, len(rendered), max(text_start, start), max(text_end, start))
        parts[-1].spans.append(
            Span(turn.role, *(offset - part_start for offset in offsets))
        )
        parts[-1].text = rendered[part_start:]
        history, previous = [*history, turn], rendered
    return [part for part in parts if part.spans]


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _assign_segments(rows: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to its primary segment (``own``) and to any that need it as context."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = rows.withColumn("key", struct("conv_id"))
    turn_counts_df = keyed_df.groupBy("key").agg(count("*").alias("size"))
    # Long conversations are rare. Once Spark knows this side is small, joins need not shuffle text.
    long_convs_df = materialize(
        turn_counts_df.filter(col("size") > part_turns), "long-chats"
    )
    unsplit_df = keyed_df.join(long_convs_df, "key", "left_anti").withColumns(
        {"segment": lit(0), "own": lit(True), "uncut": lit(True)}
    )
    primary_segment = floor(col("place") / part_turns)
    last_segment = floor(
        least(col("place") + CONTEXT_TURNS, col("size") - 1) / part_turns
    )
    split_df = (
        _with_turn_positions(keyed_df.join(long_convs_df, "key"))
        .withColumn("segment", explode(sequence(primary_segment, last_segment)))
        .withColumns({"own": col("segment") == primary_segment, "uncut": lit(False)})
    )
    return unsplit_df.unionByName(split_df.select(unsplit_df.columns))


def _with_turn_positions(rows: DataFrame) -> DataFrame:
    """Add ``place``, each turn's zero-based index in its conversation, using a distributed sort."""
    sort_cols = [asc("conv_id"), *_turn_order()]
    # Break ties by source partition id so that even duplicate rows spread across range partitions.
    sorted_df = (
        rows.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    sorted_df = materialize(sorted_df, "sorted-turns")
    cumulative_turns = F.sum("turns").over(Window.partitionBy("key").orderBy("range"))
    offsets_df = (
        sorted_df.groupBy("key", "range")
        .agg(count("*").alias("turns"), F.max("serial").alias("last_serial"))
        .select(
            "key", "range", (cumulative_turns - 1 - col("last_serial")).alias("shift")
        )
    )
    position = col("serial") + col("shift")
    return sorted_df.join(offsets_df, ["key", "range"]).withColumn("place", position)


def _needs_longer_context(template: Template, turns: Sequence[Turn]) -> bool:
    """Return whether the last turn renders differently with only ``CONTEXT_TURNS`` prior turns."""

    def render_last_turn(conversation: Sequence[Turn]) -> str:
        rendered = template(conversation)
        return rendered[_common_prefix_length(template(conversation[:-1]), rendered) :]

    recent_turns = turns[-CONTEXT_TURNS - 1 :]
    return len(recent_turns) < len(turns) and render_last_turn(
        recent_turns
    ) != render_last_turn(turns)


def _locate_text(
    template: Template, history: Sequence[Turn], turn: Turn, rendered: str
) -> tuple[int, int]:
    """Return the offset range of ``rendered`` that depends on the turn's text (possibly empty)."""
    variants = [
        template([*history, Turn(turn.role, placeholder)]) for placeholder in ("a", "b")
    ]
    start = min(_common_prefix_length(rendered, variant) for variant in variants)
    reversed_tail = rendered[start:][::-1]
    suffix_len = min(
        _common_prefix_length(reversed_tail, variant[start:][::-1])
        for variant in variants
    )
    return start, len(rendered) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if right.startswith(left[low:mid], low) else (low, mid - 1)
        )
    return low


def _audit_conversation(parts: Iterable[tuple[str, list[dict], bool]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    history_rewritten = False
    for text, spans, rewrites_history in parts:
        for turn in parse_marked_turns(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in filter(itemgetter("loss"), spans):
            loss_text = unescape(text[span["text_start"] : span["text_end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        history_rewritten |= rewrites_history
    digests = turns_hash.hexdigest(), loss_hash.hexdigest()
    return (
        n_turns,
        digests[0],
        loss_chars,
        digests[1],
        formatted_chars,
        history_rewritten,
    )
