"""Cross-document substring deduplication with a count-min sketch prefilter.

A word is removed if it lies in a window of consecutive words that also occurs in a document with a
smaller id. Nearly all windows are unique, and shuffling them all would move several times the
corpus size, so deduplication runs in two passes:

1. Each partition counts its windows in a count-min sketch, and the sketches are merged.
2. Only windows estimated to be in two or more documents are fingerprinted and grouped. The sketch
   never undercounts, so there are no false negatives. Fingerprints have 128 bits, which keeps the
   probability of any collision below one in a billion for a 100 TB corpus.

The sketch keys each window by its *anchor*, the minimum hash of its word n-grams, where n is half
the window size. Equal windows have equal anchors, and adjacent windows usually share one, so a
single update counts a whole run of windows and the sketch is under two percent of the text's size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pagetide.functions.arguments import require_positive
from pagetide.functions.columns import with_column_evaluated_once
from pagetide.llm.corpus import document_key
from pagetide.llm.count_min import CountMin
from pagetide.llm.tasks import batch_udf, chunks, iter_rows
from pagetide.llm.words import WORD_PATTERN, word_offsets, word_windows
from pagetide.workspace import materialize

WINDOW_WORDS = 50
MAX_BROADCAST_BYTES = 64 * 1024**2

_WINDOWS_AT_ONCE = 1 << 19
# Rows with a null id rank last.
_LAST_ID = 2**63 - 1
_SIGHTINGS = "high bigint, low bigint, rank bigint, version bigint, starts array<int>, settled boolean"
# Estimated broadcast size of a document's list of removed ranges, and of each range in it.
_BYTES_PER_LIST, _BYTES_PER_RANGE = 80, 32


class _CandidateWindows(NamedTuple):
    """A document's candidate duplicate windows, identified by their starting word indices."""

    rank: int
    version: int
    words: list[bytes]
    starts: np.ndarray


def find_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(doc_id, text, removed, n_removed)`` for each ``(doc_id, text)`` row.

    ``text`` is the remaining text with its original whitespace. ``removed`` lists the removed
    ``[start, end)`` word ranges, and ``n_removed`` counts their words. Windows are matched on the
    input text. Duplicates within one document, or between rows with the same id, are kept. A null
    id ranks last. Null and short texts are returned unchanged, and extra columns are ignored.

    The sketch and the removal ranges are each broadcast if they fit within
    ``max_broadcast_bytes``. Otherwise a shuffle join is used, with the same result.
    """
    deduplicated = _with_passages_removed(docs, window, max_broadcast_bytes)
    lengths = transform("removed", lambda span: span["end"] - span["start"])
    n_removed = aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    return deduplicated.select(
        "doc_id", "text", "removed", n_removed.alias("n_removed")
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, preserving all other columns.

    A document is dropped if all of its words are removed.
    """
    return (
        _with_passages_removed(docs, window, MAX_BROADCAST_BYTES)
        .filter((F.size("removed") == 0) | col("text").rlike(WORD_PATTERN))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _with_passages_removed(
    docs: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``doc_id``, the new ``text``, ``removed`` ranges and the other columns in ``row``."""
    require_positive(window=window)
    without_text = struct("*").withField("text", lit(None).cast("string")).alias("row")
    keyed = docs.select(
        document_key(), col("text").cast("binary").alias("utf8"), without_text
    )
    keyed = keyed.select("document.*", "utf8", "row")
    anchors = materialize(_list_anchors(keyed, window), "anchors")
    sketch = CountMin.sized_for(anchors)
    if sketch.merged_bytes <= max_broadcast_bytes:
        ranges = _find_removal_ranges(
            _find_occurrences_by_broadcast(keyed, window, sketch, anchors), window
        )
        ranges = _broadcast_if_small(
            materialize(ranges, "removed-ranges"), max_broadcast_bytes
        )
    else:
        # Keep this join and the next in one plan so they can reuse the shuffle of the texts.
        ranges = _find_removal_ranges(
            _find_occurrences_by_shuffle(keyed, window, sketch, anchors), window
        )
    affected_text = when(col("removed").isNotNull(), col("utf8"))
    remaining_text = batch_udf(_remove_word_ranges, "binary")(affected_text, "removed")
    return with_column_evaluated_once(
        _join_by_rank(keyed, ranges, "left"), "rest", remaining_text
    ).select(
        "row",
        "doc_id",
        coalesce("rest", "utf8").cast("string").alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def _rank() -> Column:
    return coalesce("doc_id", lit(_LAST_ID))


def _join_by_rank(keyed: DataFrame, per_document: DataFrame, how: str) -> DataFrame:
    right = per_document.withColumnRenamed("version", "found_version")
    join_condition = (_rank() == col("rank")) & (col("version") == col("found_version"))
    return keyed.join(right, join_condition, how)


def _broadcast_if_small(ranges: DataFrame, max_bytes: int) -> DataFrame:
    size = ranges.agg(
        F.sum(_BYTES_PER_LIST + _BYTES_PER_RANGE * F.size("removed"))
    ).first()[0]
    return F.broadcast(ranges) if (size or 0) <= max_bytes else ranges


def _find_removal_ranges(occurrences: DataFrame, window: int) -> DataFrame:
    """Return each document's word ranges covered by windows shared with a lower-rank document."""
    starts = col("starts")

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window, lit(True))

    def to_range(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + window).alias("end"))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return (
        occurrences.withColumn(
            "first", F.min("rank").over(Window.partitionBy("high", "low"))
        )
        .filter(col("settled") | (col("rank") > col("first")))
        .select("rank", "version", explode("starts").alias("start"))
        .groupBy("rank", "version")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .select(
            "rank",
            "version",
            zip_with(first_starts, last_starts, to_range).alias("removed"),
        )
    )


def _list_anchors(keyed: DataFrame, window: int) -> DataFrame:
    """Compute each document's distinct anchors as ``keys`` (the first pass)."""

    def distinct_anchors(text: bytes | None) -> np.ndarray:
        return np.unique(_find_anchor_runs((text or b"").split(), window)[0])

    keys = batch_udf(distinct_anchors, "array<bigint>")("utf8")
    return keyed.select(_rank().alias("rank"), "version", keys.alias("keys"))


def _find_occurrences_by_broadcast(
    keyed: DataFrame, window: int, sketch: CountMin, anchors: DataFrame
) -> DataFrame:
    broadcast = keyed.sparkSession.sparkContext.broadcast(
        sketch.load(sketch.count(anchors))
    )
    texts = keyed.select(_rank(), "version", "utf8")
    return _find_occurrences(
        texts, window, lambda keys: sketch.may_repeat(broadcast.value, keys)
    )


def _find_occurrences_by_shuffle(
    keyed: DataFrame, window: int, sketch: CountMin, anchors: DataFrame
) -> DataFrame:
    candidates = (
        anchors.select("rank", "version", explode("keys").alias("key"))
        .join(sketch.repeated_keys(sketch.count(anchors), anchors), "key", "left_semi")
        .groupBy("rank", "version")
        .agg(collect_set("key").alias("repeated"))
    )
    texts = _join_by_rank(keyed, candidates, "inner").select(
        _rank(), "version", "utf8", "repeated"
    )
    return _find_occurrences(texts, window, np.isin)


def _find_occurrences(
    texts: DataFrame, window: int, may_repeat: Callable[..., np.ndarray]
) -> DataFrame:
    """Locate candidate windows in ``(rank, version, text, ...)`` rows (the second pass).

    ``may_repeat`` receives a document's anchors followed by any extra values in its row.
    """

    def iter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_CandidateWindows]:
        for rank, version, text, *extra_values in iter_rows(batches):
            words = (text or b"").split()
            anchors, boundaries = _find_anchor_runs(words, window)
            is_candidate = np.repeat(
                may_repeat(anchors, *extra_values), np.diff(boundaries)
            )
            yield _CandidateWindows(rank, version, words, np.flatnonzero(is_candidate))

    return texts.mapInArrow(
        lambda batches: _group_locally(iter_candidates(batches), window), _SIGHTINGS
    )


def _find_anchor_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors and boundaries of runs of consecutive windows that share an anchor."""
    if len(words) < window:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64),
        out=prefix_sums[1:],
    )
    n = (window + 1) // 2
    min_hashes = prefix_sums[n:] - prefix_sums[:-n]
    covered = 1
    ngrams_per_window = window - n + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    boundaries = np.flatnonzero(
        np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    )
    return min_hashes[boundaries[:-1]].view(np.int64), boundaries


def _group_locally(
    documents: Iterable[_CandidateWindows], window: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint candidate windows and pre-aggregate them map-side.

    A window is marked ``settled`` if a lower-rank document in the same chunk also contains it.
    Only its first occurrence in each chunk is shuffled by fingerprint, so even a passage shared
    by a third of all documents does not become a hot key. Duplicate rows count once.
    """

    def iter_fingerprints() -> Iterator[np.ndarray]:
        for rank, version, words, starts in documents:
            if len(starts):
                digests = b"".join(
                    map(xxhash.xxh3_128_digest, word_windows(words, window, starts))
                )
                high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                yield np.stack(np.broadcast_arrays(high, low, rank, version, starts))

    for chunk in chunks(
        iter_fingerprints(), lambda block: block.shape[1], _WINDOWS_AT_ONCE
    ):
        by_document = {(block[2, 0], block[3, 0]): block for block in chunk}
        # The sort is stable, so occurrences of the same window stay in document order.
        occurrences = np.hstack(
            [by_document[doc_key] for doc_key in sorted(by_document)]
        )
        order = np.lexsort(occurrences[:2])
        ranks = occurrences[2, order]
        is_group_start = _key_change_mask(occurrences[:2, order])
        is_duplicate = ranks > ranks[is_group_start][np.cumsum(is_group_start) - 1]
        yield _build_occurrence_batch(
            occurrences[:, order[~is_duplicate]], settled=False
        )
        # Confirmed duplicates need no grouping by fingerprint, so batch them by document key.
        yield _build_occurrence_batch(
            occurrences[:, np.sort(order[is_duplicate])][[2, 3, 2, 3, 4]], settled=True
        )


def _key_change_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the columns of ``keys`` that differ from the previous column."""
    changed = np.ones(keys.shape[1], bool)
    changed[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return changed


def _build_occurrence_batch(occurrences: np.ndarray, settled: bool) -> pa.RecordBatch:
    """Build one row per run of equal ``(high, low, rank, version)``, listing its window starts."""
    group_starts = np.flatnonzero(_key_change_mask(occurrences[:4]))
    offsets = np.append(group_starts, occurrences.shape[1]).astype(np.int32)
    columns = dict(
        zip(("high", "low", "rank", "version"), occurrences[:4, group_starts])
    )
    starts = pa.ListArray.from_arrays(offsets, occurrences[4].astype(np.int32))
    return pa.record_batch(
        columns | {"starts": starts, "settled": np.full(len(group_starts), settled)}
    )


def _remove_word_ranges(text: bytes | None, removed: list[dict] | None) -> bytes | None:
    """Return the text without the ``removed`` word ranges and their trailing whitespace."""
    if text is None:
        return None
    offsets = word_offsets(text)
    boundaries = [
        0,
        *(offsets[span[side]] for span in removed for side in ("start", "end")),
        None,
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
