"""Online, bounded-memory bin packing of tokenized documents into training sequences.

Each partition is read once and keeps a fixed number of windows open. A document goes into the
best-fitting open window. If it fits none and the window limit is reached, the document is split:
its leading tokens fill the fullest window, which is then emitted. Every emitted window is therefore
full, and best fit keeps the number of splits low. Finally, the windows left open by neighbouring
partitions are merged. Only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.corpus import decodable_text, doc_id
from pagetide.llm.tasks import map_rows
from pagetide.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from pagetide.workspace import materialize

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
END_ID = 0
# Number of partitions whose leftovers are merged. Each merge leaves at most one partial sequence.
PARTITIONS_PER_MERGE = 16

_PIECE_SCHEMA = (
    "lane bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary,"
    " length bigint, sequence_id bigint, offset bigint"
)
_REMAINING_CAPACITY_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous span of a document's tokens, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class OnlinePacker:
    """Best-fit packing into windows of ``capacity`` tokens, at most ``open_windows`` at a time."""

    def __init__(self, capacity: int, open_windows: int):
        self._capacity = capacity
        self._open_windows = open_windows
        self._by_room: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack ``pieces`` into windows and yield the contents of each window that becomes full."""
        for piece in pieces:
            aligned_length = piece.length - piece.length % self._capacity
            for start in range(0, aligned_length, self._capacity):
                yield [piece.part(start, start + self._capacity)]
            yield from self._place(piece.part(aligned_length, piece.length))

    def leftovers(self) -> list[Piece]:
        """Return the pieces in the windows that are still open, fullest window first."""
        return [piece for window in self._by_room for piece in window.pieces]

    def _place(self, remainder: Piece) -> Iterator[list[Piece]]:
        while remainder.length:
            window = self._take_window(remainder.length)
            head = remainder.part(0, window.room)
            remainder = remainder.part(window.room, remainder.length)
            window.pieces.append(head)
            window.room -= head.length
            if window.room:
                insort(self._by_room, window, key=_REMAINING_CAPACITY_KEY)
            else:
                yield window.pieces

    def _take_window(self, length: int) -> _Window:
        """Pop the best-fit window. If none fits, open a new one, or pop the fullest at the limit."""
        best_fit_index = bisect_left(self._by_room, length, key=_REMAINING_CAPACITY_KEY)
        if best_fit_index < len(self._by_room):
            return self._by_room.pop(best_fit_index)
        if len(self._by_room) < self._open_windows:
            return _Window(self._capacity)
        return self._by_room.pop(0)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Every token is in exactly one piece. Sequence ids are unique but not consecutive, and
    the layout depends on how the input is partitioned.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null or duplicate
    id are all packed. Extra columns are ignored.
    """
    require_positive(capacity=capacity, open_windows=open_windows)
    end_token_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()

    def tokenize(document_id: int | None, text: str) -> Piece:
        ids = vocabulary.encode(text)
        return Piece(document_id, 0, len(ids) + 1, ids.tobytes() + end_token_bytes)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lane, lane_rows in groupby(rows, itemgetter(0)):
            packer = OnlinePacker(capacity, open_windows)
            yield from _assign_sequence_ids(
                lane, packer.pack(tokenize(*row[1:]) for row in lane_rows)
            )
            yield from (
                (lane, *piece, piece.length, None, None) for piece in packer.leftovers()
            )

    def merge_leftovers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lane, lane_rows in groupby(rows, itemgetter(0)):
            pieces = (Piece(*row[1:]) for row in lane_rows)
            yield from _assign_sequence_ids(
                lane, _pack_and_flush(pieces, capacity, open_windows)
            )

    # Each packer has its own sequence id prefix (lane): even for partitions, odd for merges.
    texts = docs.select(2 * spark_partition_id(), doc_id(), decodable_text())
    packed = materialize(map_rows(texts, pack_partition, _PIECE_SCHEMA), "pieces")
    is_leftover = col("sequence_id").isNull()
    merge_lane = 2 * floor(col("lane") / (2 * PARTITIONS_PER_MERGE)) + 1
    leftovers = (
        packed.filter(is_leftover)
        .select(merge_lane.alias("lane"), *Piece._fields)
        .repartition("lane")
        .sortWithinPartitions("lane", F.length("ids").desc(), *Piece._fields)
    )
    pieces = packed.filter(~is_leftover).unionByName(
        map_rows(leftovers, merge_leftovers, _PIECE_SCHEMA)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_and_flush(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[list[Piece]]:
    """Pack by best fit, then compact the open windows so that only the last can be partial."""
    best_fit_packer = OnlinePacker(capacity, open_windows)
    flush_packer = OnlinePacker(capacity, 1)
    yield from best_fit_packer.pack(pieces)
    yield from flush_packer.pack(best_fit_packer.leftovers())
    yield flush_packer.leftovers()


def _assign_sequence_ids(
    lane: int, sequences: Iterable[list[Piece]]
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, lane << 32):
        offset = 0
        for piece in pieces:
            yield lane, *piece, piece.length, sequence_id, offset
            offset += piece.length
