"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two 64-bit fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments,
some segment differs by at most one bit. Treating that bit as a wildcard makes the segments equal.
Each fingerprint is therefore indexed under its 64 single-wildcard segment variants, the index is
self-joined on variant, and the candidate pairs are verified on all bits. No match is missed.

Fingerprints are deduplicated before indexing. The join runs as a sort-merge within each task and
feeds verified pairs directly into a spanning forest, so a group of near duplicates never expands
into one row per pair. Skewed variants are split into tiles to spread them across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.components import SpanningForest, with_component_id
from pagetide.llm.corpus import document_key, text_or_empty
from pagetide.llm.tasks import batch_udf, chunks
from pagetide.llm.words import word_windows
from pagetide.operators.joins import join_summary
from pagetide.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 4096

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_JOIN_ROWS = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased. A bit is 1 if it is set in the XXH64 of more than half the
    shingles, including duplicates. A text shorter than a shingle is treated as a single shingle,
    and a text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = word_windows(
        words, shingle_size, np.arange(len(words) - shingle_size + 1)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``(doc_id, text)``.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints
    within Hamming distance ``max_distance``. Null and empty texts have fingerprint 0 and are
    matched normally. Duplicate rows each get a result. ``component_id`` is null only if all ids in
    the group are null. Extra columns are ignored. ``block_rows`` only affects load balancing.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, block_rows)
    return grouped.select(
        "document.doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns.

    The row with the smallest id is kept, with ties broken by a hash of the text.
    """
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, BLOCK_ROWS)
        .filter(col("document.doc_id").eqNullSafe(col("component_id")))
        .groupBy("component")
        .agg(
            F.min("component_id").alias("doc_id"),
            F.min("document.version").alias("version"),
        )
        .select(struct("doc_id", "version").alias("document"))
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        docs.select(document_key(), struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .join(canonical_keys, "document", "left_semi")
        .select("row.*")
    )


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(left, right)`` edges spanning the similarity graph of distinct ``node`` values."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, not {max_distance!r}"
        )
    segments = _build_segment_masks(max_distance // 2 + 1)
    skewed_variants = materialize(
        _find_skewed_variants(fingerprints, segments, block_rows), "crowded"
    )
    n_blocks = coalesce("blocks", lit(1))
    block = col("block")
    other_block = col("other")
    # Each pair of a variant's blocks maps to one tile. Most variants have one block and one tile.
    tile = xxhash64(
        "wildcard", "bits", least(block, other_block), greatest(block, other_block)
    )
    index = (
        fingerprints.select("node", inline(segments))
        .select("node", "mask", explode("wildcards").alias("wildcard"))
        .withColumn("bits", _variant_bits())
        .join(skewed_variants, ["wildcard", "bits"], "left")
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(tile.alias("tile"), "node")
    )
    self_join = partial(_self_join_tiles, max_distance=max_distance)
    sorted_index = index.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_index.mapInArrow(self_join, "left bigint, right bigint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    require_positive(shingle_words=shingle_words, block_rows=block_rows)
    simhash_udf = batch_udf(partial(fingerprint, shingle_words=shingle_words), "bigint")
    hashed = docs.select(
        document_key(), simhash_udf(text_or_empty().cast("binary")).alias("node")
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = hashed.groupBy("node").agg(F.min("document.doc_id").alias("first_id"))
    nodes = materialize(nodes, "distinct-fingerprints")
    links = find_spanning_links(nodes, max_distance, block_rows)
    return join_summary(hashed, with_component_id(nodes, links), ["node"], "left")


def _build_segment_masks(n_segments: int) -> Column:
    """Build an array of each segment's bit ``mask`` and its single-bit ``wildcards``."""

    def to_signed_long(bits: int) -> Column:
        return lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")

    boundaries = [_BITS * segment // n_segments for segment in range(n_segments + 1)]
    segments = [
        struct(
            to_signed_long((1 << high) - (1 << low)).alias("mask"),
            array(*(to_signed_long(1 << bit) for bit in range(low, high))).alias(
                "wildcards"
            ),
        )
        for low, high in pairwise(boundaries)
    ]
    return array(*segments)


def _variant_bits() -> Column:
    return col("node").bitwiseAND(col("mask").bitwiseXOR(col("wildcard")))


def _find_skewed_variants(
    fingerprints: DataFrame, segments: Column, block_rows: int
) -> DataFrame:
    """Return ``(wildcard, bits, blocks)`` for variants whose fingerprints need multiple blocks.

    A variant covers two segment values, so only the few frequent values need to be counted.
    """
    return (
        fingerprints.select("node", inline(segments))
        .groupBy("mask", col("node").bitwiseAND(col("mask")).alias("node"))
        .count()
        .filter(2 * col("count") > block_rows)
        .withColumn(
            "segment",
            F.filter(segments, lambda segment: segment["mask"] == col("mask"))[0],
        )
        .withColumn("wildcard", explode("segment.wildcards"))
        .groupBy("wildcard", _variant_bits().alias("bits"))
        .agg(ceil(F.sum("count") / block_rows).alias("blocks"))
        .filter(col("blocks") > 1)
    )


def _self_join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join rows sorted by tile, buffering each tile until it is complete."""
    buffer = np.empty((2, 0), np.int64)
    for chunk in chunks(batches, len, _JOIN_ROWS):
        buffer = np.hstack(
            [buffer, *(np.stack([batch["tile"], batch["node"]]) for batch in chunk)]
        )
        complete_tiles, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield _verified_links(*complete_tiles, max_distance)
    yield _verified_links(*buffer, max_distance)


def _verified_links(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the same-tile pairs within Hamming distance ``max_distance``.

    In a large corpus most of a tile's rows are unrelated. To prune candidates, the bits are split
    into ``max_distance + 1`` interleaved bands. Near duplicates must match on at least one whole
    band, so only those pairs are compared.
    """
    tile_sizes = np.unique(tiles, return_counts=True)[1]
    in_shared_tile = np.repeat(tile_sizes > 1, tile_sizes)
    tiles = tiles[in_shared_tile]
    nodes = nodes[in_shared_tile]
    forest = SpanningForest(len(nodes))
    bits = nodes.view(np.uint64)
    n_bands = max_distance + 1
    for band in range(n_bands):
        band_mask = np.uint64(sum(1 << bit for bit in range(band, _BITS, n_bands)))
        for left_indices, right_indices in _find_equal_key_pairs(
            tiles.view(np.uint64) ^ (bits & band_mask)
        ):
            is_match = (
                np.bitwise_count(bits[left_indices] ^ bits[right_indices])
                <= max_distance
            )
            forest.link(left_indices[is_match], right_indices[is_match])
    links = np.stack([nodes, nodes[forest.roots()]])
    left, right = np.unique(links[:, links[0] != links[1]], axis=1)
    return pa.record_batch({"left": left, "right": right})


def _find_equal_key_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of equal keys, batched by their offset in sorted order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    positions = np.arange(len(keys))
    remaining_in_group = (
        np.searchsorted(sorted_keys, sorted_keys, side="right") - positions - 1
    )
    for offset in range(1, remaining_in_group.max(initial=0) + 1):
        positions = positions[remaining_in_group[positions] >= offset]
        yield order[positions], order[positions + offset]
