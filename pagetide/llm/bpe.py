"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are
encoded in separate tasks. Their token ids are then merged pairwise up the tree. Splitting changes
the tokens near the boundary, so each merge re-encodes a window around it, doubling the window until
both ends match the existing tokens. A token sequence is the BPE encoding of its text if and only if
every adjacent pair is the encoding of its own text, so a window that matches at both ends can be
spliced in. The result is identical to encoding the text in a single pass.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, spark_partition_id

from pagetide.functions.arguments import require_positive
from pagetide.llm.corpus import decodable_text, doc_id, document_key
from pagetide.llm.tasks import batch_udf, map_rows
from pagetide.llm.vocabulary import TOKEN_DTYPE, Vocabulary

LEAF_CHARS = 32_768

# A split can shift pre-token boundaries within 4 characters (16 tokens). A match must be longer.
_MIN_MATCHING_TOKENS = 32
_LEAF_SCHEMA = "doc_id bigint, version bigint, origin int, leaf int"


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, ids)``, with little-endian 32-bit token ids.

    Null and empty texts produce no tokens. Every input row yields an output row, including
    duplicate rows and rows with a null or duplicate ``doc_id``. Extra columns are ignored. Only
    texts longer than ``leaf_chars`` characters are shuffled.
    """
    require_positive(leaf_chars=leaf_chars)
    encode_udf = batch_udf(lambda text: vocabulary.encode(text).tobytes(), "binary")

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            yield from (
                (*key, *leaf) for leaf in enumerate(split_into_leaves(text, leaf_chars))
            )

    def merge_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (document_id, *_), leaf_rows in groupby(rows, itemgetter(0, 1, 2)):
            leaves, n_copies = {}, 0
            for *_, leaf_index, ids in leaf_rows:
                leaves[leaf_index] = np.frombuffer(ids, TOKEN_DTYPE)
                n_copies += leaf_index == 0
            merged_ids = concatenate_encodings(
                vocabulary, list(leaves.values())
            ).tobytes()
            yield from ((document_id, merged_ids) for _ in range(n_copies))

    is_long = length(decodable_text()) > leaf_chars
    long_docs = docs.filter(is_long).select(document_key(), decodable_text())
    # Key by source partition so a heavily duplicated row is merged per partition, avoiding skew.
    long_docs = long_docs.select(
        "document.*", spark_partition_id().alias("origin"), "text"
    )
    group_keys = ["doc_id", "version", "origin"]
    encoded_leaves = (
        map_rows(long_docs, split_documents, f"{_LEAF_SCHEMA}, text string")
        .hint("rebalance", *group_keys, "leaf")
        .select(*group_keys, "leaf", encode_udf("text"))
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "leaf")
    )
    short_docs = docs.filter(~is_long).select(
        doc_id(), encode_udf(decodable_text()).alias("ids")
    )
    return short_docs.unionByName(
        map_rows(encoded_leaves, merge_leaves, "doc_id bigint, ids binary")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode binary token ids to text, including special tokens. Null input returns null."""

    def decode_ids(value: bytes | None) -> str | None:
        return (
            None
            if value is None
            else vocabulary.decode(np.frombuffer(value, TOKEN_DTYPE))
        )

    return batch_udf(decode_ids, "string")(ids)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (length(ids) / TOKEN_DTYPE.itemsize).cast("long")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into ordered leaves of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def concatenate_encodings(
    vocabulary: Vocabulary, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the encodings of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    halves = (
        concatenate_encodings(vocabulary, half)
        for half in (leaves[:middle], leaves[middle:])
    )
    return _merge_encodings(vocabulary, *halves)


def _merge_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    ids = np.concatenate([left, right])
    margin = _MIN_MATCHING_TOKENS
    radius = 2 * margin
    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while not vocabulary.starts_character(ids[start]):
            start -= 1
        while end < len(ids) and not vocabulary.starts_character(ids[end]):
            end += 1
        window = ids[start:end]
        reencoded = vocabulary.encode(vocabulary.decode(window))
        left_matches = start == 0 or np.array_equal(window[:margin], reencoded[:margin])
        right_matches = end == len(ids) or np.array_equal(
            window[-margin:], reencoded[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], reencoded, ids[end:]])
        radius *= 2
