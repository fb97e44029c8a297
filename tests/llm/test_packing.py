"""Tests that packed sequences contain every token exactly once, with no gaps and minimal padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagetide.llm import packing, plans
from pagetide.llm.packing import OnlinePacker, Piece, assemble_sequences, pack_documents
from pagetide.llm.vocabulary import TOKEN_DTYPE
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text


def reference_tokens(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_DTYPE
    )


def get_contiguous_lengths(pieces, group_col, offset_col):
    """Return each group's total length, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == end_offsets[piece[group_col]] and piece["length"] > 0
        )
        end_offsets[piece[group_col]] += piece["length"]
    return end_offsets


def test_all_sample_tokens_are_packed_into_full_sequences(
    spark, sample_dir, sample_texts, library
):
    tokens = {doc_id: reference_tokens(library, text) for doc_id, text in sample_texts}
    pieces = plans.sequence_packing(spark, sample_dir).collect()
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(tokens[doc_id][start : start + length].tobytes())
        assert doc_tokens == len(tokens[doc_id])
    min_length, *other_lengths = sorted(
        get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert min_length <= 1024 and set(other_lengths) == {1024}


@pytest.mark.parametrize(("capacity", "open_windows"), [(1, 1), (64, 1), (100, 8)])
def test_partial_sequences_are_merged_across_partitions(
    spark, vocabulary, library, capacity, open_windows
):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(120)]
    docs = documents(spark, rows).repartition(packing.PARTITIONS_PER_MERGE + 2)
    pieces = pack_documents(docs, vocabulary, capacity, open_windows)
    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(pieces).collect()
    }

    unpacked_tokens = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        sequence = sequences[piece["sequence_id"]]
        offset = piece["offset"]
        assert sequence["doc_ids"][sequence["offsets"].index(offset)] == piece["doc_id"]
        ids = np.frombuffer(sequence["ids"], TOKEN_DTYPE)
        unpacked_tokens[piece["doc_id"]] += ids[
            offset : offset + piece["length"]
        ].tolist()
    assert unpacked_tokens == {
        doc_id: reference_tokens(library, text).tolist() for doc_id, text in rows
    }
    lengths = sorted(
        len(row["ids"]) // TOKEN_DTYPE.itemsize for row in sequences.values()
    )
    assert set(lengths[2:]) == {capacity}


def test_preserves_all_tokens_of_edge_case_rows(odd_docs, vocabulary, library):
    pieces = pack_documents(odd_docs, vocabulary).collect()
    assert max(get_contiguous_lengths(pieces, "sequence_id", "offset").values()) == 1024
    actual = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], TOKEN_DTYPE).tolist(), piece["start"]
        )
    )
    tokenized_docs = (
        (doc_id, reference_tokens(library, text).tolist())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in tokenized_docs for token in enumerate(ids)
    )


def test_packer_selects_best_fit_window_and_emits_fullest():
    def get_spans(pieces):
        return [(piece.doc_id, piece.start, piece.length) for piece in pieces]

    packer = OnlinePacker(capacity=10, open_windows=2)
    pieces = [
        Piece(doc_id, 0, n, bytes(4 * n)) for doc_id, n in enumerate([6, 7, 3, 8, 5])
    ]
    assert list(map(get_spans, packer.pack(pieces))) == [
        [(1, 0, 7), (2, 0, 3)],
        [(3, 0, 8), (4, 0, 2)],
    ]
    assert get_spans(packer.leftovers()) == [(0, 0, 6), (4, 2, 3)]


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).isEmpty()
