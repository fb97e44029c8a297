"""Test BPE encoding and decoding against the tokenizers library as the reference."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from pagetide.llm import bpe, plans
from pagetide.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text

# Fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    "'",
    "s",
    "ll",
    "'re",
    "a",
    "the",
    "1",
    "!",
    "=",
    "é",
    "日",
]
FRAGMENTS += ["😀", "́", "<|endoftext|>", "<|endof", "text|>", "\x1c", "\x00"]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 333])
)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_merge_tree(vocabulary, text, leaf_chars):
    leaves = [
        vocabulary.encode(leaf) for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    return bpe.concatenate_encodings(vocabulary, leaves).tolist()


def test_sample_round_trip_matches_reference(spark, sample_dir, sample_texts, library):
    def compute_digests(text):
        ids = reference_token_ids(library, text)
        values = (
            np.array(ids, TOKEN_DTYPE).tobytes(),
            library.decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(value).hexdigest() for value in values)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in sample_texts]
    assert_same_rows(plans.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("leaf_chars", [300, bpe.LEAF_CHARS])
def test_edge_cases_match_reference_and_round_trip(
    odd_docs, vocabulary, library, leaf_chars
):
    encoded = bpe.encode_documents(odd_docs, vocabulary, leaf_chars)
    expected = [
        (
            doc_id,
            np.array(reference_token_ids(library, text), TOKEN_DTYPE).tobytes(),
            text or "",
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(encoded.select("*", bpe.decode("ids", vocabulary)), expected)


def test_duplicate_long_documents_are_spread_across_partitions(
    spark, vocabulary, library, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = generate_text(0, 200)
    docs = spark.range(0, 40, 1, 8).select(
        lit(1).alias("doc_id"), lit(text).alias("text")
    )
    encoded = bpe.encode_documents(docs, vocabulary, leaf_chars=300)
    ids, partition_ids = zip(*encoded.select("ids", spark_partition_id()).collect())
    assert (
        list(ids)
        == [np.array(reference_token_ids(library, text), TOKEN_DTYPE).tobytes()] * 40
    )
    assert len(set(partition_ids)) > 1


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(runs=st.lists(FRAGMENT_RUNS, max_size=40), leaf_chars=st.integers(5, 400))
def test_encoding_is_independent_of_split_points(vocabulary, library, runs, leaf_chars):
    text = "".join(fragment * count for fragment, count in runs)
    assert encode_with_merge_tree(vocabulary, text, leaf_chars) == reference_token_ids(
        library, text
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "ACGT", "0123456789", "-=", "\n", "日本語"]
)
def test_word_spanning_many_leaves_matches_reference(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_001))
    assert encode_with_merge_tree(vocabulary, text, 1500) == reference_token_ids(
        library, text
    )


@pytest.mark.parametrize("after", ["x", "<|endoftext|>", ""])
def test_encodes_long_whitespace_run_in_single_call(vocabulary, library, after):
    text = "a" + "\n" * 1_100_000 + after
    assert vocabulary.encode(text).tolist() == reference_token_ids(library, text)


def test_decoding_random_ids_matches_reference(spark, vocabulary, library):
    random_ids = (
        np.random.default_rng(0)
        .integers(0, [[256], [50257]], (2, 3000))
        .astype(TOKEN_DTYPE)
    )
    ids_df = spark.createDataFrame(
        [(None,), *((bytes(ids),) for ids in random_ids)], "ids binary"
    )
    expected = [
        (None,),
        *((library.decode(ids.tolist(), False),) for ids in random_ids),
    ]
    assert_same_rows(ids_df.select(bpe.decode("ids", vocabulary)), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.encode_documents(no_docs, vocabulary).isEmpty()
