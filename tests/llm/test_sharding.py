"""Tests for hash sharding against a Python reference that splits buckets recursively."""

from collections import defaultdict

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from pagetide.llm import plans
from pagetide.llm.sharding import (
    assign_shards,
    find_document,
    hash_bits,
    shard_sizes,
    write_shards,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import documents

SKEWED_DOCUMENTS = [
    (doc_id, "é" * (1400 if doc_id % 37 == 0 else doc_id % 50)) for doc_id in range(600)
]


def reference_shards(rows, max_bytes, prefix=""):
    def hash_to_bits(doc_id):
        return f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little', signed=True), 42):064b}"

    if len(rows) <= 1 or sum(8 + len(text.encode()) for _, text in rows) <= max_bytes:
        return [(doc_id, f"h{prefix}") for doc_id, _ in rows]
    zero_bucket, one_bucket = (
        [row for row in rows if hash_to_bits(row[0])[len(prefix)] == bit]
        for bit in "01"
    )
    return reference_shards(zero_bucket, max_bytes, f"{prefix}0") + reference_shards(
        one_bucket, max_bytes, f"{prefix}1"
    )


def get_shard_assignments(docs, max_bytes):
    return assign_shards(docs, max_bytes).select("doc_id", "shard")


def assert_shards_within_limit(sharded_df, max_bytes):
    sizes_by_shard = defaultdict(list)
    for shard, text in as_tuples(sharded_df.select("shard", "text")):
        sizes_by_shard[shard].append(8 + len((text or "").encode()))
    assert None not in sizes_by_shard
    assert all(
        sum(row_sizes) <= max_bytes or len(row_sizes) == 1
        for row_sizes in sizes_by_shard.values()
    )
    manifest = [
        (shard, len(row_sizes), sum(row_sizes))
        for shard, row_sizes in sizes_by_shard.items()
    ]
    assert_same_rows(shard_sizes(sharded_df), manifest)


@pytest.mark.parametrize("limit", [10**9, 9000, 3000, 100])
def test_only_oversized_buckets_split(spark, limit):
    assert_same_rows(
        get_shard_assignments(documents(spark, SKEWED_DOCUMENTS), limit),
        reference_shards(SKEWED_DOCUMENTS, limit),
    )


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    docs = documents(spark, [(1, "ab"), (2, "cd")])
    assert_same_rows(get_shard_assignments(docs, 20), [(1, "h"), (2, "h")])
    assert get_shard_assignments(docs, 19).select("shard").distinct().count() == 2


def test_adding_documents_only_extends_shard_hash_prefixes(spark):
    initial_shards = dict(
        as_tuples(get_shard_assignments(documents(spark, SKEWED_DOCUMENTS[:200]), 9000))
    )
    resharded_df = get_shard_assignments(
        documents(spark, SKEWED_DOCUMENTS), 9000
    ).withColumn("bits", hash_bits())
    for doc_id, shard, bits in as_tuples(resharded_df):
        assert bits.startswith(shard) and shard.startswith(
            initial_shards.get(doc_id, "h")
        )


def test_hot_key_is_split_across_shards_within_size_limit(spark):
    hot_key_rows = [(5, "x" * (i * 37 % 1900)) for i in range(200)]
    rows = SKEWED_DOCUMENTS + hot_key_rows + [(None, "y" * 90)] * 200
    sharded_df = assign_shards(documents(spark, rows), 2000)
    assert_shards_within_limit(sharded_df, 2000)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)


def test_write_preserves_edge_case_rows_and_rejects_existing_path(odd_docs, tmp_path):
    docs = odd_docs.withColumn("shard", lit(3))
    output_dir = tmp_path / "shards"
    written_df = write_shards(docs, str(output_dir), 1200)
    assert_shards_within_limit(written_df, 1200)
    assert_same_rows(written_df.drop("shard"), odd_docs)
    assert (
        len(list(output_dir.glob("shard=h*")))
        == written_df.select("shard").distinct().count()
        > 5
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(output_dir))


def test_document_lookup_prunes_other_shards(spark, tmp_path):
    output_dir = tmp_path / "shards"
    shard_by_id = dict(reference_shards(SKEWED_DOCUMENTS, 9000))
    write_shards(documents(spark, SKEWED_DOCUMENTS), str(output_dir), 9000)
    result_df = find_document(spark, str(output_dir), 123)
    for file in output_dir.glob("shard=*/*.parquet"):
        if file.parent.name != f"shard={shard_by_id[123]}":
            file.unlink()
    assert_same_rows(result_df.select("doc_id", "text"), [SKEWED_DOCUMENTS[123]])


def test_sample_round_trip_preserves_ids_and_sizes(spark, sample_dir, sample_texts):
    result_df = plans.hash_sharding(spark, sample_dir).select("doc_id", "n_bytes")
    assert_same_rows(
        result_df, [(doc_id, 8 + len(text.encode())) for doc_id, text in sample_texts]
    )


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert write_shards(no_docs, f"{tmp_path}/shards").isEmpty()
