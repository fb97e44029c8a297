"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import string

import pytest
import xxhash

from pagetide.llm import plans, simhash
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, reference_component_ids, split_words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = reference_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(zip(ids, fingerprints, component_ids))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_groups(sample_texts)
    ]
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50
    assert_same_rows(plans.simhash_dedup(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(odd_docs):
    expected = [
        (doc_id, to_signed_int64(bits), component_id)
        for doc_id, bits, component_id in reference_groups(EDGE_CASE_DOCUMENTS)
    ]
    assert_same_rows(simhash.find_near_duplicate_groups(odd_docs), expected)


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 999), (4, 16), (0, 16), (3, 16), (7, 64)]
)
def test_spanning_links_preserve_components_of_chains_and_dense_clusters(
    spark, distance, block_rows
):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for n_flips in (0, distance, distance, distance + 1, distance):
            fingerprints.add(bits := flip_random_bits(rng, bits, n_flips))
    centre = rng.getrandbits(64)
    fingerprints = sorted(
        fingerprints
        | {flip_random_bits(rng, centre, rng.randint(1, 6)) for _ in range(300)}
    )
    nodes = [to_signed_int64(bits) for bits in fingerprints]

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    links = set(
        map(
            frozenset,
            simhash.find_spanning_links(nodes_df, distance, block_rows).collect(),
        )
    )

    actual = reference_component_ids(
        nodes, lambda a, b: frozenset((nodes[a], nodes[b])) in links
    )
    expected = reference_component_ids(
        nodes, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    )
    assert actual == expected


def test_link_count_is_linear_for_dense_cluster(spark):
    nodes = {to_signed_int64(1 << i | 1 << j) for i in range(64) for j in range(64)}
    links = simhash.find_spanning_links(
        spark.createDataFrame([(n,) for n in nodes], "node bigint")
    )
    assert len(nodes) - 1 <= links.count() <= 64 * len(nodes)


def test_heavily_duplicated_text_uses_skew_join(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'same', hex(id)) AS text"
    )
    groups = simhash.find_near_duplicate_groups(docs)
    assert sum(row["component_id"] == 0 for row in groups.collect()) == 15_000
    groups.explain()
    assert "skew=true" in capsys.readouterr().out


def test_dedup_keeps_exactly_one_original_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert set(as_tuples(deduped_df)) <= set(as_tuples(odd_docs))
    expected_ids = [1, 4, 5, 6, 7, 8, 8, 11, None, -(2**63), 13, 14]
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
