"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm import embedding_dedup, plans
from pagetide.llm.embedding_dedup import find_near_duplicate_vectors
from pagetide.llm.embedding_recall import measure_recall
from pagetide.llm.product_quantizer import ProductQuantizer, unit_vectors
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpora import reference_component_ids, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def random_unit_vectors(seed, count):
    return unit_vectors(np.random.default_rng(seed).standard_normal((count, 64)), 64)


def rotate_vectors(vectors, cosine, seed):
    """Rotate unit ``vectors`` in random directions to a cosine similarity of exactly ``cosine``."""
    orthogonal = random_unit_vectors(seed, len(vectors))
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True), 64
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_similarity_search(spark, vectors, **options):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table).repartition(3), **options
    )
    return sorted(as_tuples(result_df))


def true_links(vectors):
    normalized = unit_vectors(vectors, 64)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    base = random_unit_vectors(0, 4000)
    above = rotate_vectors(base[:800], 0.9001, 1)
    below = rotate_vectors(base[800:1200], 0.8999, 2)
    vectors = np.vstack([base, 3 * above, below])
    actual = np.array([row[1] for row in run_similarity_search(spark, vectors)])
    expected = true_links(vectors).sum(1)
    assert expected.sum() == 2 * 800
    assert (actual <= expected).all() and actual.sum() >= 0.96 * expected.sum()


@pytest.mark.parametrize("tile_rows", [4096, 100])
def test_skewed_clusters_match_brute_force(spark, tile_rows):
    base = random_unit_vectors(3, 500)
    cluster = rotate_vectors(np.tile(base[0], (200, 1)), 0.955, 4)
    chain = [base[1:2]]
    for step in range(20):
        chain.append(rotate_vectors(chain[-1], 0.97, 10 + step))
    vectors = np.vstack([base, cluster, np.tile(cluster[:2], (40, 1)), *chain]).astype(
        np.float32
    )
    vectors = np.random.default_rng(0).permutation(vectors)
    links = true_links(vectors)
    component_ids = reference_component_ids(
        range(len(vectors)), lambda i, j: links[i, j]
    )
    expected = [
        (i, links[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    assert run_similarity_search(spark, vectors, tile_rows=tile_rows) == expected


@pytest.mark.parametrize("tile_rows", [4096, 150])
def test_dense_cluster_links_are_counted_without_comparing_all_pairs(
    spark, monkeypatch, tile_rows
):
    base = random_unit_vectors(6, 300)
    comparisons = spark.sparkContext.accumulator(0)
    size_by_cosine = {0.999: 700, 0.976: 50, 0.973: 50, 0.9: 20}
    cluster = [
        rotate_vectors(np.tile(base[0], (size, 1)), c, int(c * 1000))
        for c, size in size_by_cosine.items()
    ]
    vectors = np.vstack([base, *cluster, cluster[0][:5]])
    search_tile = embedding_dedup._search_tile

    def search_tile_spy(tile, *args):
        comparisons.add(
            tile["codes"].null_count * (len(tile) - tile["codes"].null_count)
        )
        return search_tile(tile, *args)

    monkeypatch.setattr(embedding_dedup, "_search_tile", search_tile_spy)
    link_counts = [
        row[1] for row in run_similarity_search(spark, vectors, tile_rows=tile_rows)
    ]
    assert link_counts == true_links(vectors).sum(axis=1).tolist()
    assert 0 < comparisons.value < 700**2


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (None, [1e-320, 1e-320]),
    ]
    rows += [(3, [-1.0, -1.0]), (4, [1.0, 1.0, 0.0]), (None, None)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(10, 22), 3, 4, None)]
    linked = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 3, 1, False)]
    assert_same_rows(result_df, singletons + linked)


def test_outlier_vector_length_does_not_increase_index_dimension(spark, monkeypatch):
    def fit_spy(sample, *args):
        dimensions.append(sample.shape[1])
        return fit(sample, *args)

    dimensions, fit = [], ProductQuantizer.fit
    monkeypatch.setattr(ProductQuantizer, "fit", fit_spy)
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0] * 10_000), (4, [1.0] * 10_000)]
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        result_df,
        [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)],
    )
    assert dimensions == [4]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(result_df, [(1, 0, 1, True)] * len(rows))


def test_sample_link_counts_match_brute_force(spark, sample_dir):
    rows = sorted(spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect())
    counts = true_links([row["embedding"] for row in rows]).sum(axis=1)
    result_df = plans.embedding_dedup(spark, sample_dir).select("vec_id", "n_links")
    assert_same_rows(
        result_df, [(row["vec_id"], count) for row, count in zip(rows, counts)]
    )


def test_measured_recall_reflects_links_missed_with_too_few_probes(spark):
    base = random_unit_vectors(7, 1000)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base, 0.9001, 8),
            rotate_vectors(base, 0.8999, 9),
            base[:100],
        ]
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    embeddings = spark.createDataFrame(table)
    result_df = find_near_duplicate_vectors(embeddings, recall=0.3)

    (metrics,) = measure_recall(
        embeddings, result_df, query_stride=5, block_rows=400
    ).collect()

    n_true = true_links(vectors)[::5].sum()
    n_found = sum(
        row["n_links"] for row in result_df.collect() if row["vec_id"] % 5 == 0
    )
    assert n_found < n_true and tuple(metrics) == (
        620,
        n_true,
        n_found,
        n_found / n_true,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 0, 0, None)),
        ([(0, None), (50, [0.0]), (100, [math.nan]), (1, [1.0])], (3, 0, 0, None)),
        ([(0, [1.0]), (0, [1.0]), (None, [1e300]), (50, [1.0, 0.0])], (3, 4, 0, 0.0)),
    ],
)
def test_measure_recall_handles_edge_case_vectors(spark, rows, expected):
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    no_links_df = embeddings.selectExpr("vec_id", "0L AS n_links")
    assert as_tuples(measure_recall(embeddings, no_links_df)) == [expected]


def test_asymmetric_distances_match_decoded_vectors_and_prune_most_pairs():
    vectors = random_unit_vectors(5, 3000)
    quantizer = ProductQuantizer.fit(vectors, lists=50, threshold=0.9, recall=0.99)
    members = vectors[quantizer.nearest_lists(vectors)[:, 0] == 7]
    codes = quantizer.encode(members, np.full(len(members), 7))
    decoded = quantizer.decode(codes, 7)
    distances = quantizer.asymmetric_distances(codes, 7, vectors[:200])
    expected = np.linalg.norm(decoded[:, None] - vectors[:200], axis=2)
    assert distances == pytest.approx(expected, abs=1e-4)
    search_radius = math.sqrt(0.2) + np.linalg.norm(
        decoded - members, axis=1, keepdims=True
    )
    assert (
        codes.shape[1] == 16
        and quantizer.probes < 15
        and (distances <= search_radius).mean() < 0.01
    )
