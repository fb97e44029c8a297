"""Partition-local union-find, used as one step of distributed connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

ROOTS_SCHEMA = "node {node_type}, root {node_type}, root_rank bigint"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its connected component.

    Input batches contain edges as ``(left, right, left_rank, right_rank)``.
    """
    if edge_batches := list(batches):
        yield _roots(pa.Table.from_batches(edge_batches))


def _roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["left"].chunks, *edges["right"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[indices] = np.concatenate([edges["left_rank"], edges["right_rank"]])
    rank_order = np.argsort(ranks)
    positions = np.argsort(rank_order)
    roots = rank_order[
        find_component_roots(len(nodes), *np.split(positions[indices], 2))[positions]
    ]
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "root_rank": ranks[roots]}
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest index in its connected component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents
