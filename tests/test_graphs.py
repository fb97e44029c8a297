"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from pagetide.operators import graphs
from pagetide.plans.trends import domain_flow_rank
from tests.odd_tables import at, write_tables


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    unvisited, components = set(neighbours), set()
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        unvisited -= members
        components.add(frozenset(members))
    return components


@pytest.mark.parametrize("links_per_task", [40, 1_000_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = list(pairwise(f"chain {i:04}" for i in range(600)))
    edges += [("", f"spoke {i}") for i in range(400)] + [("😀", "😀")]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    rng.shuffle(edges)
    edge_table = pa.table(list(zip(*edges)), names=["left", "right"])

    members = defaultdict(list)
    for node, component in graphs.connected_components(
        spark.createDataFrame(edge_table)
    ).collect():
        members[component].append(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def reference_flow_rank(history):
    domains = sorted({row[3] for row in history})
    paths_by_user = defaultdict(list)
    for row in sorted(history, key=lambda row: (row[2], row[0])):
        if not row[9]:
            paths_by_user[row[7]].append(domains.index(row[3]))
    edge_counts = Counter(
        edge for path in paths_by_user.values() for edge in pairwise(path)
    )
    n = len(domains)
    weights = np.array(
        [[edge_counts[src, dst] * (src != dst) for dst in range(n)] for src in range(n)]
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    return dict(zip(domains, zip(weights.sum(axis=0), weights.sum(axis=1), scores)))


def test_flow_rank_matches_exact_pagerank_solution(spark, odd_rows, tmp_path):
    latest_time = at("31 20:00")
    history = odd_rows["page_creates"] + [
        (
            10**6,
            latest_time,
            latest_time,
            "dead-end.example",
            1,
            "T",
            "/wiki/T",
            "Ann",
            7,
            False,
        ),
        (
            10**7,
            latest_time,
            latest_time,
            "bots-only.example",
            1,
            "T",
            "/wiki/T",
            "Ann",
            7,
            True,
        ),
    ]
    ranked_df = domain_flow_rank(
        spark, str(write_tables(tmp_path, {"page_creates": history}))
    )
    expected = reference_flow_rank(history)
    assert {row[0]: row[1:] for row in ranked_df.collect()} == {
        domain: pytest.approx(values, abs=1e-11) for domain, values in expected.items()
    }
