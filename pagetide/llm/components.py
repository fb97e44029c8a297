"""Group near duplicates into connected components without enumerating all pairs in a group."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from pagetide.functions.union_find import find_component_roots
from pagetide.operators.graphs import connected_components
from pagetide.operators.joins import join_summary


class SpanningForest:
    """Union-find over ``size`` row indices, using O(``size``) memory for any number of edges."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._pending: list[np.ndarray] = []
        self._pending_count = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between ``left[i]`` and ``right[i]`` for every ``i``."""
        edge_roots = self._roots[np.stack([left, right])]
        self._pending.append(edge_roots[:, edge_roots[0] != edge_roots[1]])
        self._pending_count += self._pending[-1].shape[1]
        if self._pending_count > len(self._roots):
            self.roots()

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        if self._pending:
            merged = find_component_roots(len(self._roots), *np.hstack(self._pending))
            self._roots, self._pending, self._pending_count = merged[self._roots], [], 0
        return self._roots


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label ``(node, first_id, ...)`` rows by connected component, given ``(left, right)`` edges.

    ``component`` is a representative node, and ``component_id`` is the component's minimum
    ``first_id``.
    """
    components = connected_components(edges)
    members = components.join(nodes, "node")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("least"))
    return nodes.join(
        join_summary(components, min_ids, ["component"]), "node", "left"
    ).select(
        *nodes.columns,
        coalesce("component", "node").alias("component"),
        coalesce("least", "first_id").alias("component_id"),
    )
