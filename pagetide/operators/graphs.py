"""Connected components and PageRank over edge-list DataFrames."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from pagetide.functions.union_find import ROOTS_SCHEMA, local_roots
from pagetide.operators.events import union_all
from pagetide.workspace import materialize

LINKS_PER_TASK = 500_000

DAMPING = 0.85
RANK_TOLERANCE = 1e-12
# PageRank iterations per pass. Each pass ends by truncating lineage and checking convergence.
STEPS_PER_PASS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each string or numeric node in the edges ``(left, right)``.

    Each pass contracts the nodes connected within a partition into the lowest-ranked one. Ranks
    are hashes reseeded on every pass, so even a path graph shrinks by a constant fraction each
    time, and the number of passes is logarithmic in its length. Iteration stops once the
    remaining edges fit in a single task.
    """
    mappings = []
    for seed in itertools.count():
        links = materialize(links.distinct(), "links")
        num_partitions = links.count() // LINKS_PER_TASK + 1
        mappings.append(materialize(_merge_step(links, num_partitions, seed), "merges"))
        if num_partitions == 1:
            break
        links = _relabel_links(links, mappings[-1])

    labels = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        component = coalesce("merged_into", "component").alias("component")
        labels = materialize(joined_df.select("node", component), "components")
    return labels


def _merge_step(links: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    ranks = {f"{side}_rank": xxhash64(side, lit(seed)) for side in ("left", "right")}
    # Range partitioning co-locates a node's edges but splits a hub across bounded-size partitions.
    partitioned_df = links.repartitionByRange(
        num_partitions, "left", "right"
    ).withColumns(ranks)
    schema = ROOTS_SCHEMA.format(node_type=links.schema["left"].dataType.simpleString())
    roots = partitioned_df.mapInArrow(local_roots, schema)
    min_rank_root = F.min(struct("root_rank", "root"))["root"]
    return roots.groupBy("node").agg(min_rank_root.alias("component"))


def _relabel_links(links: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace edge endpoints with their component labels and drop the resulting self-loops."""
    return (
        links.join(mapping_df.toDF("left", "one"), "left")
        .join(mapping_df.toDF("right", "other"), "right")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
    )


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute PageRank ``(node, score)`` for edges ``(source, target, weight)`` with no self-loops.

    Probability mass that does not follow an edge, including that of dangling nodes, teleports
    uniformly. A node's score is its incoming contributions plus an equal share of that mass.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (damping * col("weight") / col("total")).alias("chance")
    link_transitions = links.join(out_weights, "source").select(
        "source", "target", probability
    )
    # Zero-probability self-loops keep nodes with no incoming edges in each iteration's result.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("chance")
    )
    transitions = materialize(self_loops.union(link_transitions), "steps")
    num_nodes = max(nodes.count(), 1)
    ranks = nodes.select("node", lit(1 / num_nodes).alias("score"))
    inflow = F.sum(col("score") * col("chance"))
    for _ in range(math.ceil(math.log(tolerance * (1 - damping), damping))):
        # The teleport term is held constant within a pass. It is exact once the scores converge.
        teleport = (
            1 - (transitions.join(ranks, "node").agg(inflow).first()[0] or 0)
        ) / num_nodes
        new_ranks = ranks
        for _ in range(STEPS_PER_PASS):
            by_target = transitions.join(new_ranks, "node").groupBy("target")
            new_ranks = by_target.agg(inflow + teleport).toDF("node", "score")
        new_ranks = materialize(new_ranks, "ranks")
        total_score = new_ranks.agg(F.sum("score")).first()[0] or 1
        old_ranks = ranks
        ranks = new_ranks.withColumn("score", col("score") / total_score)
        if _l1_distance(old_ranks, ranks) <= tolerance:
            break
    return ranks


def _l1_distance(old_ranks: DataFrame, new_ranks: DataFrame) -> float:
    """Return the sum of absolute score differences across all nodes."""
    signed_scores = union_all(new_ranks, old_ranks.withColumn("score", -col("score")))
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0] or 0.0
