"""Near-duplicate embedding detection using a product-quantized index with exact verification.

Every distinct vector is a member of one inverted list and a query in the lists that it probes.
Within a list, lookup tables give each query's distance to each member's code. A pair is pruned only
if that distance exceeds the link radius by more than the member's quantization error, so by the
triangle inequality pruning is lossless. Candidates are reranked by exact cosine similarity. A pair
is missed only if neither vector probes the other's list.

Each list is searched in tiles of bounded size, which return link counts and a spanning forest
rather than pairs. A large cluster of near duplicates attracts a centroid and becomes that list's
*core*: the members within half the threshold angle of the centroid. Any two core members provably
link, so they are counted instead of compared, which avoids quadratic cost on large clusters.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.components import SpanningForest, with_component_id
from pagetide.llm.corpus import bounded_sample
from pagetide.llm.product_quantizer import (
    SUBSPACE_DIMENSIONS,
    ProductQuantizer,
    unit_vectors,
)
from pagetide.operators.joins import join_summary
from pagetide.workspace import materialize

THRESHOLD = 0.9
RECALL = 0.99
MAX_TRAINING_ROWS = 131_072
TILE_ROWS = 4096

_TRAINING_ROWS_PER_LIST = 64
_ROWS_AT_ONCE = 512
# Tolerance for rounding error in the single-precision distance lookups.
_ROUNDING = 1e-3
_ENTRY = "probes array<int>, codes binary, error double, in_core boolean"
_FINDINGS = "node string, links bigint, root string"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` marks the rows with that id. The index is trained on at most
    ``max_training_rows`` vectors but contains all vectors, and probes enough lists to reach the
    target ``recall`` for pairs at the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths never link. Identical vectors, as in duplicate rows, always link.
    A null id is used as ``component_id`` only if the component has no other id. Extra columns are
    ignored.
    """
    require_positive(max_training_rows=max_training_rows, tile_rows=tile_rows)
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    distinct = distinct_vectors(embeddings)
    search_results = _search_neighbors(
        distinct, threshold, recall, max_training_rows, tile_rows
    )
    nodes = (
        distinct.select("node", "first_id", (col("copies") - 1).alias("links"))
        .unionByName(search_results.drop("root"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("first_id").alias("first_id"), F.sum("links").alias("links"))
    )
    forest = search_results.filter(col("node") != col("root")).select("node", "root")
    components = with_component_id(nodes, forest.toDF("left", "right"))
    rows = _with_node_ids(embeddings)
    # Give invalid vectors non-matching join keys to avoid the skew that null keys would cause.
    join_key = coalesce("node", col("vec_id").cast("string")).alias("node")
    component_id = coalesce("component_id", "vec_id")
    return join_summary(
        rows.select("vec_id", join_key), components, ["node"], "left"
    ).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(node, embedding, copies, first_id)`` for each distinct finite, non-zero vector."""
    distinct = (
        _with_node_ids(embeddings)
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    return materialize(distinct, "vectors")


def _with_node_ids(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(
        col("vec_id").cast("long"), "embedding", _hash_vector(col("embedding"))
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null unless it is finite and non-zero."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    hash_parts = (lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in (1, 2))
    return when(is_valid, concat(*hash_parts)).alias("node")


def _search_neighbors(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    max_training_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return each linked vector's link count and root per tile or core, as ``_FINDINGS`` rows."""
    vectors = vectors.select(
        "node", "copies", "embedding", size("embedding").alias("length")
    )
    shared_lengths = vectors.groupBy("length").count().filter(col("count") > 1)
    n_vectors, max_length = shared_lengths.agg(F.sum("count"), F.max("length")).first()
    if not n_vectors:
        return vectors.sparkSession.createDataFrame([], _FINDINGS)
    # All vectors are padded to one width, so an outlier with a unique length must not inflate it.
    vectors = vectors.filter(col("length") <= max_length)
    width = math.ceil(max_length / SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS
    n_lists = math.isqrt(n_vectors)
    training_rows = min(n_lists * _TRAINING_ROWS_PER_LIST, max_training_rows)
    sample = bounded_sample(vectors, "node", training_rows)
    batches = sample.select("embedding").toArrow().to_batches(_ROWS_AT_ONCE)
    normalized = np.vstack(
        [_extract_unit_vectors(batch, width).astype(np.float32) for batch in batches]
    )
    quantizer = ProductQuantizer.fit(normalized, n_lists, threshold, recall)

    encoded = vectors.mapInArrow(
        partial(_encode_batches, quantizer, threshold),
        f"{vectors.schema.toDDL()}, {_ENTRY}",
    )
    index = materialize(encoded, "vector-index").withColumn("home", col("probes")[0])
    tiles = _assign_tiles(index, tile_rows).groupBy(
        "list", "length", "member_block", "query_block"
    )
    tile_results = tiles.applyInArrow(
        lambda tile: _search_tile(tile, quantizer, threshold), _FINDINGS
    )
    return materialize(
        tile_results.unionByName(_link_core_members(index)), "vector-links"
    )


def _link_core_members(index: DataFrame) -> DataFrame:
    members = index.filter("in_core").select("node", "copies", "home", "length")
    cores = members.groupBy("home", "length").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return join_summary(members, cores, ["home", "length"]).select(
        "node", link_count, "root"
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return unit_vectors(rows["embedding"].to_numpy(zero_copy_only=False), width)


def _encode_batches(
    quantizer: ProductQuantizer, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize each batch of vectors and append the ``_ENTRY`` columns."""
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            rows = batch.slice(start, _ROWS_AT_ONCE)
            normalized = _extract_unit_vectors(rows, quantizer.width)
            probes = quantizer.nearest_lists(normalized)
            codes = quantizer.encode(normalized, probes[:, 0])
            errors = np.linalg.norm(
                normalized - quantizer.decode(codes, probes[:, 0]), axis=1
            )
            centroids = quantizer.centroids[probes[:, 0]].astype(float)
            in_core = (normalized * centroids).sum(
                axis=1
            ) > core_cosine * np.linalg.norm(centroids, axis=1)
            yield (
                rows.append_column("probes", pa.array(list(probes)))
                .append_column("codes", pa.array([code.tobytes() for code in codes]))
                .append_column("error", pa.array(errors))
                .append_column("in_core", pa.array(in_core))
            )


def _assign_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each list's members and queries into blocks, with one tile per block pair.

    Core members go in separate blocks with negative ids. Two core blocks are never paired.
    """
    is_member = col("list") == col("home")
    in_core = col("in_core")
    probe_rows = index.withColumn("list", explode("probes")).withColumn(
        "in_core", in_core & is_member
    )

    def count_blocks(condition: Column) -> Column:
        core, non_core = (
            count_if(condition & subset) / tile_rows for subset in (in_core, ~in_core)
        )
        return struct(ceil(core).alias("core"), ceil(non_core).alias("rest"))

    def assign_blocks(
        rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        counts = col(f"{block_col}s")
        other_counts = col(f"{other_block_col}s")
        node_hash = xxhash64("node")
        block = when(in_core, -1 - pmod(node_hash, counts.core)).otherwise(
            pmod(node_hash, counts.rest)
        )
        start = when(in_core, 0).otherwise(-other_counts.core)
        other_blocks = when(
            start < other_counts.rest, sequence(start, other_counts.rest - 1)
        )
        return rows.withColumn(block_col, block).withColumn(
            other_block_col, explode(other_blocks)
        )

    block_counts = probe_rows.groupBy("list").agg(
        count_blocks(is_member).alias("member_blocks"),
        count_blocks(lit(True)).alias("query_blocks"),
    )
    # Safe to broadcast: one row per list, and there are fewer lists than training rows.
    probe_rows = probe_rows.join(broadcast(block_counts), "list")
    members = assign_blocks(probe_rows.filter(is_member), "member_block", "query_block")
    queries = assign_blocks(
        probe_rows.drop("probes", "codes", "error"), "query_block", "member_block"
    )
    combined = members.unionByName(queries, allowMissingColumns=True)
    return combined.drop("member_blocks", "query_blocks", "in_core")


def _search_tile(
    tile: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    node_ids, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    tile = tile.append_column("number", pa.array(node_indices))
    copies, link_counts = np.zeros((2, len(node_ids)), np.int64)
    copies[node_indices] = tile["copies"].to_numpy()
    forest = SpanningForest(len(node_ids))
    members = tile.filter(tile["codes"].is_valid())
    queries = tile.filter(tile["codes"].is_null())
    if len(members):
        for left, right in _find_linked_pairs(members, queries, quantizer, threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            forest.link(left, right)
    nodes = pa.array(node_ids, pa.string())
    results = pa.table(
        {"node": nodes, "links": link_counts, "root": nodes.take(forest.roots())}
    )
    return results.filter(link_counts > 0)


def _find_linked_pairs(
    members: pa.Table, queries: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and query node indices (``number``) of the links this tile counts."""
    list_id = members["list"][0].as_py()
    member_indices = members["number"].to_numpy()
    member_vectors = _extract_unit_vectors(members, quantizer.width)
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
        len(member_vectors), -1
    )
    max_distances = (
        math.sqrt(2 - 2 * threshold) + members["error"].to_numpy()[:, None] + _ROUNDING
    )
    probes = np.stack(members["probes"].to_numpy())
    for batch in queries.to_batches(_ROWS_AT_ONCE):
        query_vectors = _extract_unit_vectors(batch, quantizer.width)
        query_indices = batch["number"].to_numpy()
        # If two vectors probe each other's lists, count the pair only for the lower query index.
        is_mutual = _build_probe_mask(probes, batch["home"].to_numpy())
        should_count = ~is_mutual | (query_indices < member_indices[:, None])
        candidates = should_count & (
            quantizer.asymmetric_distances(codes, list_id, query_vectors)
            <= max_distances
        )
        rows, columns = (np.flatnonzero(candidates.any(axis=axis)) for axis in (1, 0))
        confirmed = member_vectors[rows] @ query_vectors[columns].T >= threshold
        match_rows, match_columns = np.nonzero(
            confirmed & candidates[np.ix_(rows, columns)]
        )
        yield member_indices[rows[match_rows]], query_indices[columns[match_columns]]


def _build_probe_mask(probes: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Return a boolean mask whose entry ``[i, j]`` is true if ``probes[i]`` has ``lists[j]``."""
    unique_lists, columns = np.unique(lists, return_inverse=True)
    rows, positions = np.nonzero(np.isin(probes, unique_lists))
    mask = np.zeros((len(probes), len(unique_lists)), bool)
    mask[rows, np.searchsorted(unique_lists, probes[rows, positions])] = True
    return mask[:, columns]
