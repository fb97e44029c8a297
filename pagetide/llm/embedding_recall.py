"""Recall of the embedding index, measured against a brute-force search.

The index calibrates its probe count on a sample, so recall is worth measuring on new kinds of data.
A fixed subset of queries is compared exactly with all vectors, block by block. The cost is
proportional to the number of queries times the number of vectors, so a larger table needs a larger
stride.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.embedding_dedup import THRESHOLD, distinct_vectors
from pagetide.llm.product_quantizer import unit_vectors

QUERY_STRIDE = 50
BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 256


def measure_recall(
    embeddings: DataFrame,
    search_results: DataFrame,
    threshold: float = THRESHOLD,
    query_stride: int = QUERY_STRIDE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Measure the recall of ``(vec_id, n_links)`` search results against brute force.

    Returns one row ``(queries, true_links, found_links, recall)``. The queries are all rows whose
    id is divisible by ``query_stride``, including duplicate rows and excluding null ids. The search
    verifies every link exactly, so comparing counts is sufficient. Vectors that cannot link in the
    search do not link here either. Recall is null if there are no true links.
    """
    require_positive(query_stride=query_stride, block_rows=block_rows)
    is_query = col("vec_id") % query_stride == 0
    queries = distinct_vectors(embeddings.filter(is_query))
    members = distinct_vectors(embeddings)
    block_counts = {
        block_col: max(math.ceil(vectors.count() / block_rows), 1)
        for block_col, vectors in [("query_block", queries), ("member_block", members)]
    }

    def group_by_block_pair(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return vectors.select(
            "embedding",
            "copies",
            size("embedding").alias("length"),
            pmod(F.hash("node"), block_counts[block_col]).alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        ).groupBy("length", *block_counts)

    matches = (
        group_by_block_pair(queries, "query_block", "member_block")
        .cogroup(group_by_block_pair(members, "member_block", "query_block"))
        .applyInArrow(
            lambda left, right: _count_matches(left, right, threshold),
            "true_links bigint",
        )
    )
    # Subtract self-matches: every query matches its own row, which does not count as a link.
    true_links = matches.unionByName(
        queries.select((-col("copies")).alias("true_links"))
    )
    found_links = search_results.filter(is_query).select(
        col("n_links").alias("found_links")
    )
    totals = true_links.unionByName(found_links, allowMissingColumns=True).agg(
        count("found_links").alias("queries"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("true_links", "found_links")
        ),
    )
    return totals.withColumn("recall", try_divide("found_links", "true_links"))


def _count_matches(queries: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    """Count the query-member row pairs whose cosine similarity is at least ``threshold``."""
    n_matches = 0
    if len(members):
        vectors = members["embedding"].to_numpy()
        member_vectors = unit_vectors(vectors, len(vectors[0]))
        copies = members["copies"].to_numpy()
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            query_vectors = unit_vectors(
                batch["embedding"].to_numpy(zero_copy_only=False),
                member_vectors.shape[1],
            )
            n_matches += int(
                batch["copies"].to_numpy()
                @ (query_vectors @ member_vectors.T >= threshold)
                @ copies
            )
    return pa.table({"true_links": [n_matches]})
