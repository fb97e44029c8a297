"""Helpers for reading corpus tables, building document keys, holdout splitting and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pagetide.session import configure

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def decodable_text() -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Return a composite key of id and text hash, to disambiguate null or duplicate ids.

    Only duplicate rows share a key.
    """
    return struct(doc_id(), xxhash64(text_or_empty()).alias("version")).alias(
        "document"
    )


def held_out() -> Column:
    """Flag rows in the 20% of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0).alias("held_out")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, independent of partitioning."""
    # Pre-filter so that each partition does not send ``limit`` rows to the global limit.
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    sample_score = deterministic_uniform(key)
    return df.filter(sample_score < fraction).orderBy(sample_score, key).limit(limit)
