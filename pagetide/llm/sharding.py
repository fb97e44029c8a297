"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A shard holds the documents whose id hashes share a prefix. Starting from a single bucket, only
buckets over the byte limit are split on the next bit. A document's shard can therefore be derived
from its id, and documents are well mixed. As the corpus grows, shards split, but no document ever
moves between two shards that both still exist.

The directory is a table indexed by hash prefix, in which several slots may point to one bucket.
When a few buckets need more bits than its depth, they get a small child directory, which avoids
doubling the whole table. Directories are never collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    overlay,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from pagetide.functions.arguments import require_positive
from pagetide.llm.corpus import doc_id, text_or_empty
from pagetide.workspace import materialize

SHARD_BYTES = 64 * 1024**2
SHARD_COLUMN = "shard"

_HASH_BITS = 62
_ID_BYTES = 8
_SPARE_BITS = 3


@dataclass(frozen=True)
class _HashDirectory:
    """Lookup table of ``(slot, bucket, overflows)`` for assigned ``depth``-bit hash prefixes."""

    depth: int
    slots: DataFrame
    overflows: bool


def document_bytes() -> Column:
    """Return the size counted towards the shard limit: the id plus the uncompressed UTF-8 text."""
    return octet_length(text_or_empty()).cast("long") + _ID_BYTES


def hash_bits() -> Column:
    """Return a row's id hash in shard name format. The row's shard name is a prefix of it."""
    return _format_shard_name(_hash_doc_id())


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column holding ``h`` followed by the hash prefix, such as ``h0110``.

    No shard exceeds ``shard_bytes``, as measured by :func:`document_bytes`, unless it holds a
    single oversized document. Rows with duplicate or null ids cannot be split by hash. If they
    exceed the limit, they go to overflow shards such as ``h0110-3-1``, where only the numeric
    suffixes depend on the input partitioning. Null text is treated as empty. All rows and columns
    are preserved, but an existing ``shard`` column is overwritten.
    """
    require_positive(shard_bytes=shard_bytes)
    df = docs.select(
        struct("*").alias("row"),
        _hash_doc_id().alias("hash"),
        document_bytes().alias("bytes"),
    )
    directories = _build_directories(df, shard_bytes)
    df = df.withColumn("entry", lit(None))
    for directory in directories:
        entries = directory.slots.select(
            "slot", struct("bucket", "overflows").alias("found")
        )
        df = (
            df.withColumn(
                "slot", _hash_prefix(col("hash"), _HASH_BITS, directory.depth)
            )
            .join(entries, "slot", "left")
            .select("row", "hash", "bytes", coalesce("entry", "found").alias("entry"))
        )
    df = df.withColumn("name", _format_shard_name(col("entry.bucket")))
    if any(directory.overflows for directory in directories):
        overflow = _assign_overflow_pages(df.filter("entry.overflows"), shard_bytes)
        df = df.filter(~col("entry.overflows")).unionByName(overflow)
    sharded_docs = df.select(
        col("row").withField(SHARD_COLUMN, col("name")).alias("row")
    )
    return sharded_docs.select("row.*")


def write_shards(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write :func:`assign_shards` output as Parquet partitioned by shard, and read it back.

    ``path`` must not already exist. A shard written by multiple tasks has multiple files.
    """
    sharded_docs = assign_shards(docs, shard_bytes)
    writer = sharded_docs.hint("rebalance", SHARD_COLUMN).write.partitionBy(
        SHARD_COLUMN
    )
    writer.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def shard_sizes(sharded_docs: DataFrame) -> DataFrame:
    """Return a ``(shard, documents, bytes)`` manifest that readers can use to plan their work."""
    size_aggs = count("*").alias("documents"), F.sum(document_bytes()).alias("bytes")
    return sharded_docs.groupBy(SHARD_COLUMN).agg(*size_aggs)


def find_document(spark: SparkSession, path: str, document_id: int) -> DataFrame:
    """Look up rows by id, pruning the shards under ``path`` to those that match the id's hash."""
    (id_hash,) = (
        spark.range(1)
        .select(lit(document_id).alias("doc_id"))
        .select(hash_bits())
        .first()
    )
    prefix = substring_index(SHARD_COLUMN, "-", 1)
    shards = spark.read.parquet(path).filter(lit(id_hash).startswith(prefix))
    return shards.filter(col("doc_id") == document_id)


def _hash_doc_id() -> Column:
    """Hash the id and prepend a sentinel 1 bit, so prefixes of different lengths stay distinct."""
    return shiftrightunsigned(xxhash64(doc_id()), 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _hash_prefix(bits: Column, length: int, depth: int) -> Column:
    return shiftright(bits, length - depth)


def _format_shard_name(prefix: Column) -> Column:
    return overlay(F.bin(prefix), lit("h"), 1)


def _build_directories(df: DataFrame, shard_bytes: int) -> list[_HashDirectory]:
    size_aggs = F.sum("bytes").alias("bytes"), (count("*") > 1).alias("repeated")
    keys = materialize(df.groupBy("hash").agg(*size_aggs), "shard-keys")
    max_unassigned_bytes = keys.agg(F.sum("bytes")).first()[0] or 1
    directories = []
    depth = 0
    spare_bits = _SPARE_BITS
    while max_unassigned_bytes:
        required_bits = max(math.ceil(math.log2(max_unassigned_bytes / shard_bytes)), 0)
        parent_depth = depth
        depth = min(depth + required_bits + spare_bits, _HASH_BITS)
        keys = keys.withColumn("slot", _hash_prefix(col("hash"), _HASH_BITS, depth))
        slots = materialize(
            _split_buckets(keys, parent_depth, depth, shard_bytes), "shard-directory"
        )
        is_unassigned = col("bucket").isNull()
        summary = slots.agg(
            F.max(when(is_unassigned, col("bytes"))), F.max("overflows")
        )
        max_unassigned_bytes, has_overflow = summary.first()
        directories.append(
            _HashDirectory(depth, slots.filter(~is_unassigned), bool(has_overflow))
        )
        keys = keys.join(slots.filter(is_unassigned), "slot", "left_semi")
        spare_bits = 2 * spare_bits
    return directories


def _split_buckets(
    keys: DataFrame, parent_depth: int, depth: int, shard_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix that needs no split, or null if it needs more bits."""
    slots = keys.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("keys"),
        bool_or("repeated").alias("repeated"),
    )
    prefixes = [
        _hash_prefix(col("slot"), depth, length)
        for length in range(parent_depth, depth + 1)
    ]
    slot_prefixes = slots.withColumn("prefix", explode(array(*prefixes)))
    is_oversized = F.sum("bytes") > shard_bytes
    candidate_buckets = (
        slot_prefixes.groupBy("prefix")
        .agg(
            (is_oversized & (F.sum("keys") > 1)).alias("splits"),
            (is_oversized & bool_or("repeated")).alias("overflows"),
        )
        .filter(~col("splits"))
        .select("prefix", col("prefix").alias("bucket"), "overflows")
    )
    return (
        slot_prefixes.join(candidate_buckets, "prefix", "left")
        .groupBy("slot", "bytes")
        .agg(
            F.min("bucket").alias("bucket"),
            min_by("overflows", "bucket").alias("overflows"),
        )
    )


def _assign_overflow_pages(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign the rows of overflowing buckets to pages, separately for each input partition.

    Rows are binned by starting byte offset into ranges of half the limit. They are sorted largest
    first, so a row over half the limit gets its own page and the other pages stay within the limit.
    """
    size_window = Window.partitionBy("hash", "part").orderBy(desc("bytes"), "row.text")
    byte_offset = F.sum("bytes").over(
        size_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("bytes")
    shard_name = concat_ws("-", "name", "part", floor(2 * byte_offset / shard_bytes))
    # Materialize the partition ids so they stay stable across retries of the next stage.
    with_partition_id = materialize(
        df.withColumn("part", spark_partition_id()), "shard-overflow"
    )
    return with_partition_id.withColumn("name", shard_name).drop("part")
