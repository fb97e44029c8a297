"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a whole corpus.

Large outputs, such as texts and token ids, are returned as digests, which makes two runs easy to
compare. Call the operators directly to get the full outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, format_string, sha2, size

from pagetide.functions.columns import with_column_evaluated_once
from pagetide.llm import bpe
from pagetide.llm.corpus import doc_id, held_out, read_table, text_or_empty
from pagetide.llm.embedding_dedup import find_near_duplicate_vectors
from pagetide.llm.language_id import identify_languages, train_language_model
from pagetide.llm.packing import pack_documents
from pagetide.llm.quality_classifier import score_documents, train_quality_classifier
from pagetide.llm.quality_rules import fit_references, evaluate_documents
from pagetide.llm.sharding import SHARD_COLUMN, document_bytes, write_shards
from pagetide.llm.simhash import find_near_duplicate_groups
from pagetide.llm.substring_dedup import find_repeated_passages
from pagetide.llm.text_statistics import split_words
from pagetide.llm.vocabulary import Vocabulary
from pagetide.workspace import new_target

QUALITY_THRESHOLD = 0.3


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_documents(docs, train_quality_classifier(docs, labels))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its component, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "accepted")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = find_repeated_passages(read_table(spark, data_dir, "documents"))
    return with_column_evaluated_once(
        deduplicated, "kept", split_words(text_or_empty())
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the pieces, with a checksum in place of their token ids."""
    pieces = pack_documents(docs, Vocabulary.load())
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def hash_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, and return each one's shard, size and checksum as read back."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"), new_target(spark, "shards")
    )
    return sharded.select(
        doc_id(),
        SHARD_COLUMN,
        document_bytes().alias("n_bytes"),
        crc32(text_or_empty()).alias("text_crc32"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, using references fit on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_documents(docs, fit_references(docs))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
