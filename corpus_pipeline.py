"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to shared cluster storage and read back, so losing an executor only
reruns tasks from the current stage. All stages except the last preserve their input columns.
Filters run first to reduce the data shuffled by later stages.

Every stage accepts any table with ``doc_id``, ``text`` and ``lang``. All columns are nullable, null
text is treated as empty, text is never truncated, extra columns pass through regardless of name,
and empty input produces empty output. Duplicate rows are processed identically by every stage
except ``simhash_dedup``, which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pagetide.llm.corpus import read_table
from pagetide.llm.language_id import filter_by_language_id, train_language_model
from pagetide.llm.plans import packing_layout
from pagetide.llm.quality_rules import fit_references, filter_by_quality_rules
from pagetide.llm.simhash import drop_near_duplicates
from pagetide.llm.substring_dedup import remove_repeated_passages
from pagetide.session import configure
from pagetide.workspace import new_target, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike natural language."""
    configure(spark)
    return filter_by_quality_rules(docs, fit_references(docs))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident match to any language in ``lang``."""
    configure(spark)
    return filter_by_language_id(docs, train_language_model(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Documents with no words form one cluster."""
    configure(spark)
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document and recompute ``n_chars``."""
    configure(spark)
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the tokens into sequences, returning one row per chunk."""
    configure(spark)
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("simhash_dedup", simhash_dedup),
    ("substring_dedup", substring_dedup),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_target(spark, name)
        with temporary_tables():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
