"""Language identification: a subword model trained on a bounded sample, applied in one scan."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from pagetide.functions.arguments import require_positive
from pagetide.llm.corpus import decodable_text, doc_id, deterministic_uniform
from pagetide.llm.subword_model import BAG_SIZE, Settings, SubwordModel, SubwordHasher
from pagetide.llm.tasks import batch_udf

MAX_TRAINING_ROWS = 16_000
MAX_LANGUAGES = 512


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: Settings = Settings(),
) -> SubwordModel:
    """Train a language identification model on ``(text, lang)`` rows.

    Uses a hash-based stratified sample of at most ``max_training_rows`` distinct texts, roughly
    balanced across languages. Executors reduce each text to a kilobyte before it is collected.
    Rows with no language or no letters are ignored. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    require_positive(max_training_rows=max_training_rows)
    labelled = docs.select(col("lang").cast("string"), decodable_text()).dropna()
    lang_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = create_map(*(lit(value) for row in lang_counts for value in row))
    # Approximate rank of the text within its language under a random ordering.
    approx_rank = (
        deterministic_uniform("text")
        * count_by_lang.cast("map<string, bigint>")[col("lang")]
    )
    example_udf = batch_udf(
        SubwordHasher().example, "struct<bag: array<int>, excerpt: string>"
    )
    examples = (
        labelled.withColumn("place", approx_rank)
        .filter(col("place") < max_training_rows / max(len(lang_counts), 1))
        .select("place", "lang", example_udf("text").alias("example"))
        .distinct()
        .orderBy("place", "lang")
        .limit(max_training_rows)
        .select("lang", "example.*")
        .toArrow()
        .drop_null()
    )
    bags = np.asarray(examples["bag"].combine_chunks().flatten()).reshape(-1, BAG_SIZE)
    languages = examples["lang"].to_pylist()
    excerpts = examples["excerpt"].to_pylist()
    return SubwordModel.fit(languages, bags, excerpts, settings)


def identify_languages(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, accepted)`` for each ``(doc_id, text)`` row.

    ``lang_pred`` is the most likely known language for the whole text, with ties broken by
    ascending name, and ``score`` is its calibrated probability. ``accepted`` is false if confidence
    is low or the text resembles none of the model's languages. A null text, or one with no letters,
    is ``und`` with score 0 and is not accepted. A model trained on no examples predicts ``und`` for
    every text but accepts any that contains a letter. Duplicate rows get identical results. Extra
    columns are ignored.
    """
    return docs.select(doc_id(), _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_id(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, with all columns unchanged."""
    return docs.filter(_predict_language(model)["accepted"])


def _predict_language(model: SubwordModel) -> Column:
    fields = "lang_pred: string, score: double, accepted: boolean"
    return batch_udf(model.predict, f"struct<{fields}>")(decodable_text())
