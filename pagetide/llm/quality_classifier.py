"""Document quality classifier: a sparse rule ensemble over document-level text statistics.

The rules are compiled into column expressions, so scoring is one scan without Python or a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    size,
    struct,
)

from pagetide.functions.arguments import require_positive
from pagetide.functions.columns import evaluate_once, with_column_evaluated_once
from pagetide.llm import text_statistics as statistics
from pagetide.llm.corpus import (
    bounded_sample,
    doc_id,
    text_or_empty,
    deterministic_uniform,
)
from pagetide.llm.rule_ensemble import RuleEnsemble, Settings

MAX_TRAINING_ROWS = 20_000


def text_features(text: Column) -> Column:
    """Return a struct of the features available to the rules. All are 0 for an empty text."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def compute_counts(words: Column) -> Column:
        consecutive_duplicates = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        return struct(
            size(words).alias("words"),
            length(text).alias("chars"),
            statistics.split_nonblank_lines(text).alias("lines"),
            statistics.character_counts(text).alias("classes"),
            statistics.duplicate_count(words).alias("reused"),
            size(consecutive_duplicates).alias("doubled"),
            statistics.repeated_word_count(words).alias("in_repeats"),
        )

    def build_features(counts: Column) -> Column:
        n_words, n_chars, lines, class_counts = (
            counts[n] for n in ("words", "chars", "lines", "classes")
        )
        features = {
            "n_words": n_words.cast("double"),
            "mean_word_length": safe_ratio(n_chars - class_counts["space"], n_words),
            "words_per_line": safe_ratio(n_words, size(lines)),
            "repeated_line_share": safe_ratio(
                statistics.duplicate_count(lines), size(lines)
            ),
            "reused_word_share": safe_ratio(counts["reused"], n_words),
            "doubled_word_share": safe_ratio(counts["doubled"], n_words),
            "repeated_phrase_share": safe_ratio(counts["in_repeats"], n_words),
        } | {
            f"{name}_share": safe_ratio(class_counts[name], n_chars)
            for name in statistics.CHARACTER_CLASSES
        }
        return struct(*(value.alias(name) for name, value in features.items()))

    return evaluate_once(
        evaluate_once(statistics.split_words(text), compute_counts), build_features
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: Settings = Settings(),
) -> RuleEnsemble:
    """Train a classifier on ``(doc_id, text)`` documents and ``(doc_id, quality)`` labels.

    At most ``max_training_rows`` labelled documents, sampled by a hash of their ids, are featurized
    and collected for training. Labels other than 0 and 1, null ids and labels without a document
    are ignored. Conflicting labels for an id resolve to 0. Rows that share an id are deduplicated
    to the one with the fewest words, so no id can dominate the sample. Without any labels every
    score is 0.5.
    """
    require_positive(max_training_rows=max_training_rows)
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    resolved_labels = valid_labels.groupBy(doc_id()).agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(resolved_labels, "doc_id", max_training_rows)
    labelled = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_column_evaluated_once(labelled, "features", text_features(col("text")))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .orderBy(deterministic_uniform("doc_id"), "doc_id")
        .limit(max_training_rows)
        .select("features.*", "label")
        .toArrow()
    )
    columns = {name: examples[name].to_numpy() for name in examples.column_names}
    targets = columns.pop("label")
    return RuleEnsemble.fit(columns, targets, settings)


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``(doc_id, score)`` for each ``(doc_id, text)`` row.

    The score is the probability that quality is 1, and depends only on the text. A null text is
    scored as an empty string, duplicate rows get identical scores, and extra columns are ignored.
    """
    texts = docs.select(doc_id(), text_or_empty())
    featurized = with_column_evaluated_once(
        texts, "features", text_features(col("text"))
    )
    return featurized.select(
        "doc_id", model.probability(col("features")).alias("score")
    )
