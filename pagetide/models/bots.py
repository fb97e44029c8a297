"""Bot detection from daily behavior, using event timing and page title features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    lag,
    lit,
    log,
    log1p,
    to_date,
    unix_seconds,
    xxhash64,
)

REGULARIZATION = 0.003
MAX_ITERATIONS = 15
SCORE_DECIMALS = 6
EXAMPLES_PER_TASK = 100_000

# Upper bounds, in seconds, of the histogram buckets for gaps between a creator's events.
PAUSE_BANDS = (4, 16, 64, 256, 1024, 86_400)

_EXAMPLE_KEY = ["user_name", "event_day"]


def daily_examples(events: DataFrame) -> DataFrame:
    """Build one row per user and day, with an ``is_bot`` label and a ``behavior`` feature array.

    Features use only timestamps, domains and titles. Events are pre-aggregated per second, so the
    window that computes gaps has at most 86,400 rows per partition, even for the busiest bot.
    """
    title_flags = _title_features(col("page_title"))
    time_keys = [
        to_date("event_time").alias("event_day"),
        unix_seconds("event_time").alias("at"),
    ]
    per_second = events.groupBy("user_name", *time_keys).agg(
        bool_or("is_bot").alias("is_bot"),
        F.count("*").alias("amount"),
        F.min(xxhash64("domain")).alias("low_domain"),
        F.max(xxhash64("domain")).alias("high_domain"),
        *(count_if(flag).alias(name) for name, flag in title_flags.items()),
    )
    gap_seconds = col("at") - lag("at").over(
        Window.partitionBy(_EXAMPLE_KEY).orderBy("at")
    )
    event_count = F.sum("amount")
    buckets = zip((0, *PAUSE_BANDS), PAUSE_BANDS)
    counts = [
        *(count_if(col("pause").between(low + 1, high)) for low, high in buckets),
        *(F.sum(name) for name in title_flags),
    ]
    features = array(
        log(event_count),
        (event_count == 1).cast("double"),
        (F.min("low_domain") != F.max("high_domain")).cast("double"),
        *(log1p(count) for count in counts),
        *(count / event_count for count in counts),
    )
    return (
        per_second.withColumn("pause", gap_seconds)
        .groupBy(_EXAMPLE_KEY)
        .agg(bool_or("is_bot").alias("is_bot"), features.alias("behavior"))
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, or return None if either class is missing from the examples."""
    class_counts = [
        row["count"] for row in examples.groupBy("is_bot").count().collect()
    ]
    if len(class_counts) < 2:
        return None
    # Repartition and sort by key so the fit does not depend on the input file layout.
    num_partitions = max(2, sum(class_counts) // EXAMPLES_PER_TASK)
    training = _with_features(
        examples.repartition(num_partitions, *_EXAMPLE_KEY).sortWithinPartitions(
            _EXAMPLE_KEY
        )
    )
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS)
    return estimator.fit(training.withColumn("label", col("is_bot").cast("double")))


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return each example's ``bot_score`` from 0 to 1, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.select(*_EXAMPLE_KEY, "is_bot", lit(0.5).alias("bot_score"))
    # Round away floating-point noise from the nondeterministic summation order during training.
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    scored = model.transform(_with_features(examples))
    return scored.select(*_EXAMPLE_KEY, "is_bot", probability.alias("bot_score"))


def _title_features(title: Column) -> dict[str, Column]:
    return {
        "numbered": title.rlike("[0-9]"),
        "qualified": title.contains("("),
        "in_namespace": title.contains(":"),
        "talk": title.rlike("[Tt]alk:"),
        "category": title.startswith("Category:"),
        "template": title.startswith("Template:"),
    }


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("behavior")))
