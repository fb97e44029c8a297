"""Day-ahead forecasts of hourly event counts, based on each domain's daily seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    median,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from pagetide.functions.arguments import Time, require_hour
from pagetide.functions.times import hours_since_epoch, hours
from pagetide.operators.reports import hourly_counts
from pagetide.workspace import materialize

HOURS_PER_DAY = 24
# Age at which a day has half the weight of the most recent day. Weights never decay to zero.
HALF_LIFE_DAYS = 7
# An hour's highest count is an outlier if it exceeds BURST_FACTOR * second highest + BURST_SLACK.
BURST_FACTOR = 2
BURST_SLACK = 5


def forecast_day(events: DataFrame, start: Time) -> DataFrame:
    """Return the ``forecast`` and actual ``amount`` per domain for the 24 hours from ``start``.

    Only domains seen before ``start`` are included. An hour's forecast is the weighted mean of the
    same hour on every day since the domain was first seen. Days are weighted by recency, and
    partially recorded days count as a fraction of a day. Outliers such as bulk imports are not
    expected to recur, so they are capped at that hour's second-highest count. Events at or after
    ``start`` do not affect the forecast.
    """
    start = require_hour(start)
    offset = hours_since_epoch("event_hour") - hours_since_epoch(lit(start))
    hourly = hourly_counts(events.filter(col("event_time") < start + timedelta(days=1)))
    counts = materialize(hourly, "hourly-counts").select(
        "domain",
        "amount",
        floor(offset / HOURS_PER_DAY).alias("day"),
        pmod(offset, HOURS_PER_DAY).alias("hour"),
    )
    history = counts.filter(col("day") < 0)
    actual = counts.filter(col("day") == 0).drop("day")
    day_weights = _weighted_days(history)
    first_seen = history.groupBy("domain").agg(
        F.min(struct("day", "hour")).alias("opened")
    )
    # On a domain's first day, the hours before its first event contribute no exposure.
    first_day_exposure = when(
        col("hour") >= col("opened.hour"), col("exposure")
    ).otherwise(0.0)
    forecast = try_divide("weighted_amount", col("later_exposure") + first_day_exposure)
    return (
        first_seen.join(day_weights, col("opened.day") == col("day"))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .join(_weighted_amounts(history, day_weights), ["domain", "hour"], "left")
        .join(actual, ["domain", "hour"], "left")
        .select(
            "domain",
            (lit(start) + hours(1) * col("hour")).alias("event_hour"),
            coalesce("amount", lit(0)).alias("amount"),
            F.round(coalesce(forecast, lit(0.0)), 9).alias("forecast"),
        )
    )


def _weighted_days(history: DataFrame) -> DataFrame:
    """Compute each day's ``weight`` and ``exposure``, and the total exposure of all later days.

    Coverage is a day's event count divided by the daily median, capped at 1. There is only one row
    per day, so the unpartitioned windows stay small.
    """
    totals = history.groupBy("day").agg(F.sum("amount").alias("total"))
    coverage = least(
        col("total") / median("total").over(Window.partitionBy()), lit(1.0)
    )
    age = -1 - col("day")
    later_days = Window.orderBy(desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.select("day", coverage.alias("coverage"))
        .withColumn("weight", col("coverage") / (1 + (age / HALF_LIFE_DAYS) ** 2))
        .withColumn("exposure", col("weight") * col("coverage"))
        .withColumn(
            "later_exposure", coalesce(F.sum("exposure").over(later_days), lit(0.0))
        )
    )


def _weighted_amounts(history: DataFrame, day_weights: DataFrame) -> DataFrame:
    by_amount = Window.partitionBy("domain", "hour").orderBy(desc("amount"), "day")
    next_highest = lead("amount", default=0).over(by_amount)
    is_highest = row_number().over(by_amount) == 1
    is_outlier = is_highest & (
        col("amount") > BURST_FACTOR * next_highest + BURST_SLACK
    )
    return (
        history.join(day_weights, "day")
        .withColumn("usual", when(is_outlier, next_highest).otherwise(col("amount")))
        .groupBy("domain", "hour")
        .agg(F.sum(col("usual") * col("weight")).alias("weighted_amount"))
    )
