"""Approximate aggregations using compact sketches that can be stored and merged incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from pagetide.functions.times import MICROS_PER_SECOND
from pagetide.operators.reports import SlidingWindows

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A user name with at least this share of all events is a heavy hitter. With this many counters,
# the count error is less than 0.05% of all events.
HEAVY_HITTER_SHARE = 0.004
MAX_TRACKED_NAMES = 8000
MERGE_GROUPS = 256

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is roughly the event count divided by this value.
QUANTILE_ACCURACY = 5000

# Four pages per 64-bit word, at six bits each, give a false positive rate of about 0.5%.
PAGES_PER_WORD = 4
BITS_PER_PAGE = 6


def build_page_sketches(pages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct URIs in each domain."""
    return pages.groupBy("domain").agg(_distinct_sketch("uri"))


def update_page_sketches(sketches: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge pages into the existing sketches. Adding the same page again has no effect."""
    combined = sketches.unionByName(build_page_sketches(pages))
    return combined.groupBy("domain").agg(hll_union_agg("sketch").alias("sketch"))


def estimate_page_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each domain's distinct page count (query 3) from its sketch."""
    return sketches.select(
        "domain", hll_sketch_estimate("sketch").alias("page_estimate")
    )


def build_hourly_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a ``sketch`` of distinct creators for each hour."""
    event_count = count("*").alias("amount")
    return events.groupBy("event_hour").agg(event_count, _distinct_sketch("user_name"))


def estimate_window_creators(sketches: DataFrame) -> DataFrame:
    """Count events and estimate distinct creators per report window from hourly sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("creator_estimate")
    windows = SlidingWindows().spread(sketches).groupBy("as_of")
    return windows.agg(F.sum("amount").alias("amount"), estimate)


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find user names with roughly ``min_share`` of events or more, using a frequent-items sketch.

    Per-task sketches are merged in groups first, so the final merge has few inputs. That merge
    groups by a constant key because combining zero sketches raises an error.
    """
    max_tracked = lit(MAX_TRACKED_NAMES)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("user_name"), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    return (
        events.select("user_name", (spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("total", inline(top_items).alias("user_name", "amount_estimate"))
        .filter(col("amount_estimate") >= min_share * col("total"))
        .drop("total")
    )


def estimate_arrival_delays(events: DataFrame) -> DataFrame:
    """Estimate per-domain quantiles of the delay from event time to arrival, in seconds."""
    delay = unix_micros("arrived_at") - unix_micros("event_time")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        (quantiles[index] / MICROS_PER_SECOND).alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return events.groupBy("domain").agg(count("*").alias("amount"), *quantile_columns)


def build_bloom_filter(pages: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of pages as ``(words, word, bits)``; ``words`` is its length.

    All bits for a page fall in one word, so the filter is built with an aggregation and probed
    with a join, and never has to fit on a single machine.
    """
    num_words = lit(pages.count() // PAGES_PER_WORD + 1).cast("bigint")
    word_bits = pages.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    return word_bits.withColumn("words", num_words)


def probe_bloom_filter(pages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag distinct pages with ``maybe_stored``, which is false only for definitely new pages."""
    num_words = coalesce(bloom_filter.agg(F.max("words")).scalar(), lit(1))
    probes = pages.select("domain", "uri").distinct()
    probes = probes.select(
        "*",
        _bloom_word_index(num_words).alias("word"),
        _bloom_bit_mask().alias("wanted"),
    )
    all_bits_set = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
    joined = probes.join(bloom_filter, "word", "left")
    return joined.select("domain", "uri", all_bits_set.alias("maybe_stored"))


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K).alias("sketch")


def _bloom_word_index(num_words: Column) -> Column:
    return pmod(xxhash64("domain", "uri"), num_words)


def _bloom_bit_mask() -> Column:
    # A shift uses the low six bits of its distance, so each six-bit hash slice selects one bit.
    page_hash = xxhash64("uri", "domain", lit(BITS_PER_PAGE))
    mask = lit(0).cast("bigint")
    for index in range(BITS_PER_PAGE):
        position = shiftright(page_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask
