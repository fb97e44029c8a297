"""Cross-domain metrics based on page creators: overlap, transitions and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from pagetide.operators.events import (
    filter_registered_human_events,
    count_by,
    union_all,
)
from pagetide.operators.graphs import page_rank
from pagetide.operators.ordering import RangePartitionedOrder
from pagetide.operators.questions import distinct_domains
from pagetide.workspace import materialize


def domain_creator_overlap(events: DataFrame) -> DataFrame:
    """Return domain pairs sharing registered human creators, with the count and Jaccard index.

    To avoid generating pairs per creator, creators with the same domain set are collapsed into one
    weighted row. Identical suffixes of the sorted sets are merged again before exploding to pairs.
    """
    creator_domains = (
        filter_registered_human_events(events).select("user_name", "domain").distinct()
    )
    domains = sort_array(collect_list("domain")).alias("domains")
    per_creator = creator_domains.groupBy("user_name").agg(domains)
    domain_sets = materialize(count_by(per_creator, "domains"), "footprints")
    exploded = domain_sets.select("*", posexplode("domains").alias("index", "domain_a"))
    suffix = F.slice("domains", col("index") + 2, size("domains")).alias(
        "later_domains"
    )
    pair_counts = (
        exploded.groupBy("domain_a", suffix)
        .agg(F.sum("amount").alias("amount"))
        .select("domain_a", explode("later_domains").alias("domain_b"), "amount")
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("amount").alias("shared_creators"))
    )
    creator_counts = exploded.groupBy("domain_a").agg(F.sum("amount"))
    shared_count = col("shared_creators")
    jaccard = shared_count / (col("size_a") + col("size_b") - shared_count)
    return (
        pair_counts.join(creator_counts.toDF("domain_a", "size_a"), "domain_a")
        .join(creator_counts.toDF("domain_b", "size_b"), "domain_b")
        .select("domain_a", "domain_b", "shared_creators", jaccard.alias("jaccard"))
    )


def domain_transitions(events: DataFrame) -> DataFrame:
    """Count domain changes between a human's consecutive events as ``(source, target, weight)``."""
    human_events = events.filter(~col("is_bot")).select(
        "user_name", "event_time", "seq", "domain"
    )
    order = RangePartitionedOrder(human_events, ["user_name"], ["event_time", "seq"])
    return (
        order.previous(human_events, "domain", "source")
        .filter(col("source") != col("domain"))
        .groupBy("source", col("domain").alias("target"))
        .agg(count("*").alias("weight"))
    )


def domain_flow_rank(events: DataFrame) -> DataFrame:
    """Return each domain's weighted in-degree, out-degree and PageRank in the transition graph."""
    transitions = materialize(domain_transitions(events), "moves")
    endpoints = union_all(
        distinct_domains(events),
        transitions.select(
            col("target").alias("domain"), col("weight").alias("moves_in")
        ),
        transitions.select(
            col("source").alias("domain"), col("weight").alias("moves_out")
        ),
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("moves_in", "moves_out")
    ]
    domains = materialize(endpoints.groupBy("domain").agg(*totals), "domains")
    scores = page_rank(domains.select(col("domain").alias("node")), transitions)
    return domains.join(scores.withColumnRenamed("node", "domain"), "domain")
