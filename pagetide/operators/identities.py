"""Identity resolution for users and pages.

User and page ids are only unique per site, users get renamed, and pages are recreated or restored
under another title. These operators find the cases where that makes lookups by id ambiguous.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    length,
    struct,
    when,
)

from pagetide.operators.events import (
    EVENT_KEY,
    filter_registered_events,
    count_by,
    get_latest_user_names,
    union_all,
)
from pagetide.operators.graphs import connected_components
from pagetide.operators.joins import join_summary, filter_duplicate_candidates
from pagetide.operators.ordering import BLOCK, RangePartitionedOrder
from pagetide.operators.ranking import top_user_name
from pagetide.workspace import materialize

ACCOUNT_KEY = ("user_id", "domain")
PAGE_KEY = ("domain", "uri")


def shared_user_ids(events: DataFrame) -> DataFrame:
    """Return user ids associated with multiple user names or domains."""
    name_counts = count_by(events, "user_id", "user_name", "domain")
    name_stats = (
        name_counts.groupBy("user_id", "user_name")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("user_id")
        .agg(count("*").alias("name_count"), top_user_name().alias("main_name"))
    )
    domains = name_counts.groupBy("user_id").agg(
        count_distinct("domain").alias("domain_count")
    )
    pages = events.groupBy("user_id").agg(count_distinct("uri").alias("page_count"))
    return (
        name_stats.join(domains, "user_id")
        .filter(greatest("name_count", "domain_count") > 1)
        .join(pages, "user_id")
        .select("user_id", "name_count", "domain_count", "page_count", "main_name")
    )


def shared_page_ids(events: DataFrame) -> DataFrame:
    """Return page ids with multiple URIs, flagging those with multiple URIs on a single domain."""
    latest = F.max("latest").alias("latest")
    return (
        filter_duplicate_candidates(events, ["page_id"])
        .groupBy("page_id", "domain", "uri")
        .agg(F.max(struct("event_time", "seq", "uri")).alias("latest"))
        .groupBy("page_id")
        .agg(
            count_distinct("uri").alias("uri_count"),
            count_distinct("domain").alias("domain_count"),
            (count("*") > count_distinct("domain")).alias("retitled"),
            latest["uri"].alias("latest_uri"),
        )
        .filter(col("uri_count") > 1)
    )


def recreated_pages(events: DataFrame) -> DataFrame:
    """Return pages that were created more than once, ignoring duplicate deliveries."""
    creations = (
        filter_duplicate_candidates(events, PAGE_KEY)
        .select("domain", *EVENT_KEY)
        .distinct()
    )
    return (
        creations.groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("creations"),
            count_distinct("user_id").alias("creator_count"),
            F.min("event_time").alias("first_created"),
            F.max("event_time").alias("last_created"),
        )
        .filter(col("creations") > 1)
    )


def user_name_history(events: DataFrame) -> DataFrame:
    """Build each account's ordered user name history with validity intervals (SCD Type 2)."""
    name_runs = materialize(
        _collapse_name_runs(filter_registered_events(events)), "name-stretches"
    )
    ordering = RangePartitionedOrder(name_runs, ACCOUNT_KEY, ["part", "stretch"])
    lagged_df = ordering.previous(name_runs, "user_name", "previous_name")
    versioned_df = ordering.running_sum(
        lagged_df, _is_renamed().cast("int"), "own_number"
    )
    # The first run after a rename is also assigned to the previous version, to set its valid_to.
    version = col("own_number")
    versions = when(
        _is_renamed() & (version > 1), array(version, version - 1)
    ).otherwise(array(version))
    is_own_version = col("name_number") == version
    return (
        versioned_df.withColumn("name_number", explode(versions.cast("array<int>")))
        .groupBy("domain", "user_id", "name_number")
        .agg(
            F.min(when(is_own_version, col("user_name"))).alias("user_name"),
            F.min("since").alias("valid_from"),
            F.min(when(~is_own_version, col("since"))).alias("valid_to"),
            F.sum(when(is_own_version, col("page_count"))).alias("page_count"),
        )
    )


def creator_identity_groups(events: DataFrame) -> DataFrame:
    """Map each registered user name to its group of transitively linked names and accounts."""
    node = col("user_name").alias("node")
    name_counts = materialize(
        count_by(filter_registered_events(events), *ACCOUNT_KEY, node), "name-uses"
    )
    components = connected_components(_build_star_links(name_counts, ACCOUNT_KEY))
    labeled_df = name_counts.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    names = labeled_df.groupBy("component", "node").agg(F.sum("amount").alias("amount"))
    accounts = labeled_df.select("component", *ACCOUNT_KEY).distinct()
    group_stats = (
        union_all(names, accounts)
        .groupBy("component")
        .agg(
            F.min("node").alias("group_name"),
            count("node").alias("name_count"),
            count("user_id").alias("account_count"),
            F.sum("amount").alias("amount"),
        )
    )
    members = names.select("component", col("node").alias("user_name"))
    return join_summary(members, group_stats, ["component"]).drop("component")


def page_lineage_groups(events: DataFrame) -> DataFrame:
    """For pages that have had multiple URIs, map each URI to the latest one."""
    # The length prefix stops different (domain, uri) pairs from concatenating to the same key.
    pages = events.withColumn("node", concat_ws(" ", length("domain"), *PAGE_KEY))
    id_cols = ["domain", "page_id"]
    nodes = (
        filter_duplicate_candidates(pages, id_cols).select(*id_cols, "node").distinct()
    )
    components = connected_components(
        _build_star_links(materialize(nodes, "titled-ids"), id_cols)
    )
    latest = F.max(struct("event_time", "seq", "uri")).alias("latest")
    members = pages.join(components, "node").groupBy("component", *PAGE_KEY, "page_id")
    versions = materialize(members.agg(latest), "page-versions")
    lineages = versions.groupBy("component").agg(
        F.max("latest")["uri"].alias("latest_uri"),
        count_distinct("uri").alias("uri_count"),
        count_distinct("page_id").alias("id_count"),
    )
    uris = versions.select("component", *PAGE_KEY).distinct()
    return join_summary(uris, lineages, ["component"]).drop("component")


def _collapse_name_runs(events: DataFrame) -> DataFrame:
    """Collapse an account's consecutive events with the same user name into runs, per block."""
    ordering = RangePartitionedOrder(events, ACCOUNT_KEY, ["event_time", "uri"])
    deduped_df = ordering.with_block(
        get_latest_user_names(events, ["event_time", "uri", *ACCOUNT_KEY])
    )
    window = ordering.within_block().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        deduped_df.withColumn(
            "previous_name", lag("user_name").over(ordering.within_block())
        )
        .withColumn("stretch", count_if(_is_renamed()).over(window))
        .groupBy(*ACCOUNT_KEY, col(BLOCK).alias("part"), "stretch", "user_name")
        .agg(F.min("event_time").alias("since"), count("*").alias("page_count"))
    )


def _is_renamed() -> Column:
    return ~col("user_name").eqNullSafe(col("previous_name"))


def _build_star_links(nodes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Link each ``node`` to the minimum node with the same key, avoiding all-pairs edges."""
    hubs = nodes.groupBy(*key_cols).agg(
        F.min("node").alias("left"), count("*").alias("nodes")
    )
    return (
        join_summary(nodes, hubs.filter(col("nodes") > 1), key_cols)
        .filter(col("node") != col("left"))
        .select("left", col("node").alias("right"))
    )
