"""Repair lookup tables left inconsistent by partial writes.

A gap is a (table, URI) pair where the URI is missing from that table but present in another. Gaps
are backfilled from the event history. For pages no longer in the history, creators are recovered
from ``user_dates`` and the domain is parsed from the URI. Existing rows are never modified, so the
repair is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from pagetide.operators.audits import lookup_consistency
from pagetide.operators.events import get_latest_user_names, union_all
from pagetide.session import run_in_parallel
from pagetide.sources.lookups import union_lookups
from pagetide.sources.store import Store
from pagetide.workspace import materialize


def repair_lookups(history: DataFrame, store: Store) -> DataFrame:
    """Backfill the gaps in a store's lookup tables and record any that remain unresolved.

    Returns each inserted row with ``repaired`` true, and each open gap with ``repaired`` false.
    """
    tables = store.lookups()
    lookup_dfs = {name: table.files.read() for name, table in tables.items()}
    gaps = materialize(lookup_consistency(lookup_dfs), "gaps")
    events = materialize(history.join(gaps, "uri", "left_semi"), "gap-events")
    domain = regexp_extract("uri", r"\Ahttps://([^/]+)/", 1)
    uri_domains = gaps.select(domain.alias("domain"), "uri").filter(col("domain") != "")
    sources = {
        "domain_pages": union_all(events, uri_domains),
        "user_pages": union_all(
            events, lookup_dfs["user_dates"].select("user_id", "uri")
        ),
        "page_uris": events,
        "user_dates": events,
    }

    def recover_missing_rows(name: str) -> DataFrame:
        rows = sources[name].join(gaps.filter(col(name) == 0), "uri", "left_semi")
        if name == "user_dates":
            return materialize(get_latest_user_names(rows), "restored")
        return materialize(rows.select(tables[name].key).distinct(), "restored")

    # Materialize all repairs before writing: the first write would hide gaps from the other repairs.
    recovered = {name: recover_missing_rows(name) for name in tables}
    repairs = union_lookups(recovered)
    all_gaps = gaps.unpivot("uri", list(tables), "table_name", "rows").filter(
        col("rows") == 0
    )
    unresolved = all_gaps.join(repairs, ["table_name", "uri"], "left_anti").drop("rows")
    writes = [partial(table.upsert, recovered[name]) for name, table in tables.items()]
    open_gaps = store.open_gaps().create()
    run_in_parallel(
        store.spark, [*writes, partial(open_gaps.rewrite, lambda existing: unresolved)]
    )
    return union_all(
        repairs.withColumn("repaired", lit(True)),
        unresolved.withColumn("repaired", lit(False)),
    )
