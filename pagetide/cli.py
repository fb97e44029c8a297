"""Run page-creation jobs and queries. A store is the directory where jobs persist their tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagetide import schemas
from pagetide.functions.arguments import require_id, require_time
from pagetide.jobs import answering, loading, repairing, reporting
from pagetide.operators import questions, reports, snapshots
from pagetide.operators.events import from_history
from pagetide.plans.catalog import all_plans
from pagetide.session import create_session
from pagetide.sources.dataset import Dataset, stream_parquet
from pagetide.sources.exports import write_json_export
from pagetide.sources.feed import read_captures, stream_captures
from pagetide.sources.store import Store
from pagetide.sources.tables import ParquetTable
from pagetide.sources.topic import open_topic
from pagetide.streaming import (
    consumer,
    delivery,
    end_to_end,
    producer,
    refresh,
    tables,
    windows,
)
from pagetide.streaming.requests import serve_requests
from pagetide.streaming.runner import Progress

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

MAX_DISPLAY_ROWS = 50

_EVENT_STREAM_JOBS = {
    "hourly-counts": windows.count_hours,
    "bot-counts": windows.count_bots,
    "top-creators": refresh.report_top_creators,
    "snapshots": refresh.refresh_reports,
    "buffer": refresh.keep_buffer,
    "deduplicated": tables.deduplicate,
    "page-counts": tables.count_domain_pages,
    "sessions": tables.track_sessions,
}

_OPTIONS = {
    "job": {"required": True, "choices": list(_EVENT_STREAM_JOBS)},
    "feed": {"required": True, "help": "Parquet table of feed lines"},
    "captures": {
        "action": "store_true",
        "help": "the feed is a folder of text captures",
    },
    "topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder of records",
    },
    "store": {"required": True, "help": "folder of the kept tables"},
    "progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "batch-limit": {
        "type": int,
        "help": "most records (broker) or files (folder) per batch",
    },
    "start-from": {
        "help": "data folder whose stored_* tables the lookup tables start from"
    },
    "history": {"required": True, "help": "Parquet table of page creations"},
    "requests": {"required": True, "help": "Parquet table of logged requests"},
    "target": {"required": True, "help": "folder to write to"},
    "data": {"required": True, "help": "folder of input tables"},
    "set": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("PARAMETER", "VALUE"),
    },
    "as-of": {
        "required": True,
        "type": require_time,
        "help": "yyyy-MM-dd HH:mm:ss in UTC",
    },
    "include-last-hour": {
        "action": "store_true",
        "help": "report on seven hours, not six",
    },
    "start": {
        "required": True,
        "type": require_time,
        "help": "yyyy-MM-dd HH:mm:ss in UTC",
    },
    "end": {
        "required": True,
        "type": require_time,
        "help": "yyyy-MM-dd HH:mm:ss, included",
    },
    "user-id": {
        "required": True,
        "type": require_id,
        "help": "0 stands for anonymous users",
    },
    "page-id": {"required": True, "type": require_id},
    "domain": {"required": True},
    "question": {"required": True, "type": int, "choices": [2, 3, 4]},
    "key": {"required": True, "help": "user id, domain or page id"},
    "output": {
        "help": f"export all rows as JSON to this folder rather than show {MAX_DISPLAY_ROWS}"
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command("feed", "captures", "topic", "store", "progress", "every")
def produce(spark: SparkSession, args: Arguments) -> None:
    """Publish the feed's payloads to the topic."""
    topic = open_topic(spark, args.topic)
    rejects = Store(spark, args.store).rejected_lines()
    producer.produce(
        _read_feed_stream(spark, args),
        topic,
        rejects,
        Progress(args.progress, args.every),
    )


@command("topic", "store", "progress", "every", "batch-limit")
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Consume the topic into the event table only."""
    records = open_topic(spark, args.topic, args.batch_limit).subscribe()
    consumer.ingest(
        records, Store(spark, args.store), Progress(args.progress, args.every)
    )


@command("topic", "store", "progress", "every", "batch-limit", "start-from")
def consume(spark: SparkSession, args: Arguments) -> None:
    """Consume the topic into all tables, and publish the reports every hour."""
    records = open_topic(spark, args.topic, args.batch_limit).subscribe()
    initial_lookups = (
        Dataset(spark, args.start_from).stored_lookups() if args.start_from else None
    )
    store = Store(spark, args.store)
    stream_config = Progress(args.progress, args.every)
    consumer.run_consumer(
        records, store, stream_config, initial_lookups, keep_events=True
    )


@command("job", "history", "target", "progress", "every")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Maintain one report or table by streaming page-creation events from a directory."""
    events = from_history(stream_parquet(spark, args.history, schemas.PAGE_CREATES))
    _EVENT_STREAM_JOBS[args.job](
        events, args.target, Progress(args.progress, args.every)
    )


@command("feed", "captures", "topic", "target", "progress", "every", "output")
def watch_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile the feed with the topic and show events the producer failed to deliver."""
    lines = _read_feed_stream(spark, args)
    records = open_topic(spark, args.topic).subscribe()
    delivery.watch_delivery(
        lines, records, args.target, Progress(args.progress, args.every)
    )
    return delivery.read_matches(spark, args.target).filter("matches = 0")


@command("feed", "captures", "store")
def chain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the producer and consumer on the feed, then export the pages per user."""
    return end_to_end.run_pipeline(_read_feed_stream(spark, args), args.store)


@command("feed", "captures", "store")
def load_feed(spark: SparkSession, args: Arguments) -> None:
    """Load the feed directly into the event table."""
    if args.captures:
        lines = read_captures(spark, args.feed)
    else:
        lines = spark.read.schema(schemas.FEED_LINES).parquet(args.feed)
    store = Store(spark, args.store)
    loading.load_feed(lines, store.events(), store.rejected_lines())


@command("history", "store")
def load_history(spark: SparkSession, args: Arguments) -> None:
    """Load historical events into the event table and the lookup tables."""
    loading.load_history(_read_history(spark, args), Store(spark, args.store))


@command("history", "topic")
def replay_history(spark: SparkSession, args: Arguments) -> None:
    """Publish historical events to the topic as JSON messages."""
    loading.publish_history(_read_history(spark, args), open_topic(spark, args.topic))


@command("topic", "store")
def recover(spark: SparkSession, args: Arguments) -> None:
    """Replay the entire topic and insert events missing from the event table."""
    store = Store(spark, args.store)
    records = open_topic(spark, args.topic).read()
    loading.merge_replay(records, store.events(), store.rejected_records())


@command("store")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files and deduplicate by key. Stop the consumer first."""
    Store(spark, args.store).compact()


@command("store", "output")
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore pages present in only some of the lookup tables. Stop the consumer first."""
    store = Store(spark, args.store)
    return repairing.repair_lookups(store.events().create().events(), store)


@command("store", "output")
def status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the consumer's table sizes and latest reports."""
    return Store(spark, args.store).status()


@command("store", "as-of", "output")
def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the three reports for one hour, overwriting that hour's existing reports."""
    table = Store(spark, args.store).snapshots()
    return reporting.publish_reports(
        _read_recent_events(spark, args), args.as_of, table
    )


@command("store")
def fill_missed(spark: SparkSession, args: Arguments) -> None:
    """Backfill the reports for every hour the consumer missed."""
    store = Store(spark, args.store)
    reporting.fill_missed_refreshes(store.events().events(), store.snapshots())


@command("store", "target")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the three reports as flat tables for every hour in the event table."""
    events = Store(spark, args.store).events().events()
    reporting.backfill_hourly_counts(events, f"{args.target}/hourly_counts")
    reporting.backfill_bot_counts(events, f"{args.target}/bot_counts")
    reporting.backfill_top_creators(events, f"{args.target}/top_creators")


@command("store", "as-of", "include-last-hour", "output")
def hourly_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report 1: count pages created per domain and hour."""
    report = reports.hourly_domain_counts(
        _read_recent_events(spark, args), _build_report_window(args)
    )
    return report.orderBy("time_start", "domain")


@command("store", "as-of", "include-last-hour", "output")
def bot_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report 2: count pages created by bots per domain."""
    return reports.bot_pages_by_domain(
        _read_recent_events(spark, args), _build_report_window(args)
    ).orderBy("domain")


@command("store", "as-of", "include-last-hour", "output")
def top_creators(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report 3: list the top 20 page creators and their page titles."""
    return reports.top_creators(
        _read_recent_events(spark, args), _build_report_window(args)
    ).orderBy("place")


@command("store", "output")
def domains(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 1: list all distinct domains."""
    return questions.distinct_domains(
        _get_lookup_table(spark, args, "domain_pages").read()
    )


@command("store", "user-id", "output")
def user_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 2: list the pages created by a user."""
    pages = _read_lookup_bucket(spark, args, "user_pages", args.user_id)
    return questions.pages_by_user(pages, args.user_id).orderBy("place")


@command("store", "domain", "output")
def page_count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 3: count the pages on a domain."""
    pages = _read_lookup_bucket(spark, args, "domain_pages", args.domain)
    return questions.domain_page_count(pages, args.domain)


@command("store", "page-id", "output")
def page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 4: list the URIs for a page id."""
    pages = _read_lookup_bucket(spark, args, "page_uris", args.page_id)
    return questions.page_by_id(pages, args.page_id).orderBy("place")


@command("store", "question", "key", "output")
def look_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run query 2, 3 or 4 for the given key."""
    return answering.look_up(spark, args.store, args.question, args.key).orderBy(
        "place"
    )


@command("store", "start", "end", "output")
def activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 5: show the pages per user in a time range."""
    user_dates = _get_lookup_table(spark, args, "user_dates").read_between(
        args.start, args.end
    )
    return questions.user_activity(user_dates, args.start, args.end)


@command("store", "output")
def latest_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query 6: show the latest published reports."""
    return snapshots.latest_reports(
        Store(spark, args.store).snapshots().read()
    ).orderBy("rid")


@command("requests", "store", "target", "output")
def answer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write JSON responses for an entire request log and show each request's status."""
    store = Store(spark, args.store)
    requests = spark.read.schema(schemas.API_REQUESTS).parquet(args.requests)
    lookups = answering.read_requested_lookups(requests, store.lookups())
    report_snapshots = store.snapshots().create().read()
    return answering.answer_requests(requests, lookups, report_snapshots, args.target)


@command("requests", "store", "target", "progress", "every")
def serve(spark: SparkSession, args: Arguments) -> None:
    """Stream requests from a directory and serve each once from a store that may still grow."""
    requests = stream_parquet(spark, args.requests, schemas.API_REQUESTS)
    store = Store(spark, args.store)
    stream_config = Progress(args.progress, args.every)
    serve_requests(requests, store, args.target, stream_config)


@command("data", "set", "output")
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined plan on a directory of input tables."""
    plan = all_plans()[args.plan]
    parameters = inspect.signature(plan).parameters
    overrides = {}
    for name, *values in args.set:
        if name not in parameters or not values:
            raise ValueError(
                f"--set needs a parameter of {args.plan} and a value, not {name!r}"
            )
        overrides[name] = (
            values if isinstance(parameters[name].default, tuple) else values[0]
        )
    return plan(spark, args.data, **overrides)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, output=None)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    plan_names = sorted(all_plans())
    subparsers.choices["run"].add_argument(
        "plan", choices=plan_names, metavar="plan", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.command(create_session("pagetide"), args)
    if args.output:
        write_json_export(result, args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=100)


def _read_feed_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.captures:
        return stream_captures(spark, args.feed)
    return stream_parquet(spark, args.feed, schemas.FEED_LINES)


def _read_history(spark: SparkSession, args: Arguments) -> DataFrame:
    return from_history(spark.read.schema(schemas.PAGE_CREATES).parquet(args.history))


def _build_report_window(args: Arguments) -> reports.ReportWindow:
    return reports.ReportWindow(args.as_of, args.include_last_hour)


def _read_recent_events(spark: SparkSession, args: Arguments) -> DataFrame:
    window = reports.ReportWindow(args.as_of)
    return Store(spark, args.store).events().events_between(window.start, window.as_of)


def _get_lookup_table(spark: SparkSession, args: Arguments, name: str) -> ParquetTable:
    # Use the raw table because the queries deduplicate by key after filtering.
    return Store(spark, args.store).lookups()[name].files


def _read_lookup_bucket(
    spark: SparkSession, args: Arguments, name: str, key: int | str
) -> DataFrame:
    table = _get_lookup_table(spark, args, name)
    return table.read_matching(spark.range(1).select(lit(key).alias(table.key[0])))
