"""The command line: run a named query, a streaming job, a batch load or the dashboard refresh."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.analytics.sketches import DailyUserSketches
from clickledger.events.codec import decode_events
from clickledger.loads.compaction import CompactedLog
from clickledger.loads.current_products import CurrentProducts
from clickledger.loads.daily_revenue import DailyRevenue
from clickledger.loads.product_totals import ProductTotals
from clickledger.loads.serving_days import ServingDays
from clickledger.plans import all_plans
from clickledger.plans.defaults import NOW
from clickledger.schemas import PRODUCT_CATALOG, PRODUCTS, RESULTS, TABLE_SCHEMAS
from clickledger.serving.ranges import PRESETS, TimeRange
from clickledger.serving.table import stream_serving_table
from clickledger.serving.topics import SEED_TABLES, TOPICS, TopicLog, seed_messages
from clickledger.session import build_session
from clickledger.sources import kafka
from clickledger.sources.files import (
    read_parquet,
    read_table,
    stream_lines,
    stream_parquet,
)
from clickledger.streaming import (
    aggregations,
    carts,
    categories,
    deduplication,
    ingest,
    windows,
)
from clickledger.streaming.dashboard import (
    REFRESH_INTERVAL,
    start_auto_refresh,
    start_live_dashboard,
)
from clickledger.streaming.pipeline import run_pipeline
from clickledger.streaming.runtime import Deployment

# Each streaming job by name: the kind of log that it reads and the function that starts it.
STREAM_JOBS = {
    "ingest": ("event_messages", ingest.start_event_ingest),
    "active_users": ("event_messages", aggregations.start_active_users),
    "product_analytics": ("event_messages", aggregations.start_product_analytics),
    "user_sessions": ("event_messages", aggregations.start_session_analytics),
    "unique_events": ("raw_events", deduplication.start_event_deduplication),
    "sliding_active_users": ("raw_events", windows.start_sliding_active_users),
    "visits": ("raw_events", windows.start_visits),
    "abandoned_carts": ("raw_events", carts.start_abandoned_carts),
    "approx_product_counts": ("raw_events", aggregations.start_approx_product_counts),
    "category_revenue": ("raw_events", categories.start_category_revenue),
    "category_totals": ("product_versions", categories.start_category_totals),
}

# Each batch load by name: the kind of log that it reads and the table that it maintains.
LOADS = {
    "product_totals": ("raw_events", ProductTotals),
    "daily_revenue": ("raw_events", DailyRevenue),
    "user_sketches": ("raw_events", DailyUserSketches),
    "current_products": ("result_messages", CurrentProducts),
    "serving_tables": ("result_messages", ServingDays),
}

_RESULTS_BY_NAME = {result.name: result for result in RESULTS}


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _list(_options: argparse.Namespace) -> None:
    """Name and describe the queries that `run` takes."""
    for name, plan in sorted(all_plans().items()):
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a named query over a data folder, and show or write its result."""
    plan = all_plans()[options.query]
    parameters = _get_plan_parameters(plan, options)
    result = plan(_get_or_create_session(), options.data, **parameters)
    if options.output:
        result.write.format(options.format).option("header", "true").save(
            options.output
        )
    else:
        result.show(options.show, truncate=60)


def _pipeline(options: argparse.Namespace) -> None:
    """Carry event messages through all three aggregations into the serving tables."""
    messages = _read_source_stream(options, "event_messages")
    run_pipeline(
        messages,
        _build_deployment(options),
        RESULTS,
        _build_broker(options),
        _resolve_topics(options),
    )


def _stream(options: argparse.Namespace) -> None:
    """Run one streaming job."""
    log, start = STREAM_JOBS[options.job]
    if ("catalog" in inspect.signature(start).parameters) != bool(options.catalog):
        raise SystemExit("category_revenue needs --catalog, and no other job takes it")
    static = (
        [read_parquet(_get_or_create_session(), options.catalog, PRODUCT_CATALOG)]
        if options.catalog
        else []
    )
    start(
        _read_source_stream(options, log), _build_deployment(options), *static
    ).finish()


def _serve(options: argparse.Namespace) -> None:
    """Load the keyed updates of one result into its serving table."""
    result = _RESULTS_BY_NAME[options.result]
    updates = _read_source_stream(options, "result_messages")
    if options.kafka:
        updates = updates.withColumn("topic", F.lit(result.name))
    ingest.start_serving_ingest(updates, _build_deployment(options), result).finish()


def _load(options: argparse.Namespace) -> None:
    """Apply one numbered load to a stored table. Applying it again changes nothing."""
    log, table = LOADS[options.load]
    rows = read_parquet(_get_or_create_session(), options.input, TABLE_SCHEMAS[log])
    table(_get_or_create_session(), options.table).apply(rows, options.number)


def _compact(options: argparse.Namespace) -> None:
    """Store the last message of each key of an update log, without the deleted keys."""
    messages = read_parquet(
        _get_or_create_session(), options.input, TABLE_SCHEMAS["result_messages"]
    )
    CompactedLog(_get_or_create_session(), options.table).rebuild(messages)


def _dashboard(options: argparse.Namespace) -> None:
    """Recompute the dashboard's panels from the product serving table, again and again."""
    interval = None if options.once else options.interval or REFRESH_INTERVAL
    deployment = Deployment(options.output, options.checkpoints, interval)
    ranges = [
        *options.range,
        *([TimeRange.custom(*options.dates)] if options.dates else []),
    ]
    ranges = ranges or ["last_24h"]
    if options.latest_only:
        versions = stream_serving_table(
            _get_or_create_session(), options.serving, PRODUCTS
        )
        start_live_dashboard(versions, deployment, ranges, interval=interval).finish()
    else:
        start_auto_refresh(
            _get_or_create_session(), options.serving, deployment, ranges
        ).finish()


def _republish(options: argparse.Namespace) -> None:
    """Seed the three result topics from a data folder, at a broker or in a log."""
    if bool(options.forward_to) == bool(options.log):
        raise SystemExit("name one destination: --forward-to or --log")
    tables = (
        read_table(_get_or_create_session(), options.data, name) for name in SEED_TABLES
    )
    destination = _build_broker(options) or TopicLog(options.log)
    destination.send(seed_messages(*tables, _resolve_topics(options)))


def _build_broker(options: argparse.Namespace) -> kafka.Broker | None:
    return options.forward_to and kafka.Broker(
        options.forward_to, dict(options.producer_option)
    )


def _resolve_topics(options: argparse.Namespace) -> dict[str, str]:
    if unknown := sorted(dict(options.topic).keys() - TOPICS.keys()):
        raise SystemExit(f"there is no result named {', '.join(unknown)}")
    return TOPICS | dict(options.topic)


def _get_plan_parameters(
    plan: Callable[..., DataFrame], options: argparse.Namespace
) -> dict:
    """The options that were given, as keyword arguments of ``plan``."""
    accepted = inspect.signature(plan).parameters
    names = ("now", "range", "dates", "cut", "host", "limit")
    given = {
        name: value for name in names if (value := getattr(options, name)) is not None
    }
    if "period" in accepted:
        usual = accepted["period"].default
        if "dates" in given:
            given["period"] = TimeRange.custom(*given.pop("dates"))
        elif preset := given.pop("range", usual and usual.name):
            given["period"] = TimeRange.preset(preset, given.pop("now", NOW))
    if unknown := sorted(given.keys() - accepted.keys()):
        raise SystemExit(f"{options.query} does not take --{', --'.join(unknown)}")
    return given


def _read_source_stream(options: argparse.Namespace, log: str) -> DataFrame:
    """The stream that the options name, with the columns of the standard table ``log``."""
    settings = dict(options.source_option)
    if options.input and log == "product_versions":
        return stream_serving_table(
            _get_or_create_session(), options.input, PRODUCTS, **settings
        )
    if options.input:
        return stream_parquet(
            _get_or_create_session(), options.input, TABLE_SCHEMAS[log], **settings
        )
    if options.lines:
        if log != "event_messages":
            raise SystemExit("only the ingest and the three aggregations read --lines")
        return stream_lines(_get_or_create_session(), options.lines, **settings)
    if log == "product_versions":
        raise SystemExit(
            "this job reads the product serving table; name it with --input"
        )
    messages = kafka.stream_topic(_get_or_create_session(), *options.kafka, **settings)
    return decode_events(messages) if log == "raw_events" else messages


def _build_deployment(options: argparse.Namespace) -> Deployment:
    return Deployment(options.output, options.checkpoints, options.interval)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        own = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        own.set_defaults(command=action)
        return own

    command(_list)
    _add_run_options(command(_run))

    source = _build_source_parser()
    deployment = _build_deployment_parser()
    command(_pipeline, source, deployment, _build_forwarding_parser())

    republish = command(_republish, _build_forwarding_parser())
    republish.add_argument(
        "--data", required=True, help="folder of the standard tables"
    )
    republish.add_argument(
        "--log", help="write the messages to this new folder instead of Kafka"
    )

    stream = command(_stream, source, deployment)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--catalog", help="the product catalog, as Parquet")

    command(_serve, source, deployment).add_argument("result", choices=_RESULTS_BY_NAME)

    load, compact = command(_load), command(_compact)
    load.add_argument("load", choices=LOADS)
    load.add_argument(
        "--number", required=True, type=int, help="0 for the first load, and so on"
    )
    for batch_job in (load, compact):
        batch_job.add_argument(
            "--input", required=True, help="the rows of the log, as Parquet"
        )
        batch_job.add_argument(
            "--table", required=True, help="folder of the stored table"
        )

    dashboard = command(_dashboard, deployment)
    dashboard.add_argument(
        "--serving", required=True, help="folder of the product serving table"
    )
    dashboard.add_argument("--range", choices=PRESETS, action="append", default=[])
    dashboard.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    dashboard.add_argument(
        "--latest-only", action="store_true", help="one version per product"
    )
    dashboard.add_argument(
        "--once", action="store_true", help="do not repeat every 30 seconds"
    )
    return parser


def _add_run_options(run: argparse.ArgumentParser) -> None:
    run.add_argument(
        "query", choices=all_plans(), metavar="QUERY", help="see `clickledger list`"
    )
    run.add_argument("--data", required=True, help="folder of the standard tables")
    run.add_argument("--output", help="write the result to this new folder")
    run.add_argument("--format", choices=("parquet", "json", "csv"), default="parquet")
    run.add_argument(
        "--show", type=int, default=20, help="rows to show without --output"
    )
    run.add_argument(
        "--now", type=_moment, help="end of the preset ranges: a UTC time or `now`"
    )
    period = run.add_mutually_exclusive_group()
    period.add_argument("--range", choices=PRESETS)
    period.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    run.add_argument(
        "--cut", type=_moment, help="learn from, or split the loads at, this time"
    )
    run.add_argument("--host", help="the shop's host name")
    run.add_argument("--limit", type=int, help="only the first rows of a panel")


def _build_source_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    origin = options.add_mutually_exclusive_group(required=True)
    origin.add_argument("--input", help="a folder to which Parquet files are added")
    origin.add_argument(
        "--lines", help="a folder of text files with one JSON event per line"
    )
    origin.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    options.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's source, such as maxFilesPerTrigger 100",
    )
    return options


def _build_forwarding_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--forward-to", metavar="SERVERS", help="send the updates to Kafka"
    )
    pairs = {"nargs": 2, "action": "append", "default": []}
    options.add_argument(
        "--topic", **pairs, metavar=("RESULT", "TOPIC"), help="another topic"
    )
    options.add_argument("--producer-option", **pairs, metavar=("NAME", "VALUE"))
    return options


def _build_deployment_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--output", required=True, help="folder of the tables")
    options.add_argument(
        "--checkpoints", required=True, help="folder from which jobs resume"
    )
    options.add_argument(
        "--interval",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, one batch so often",
    )
    return options
