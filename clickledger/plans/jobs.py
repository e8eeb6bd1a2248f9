"""Jobs that write tables. Each runs once in a fresh workspace and returns its output."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import timestamp_literal
from clickledger.loads.compaction import CompactedLog
from clickledger.loads.current_products import CurrentProducts
from clickledger.loads.daily_revenue import DailyRevenue, is_late_arrival
from clickledger.loads.product_totals import ProductTotals
from clickledger.loads.serving_days import ServingDays
from clickledger.plans.defaults import CUSTOM_DATES, CUTOFF, LAST_30_DAYS, NOW
from clickledger.schemas import ACTIVE_USERS, PRODUCTS, SESSIONS
from clickledger.serving import panels, versions
from clickledger.serving.ranges import PRESETS, TimeRange
from clickledger.serving.topics import SEED_TABLES, TopicLog, seed_messages
from clickledger.session import new_workspace
from clickledger.sources.files import read_table, stream_table
from clickledger.streaming import (
    aggregations,
    carts,
    categories,
    deduplication,
    ingest,
    windows,
)
from clickledger.streaming.dashboard import start_live_dashboard
from clickledger.streaming.pipeline import run_pipeline, serving_summary
from clickledger.streaming.runtime import Deployment, Job


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per finalized one-minute window from the JSON event stream."""
    return _run_streaming_job(
        aggregations.start_active_users, spark, data_dir, "event_messages"
    )


def product_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and revenue per product from the JSON event stream."""
    return _run_streaming_job(
        aggregations.start_product_analytics, spark, data_dir, "event_messages"
    )


def session_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session start and end times, event counts and spend from the JSON event stream."""
    return _run_streaming_job(
        aggregations.start_session_analytics, spark, data_dir, "event_messages"
    )


def event_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three streaming aggregations together and report on their output tables."""
    messages = stream_table(spark, data_dir, "event_messages")
    return aggregations.run_event_analytics(
        messages, Deployment.fresh(spark, "event_analytics")
    )


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid events, quarantine invalid messages and return the ingestion outcomes."""
    deployment = Deployment.fresh(spark, "event_ingest")
    ingest.start_event_ingest(
        stream_table(spark, data_dir, "event_messages"), deployment
    ).finish()
    return ingest.ingest_outcomes(spark, deployment)


def serving_ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product serving table from keyed updates."""
    return _run_streaming_job(
        ingest.start_serving_ingest, spark, data_dir, "result_messages", PRODUCTS
    )


def serving_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session serving table from keyed updates."""
    return _run_streaming_job(
        ingest.start_serving_ingest, spark, data_dir, "result_messages", SESSIONS
    )


def serving_ingest_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-minute active users serving table from keyed updates."""
    return _run_streaming_job(
        ingest.start_serving_ingest, spark, data_dir, "result_messages", ACTIVE_USERS
    )


def messages_to_dashboard(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Run the product pipeline end to end on JSON events and return the product panel."""
    deployment = Deployment.fresh(spark, "product_flow")
    run_pipeline(
        stream_table(spark, data_dir, "event_messages"), deployment, [PRODUCTS]
    )
    product_versions = ingest.serving_table(spark, deployment, PRODUCTS).read()
    return panels.product_metrics(
        versions.latest_versions(product_versions, PRODUCTS), period
    )


def messages_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end for all three results and summarize their serving tables."""
    deployment = Deployment.fresh(spark, "pipeline")
    run_pipeline(stream_table(spark, data_dir, "event_messages"), deployment)
    return serving_summary(spark, deployment)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by event ID."""
    return _run_streaming_job(
        deduplication.start_event_deduplication, spark, data_dir, "raw_events"
    )


def stream_sliding_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users over a five-minute window that slides every minute."""
    return _run_streaming_job(
        windows.start_sliding_active_users, spark, data_dir, "raw_events"
    )


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized sessions per user, split at inactivity gaps of more than 30 minutes."""
    return _run_streaming_job(windows.start_visits, spark, data_dir, "raw_events")


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for cart adds not followed by a purchase within 30 minutes."""
    return _run_streaming_job(
        carts.start_abandoned_carts, spark, data_dir, "raw_events"
    )


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales per catalog category from the event stream."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return _run_streaming_job(
        categories.start_category_revenue, spark, data_dir, "raw_events", catalog
    )


def stream_live_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the product version stream by category, using each product's latest version."""
    totals = _run_streaming_job(
        categories.start_category_totals, spark, data_dir, "product_versions"
    )
    return totals.drop("exact_revenue")


def approx_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate counts per product from the event stream, using bounded state."""
    return _run_streaming_job(
        aggregations.start_approx_product_counts, spark, data_dir, "raw_events"
    )


def live_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    dates: tuple[date, date] = CUSTOM_DATES,
) -> DataFrame:
    """Build the full dashboard for the preset and custom ranges from the product version stream."""
    ranges = [*PRESETS, TimeRange.custom(*dates)]
    version_stream = stream_table(spark, data_dir, "product_versions")
    deployment = Deployment.fresh(spark, "live_dashboard")
    job = start_live_dashboard(
        version_stream, deployment, ranges, clock=lambda: now, interval=None
    )
    return job.finish().drop("refreshed_at")


def serving_table_maintenance(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Merge updates from ``cut`` onward into the serving tables and report the result by day."""
    tables = ServingDays(spark, new_workspace(spark, "serving"))
    for load_id, batch in enumerate(
        _split_at_cutoff(read_table(spark, data_dir, "result_messages"), cut)
    ):
        tables.apply(batch, load_id)
    return tables.days(load=1)


def republish_result_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the three result topics from stored data and return the messages written to the log."""
    log = TopicLog(new_workspace(spark, "topics"))
    log.send(
        seed_messages(*(read_table(spark, data_dir, name) for name in SEED_TABLES))
    )
    return log.read(spark)


def compact_result_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the update logs to the latest message per key, dropping deleted keys."""
    log = CompactedLog(spark, new_workspace(spark, "compacted_log"))
    log.rebuild(read_table(spark, data_dir, "result_messages"))
    return log.read()


def merge_product_updates(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Merge updates arriving at or after ``cut`` into the product table and return the outcomes."""
    table = CurrentProducts(spark, new_workspace(spark, "current_products"))
    for load_id, batch in enumerate(
        _split_at_cutoff(read_table(spark, data_dir, "result_messages"), cut)
    ):
        table.apply(batch, load_id)
    return table.outcomes(load=1)


def product_analytics_incremental(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Load product totals up to ``cut``, then update them incrementally with later arrivals."""
    table = ProductTotals(spark, new_workspace(spark, "product_totals"))
    for load_id, batch in enumerate(
        _split_at_cutoff(read_table(spark, data_dir, "raw_events"), cut)
    ):
        table.apply(batch, load_id)
    return table.outcomes(load=1)


def restate_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue as first reported and as restated for late-arriving purchases."""
    events = read_table(spark, data_dir, "raw_events")
    table = DailyRevenue(spark, new_workspace(spark, "daily_revenue"))
    table.apply(events.filter(~is_late_arrival()), load=0)
    table.apply(events.filter(is_late_arrival()), load=1)
    return table.read()


def _run_streaming_job(
    start: Callable[..., Job],
    spark: SparkSession,
    data_dir: str,
    source: str,
    *arguments: object
) -> DataFrame:
    deployment = Deployment.fresh(spark, start.__name__.removeprefix("start_"))
    return start(stream_table(spark, data_dir, source), deployment, *arguments).finish()


def _split_at_cutoff(log: DataFrame, cut: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("arrived_at") < timestamp_literal(cut)
    return log.filter(is_before_cutoff), log.filter(~is_before_cutoff)
