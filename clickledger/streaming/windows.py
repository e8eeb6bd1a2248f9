"""Event-time windows that are emitted once, when the watermark closes them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.events.delivery import WATERMARK_DELAY
from clickledger.functions.events import revenue_amount, count_type, has
from clickledger.functions.numbers import sum_or_zero
from clickledger.functions.times import MINUTE_MS, format_duration, floor_ms
from clickledger.metrics.active_users import WINDOW, sliding_active_users
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import (
    ACTIVE_USERS,
    DOUBLE,
    LONG,
    PURCHASE,
    STRING,
    TIMESTAMP,
    schema_of,
)
from clickledger.session import cached
from clickledger.sources.tables import AppendTable, SnapshotTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job

SLIDING_MINUTES = 5
VISIT_GAP = timedelta(minutes=30)
VISITS = schema_of(
    user_id=STRING,
    visit_start=TIMESTAMP,
    visit_end=TIMESTAMP,
    event_rows=LONG,
    purchases=LONG,
    total_spent=DOUBLE,
)
_USER_MINUTES_SCHEMA = schema_of(user_id=STRING, minute_ms=LONG)

# Spark's initial watermark is the epoch, which would drop events from clocks that were reset to
# just before 1970. Watermarks are therefore tracked, and reported, exactly 2000 years ahead.
_WATERMARK_SHIFT_MICROS = timedelta(days=730_485) // timedelta(microseconds=1)


def users_of_closed_windows(
    events: DataFrame,
    window_size: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Emit one row per window and user, timestamped at the window start, when the window closes.

    All rows of a window are emitted in one batch, and late events for closed windows are dropped.
    State is keyed by open window and user, so a high-traffic window is spread across all tasks.
    """
    epoch_offset = format_duration(
        timedelta(microseconds=_WATERMARK_SHIFT_MICROS) % window_size
    )
    return (
        _with_shifted_watermark(events, delay)
        .groupBy(
            F.window("clock", format_duration(window_size), startTime=epoch_offset),
            "user_id",
        )
        .count()
        .select(_event_time("window.start").alias("event_timestamp"), "user_id")
    )


def visits(
    events: DataFrame, gap: timedelta = VISIT_GAP, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Sessionize events per user, splitting on gaps longer than ``gap``, and emit closed visits."""
    # Referencing the watermark column prevents this filter from being pushed below the watermark,
    # so anonymous events still advance it.
    has_user_id = F.when(has("user_id"), F.col("clock")).isNotNull()
    return (
        _with_shifted_watermark(events, delay)
        .filter(has_user_id)
        .groupBy("user_id", F.session_window("clock", format_duration(gap)))
        .agg(
            F.min("event_timestamp").alias("visit_start"),
            F.max("event_timestamp").alias("visit_end"),
            F.count("*").alias("event_rows"),
            count_type(PURCHASE).alias("purchases"),
            sum_or_zero(revenue_amount()).alias("total_spent"),
        )
        .select(*VISITS.names)
    )


def start_sliding_active_users(
    events: DataFrame,
    deployment: Deployment,
    minutes: int = SLIDING_MINUTES,
    delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Append distinct user counts for windows of length ``minutes`` that slide every minute.

    Keying state by window and user would store each user once per overlapping window. Instead, the
    state has one row per window and only signals that it has closed. Recent users are persisted in
    a table, one row per user and minute, and are counted when the window closes.
    """
    name = "sliding_active_users"
    spark = events.sparkSession
    counts_table = AppendTable(spark, deployment.table_path(name), ACTIVE_USERS.schema)
    recent_users_table = SnapshotTable(
        spark, deployment.table_path(f"{name}_recent"), _USER_MINUTES_SCHEMA
    )
    closed_windows = (
        _with_shifted_watermark(events, delay)
        .groupBy(
            F.window(
                "clock", format_duration(minutes * WINDOW), format_duration(WINDOW)
            )
        )
        .count()
        .select(F.unix_millis(_event_time("window.start")).alias("closed_ms"))
    )
    user_minutes = events.filter(has("event_timestamp")).select(
        "user_id",
        floor_ms(F.unix_millis("event_timestamp"), MINUTE_MS).alias("minute_ms"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous_user_minutes = recent_users_table.read_before(batch_id)
        rows = union_by_name(previous_user_minutes, batch).distinct()
        with cached(rows):
            min_closed_ms, max_closed_ms = rows.agg(
                F.min("closed_ms"), F.max("closed_ms")
            ).first()
            is_closed = F.unix_millis("window_start").between(
                min_closed_ms, max_closed_ms
            )
            # Earlier batches closed these windows, so this batch's events are too late for them.
            counts_table.commit(
                sliding_active_users(previous_user_minutes, minutes).filter(is_closed),
                batch_id,
            )
            should_retain = (
                has("minute_ms")
                if max_closed_ms is None
                else F.col("minute_ms") > max_closed_ms
            )
            recent_users_table.commit(rows.filter(should_retain), batch_id)

    return start_table_job(
        union_by_name(user_minutes, closed_windows),
        name,
        deployment,
        counts_table,
        write_batch,
    )


def start_visits(
    events: DataFrame, deployment: Deployment, gap: timedelta = VISIT_GAP
) -> Job:
    """Append each visit when it closes, ignoring session ids supplied by the producer."""
    name = "visits"
    table = AppendTable(events.sparkSession, deployment.table_path(name), VISITS)
    return start_table_job(visits(events, gap), name, deployment, table)


def _with_shifted_watermark(events: DataFrame, delay: timedelta) -> DataFrame:
    shifted_time = F.timestamp_micros(
        F.unix_micros("event_timestamp") + _WATERMARK_SHIFT_MICROS
    )
    shifted_events = events.filter(has("event_timestamp")).withColumn(
        "clock", shifted_time
    )
    return shifted_events.withWatermark("clock", format_duration(delay))


def _event_time(shifted_column: str) -> Column:
    return F.timestamp_micros(F.unix_micros(shifted_column) - _WATERMARK_SHIFT_MICROS)
