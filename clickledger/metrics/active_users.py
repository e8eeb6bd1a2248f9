"""Distinct active users per time window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has
from clickledger.functions.times import MINUTE_MS, floor_ms, to_ms, utc_date
from clickledger.serving.ranges import TimeRange

WINDOW = timedelta(minutes=1)


def active_users(events: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Count distinct non-null users per non-empty tumbling window, including all late events."""
    start_ms = floor_ms(F.unix_millis("event_timestamp"), to_ms(window))
    return _count_users(events.filter(has("event_timestamp")), start_ms, to_ms(window))


def sliding_active_users(user_minutes: DataFrame, window_minutes: int) -> DataFrame:
    """Count distinct non-null users per sliding window from ``user_id, minute_ms`` rows."""
    minute = F.col("minute_ms")
    window_starts = F.sequence(
        minute - (window_minutes - 1) * MINUTE_MS, minute, F.lit(MINUTE_MS)
    )
    return _count_users(
        user_minutes, F.explode(window_starts), window_minutes * MINUTE_MS
    )


def peak_active_users(events: DataFrame, period: TimeRange) -> DataFrame:
    """Return daily peak and mean user counts over active minutes that start within ``period``."""
    # Also filter on the source column so predicate pushdown can skip files outside the period.
    pushdown_filter = F.col("event_timestamp").between(
        F.timestamp_millis(F.lit(period.start_ms)),
        F.timestamp_millis(F.lit(period.end_ms + MINUTE_MS)),
    )
    peak_sort_key = F.struct(-F.col("active_users"), "window_start")
    return (
        active_users(events.filter(pushdown_filter))
        .filter(period.contains(F.unix_millis("window_start")))
        .groupBy(utc_date("window_start").alias("event_date"))
        .agg(
            F.count("*").alias("active_minutes"),
            F.max("active_users").alias("peak_users"),
            F.min_by("window_start", peak_sort_key).alias("peak_minute"),
            F.avg("active_users").alias("mean_users"),
        )
    )


def _count_users(df: DataFrame, start_ms: Column, size_ms: int) -> DataFrame:
    return (
        df.select("user_id", start_ms.alias("start_ms"))
        .groupBy("start_ms")
        .agg(F.count_distinct("user_id").alias("active_users"))
        .select(
            F.timestamp_millis("start_ms").alias("window_start"),
            F.timestamp_millis(F.col("start_ms") + size_ms).alias("window_end"),
            "active_users",
        )
    )
