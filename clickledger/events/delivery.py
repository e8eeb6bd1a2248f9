"""Detect late, out-of-order and duplicate events and measure their impact on metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has, is_type
from clickledger.functions.numbers import or_zero, sum_or_zero, sum_excluding
from clickledger.functions.times import MINUTE_MS, floor_ms, floor_time, to_ms, utc_date
from clickledger.operators.ordered import max_before, with_window_aggregates
from clickledger.schemas import PURCHASE

# How far the watermark lags behind the maximum event time.
WATERMARK_DELAY = timedelta(seconds=5)

# Watermark delays, in seconds, compared by ``watermark_tradeoff``.
CANDIDATE_DELAYS = (0, 5, 30, 60, 300, 3600, 86_400)

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def event_dedup_keys() -> list[Column]:
    """Return the deduplication keys. Each row with a null ``event_id`` is treated as unique."""
    return [F.col("event_id"), F.when(F.isnull("event_id"), F.col("log_offset"))]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the lowest offset."""
    agg_exprs = (
        F.min_by(name, "log_offset").alias(name)
        for name in events.drop("event_id").columns
    )
    return events.groupBy(*event_dedup_keys()).agg(*agg_exprs).select(*events.columns)


def redelivery_impact(events: DataFrame) -> DataFrame:
    """Compute how much of each product's reported revenue comes from redelivered purchases."""
    first_amount = F.min_by("total_amount", "log_offset")
    return (
        events.filter(is_type(PURCHASE) & has("product_id"))
        .groupBy("product_id", *event_dedup_keys())
        .agg(
            F.count("*").alias("deliveries"),
            or_zero(first_amount).alias("first"),
            sum_excluding(F.col("total_amount"), first_amount).alias("repeats"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("deliveries").alias("purchase_rows"),
            F.sum(F.col("deliveries") - 1).alias("repeat_rows"),
            F.sum(F.col("first") + F.col("repeats")).alias("reported_revenue"),
            F.sum("repeats").alias("repeat_revenue"),
            F.sum("first").alias("net_revenue"),
        )
    )


def with_lateness(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add ``watermark_ms`` and ``is_late`` in offset order, dropping events without a timestamp.

    A row's watermark is the maximum event time of the preceding rows in its source partition,
    minus ``delay``. The row is late if the watermark has reached the last millisecond of its
    one-minute window.
    """
    event_time_ms = F.unix_millis("event_timestamp")
    watermarked = with_window_aggregates(
        events.filter(has("event_timestamp")),
        ["source_partition"],
        ["log_offset"],
        watermark_ms=max_before(event_time_ms - to_ms(delay)),
    )
    return watermarked.withColumn("is_late", _is_minute_closed(F.col("watermark_ms")))


def late_event_audit(
    events: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return events that arrived after their window closed, with their lag behind the watermark."""
    return (
        with_lateness(events, delay)
        .filter("is_late")
        .select(
            "log_offset",
            "source_partition",
            "event_id",
            floor_time("event_timestamp", MINUTE_MS).alias("window_start"),
            F.timestamp_millis("watermark_ms").alias("watermark_time"),
            (F.col("watermark_ms") - F.unix_millis("event_timestamp")).alias(
                "behind_ms"
            ),
        )
    )


def active_users_late_loss(
    events: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count active users per minute, with and without late events."""
    window_start = floor_time("event_timestamp", MINUTE_MS).alias("window_start")
    return (
        with_lateness(events, delay)
        .groupBy(window_start, "user_id")
        .agg(
            F.count_if("is_late").alias("late_rows"),
            F.bool_and("is_late").alias("only_late"),
        )
        .groupBy("window_start")
        .agg(
            F.count("user_id").alias("all_users"),
            F.count_if(has("user_id") & ~F.col("only_late")).alias("on_time_users"),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def watermark_tradeoff(
    events: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Measure the data loss in per-minute user counts for each watermark delay, in seconds.

    ``lost_users`` counts users with only late rows in a window, summed over all windows. All
    delays are evaluated in a single ordered pass over the log.
    """
    is_late = {
        delay: _is_minute_closed(F.col("watermark_ms") - 1000 * delay)
        for delay in delays
    }
    user_minute_counts = (
        with_lateness(events, timedelta(0))
        .groupBy(floor_time("event_timestamp", MINUTE_MS), "user_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(is_late[d]).alias(f"late_{d}") for d in delays),
        )
    )

    def build_loss_metrics(delay: int) -> Column:
        late_rows = sum_or_zero(f"late_{delay}")
        lost_users = F.count_if(
            has("user_id") & (F.col(f"late_{delay}") == F.col("rows"))
        )
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            late_rows.alias("late_rows"),
            F.try_divide(late_rows, F.sum("rows")).alias("late_row_share"),
            lost_users.alias("lost_users"),
            F.try_divide(lost_users, F.count("user_id")).alias("lost_user_share"),
        )

    losses_by_delay = user_minute_counts.agg(
        F.array(*map(build_loss_metrics, delays)).alias("losses")
    )
    return losses_by_delay.select(F.inline("losses"))


def approx_arrival_delay(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of event-to-arrival latency per arrival date."""
    delay_ms = F.unix_millis("arrived_at") - F.unix_millis("event_timestamp")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        delay_ms, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(has("event_timestamp"))
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("event_rows"),
            F.count_if(delay_ms > to_ms(WATERMARK_DELAY)).alias("over_5s"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _is_minute_closed(watermark_ms: Column) -> Column:
    window_max_ms = floor_ms(F.unix_millis("event_timestamp"), MINUTE_MS) + (
        MINUTE_MS - 1
    )
    return (window_max_ms <= watermark_ms).eqNullSafe(True)
