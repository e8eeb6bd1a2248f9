"""Revenue over time, by order and by product."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.events.delivery import deduplicate_events
from clickledger.functions.events import has, is_type
from clickledger.functions.numbers import round_cents, sum_or_zero
from clickledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms,
    floor_time,
    timestamp_literal,
    utc_date,
)
from clickledger.operators.cooccurrence import repeated_pairs
from clickledger.operators.keyed import union_by_name
from clickledger.operators.ordered import (
    row_number,
    running_sum,
    with_window_aggregates,
    total,
)
from clickledger.schemas import PURCHASE
from clickledger.session import materialize

BASELINE_DAYS = 7
ANOMALY_Z_SCORE = 3.0


def filter_purchases(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return purchase rows where all ``required_cols`` are non-null, including redeliveries."""
    return events.filter(is_type(PURCHASE) & has(*required_cols))


def revenue_per_minute(events: DataFrame) -> DataFrame:
    """Aggregate distinct purchases and revenue by event-time minute, with a running total."""
    per_minute = materialize(
        filter_purchases(events, "event_timestamp")
        .groupBy(floor_time("event_timestamp", MINUTE_MS).alias("window_start"))
        .agg(
            F.count_distinct("event_id").alias("purchases"),
            sum_or_zero("total_amount").alias("revenue"),
        )
    )
    return with_window_aggregates(
        per_minute, [], ["window_start"], running_revenue=running_sum("revenue")
    )


def hourly_revenue(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return ``revenue`` for every hour in ``[start, end)``, zero-filling hours without sales."""
    if epoch_ms(start) % HOUR_MS or epoch_ms(end) % HOUR_MS:
        raise ValueError("an hourly series must start and end on a full UTC hour")
    hours = events.sparkSession.range(
        epoch_ms(start), epoch_ms(end), HOUR_MS, numPartitions=1
    )
    event_ts = F.col("event_timestamp")
    sales = events.filter(
        is_type(PURCHASE)
        & (event_ts >= timestamp_literal(start))
        & (event_ts < timestamp_literal(end))
    )
    return (
        union_by_name(
            sales.select(
                floor_time(event_ts, HOUR_MS).alias("hour_start"), "total_amount"
            ),
            hours.select(F.timestamp_millis("id").alias("hour_start")),
        )
        .groupBy("hour_start")
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )


def revenue_anomalies(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute hourly revenue z-scores in ``[start, end)`` against the same hour on prior days."""
    per_hour = hourly_revenue(events, start - timedelta(days=BASELINE_DAYS), end)
    baseline_window = (
        Window.partitionBy(F.pmod(F.unix_millis("hour_start"), F.lit(DAY_MS)))
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    is_constant = F.min("revenue").over(baseline_window) == F.max("revenue").over(
        baseline_window
    )
    stddev = F.when(is_constant, 0.0).otherwise(
        F.stddev_samp("revenue").over(baseline_window)
    )
    z_score = F.try_divide(F.col("revenue") - F.col("baseline_mean"), "baseline_sd")
    return (
        per_hour.withColumn("revenue", round_cents("revenue"))
        .withColumns(
            {
                "baseline_mean": F.avg("revenue").over(baseline_window),
                "baseline_sd": stddev,
            }
        )
        .filter(F.col("hour_start") >= timestamp_literal(start))
        .withColumn("z_score", z_score)
        .withColumn("is_anomaly", (F.abs("z_score") > ANOMALY_Z_SCORE).eqNullSafe(True))
    )


def daily_order_value(events: DataFrame) -> DataFrame:
    """Aggregate order count, size and value by the date of each order's first line item.

    Unlike the product totals, this deduplicates redelivered purchases.
    """
    return (
        deduplicate_events(filter_purchases(events, "order_id", "event_timestamp"))
        .groupBy("order_id")
        .agg(
            utc_date(F.min("event_timestamp")).alias("order_date"),
            F.count("*").alias("lines"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total_amount").alias("value"),
        )
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("value").alias("revenue"),
            F.avg("value").alias("mean_order_value"),
            F.max("value").alias("max_order_value"),
        )
    )


def product_revenue_pareto(events: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute the cumulative revenue share at each rank."""
    # Whole cents sum exactly in any order, so the final cumulative share is exactly 1.
    cents = F.rint(round_cents(F.sum("total_amount")) * 100)
    product_revenue = materialize(
        filter_purchases(events, "product_id")
        .groupBy("product_id")
        .agg(cents.alias("cents"))
        .filter("cents > 0")
    )
    ranked = with_window_aggregates(
        product_revenue,
        [],
        [-F.col("cents"), "product_id"],
        revenue_rank=row_number(),
        running=running_sum("cents"),
        overall=total("cents"),
    )
    return ranked.select(
        "product_id",
        (F.col("cents") / 100).alias("revenue"),
        "revenue_rank",
        (F.col("running") / 100).alias("running_revenue"),
        (F.col("running") / F.col("overall")).alias("running_share"),
    )


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with their lift."""
    basket_items = materialize(
        filter_purchases(events, "session_id", "product_id")
        .select(F.col("session_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    )
    return (
        repeated_pairs(basket_items)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("lift", lift)
    )
