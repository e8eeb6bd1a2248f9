"""Hourly revenue forecast based on daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.analytics.sales import hourly_revenue, filter_purchases
from clickledger.functions.numbers import is_finite, or_zero, sum_or_zero
from clickledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    bucket_number,
    epoch_ms,
    floor_ms,
    timestamp_literal,
)
from clickledger.operators.keyed import union_by_name
from clickledger.session import materialize

# Shrink weekday factors toward 1, since estimates from a few weeks of history are noisy.
WEEKDAY_WEIGHT = 0.5


def forecast_revenue(
    events: DataFrame, cutoff: datetime, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual hourly revenue from ``cutoff``, trained on all earlier days.

    The forecast is a time-of-day level multiplied by a weekday factor. Both use medians to be
    robust to outliers such as promotions or outages. Training excludes days without sales.
    """
    actuals = hourly_revenue(events, cutoff, cutoff + timedelta(horizon_days))
    hourly = union_by_name(_hourly_revenue_history(events, cutoff), actuals)
    offset_ms = F.unix_millis("hour_start") - epoch_ms(cutoff)
    day = bucket_number(offset_ms, DAY_MS)
    calendar_cols = {
        "day": day,
        "weekday": F.pmod(day, F.lit(7)),
        "time_of_day": F.pmod(offset_ms, F.lit(DAY_MS)),
    }
    hourly = materialize(hourly.withColumns(calendar_cols))

    history = (
        hourly.filter((F.col("day") < 0) & is_finite("revenue"))
        .withColumn("day_revenue", F.sum("revenue").over(Window.partitionBy("day")))
        .filter("day_revenue > 0")
    )
    daily_median = history.agg(F.median("day_revenue")).scalar()
    weekday_factors = (
        history.groupBy("weekday")
        .agg(F.median("day_revenue").alias("usual"))
        .select(
            "weekday",
            (1 + WEEKDAY_WEIGHT * (F.col("usual") / daily_median - 1)).alias("factor"),
        )
    )
    hourly_levels = (
        history.join(weekday_factors, "weekday")
        .groupBy("time_of_day")
        .agg(
            F.greatest(F.median(F.col("revenue") / F.col("factor")), F.lit(0.0)).alias(
                "level"
            )
        )
    )
    forecast = or_zero("level") * F.coalesce("factor", F.lit(1.0))
    return (
        hourly.filter("day >= 0")
        .join(weekday_factors, "weekday", "left")
        .join(hourly_levels, "time_of_day", "left")
        .select("hour_start", "revenue", forecast)
        .toDF("hour_start", "actual_revenue", "forecast_revenue")
    )


def _hourly_revenue_history(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return zero-filled hourly ``revenue`` for days with sales, counted back from ``cutoff``."""
    hour = floor_ms(F.unix_millis("event_timestamp") - epoch_ms(cutoff), HOUR_MS).alias(
        "hour"
    )
    sales = filter_purchases(events, "event_timestamp").filter(
        F.col("event_timestamp") < timestamp_literal(cutoff)
    )
    day = floor_ms(F.col("hour"), DAY_MS)
    hours_of_day = F.sequence(day, day + (DAY_MS - HOUR_MS), F.lit(HOUR_MS))
    return (
        sales.groupBy(hour)
        .agg(F.sum("total_amount").alias("sold"))
        .withColumn("other", F.explode(hours_of_day))
        .groupBy(
            F.timestamp_millis(F.col("other") + epoch_ms(cutoff)).alias("hour_start")
        )
        .agg(
            sum_or_zero(F.when(F.col("other") == F.col("hour"), F.col("sold"))).alias(
                "revenue"
            )
        )
    )
