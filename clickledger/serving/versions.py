"""Views of the append-only serving tables, whose rows are versions with running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import has
from clickledger.functions.numbers import or_zero, round_cents, sum_or_zero
from clickledger.functions.times import MINUTE_MS, utc_date_from_ms, floor_ms
from clickledger.operators.keyed import latest_by_key
from clickledger.operators.ordered import running_sum, with_window_aggregates
from clickledger.schemas import PRODUCTS, SESSIONS, ResultSpec
from clickledger.serving.ranges import TimeRange
from clickledger.session import materialize


def latest_versions(versions: DataFrame, result: ResultSpec) -> DataFrame:
    """Return the latest version of each key by offset, even if its metrics are lower."""
    return latest_by_key(versions, result.keys, "log_offset").select(
        *result.columns, "log_offset"
    )


def changelog_overcount(product_versions: DataFrame) -> DataFrame:
    """Measure how much summing all stored versions overcounts each product's current metrics."""
    return (
        product_versions.groupBy("product_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("view_count").alias("summed_views"),
            F.max_by("view_count", "log_offset").alias("current_views"),
            sum_or_zero("revenue").alias("summed_revenue"),
            or_zero(F.max_by("revenue", "log_offset")).alias("current_revenue"),
        )
        .withColumn("revenue_factor", F.try_divide("summed_revenue", "current_revenue"))
    )


def stale_products(product_versions: DataFrame) -> DataFrame:
    """Find products whose current version is a stale redelivery, and the resulting undercounts.

    Counters and timestamps never decrease, so the true latest version has the highest event count.
    Ties are broken by the latest update time, then by the highest first-seen offset.
    """
    metrics = {
        "missing_views": F.col("view_count"),
        "missing_cart_adds": F.col("cart_adds"),
        "missing_purchases": F.col("purchases"),
        "missing_revenue": or_zero("revenue"),
    }
    sort_key = F.struct(
        F.expr("view_count + cart_adds + purchases"), "update_time", "first_offset"
    )
    return (
        product_versions.groupBy(*PRODUCTS.columns)
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("log_offset"),
        )
        .groupBy("product_id")
        .agg(
            F.max("log_offset").alias("current_offset"),
            F.max_by("log_offset", sort_key).alias("newest_offset"),
            *(
                (F.max_by(metric, sort_key) - F.max_by(metric, "log_offset")).alias(
                    name
                )
                for name, metric in metrics.items()
            ),
        )
        .filter("newest_offset <> current_offset")
    )


def daily_product_activity(product_versions: DataFrame) -> DataFrame:
    """Compute daily deltas per product: end-of-day totals minus the previous active day's."""
    dated_df = product_versions.filter(has("update_time")).withColumn(
        "activity_date", utc_date_from_ms(F.col("update_time"))
    )
    end_of_day_df = latest_by_key(
        dated_df, ["product_id", "activity_date"], "log_offset"
    )
    product_window = Window.partitionBy("product_id").orderBy("activity_date")

    def daily_delta(name: str) -> Column:
        return or_zero(name) - or_zero(F.lag(name).over(product_window))

    return end_of_day_df.select(
        "product_id",
        "activity_date",
        daily_delta("view_count").alias("views"),
        daily_delta("cart_adds").alias("cart_adds"),
        daily_delta("purchases").alias("purchases"),
        round_cents(daily_delta("revenue")).alias("revenue"),
    )


def sessions_in_range(session_versions: DataFrame, period: TimeRange) -> DataFrame:
    """Return the latest version and duration of each session that started within ``period``."""
    duration = F.col("session_end") - F.col("session_start")
    return (
        latest_versions(session_versions, SESSIONS)
        .filter(period.contains(F.col("session_start")))
        .select(*SESSIONS.columns, duration.alias("duration_ms"))
    )


def concurrent_sessions(session_versions: DataFrame) -> DataFrame:
    """Count open sessions for each minute in which a session starts or ends.

    Uses a running sum of starts minus ends, so the cost is independent of session duration.
    """
    boundary_minutes = F.array(
        floor_ms(F.col("session_start"), MINUTE_MS),
        floor_ms(F.col("session_end"), MINUTE_MS),
    )
    counts_df = materialize(
        latest_versions(session_versions, SESSIONS)
        .filter("session_start <= session_end")
        .select(F.posexplode(boundary_minutes).alias("is_end", "minute_ms"))
        .groupBy("minute_ms")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    open_count = running_sum(F.col("started") - F.col("ended"))
    return with_window_aggregates(
        counts_df, [], ["minute_ms"], still_open=open_count
    ).select(
        F.timestamp_millis("minute_ms").alias("window_start"),
        "started",
        "ended",
        (F.col("still_open") + F.col("ended")).alias("open_sessions"),
    )
