"""Dashboard panels and other queries against the serving tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans.defaults import CUSTOM_DATES, LAST_7_DAYS, LAST_30_DAYS, NOW
from clickledger.schemas import PRODUCTS
from clickledger.serving import panels, updates, versions
from clickledger.serving.ranges import TimeRange
from clickledger.sources.files import read_table, table_path


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product."""
    return versions.latest_versions(
        read_table(spark, data_dir, "product_versions"), PRODUCTS
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    period: TimeRange | None = None,
) -> DataFrame:
    """Compute all four panels over every stored version, for ``period`` or else for each preset."""
    periods = [period] if period else TimeRange.presets(now)
    return panels.refresh_dashboard(
        spark, table_path(data_dir, "product_versions"), periods
    )


def key_metrics(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    dates: tuple[date, date] = CUSTOM_DATES,
) -> DataFrame:
    """Compute KPI totals over current products for each preset and a custom date range."""
    periods = [*TimeRange.presets(now), TimeRange.custom(*dates)]
    return panels.key_metrics(latest_products(spark, data_dir), periods)


def product_performance(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_30_DAYS,
    limit: int | None = None,
) -> DataFrame:
    """Return the product table with both conversion rates, ordered by revenue."""
    return panels.product_performance(latest_products(spark, data_dir), period, limit)


def top_products(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_7_DAYS
) -> DataFrame:
    """Return the top ten products by revenue."""
    return panels.top_products(latest_products(spark, data_dir), period)


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_30_DAYS,
    limit: int | None = None,
) -> DataFrame:
    """Aggregate revenue by the minute of each product's last update, with the grand total."""
    return panels.revenue_trend(latest_products(spark, data_dir), period, limit=limit)


def revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = LAST_30_DAYS,
    limit: int | None = None,
) -> DataFrame:
    """Compute revenue, purchases and share of total revenue per category."""
    return panels.revenue_by_category(latest_products(spark, data_dir), period, limit)


def conversion_funnel(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Compute the overall funnel from views to cart adds to purchases."""
    return panels.conversion_funnel(latest_products(spark, data_dir), period)


def changelog_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount per product caused by summing all stored versions."""
    return versions.changelog_overcount(read_table(spark, data_dir, "product_versions"))


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that the dashboard undercounts because a stale version was written last."""
    return versions.stale_products(read_table(spark, data_dir, "product_versions"))


def update_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the event-to-serving latency of keyed updates, by topic and day."""
    return updates.update_freshness(read_table(spark, data_dir, "result_messages"))


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are deleted but still served, or whose latest update was never loaded."""
    return updates.reconcile(read_table(spark, data_dir, "result_messages"))


def daily_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily deltas from its running totals."""
    return versions.daily_product_activity(
        read_table(spark, data_dir, "product_versions")
    )


def sessions_in_range(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_7_DAYS
) -> DataFrame:
    """Return the latest state of each session that started in ``period``."""
    return versions.sessions_in_range(
        read_table(spark, data_dir, "session_versions"), period
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions for each minute in which a session starts or ends."""
    return versions.concurrent_sessions(read_table(spark, data_dir, "session_versions"))
