"""Reports and models over the stored events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clickledger.analytics import (
    automation,
    catalog,
    journeys,
    pages,
    sales,
    sketches,
    users,
)
from clickledger.models import conversion, forecast, recommendations, segments
from clickledger.plans.defaults import CUTOFF, NOW, SHOP_HOST
from clickledger.session import new_workspace
from clickledger.sources.files import read_events, read_table


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, trailing 7-day and 30-day active users, and new users."""
    return users.rolling_active_users(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's returning and purchasing users in subsequent weeks."""
    return users.weekly_retention(read_events(spark, data_dir))


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's active period, sessions, orders, spend and favorite category."""
    return users.user_lifetime_value(read_events(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user IDs linked by shared sessions."""
    return users.identity_groups(read_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per product through the ordered view, cart add and purchase funnel."""
    return journeys.ordered_funnel(read_events(spark, data_dir))


def segment_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, funnel counts and revenue by device, OS, browser and location."""
    return journeys.segment_funnel_cube(read_events(spark, data_dir))


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session count, duration, bounces and conversions per day."""
    return journeys.daily_session_summary(read_events(spark, data_dir))


def referrer_attribution(
    spark: SparkSession, data_dir: str, host: str = SHOP_HOST
) -> DataFrame:
    """Attribute purchases to the user's most recent external referrer (last-touch attribution)."""
    return journeys.referrer_attribution(read_events(spark, data_dir), host)


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users, time spent, entries and exits per page."""
    return pages.page_engagement(read_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next pages for each page."""
    return pages.page_transitions(read_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the links that visitors followed."""
    return pages.page_importance(read_events(spark, data_dir))


def page_click_depth(
    spark: SparkSession, data_dir: str, host: str = SHOP_HOST
) -> DataFrame:
    """Compute the shortest path length, in clicks, from the home page to each page."""
    return pages.page_click_depth(read_events(spark, data_dir), f"https://{host}/")


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's probability of leading to a purchase from observed transitions."""
    return pages.page_purchase_probability(read_events(spark, data_dir))


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by minute of purchase, with a running total."""
    return sales.revenue_per_minute(read_events(spark, data_dir))


def revenue_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Detect spikes and drops in hourly revenue over the last 30 days."""
    return sales.revenue_anomalies(
        read_events(spark, data_dir), now - timedelta(days=30), now
    )


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders, units and order values after deduplicating redelivered events."""
    return sales.daily_order_value(read_events(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative revenue share."""
    return sales.product_revenue_pareto(read_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same session and compute their lift."""
    return sales.bought_together(read_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day and catalog category."""
    product_catalog = read_table(spark, data_dir, "product_catalog")
    return catalog.top_products_per_category(
        read_events(spark, data_dir), product_catalog
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no events, products missing from the catalog and attribute mismatches."""
    product_catalog = read_table(spark, data_dir, "product_catalog")
    return catalog.catalog_coverage(read_events(spark, data_dir), product_catalog)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price periods, with the views and purchases at each price."""
    return catalog.price_history(read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users from stored daily sketches."""
    daily_sketches = sketches.DailyUserSketches(
        spark, new_workspace(spark, "daily_user_sketches")
    )
    daily_sketches.apply(read_events(spark, data_dir), load=0)
    return daily_sketches.active_users()


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, users, sessions and pages that account for at least 1% of traffic."""
    return sketches.hot_keys(read_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    product_catalog = read_table(spark, data_dir, "product_catalog")
    return sketches.audience_overlap(read_events(spark, data_dir), product_catalog)


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot-like users and sessions and report the signals that flagged them."""
    return automation.automated_actors(read_events(spark, data_dir))


def daily_human_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily users and product views with and without automated traffic."""
    return automation.daily_human_traffic(read_events(spark, data_dir))


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Predict purchase probability as of the first cart add for each session after ``cut``."""
    return conversion.score_carts(read_events(spark, data_dir), cut)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by browsing and purchase behavior."""
    return segments.segment_users(read_events(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten new products per user, training on events before ``cut``."""
    return recommendations.recommend(read_events(spark, data_dir), cut)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly revenue for the seven days starting at ``cut``."""
    return forecast.forecast_revenue(read_events(spark, data_dir), cut)
