"""Detect crawlers and other bots, and measure their impact on traffic metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import count_type, has, is_type
from clickledger.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    bucket_number,
    floor_time,
    utc_date,
)
from clickledger.operators.skew import HotKeys
from clickledger.schemas import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

ACTOR_FIELDS = ("user_id", "session_id")
_SUM_COLUMNS = (
    "event_rows",
    "page_views",
    "direct_views",
    "product_views",
    "shopping_rows",
)


@dataclass(frozen=True)
class AutomationRules:
    """Thresholds for classifying a user or session as automated.

    Human traffic can trigger any single signal, so at least ``min_signs`` must match.
    """

    min_events: int = 20
    min_signs: int = 3
    max_shopping_share: float = 0.01
    min_direct_share: float = 0.9
    min_hours_of_day: int = 20
    min_active_days: int = 7
    min_events_per_minute: int = 30

    def signs(self) -> dict[str, Column]:
        """Map each bot signal name to its predicate on an activity profile."""
        shopping_share = F.col("shopping_rows") / F.col("event_rows")
        return {
            "never_shops": shopping_share <= self.max_shopping_share,
            "no_referrer": F.try_divide("direct_views", "page_views")
            >= self.min_direct_share,
            "never_sleeps": F.col("hours_of_day") >= self.min_hours_of_day,
            "keeps_coming": F.col("active_days") >= self.min_active_days,
            "too_fast": F.col("peak_events_per_minute") >= self.min_events_per_minute,
        }


DEFAULT_RULES = AutomationRules()


def automated_actors(
    events: DataFrame, rules: AutomationRules = DEFAULT_RULES
) -> DataFrame:
    """Return automated users and sessions with their matched signals and activity metrics.

    ``active_minutes`` is the number of one-minute buckets in which an actor appears, and
    ``product_view_share`` is its fraction of all product views.
    """
    signal_labels = (
        F.when(condition, name) for name, condition in rules.signs().items()
    )
    signals = F.array_compact(F.array(*signal_labels))
    total_views = events.agg(count_type(PRODUCT_VIEW)).scalar()
    return (
        _build_activity_profiles(events)
        .filter(
            (F.col("event_rows") >= rules.min_events)
            & (F.size(signals) >= rules.min_signs)
        )
        .select(
            "actor_field",
            "actor_id",
            F.array_join(signals, ",").alias("signs"),
            "event_rows",
            "active_days",
            "active_minutes",
            "peak_events_per_minute",
            "product_views",
            F.try_divide("product_views", total_views).alias("product_view_share"),
        )
    )


def daily_human_traffic(
    events: DataFrame, rules: AutomationRules = DEFAULT_RULES
) -> DataFrame:
    """Count daily users and product views, both including and excluding automated actors."""
    bots = materialize(
        automated_actors(events, rules).select("actor_field", "actor_id")
    )
    activity = materialize(
        events.filter(has("event_timestamp"))
        .groupBy(utc_date("event_timestamp").alias("event_date"), *ACTOR_FIELDS)
        .agg(count_type(PRODUCT_VIEW).alias("views"))
    )
    labeled, is_human = activity, F.lit(True)
    for field in ACTOR_FIELDS:
        flagged = bots.filter(F.col("actor_field") == field).toDF(
            f"flagged_{field}", field
        )
        labeled = HotKeys.of(activity, field).join(labeled, flagged, how="left")
        is_human &= F.isnull(f"flagged_{field}")
    return (
        labeled.groupBy("event_date", "user_id")
        .agg(
            F.bool_or(is_human).alias("human"),
            F.sum("views").alias("views"),
            F.sum(F.when(is_human, F.col("views")).otherwise(0)).alias("human_views"),
        )
        .groupBy("event_date")
        .agg(
            F.count("user_id").alias("users"),
            F.count_if(has("user_id") & F.col("human")).alias("human_users"),
            F.sum("views").alias("product_views"),
            F.sum("human_views").alias("human_product_views"),
        )
    )


def _build_activity_profiles(events: DataFrame) -> DataFrame:
    """Build one profile per user and per session, pre-aggregating by minute and then by day."""
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    hour_of_day = F.pmod(bucket_number(F.unix_millis("minute"), HOUR_MS), F.lit(24))
    per_minute = (
        events.unpivot(
            ["event_timestamp", "event_type", "referrer_url"],
            list(ACTOR_FIELDS),
            "actor_field",
            "actor_id",
        )
        .filter("actor_id <> ''")
        .withColumn("minute", floor_time("event_timestamp", MINUTE_MS))
        .groupBy("actor_field", "actor_id", "minute")
        .agg(
            F.count("*").alias("event_rows"),
            count_type(PAGE_VIEW).alias("page_views"),
            F.count_if(is_type(PAGE_VIEW) & F.isnull("referrer_url")).alias(
                "direct_views"
            ),
            count_type(PRODUCT_VIEW).alias("product_views"),
            F.count_if(is_type(ADD_TO_CART, PURCHASE)).alias("shopping_rows"),
        )
    )
    per_day = per_minute.groupBy(
        "actor_field", "actor_id", utc_date("minute").alias("day")
    ).agg(
        *sums,
        F.count("minute").alias("minutes"),
        F.max(F.when(has("minute"), F.col("event_rows"))).alias("peak"),
        F.bit_or(F.pow(2, hour_of_day).cast("long")).alias("hour_bits"),
    )
    return per_day.groupBy("actor_field", "actor_id").agg(
        *sums,
        F.count("day").alias("active_days"),
        F.sum("minutes").alias("active_minutes"),
        F.max("peak").alias("peak_events_per_minute"),
        F.bit_count(F.bit_or("hour_bits")).alias("hours_of_day"),
    )
