"""Active users, cohort retention, lifetime value and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import revenue_amount, has, is_type
from clickledger.functions.numbers import sum_or_zero
from clickledger.functions.times import start_of_week, utc_date
from clickledger.operators.graphs import connected_components
from clickledger.operators.keyed import union_by_name
from clickledger.operators.skew import join_lookup
from clickledger.schemas import PURCHASE
from clickledger.session import materialize

ROLLING_DAYS = (1, 7, 30)


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Count distinct users per trailing window, and new users, for each day with activity.

    Each active day covers its user only until their next one, so window counts can be summed
    without double-counting. Users are aggregated by day and gap length before the explode.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(window_days))
    )
    gap_counts = (
        events.filter(has("user_id", "event_timestamp"))
        .select("user_id", utc_date("event_timestamp").alias("day"))
        .distinct()
        .select(
            "day",
            days_covered.alias("covered"),
            F.lag("day").over(user_window).alias("before"),
        )
        .groupBy("day", "covered")
        .agg(F.count("*").alias("users"), F.count_if(F.isnull("before")).alias("new"))
    )
    age = F.col("age")
    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("users"))).alias(f"users_{days}d")
                for days in window_days
            ),
            F.sum(F.when(age == 0, F.col("new"))).alias("new_users"),
        )
        .filter(has("new_users"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention rate by weekly cohort and week offset."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(has("user_id", "event_timestamp"))
        .groupBy("user_id", start_of_week(utc_date("event_timestamp")).alias("week"))
        .agg(F.bool_or(is_type(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_users",
            "buyers",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def user_lifetime_value(events: DataFrame) -> DataFrame:
    """Return per-user first/last seen, active days, sessions, orders, spend and favorite category.

    Days, sessions, orders and categories are aggregated separately, because multiple distinct
    counts in one aggregate would expand every row once per count. Each id is shuffled once and
    then only counted, so no task has to hold all ids of a high-volume user.
    """
    user_events = events.filter(has("user_id"))
    purchases = user_events.filter(is_type(PURCHASE))
    daily_activity = user_events.groupBy(
        "user_id", utc_date("event_timestamp").alias("day")
    ).agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.sum(revenue_amount()).alias("spent"),
    )
    sessions = (
        user_events.filter(has("session_id")).select("user_id", "session_id").distinct()
    )
    orders = purchases.filter(has("order_id")).select("user_id", "order_id").distinct()
    category_counts = (
        purchases.filter(has("product_category"))
        .groupBy("user_id", "product_category")
        .count()
    )
    category_sort_key = F.struct(-F.col("count"), "product_category")
    partial_aggregates = union_by_name(
        daily_activity,
        sessions.select("user_id", F.lit(True).alias("is_session")),
        orders.select("user_id", F.lit(True).alias("is_order")),
        category_counts.select("user_id", category_sort_key.alias("standing")),
    )
    return partial_aggregates.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"),
        F.count_if("is_session").alias("sessions"),
        F.count_if("is_order").alias("order_count"),
        sum_or_zero("spent").alias("total_spent"),
        F.min("standing")["product_category"].alias("favorite_category"),
    )


def identity_groups(events: DataFrame) -> DataFrame:
    """Group user ids connected through shared sessions, labeling each group by its minimum id.

    Users are linked to the session's minimum user id rather than pairwise, so a widely
    shared session adds only one edge per user.
    """
    memberships = materialize(
        events.filter("user_id <> ''").select("user_id", "session_id").distinct()
    )
    session_users = memberships.filter("session_id <> ''")
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("dst"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = join_lookup(session_users, shared_sessions, "session_id").withColumnRenamed(
        "user_id", "src"
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")

    sizes = non_root_users.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped_users = union_by_name(
        join_lookup(non_root_users, sizes, "group_id"),
        sizes.withColumn("user_id", F.col("group_id")),
    )
    return (
        memberships.select("user_id")
        .distinct()
        .join(grouped_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
