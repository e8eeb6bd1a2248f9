"""Views, cart adds, purchases and revenue per product.

Counters are deduplicated by event id, while revenue sums every delivery of a purchase. A
redelivered purchase is thus counted once but inflates revenue; ``redelivery_impact`` measures this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import revenue_amount, has, is_type
from clickledger.functions.numbers import sum_or_zero
from clickledger.operators.keyed import union_by_name
from clickledger.operators.ordered import (
    running_max,
    running_sum,
    with_window_aggregates,
)
from clickledger.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

COUNTERS = {"view_count": PRODUCT_VIEW, "cart_adds": ADD_TO_CART, "purchases": PURCHASE}
COUNTED_KEY = ("product_id", "event_type", "event_id")
DESCRIPTION_COLUMNS = ("product_name", "product_category")


def counted_events(events: DataFrame) -> DataFrame:
    """Select the ``COUNTED_KEY`` columns of each delivery that qualifies for a counter."""
    return events.filter(is_counted()).select(*COUNTED_KEY)


def counter_increments(distinct_events: DataFrame) -> DataFrame:
    """Return each event's product counter increments. The input must be deduplicated."""
    increments = (
        is_type(event_type).cast("long").alias(name)
        for name, event_type in COUNTERS.items()
    )
    return distinct_events.select("product_id", *increments)


def delivery_metrics(events: DataFrame) -> DataFrame:
    """Select product attributes, revenue and event time for each delivery, including duplicates."""
    return events.filter(has("product_id")).select(
        "product_id",
        *DESCRIPTION_COLUMNS,
        revenue_amount().alias("revenue"),
        F.col("event_timestamp").alias("update_time"),
    )


def merge_totals(*dfs: DataFrame) -> DataFrame:
    """Merge counter increments, delivery metrics and previous totals into one row per product."""
    return (
        union_by_name(*dfs)
        .groupBy("product_id")
        .agg(
            *(F.max(name).alias(name) for name in DESCRIPTION_COLUMNS),
            *(sum_or_zero(name).alias(name) for name in COUNTERS),
            F.sum("revenue").alias("revenue"),
            F.max("update_time").alias("update_time"),
        )
    )


def delivery_totals(events: DataFrame) -> DataFrame:
    """Aggregate ``delivery_metrics`` to one row per product and description.

    ``max`` on a string column forces a sort aggregate in Spark. Grouping by the string columns
    first uses a hash aggregate and leaves only a few rows per product to sort.
    """
    return (
        delivery_metrics(events)
        .groupBy("product_id", *DESCRIPTION_COLUMNS)
        .agg(
            F.sum("revenue").alias("revenue"), F.max("update_time").alias("update_time")
        )
    )


def counter_totals(distinct_events: DataFrame) -> DataFrame:
    """Aggregate ``counter_increments`` to one row per product."""
    sums = (F.sum(name).alias(name) for name in COUNTERS)
    return counter_increments(distinct_events).groupBy("product_id").agg(*sums)


def product_analytics(events: DataFrame) -> DataFrame:
    """Return each product's max name and category, counters, revenue and latest event time.

    Revenue is null only if all of a product's events are purchases with a null amount.
    """
    return merge_totals(
        delivery_totals(events), counter_totals(counted_events(events).distinct())
    )


def product_changelog(events: DataFrame) -> DataFrame:
    """Return each product's running totals after every event, in the serving table schema.

    Distinct counts increment only on an event's first delivery. First deliveries are joined back
    on the unique log offset, so a frequently redelivered event does not become a hot key.
    """
    first_deliveries = (
        events.filter(is_counted())
        .groupBy(*COUNTED_KEY)
        .agg(F.min("log_offset").alias("log_offset"))
        .select("log_offset", F.col("event_type").alias("counted_as"))
    )
    deliveries = events.filter(has("product_id")).select(
        "log_offset",
        "product_id",
        *DESCRIPTION_COLUMNS,
        revenue_amount().alias("revenue"),
        F.unix_millis("event_timestamp").alias("update_time"),
    )
    return with_window_aggregates(
        materialize(deliveries.join(first_deliveries, "log_offset", "left")),
        ["product_id"],
        ["log_offset"],
        **{name: running_max(name) for name in DESCRIPTION_COLUMNS},
        **{
            name: running_sum(F.col("counted_as").eqNullSafe(event_type).cast("int"))
            for name, event_type in COUNTERS.items()
        },
        revenue=running_sum("revenue"),
        update_time=running_max("update_time"),
    ).drop("counted_as")


def is_counted() -> Column:
    """Return whether a delivery qualifies for one of the counters."""
    return has("product_id", "event_id") & is_type(*COUNTERS.values())
