"""Product reports based on catalog and event data.

Events are aggregated per product before the catalog join, so a hot product contributes only a
few rows to the join and the catalog can be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.analytics.sales import filter_purchases
from clickledger.functions.events import revenue_amount, has, is_type
from clickledger.functions.numbers import or_zero, round_cents, sum_or_zero
from clickledger.functions.times import HOUR_MS, floor_time, utc_date
from clickledger.operators.keyed import union_by_name, top_per_group
from clickledger.operators.ordered import (
    row_number,
    previous_non_null,
    with_window_aggregates,
    sum_before,
    total,
)
from clickledger.schemas import PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

SALES_METRICS = ("purchase_rows", "units", "revenue")


def top_products_per_category(
    events: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the daily ``top_n`` products by revenue per category; unlisted ones fall under null."""
    sales = (
        filter_purchases(events, "product_id", "event_timestamp")
        .groupBy(utc_date("event_timestamp").alias("event_date"), "product_id")
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .join(catalog, "product_id", "left")
    )
    group_cols = ["event_date", "product_category"]
    order_by = [round_cents("revenue").desc(), "product_id"]
    return top_per_group(sales, group_cols, order_by, top_n, "revenue_rank").select(
        *group_cols, "revenue_rank", "product_id", "product_name", "revenue"
    )


def hourly_category_sales(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate purchase rows, units and revenue by hour and catalog category (null if unknown)."""
    return (
        filter_purchases(events, "event_timestamp")
        .groupBy(
            floor_time("event_timestamp", HOUR_MS).alias("hour_start"), "product_id"
        )
        .agg(
            F.count("*").alias("purchase_rows"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
        .join(catalog, "product_id", "left")
        .groupBy("hour_start", "product_category")
        .agg(*(sum_or_zero(name).alias(name) for name in SALES_METRICS))
    )


def catalog_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify products as unseen, unlisted or matched, and count event/catalog mismatches."""
    listed = catalog.withColumn("listed", F.lit(True))
    observed_products = (
        events.filter(has("product_id"))
        .groupBy(
            "product_id",
            F.col("product_name").alias("seen_name"),
            F.col("product_category").alias("seen_category"),
        )
        .agg(F.count("*").alias("event_rows"), F.sum(revenue_amount()).alias("revenue"))
        .join(listed, "product_id", "left")
    )
    is_mismatch = F.expr(
        "seen_name <> product_name OR seen_category <> product_category"
    )
    coverage = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.col("event_rows") == 0, "unseen")
        .otherwise("matched")
    )
    metrics = {
        "event_rows": F.col("event_rows"),
        "revenue": F.col("revenue"),
        "differing_rows": F.when(is_mismatch, F.col("event_rows")),
    }
    attribute_cols = ("product_name", "product_category")
    return (
        union_by_name(observed_products, listed)
        .groupBy("product_id", "listed", *attribute_cols)
        .agg(*(sum_or_zero(value).alias(name) for name, value in metrics.items()))
        .select("product_id", coverage.alias("coverage"), *attribute_cols, *metrics)
    )


def price_history(events: DataFrame) -> DataFrame:
    """Return each product's constant-price periods with their view and purchase counts.

    The first pass keeps only price changes, each with the remaining view and purchase counts.
    The second pass scans this small set newest first and takes the difference between rows.
    """
    metrics = {"views": PRODUCT_VIEW, "purchases": PURCHASE}
    flags = {
        name: is_type(kind).eqNullSafe(True).cast("int")
        for name, kind in metrics.items()
    }
    windowed = with_window_aggregates(
        events.filter(has("product_id", "price", "event_timestamp")),
        ["product_id"],
        ["event_timestamp", "log_offset"],
        row=row_number(),
        price_before=previous_non_null("price"),
        **{f"all_{name}": total(flag) for name, flag in flags.items()},
        **{f"past_{name}": sum_before(flag) for name, flag in flags.items()},
    )
    price_changes = materialize(
        windowed.filter(~F.col("price").eqNullSafe(F.col("price_before"))).select(
            "product_id",
            "row",
            "price",
            F.col("event_timestamp").alias("valid_from"),
            *(
                (F.col(f"all_{name}") - or_zero(f"past_{name}")).alias(name)
                for name in metrics
            ),
        )
    )
    periods = with_window_aggregates(
        price_changes,
        ["product_id"],
        [-F.col("row")],
        from_end=row_number(),
        periods=total(F.lit(1)),
        later=previous_non_null(F.struct("valid_from", *metrics)),
    )
    return periods.select(
        "product_id",
        (F.col("periods") - F.col("from_end") + 1).alias("period_number"),
        "price",
        "valid_from",
        F.col("later.valid_from").alias("valid_to"),
        *((F.col(name) - or_zero(f"later.{name}")).alias(name) for name in metrics),
    )
