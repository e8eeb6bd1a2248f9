"""Dashboard panel queries.

Each takes rows with the product serving schema and aggregates those whose ``update_time`` falls
in a time range. Pass ``versions.latest_versions(...)`` to count each product once. Passing the
raw serving table sums every version, which inflates the metrics (see ``changelog_overcount``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import (
    conversion_rate,
    percent,
    round_cents,
    sum_or_zero,
)
from clickledger.functions.times import MINUTE_MS, floor_ms
from clickledger.operators.keyed import union_by_name
from clickledger.operators.ordered import row_number, with_window_aggregates
from clickledger.schemas import PRODUCTS
from clickledger.serving.ranges import TimeRange
from clickledger.serving.table import read_serving_table
from clickledger.serving.versions import latest_versions
from clickledger.session import materialize

PRODUCT_COLUMNS = ("product_name", "product_category")
FUNNEL_STAGES = ("views", "cart_adds", "purchases")
METRICS = (*FUNNEL_STAGES, "revenue")

# Computes all four panels for one range. The zero row ensures an empty range still has totals.
PANELS_SQL = """
WITH members AS (
    SELECT product_name, product_category, update_time - pmod(update_time, 60000) AS time_bucket,
           view_count, cart_adds, purchases, revenue, 1 AS records
    FROM {products}
    WHERE update_time BETWEEN :start_ms AND :end_ms
    UNION ALL
    SELECT NULL, NULL, NULL, 0, 0, 0, 0, 0
), sums AS (
    SELECT CASE WHEN grouping(product_name) = 0 THEN 'products'
                WHEN grouping(product_category) = 0 THEN 'categories'
                WHEN grouping(time_bucket) = 0 THEN 'trend' ELSE 'totals' END AS panel,
           product_name, product_category, time_bucket,
           coalesce(sum(view_count), 0) AS views, coalesce(sum(cart_adds), 0) AS cart_adds,
           coalesce(sum(purchases), 0) AS purchases, coalesce(sum(revenue), 0) AS revenue,
           sum(records) AS record_count
    FROM members
    GROUP BY GROUPING SETS ((), (product_name, product_category), (product_category), (time_bucket))
)
SELECT * FROM sums WHERE record_count > 0 OR panel = 'totals'
"""


def key_metrics(products: DataFrame, periods: Sequence[TimeRange]) -> DataFrame:
    """Compute metric totals for each of ``periods`` in one pass, with zeros for empty periods."""
    period_metrics = _with_periods(products, periods).select(
        F.inline("periods"), *METRICS
    )
    return (
        union_by_name(period_metrics, _period_rows(products.sparkSession, periods))
        .groupBy("range_name", "start_ms", "end_ms")
        .agg(*(sum_or_zero(name).alias(f"total_{name}") for name in METRICS))
    )


def product_metrics(products: DataFrame, period: TimeRange) -> DataFrame:
    """Sum views, cart adds, purchases and revenue by product name and category."""
    return (
        _filter_to_period(products, period)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(*_sums(*METRICS))
    )


def product_performance(
    products: DataFrame, period: TimeRange, limit: int | None = None
) -> DataFrame:
    """Compute metrics and conversion rates by product name and category, ranked by revenue.

    The metrics are materialized before ranking, so repeated calls should use ``releasing``.
    """
    metrics = materialize(product_metrics(products, period))
    ranked = with_window_aggregates(
        metrics, [], _revenue_sort_keys(*PRODUCT_COLUMNS), revenue_rank=row_number()
    ).select(
        *PRODUCT_COLUMNS,
        *METRICS,
        conversion_rate("cart_adds", "views").alias("view_to_cart"),
        conversion_rate("purchases", "cart_adds").alias("cart_to_purchase"),
        "revenue_rank",
    )
    return _sort_and_limit(ranked, "revenue_rank", limit)


def top_products(products: DataFrame, period: TimeRange, size: int = 10) -> DataFrame:
    """Return the top ``size`` products by revenue, grouped by name and category."""
    sort_keys = _revenue_sort_keys(*PRODUCT_COLUMNS)
    product_revenue = product_metrics(products, period).select(
        *PRODUCT_COLUMNS, "revenue"
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        product_revenue.orderBy(*sort_keys)
        .limit(size)
        .select(rank.alias("revenue_rank"), "*")
    )


def revenue_trend(
    products: DataFrame,
    period: TimeRange,
    bucket_ms: int = MINUTE_MS,
    limit: int | None = None,
) -> DataFrame:
    """Sum revenue by ``update_time`` bucket, oldest first, with the total across all buckets.

    A product's cumulative revenue falls into the bucket of its last update. Use
    ``revenue_per_minute`` for revenue by purchase time.
    """
    buckets = (
        _filter_to_period(products, period)
        .groupBy(_time_bucket(bucket_ms))
        .agg(*_sums("revenue"), F.count("*").alias("record_count"))
    )
    trend = buckets.select(
        "time_bucket",
        F.timestamp_millis("time_bucket").alias("bucket_time"),
        "revenue",
        "record_count",
        buckets.agg(F.sum("revenue")).scalar().alias("total_revenue"),
    )
    return _sort_and_limit(trend, "time_bucket", limit)


def revenue_by_category(
    products: DataFrame, period: TimeRange, limit: int | None = None
) -> DataFrame:
    """Compute revenue, purchases and share of total revenue per category, ranked by revenue."""
    agg_exprs = _sums("revenue", "purchases")
    rank_window = Window.orderBy(*_revenue_sort_keys("product_category"))
    # The unpartitioned windows only process one row per category.
    ranked = (
        _filter_to_period(products, period)
        .groupBy("product_category")
        .agg(*agg_exprs)
        .withColumn("total_revenue", F.sum("revenue").over(Window.partitionBy()))
        .withColumn("share_pct", percent("revenue", "total_revenue"))
        .withColumn("revenue_rank", F.row_number().over(rank_window))
    )
    return _sort_and_limit(ranked, "revenue_rank", limit)


def conversion_funnel(products: DataFrame, period: TimeRange) -> DataFrame:
    """Sum views, cart adds and purchases, with percentages of the previous and first stages."""
    previous_stages = [F.lit(None), *FUNNEL_STAGES]
    stages = [
        F.struct(
            F.lit(index + 1).alias("stage_number"),
            F.lit(name).alias("stage"),
            F.col(name).alias("stage_count"),
            percent(name, previous_stages[index]).alias("pct_of_previous"),
            percent(name, FUNNEL_STAGES[0]).alias("pct_of_first"),
        )
        for index, name in enumerate(FUNNEL_STAGES)
    ]
    return (
        _filter_to_period(products, period)
        .agg(*_sums(*FUNNEL_STAGES))
        .select(F.inline(F.array(*stages)))
    )


def all_panels(products: DataFrame, periods: Sequence[TimeRange]) -> DataFrame:
    """Compute the totals, products, categories and trend panels for all ``periods`` in one scan.

    Rows are pre-aggregated by product and by minute. Only those aggregates are then exploded
    per period and rolled up further: products into categories, minutes into totals.
    """
    agg_exprs = _sums(*METRICS, "record_count")
    period_metrics = _with_periods(products, periods).select(
        "periods",
        *PRODUCT_COLUMNS,
        _time_bucket(MINUTE_MS),
        *METRICS,
        F.lit(1).alias("record_count"),
    )
    pre_aggregated = period_metrics.groupingSets(
        [["periods", *PRODUCT_COLUMNS], ["periods", "time_bucket"]],
        "periods",
        *PRODUCT_COLUMNS,
        "time_bucket",
    ).agg(*agg_exprs)

    target_panels = F.when(
        F.isnull("time_bucket"), F.lit(["products", "categories"])
    ).otherwise(F.lit(["trend", "totals"]))
    exploded = pre_aggregated.withColumn(
        "range_name", F.explode("periods.range_name")
    ).withColumn("panel", F.explode(target_panels))
    empty_totals = _period_rows(products.sparkSession, periods).withColumn(
        "panel", F.lit("totals")
    )
    panel = F.col("panel")
    return (
        union_by_name(exploded, empty_totals)
        .groupBy(
            "range_name",
            "panel",
            F.when(panel == "products", F.col("product_name")).alias("product_name"),
            "product_category",
            F.when(panel == "trend", F.col("time_bucket")).alias("time_bucket"),
        )
        .agg(*agg_exprs)
    )


def refresh_dashboard(
    spark: SparkSession,
    serving_path: str,
    periods: Sequence[TimeRange],
    latest_only: bool = False,
) -> DataFrame:
    """Run ``all_panels`` on the current contents of the product serving table at ``serving_path``.

    All stored versions are included by default. Set ``latest_only`` to use only the latest
    version of each product.
    """
    versions = read_serving_table(
        spark, serving_path, PRODUCTS, None if latest_only else _covering_range(periods)
    )
    return all_panels(
        latest_versions(versions, PRODUCTS) if latest_only else versions, periods
    )


def panels_in_range(products: DataFrame, period: TimeRange) -> DataFrame:
    """Compute the same rows as ``all_panels`` for a single period, using ``PANELS_SQL``."""
    aggregates = run_sql(products.sparkSession, PANELS_SQL, period, products=products)
    return aggregates.select(F.lit(period.name).alias("range_name"), "*")


def with_derived_metrics(aggregates: DataFrame) -> DataFrame:
    """Add the dashboard's derived metrics to the output of ``all_panels``.

    These are ``total_revenue`` for each range, ``revenue_rank`` for products and categories,
    conversion rates and ``top_ten`` for products, and ``share_pct`` for categories.
    """
    aggregates = materialize(aggregates)
    panel = F.col("panel")
    totals = aggregates.filter(panel == "totals").selectExpr(
        "range_name", "revenue AS total_revenue"
    )
    ranked = with_window_aggregates(
        aggregates,
        ["range_name", "panel"],
        _revenue_sort_keys(*PRODUCT_COLUMNS),
        place=row_number(),
    )
    is_product = panel == "products"
    is_category = panel == "categories"
    # Broadcast the totals, which have only one row per range.
    return ranked.join(F.broadcast(totals), "range_name").select(
        *aggregates.columns,
        "total_revenue",
        F.when(is_product, conversion_rate("cart_adds", "views")).alias("view_to_cart"),
        F.when(is_product, conversion_rate("purchases", "cart_adds")).alias(
            "cart_to_purchase"
        ),
        F.when(is_product, F.col("place") <= 10).alias("top_ten"),
        F.when(is_category, percent("revenue", "total_revenue")).alias("share_pct"),
        F.when(is_product | is_category, F.col("place")).alias("revenue_rank"),
    )


def run_sql(
    spark: SparkSession, query: str, period: TimeRange, **tables: DataFrame
) -> DataFrame:
    """Run a custom panel query in SQL.

    ``query`` references each of ``tables`` as ``{name}``, and the bounds of ``period`` as the
    named parameters ``:start_ms`` and ``:end_ms``.
    """
    return spark.sql(
        query, args={"start_ms": period.start_ms, "end_ms": period.end_ms}, **tables
    )


def _filter_to_period(products: DataFrame, period: TimeRange) -> DataFrame:
    in_range = products.filter(period.contains(F.col("update_time")))
    return in_range.withColumnRenamed("view_count", "views")


def _covering_range(periods: Sequence[TimeRange]) -> TimeRange:
    return TimeRange(
        "span", min(p.start_ms for p in periods), max(p.end_ms for p in periods)
    )


def _with_periods(products: DataFrame, periods: Sequence[TimeRange]) -> DataFrame:
    """Filter to the range covering ``periods`` and add an array of each row's matching periods."""
    matching_periods = F.filter(
        _period_array(periods),
        lambda p: F.col("update_time").between(p["start_ms"], p["end_ms"]),
    )
    return _filter_to_period(products, _covering_range(periods)).withColumn(
        "periods", matching_periods
    )


def _period_array(periods: Sequence[TimeRange]) -> Column:
    if len({period.name for period in periods}) < len(periods):
        raise ValueError("each range needs a name of its own")
    return F.array(
        *(
            F.struct(
                F.lit(period.name).alias("range_name"),
                F.lit(period.start_ms).cast("long").alias("start_ms"),
                F.lit(period.end_ms).cast("long").alias("end_ms"),
            )
            for period in periods
        )
    )


def _period_rows(spark: SparkSession, periods: Sequence[TimeRange]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.inline(_period_array(periods)))


def _sums(*columns: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]


def _time_bucket(bucket_ms: int) -> Column:
    return floor_ms(F.col("update_time"), bucket_ms).alias("time_bucket")


def _revenue_sort_keys(*tie_breakers: str) -> list[Column]:
    """Build ascending sort keys: highest revenue first, then each tie breaker with nulls last."""
    sort_keys = [-round_cents("revenue")]
    for name in tie_breakers:
        sort_keys += [F.isnull(name), F.col(name)]
    return sort_keys


def _sort_and_limit(df: DataFrame, sort_column: str, limit: int | None) -> DataFrame:
    sorted_df = df.orderBy(sort_column)
    return sorted_df if limit is None else sorted_df.limit(limit)
