"""Streaming metrics per product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clickledger.analytics.catalog import SALES_METRICS, hourly_category_sales
from clickledger.analytics.sales import filter_purchases
from clickledger.functions.numbers import round_cents, sum_or_zero
from clickledger.operators.keyed import semi_join, newer_than, anti_join, union_by_name
from clickledger.schemas import DOUBLE, LONG, PRODUCTS, STRING, TIMESTAMP, schema_of
from clickledger.serving.versions import latest_versions
from clickledger.sources.tables import KeyedTable, SnapshotTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job

# Revenue is added and retracted indefinitely, so use a decimal to avoid floating-point drift.
_MONEY_DECIMAL = DecimalType(38, 8)

# Sums of amounts below this threshold always fit the decimal type. Other amounts, including NaN,
# are summed from scratch in every batch.
_OVERFLOW_THRESHOLD = 1e18

HOURLY_SALES = schema_of(
    hour_start=TIMESTAMP,
    product_category=STRING,
    purchase_rows=LONG,
    units=LONG,
    revenue=DOUBLE,
)
CATEGORY_TOTALS = schema_of(
    product_category=STRING,
    products=LONG,
    views=LONG,
    cart_adds=LONG,
    purchases=LONG,
    revenue=DOUBLE,
    exact_revenue=_MONEY_DECIMAL,
)


def start_category_revenue(
    events: DataFrame, deployment: Deployment, catalog: DataFrame
) -> Job:
    """Maintain hourly sales per catalog category. A late purchase still updates its hour.

    Each batch is pre-aggregated by product before the catalog join, which a stream-static join
    would not allow, and is then added to the existing rows with matching keys.
    """
    name = "category_revenue"
    keys = ["hour_start", "product_category"]
    table = KeyedTable(
        events.sparkSession, deployment.table_path(name), HOURLY_SALES, keys
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_sales = hourly_category_sales(batch, catalog)
        existing_sales = semi_join(table.read_before(batch_id), batch_sales, keys)
        sums = (F.sum(metric).alias(metric) for metric in SALES_METRICS)
        table.commit(
            union_by_name(existing_sales, batch_sales).groupBy(*keys).agg(*sums),
            batch_id,
        )

    sales = filter_purchases(events, "event_timestamp").select(
        "event_type", "event_timestamp", "product_id", "quantity", "total_amount"
    )
    return start_table_job(sales, name, deployment, table, write_batch)


def start_category_totals(product_versions: DataFrame, deployment: Deployment) -> Job:
    """Maintain per-category totals over the current version of each product.

    Each batch adds the new current versions and retracts the ones they supersede, which also
    removes a recategorized product from its previous category.
    """
    name = "category_totals"
    spark = product_versions.sparkSession
    totals_table = SnapshotTable(spark, deployment.table_path(name), CATEGORY_TOTALS)
    versions_table = KeyedTable(
        spark,
        deployment.table_path(f"{name}_versions"),
        PRODUCTS.serving_schema,
        PRODUCTS.keys,
    )
    overflow_table = SnapshotTable(
        spark, deployment.table_path(f"{name}_outsized"), versions_table.schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous_versions = versions_table.read_before(batch_id)
        new_versions = newer_than(
            latest_versions(batch, PRODUCTS),
            previous_versions,
            PRODUCTS.keys,
            "log_offset",
        )
        versions_table.commit(new_versions, batch_id)
        upserts = versions_table.read_batch(batch_id)
        retractions = semi_join(previous_versions, upserts, PRODUCTS.keys)
        deltas = union_by_name(
            _contribution(upserts, sign=1), _contribution(retractions, sign=-1)
        )
        unchanged_overflow = anti_join(
            overflow_table.read_before(batch_id), upserts, PRODUCTS.keys
        )
        overflow_table.commit(
            union_by_name(
                unchanged_overflow,
                upserts.filter(F.abs("revenue") >= _OVERFLOW_THRESHOLD),
            ),
            batch_id,
        )
        updated_totals = _apply_changes(
            totals_table.read_before(batch_id),
            deltas,
            overflow_table.read_batch(batch_id),
        )
        totals_table.commit(updated_totals, batch_id)

    return start_table_job(
        product_versions, name, deployment, totals_table, write_batch
    )


def _contribution(versions: DataFrame, sign: int) -> DataFrame:
    metrics = {
        "products": F.lit(1),
        "views": F.col("view_count"),
        "cart_adds": F.col("cart_adds"),
        "purchases": F.col("purchases"),
        "exact_revenue": F.when(
            F.abs("revenue") < _OVERFLOW_THRESHOLD,
            F.col("revenue").cast(_MONEY_DECIMAL),
        ),
    }
    signed_metrics = (
        (value if sign > 0 else -value).alias(name) for name, value in metrics.items()
    )
    return versions.select("product_category", *signed_metrics)


def _apply_changes(
    totals: DataFrame, deltas: DataFrame, overflow_rows: DataFrame
) -> DataFrame:
    deltas = union_by_name(
        deltas, overflow_rows.selectExpr("product_category", "revenue AS outsized")
    )
    metric_columns = deltas.drop("product_category").columns
    return (
        union_by_name(totals, deltas)
        .groupBy("product_category")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
        .filter("products > 0")
        .withColumn(
            "revenue", round_cents("exact_revenue").cast(DOUBLE) + F.col("outsized")
        )
    )
