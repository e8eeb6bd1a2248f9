"""Periodic dashboard refreshes over a growing serving table.

A range is either a preset name or a fixed ``TimeRange``, such as custom dates. Presets end at the
current time and advance even when no rows arrive, so a rate source triggers refreshes at the
deployment's interval. Each refresh overwrites the whole panels table.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from clickledger.functions.events import has
from clickledger.functions.times import timestamp_literal
from clickledger.operators.keyed import newer_than, union_by_name
from clickledger.schemas import DOUBLE, LONG, PRODUCTS, STRING, TIMESTAMP, schema_of
from clickledger.serving import panels
from clickledger.serving.ranges import TimeRange
from clickledger.serving.versions import latest_versions
from clickledger.session import releasing
from clickledger.sources.tables import KeyedTable, SnapshotTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job

REFRESH_INTERVAL = timedelta(seconds=30)

PANELS = schema_of(
    refreshed_at=TIMESTAMP,
    range_name=STRING,
    panel=STRING,
    product_name=STRING,
    product_category=STRING,
    time_bucket=LONG,
    views=LONG,
    cart_adds=LONG,
    purchases=LONG,
    revenue=DOUBLE,
    record_count=LONG,
    total_revenue=DOUBLE,
    view_to_cart=DOUBLE,
    cart_to_purchase=DOUBLE,
    top_ten=BooleanType(),
    share_pct=DOUBLE,
    revenue_rank=LONG,
)


def wall_clock() -> datetime:
    return datetime.now(UTC)


def start_live_dashboard(
    product_versions: DataFrame,
    deployment: Deployment,
    ranges: Sequence[str | TimeRange] = ("last_24h",),
    clock: Callable[[], datetime] = wall_clock,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> Job:
    """Maintain the ``live_dashboard`` table from the current version of each product in a stream.

    New versions are upserted into a table of current versions, so refresh cost depends on the
    number of products, not on their history. If ``interval`` is None, the job refreshes once.
    """
    name = "live_dashboard"
    spark = product_versions.sparkSession
    panels_table = SnapshotTable(spark, deployment.table_path(name), PANELS)
    path = deployment.table_path(f"{name}_products")
    products_table = KeyedTable(
        spark, path, PRODUCTS.serving_schema, PRODUCTS.keys, keep_history=False
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_versions(batch.filter(has("log_offset")), PRODUCTS)
        existing = products_table.read()
        products_table.commit(
            newer_than(incoming, existing, PRODUCTS.keys, "log_offset"), batch_id
        )
        now = clock()
        current_versions = products_table.read()
        aggregates = (
            panels.panels_in_range(current_versions, period)
            for period in _resolve_periods(ranges, now)
        )
        _commit_panels(panels_table, union_by_name(*aggregates), now, batch_id)

    versions_with_ticks = union_by_name(product_versions, _tick_stream(spark))
    return start_table_job(
        versions_with_ticks,
        name,
        replace(deployment, interval=interval),
        panels_table,
        refresh,
    )


def start_auto_refresh(
    spark: SparkSession,
    serving_path: str,
    deployment: Deployment,
    ranges: Sequence[str | TimeRange] = ("last_24h",),
    clock: Callable[[], datetime] = wall_clock,
) -> Job:
    """Maintain the ``dashboard`` table from all stored versions, reading only the days in range."""
    name = "dashboard"
    panels_table = SnapshotTable(spark, deployment.table_path(name), PANELS)

    def refresh(_tick: DataFrame, batch_id: int) -> None:
        now = clock()
        aggregates = panels.refresh_dashboard(
            spark, serving_path, _resolve_periods(ranges, now)
        )
        _commit_panels(panels_table, aggregates, now, batch_id)

    return start_table_job(_tick_stream(spark), name, deployment, panels_table, refresh)


def _tick_stream(spark: SparkSession) -> DataFrame:
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def _resolve_periods(
    ranges: Sequence[str | TimeRange], now: datetime
) -> list[TimeRange]:
    return [TimeRange.preset(r, now) if isinstance(r, str) else r for r in ranges]


def _commit_panels(
    table: SnapshotTable, aggregates: DataFrame, now: datetime, batch_id: int
) -> None:
    with releasing():
        panel_rows = panels.with_derived_metrics(aggregates)
        table.commit(
            panel_rows.withColumn("refreshed_at", timestamp_literal(now)), batch_id
        )
