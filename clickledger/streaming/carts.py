"""Streaming alerts for abandoned carts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.events.delivery import WATERMARK_DELAY
from clickledger.functions.events import has, is_type
from clickledger.functions.times import bucket_number, to_ms
from clickledger.operators.keyed import union_by_name
from clickledger.operators.skew import join_lookup
from clickledger.schemas import (
    ADD_TO_CART,
    INT,
    LONG,
    PURCHASE,
    STRING,
    TIMESTAMP,
    schema_of,
)
from clickledger.session import cached
from clickledger.sources.tables import AppendTable, SnapshotTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job

ABANDONMENT_TIMEOUT = timedelta(minutes=30)

_CART_FIELDS = {"log_offset": LONG, "user_id": STRING, "product_id": STRING}
ALERTS = schema_of(**_CART_FIELDS, added_at=TIMESTAMP, quantity=INT)
_PENDING_SCHEMA = schema_of(
    **_CART_FIELDS, event_timestamp=TIMESTAMP, quantity=INT, event_type=STRING
)


def abandoned_carts(
    events: DataFrame, patience: timedelta = ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return cart adds whose user does not buy the product within the ``patience`` timeout.

    Events are grouped into time buckets of that length. A cart add only needs to be compared with
    the last purchase in its own bucket and the first in the next, so it joins to one row instead
    of every purchase.
    """
    join_keys = ("user_id", "product_id")
    event_ms = F.unix_millis("event_timestamp")
    bucket = bucket_number(event_ms, to_ms(patience))
    valid_events = events.filter(has(*join_keys, "event_timestamp"))
    purchase_bounds = (
        valid_events.filter(is_type(PURCHASE))
        .withColumn("slot", F.explode(F.array(bucket, bucket - 1)))
        .groupBy(*join_keys, "slot")
        .agg(
            F.max(F.when(F.col("slot") == bucket, event_ms)).alias("last_in_slot"),
            F.min(F.when(F.col("slot") != bucket, event_ms)).alias("first_in_next"),
        )
    )
    is_purchased = (F.col("last_in_slot") >= event_ms) | (
        F.col("first_in_next") <= event_ms + to_ms(patience)
    )
    cart_adds = valid_events.filter(is_type(ADD_TO_CART)).withColumn("slot", bucket)
    return (
        join_lookup(cart_adds, purchase_bounds, *join_keys, "slot", how="left")
        .filter(~is_purchased.eqNullSafe(True))
        .withColumnRenamed("event_timestamp", "added_at")
        .select(*ALERTS.names)
    )


def start_abandoned_carts(
    events: DataFrame,
    deployment: Deployment,
    patience: timedelta = ABANDONMENT_TIMEOUT,
    delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Append an alert for each abandoned cart add once the watermark has passed its deadline.

    A stream-stream join would pair every cart add with every purchase for the same key. Instead,
    pending cart adds and purchases are persisted in a table between batches, along with the maximum
    event time. A cart add that arrives after its deadline cannot be evaluated, because any matching
    purchases have been evicted. It is written to ``abandoned_carts_overdue``.
    """
    name = "abandoned_carts"
    spark = events.sparkSession
    alerts_table = AppendTable(spark, deployment.table_path(name), ALERTS)
    pending_table = SnapshotTable(
        spark, deployment.table_path(f"{name}_pending"), _PENDING_SCHEMA
    )
    overdue_table = AppendTable(
        spark, deployment.table_path(f"{name}_overdue"), _PENDING_SCHEMA
    )
    event_ms = F.unix_millis("event_timestamp")
    retention_ms = to_ms(patience + delay)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = union_by_name(
            pending_table.read_before(batch_id).withColumn("carried", F.lit(True)),
            batch,
        )
        max_event_ms, previous_max_ms = rows.agg(
            F.max(event_ms), F.max(F.when(has("carried"), event_ms))
        ).first()
        if previous_max_ms is not None:
            is_on_time = event_ms >= previous_max_ms - retention_ms
            overdue_table.commit(
                batch.filter(is_type(ADD_TO_CART) & ~is_on_time), batch_id
            )
            rows = rows.filter(is_on_time)
        max_event_ms = F.lit(max_event_ms).cast(LONG)
        is_expired = F.unix_millis("added_at") < max_event_ms - retention_ms
        alerts_table.commit(
            abandoned_carts(rows, patience).filter(is_expired), batch_id
        )

        pending_events = rows.filter(
            is_type(ADD_TO_CART, PURCHASE) & (event_ms >= max_event_ms - retention_ms)
        )
        max_time_marker = spark.range(1, numPartitions=1).select(
            F.timestamp_millis(max_event_ms).alias("event_timestamp")
        )
        pending_table.commit(union_by_name(pending_events, max_time_marker), batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch, batch_id)

    return start_table_job(
        events.select(*_PENDING_SCHEMA.names),
        name,
        deployment,
        alerts_table,
        write_batch,
    )
