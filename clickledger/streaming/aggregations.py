"""Streaming aggregations: active users, product totals and session totals.

Each job reads JSON event messages, or the typed events produced by ``decoding``, upserts changed
rows into ``results/<name>`` and publishes them as keyed JSON updates to the log ``updates/<name>``.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.analytics.sketches import distinct_sketch
from clickledger.events.codec import decode_timestamped_events
from clickledger.events.delivery import WATERMARK_DELAY
from clickledger.functions.events import revenue_amount, has, is_type
from clickledger.functions.json_text import may_have_field
from clickledger.functions.numbers import sum_or_zero
from clickledger.functions.times import floor_ms, to_ms
from clickledger.metrics import products
from clickledger.metrics.active_users import WINDOW, active_users
from clickledger.metrics.sessions import session_by_id
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import (
    ACTIVE_USERS,
    DOUBLE,
    LONG,
    PRODUCTS,
    RESULT_MESSAGES,
    RESULTS,
    SESSIONS,
    STRING,
    ResultSpec,
    schema_of,
)
from clickledger.serving.updates import encode_updates
from clickledger.sources.tables import AppendTable, KeyedTable
from clickledger.streaming.decoding import NEWEST_BEFORE, decoded_events, start_decoding
from clickledger.streaming.runtime import Deployment, Job, start_table_job, run_stages
from clickledger.streaming.windows import users_of_closed_windows

# Each batch gets its own range of update offsets, so a replay needs no persisted counter.
OFFSETS_PER_BATCH = 2**36

_EVENT_KEY = ("event_type", "event_id")


def result_table(
    spark: SparkSession, deployment: Deployment, result: ResultSpec
) -> KeyedTable:
    """Return the table holding the current row for each key of ``result``."""
    path = deployment.table_path(f"results/{result.name}")
    return KeyedTable(spark, path, result.schema, result.keys)


def update_log(
    spark: SparkSession, deployment: Deployment, result: ResultSpec
) -> AppendTable:
    """Return the log of keyed JSON updates for ``result``."""
    return AppendTable(
        spark, deployment.table_path(f"updates/{result.name}"), RESULT_MESSAGES
    )


def start_active_users(
    messages: DataFrame,
    deployment: Deployment,
    window: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Start a job that counts distinct users per closed window, one minute by default."""
    events = _events(messages, ["user_id"])
    if NEWEST_BEFORE in events.columns:
        window_end_ms = floor_ms(
            F.unix_millis("event_timestamp"), to_ms(window)
        ) + to_ms(window)
        events = events.filter(
            F.isnull(NEWEST_BEFORE)
            | (window_end_ms > F.col(NEWEST_BEFORE) - to_ms(delay))
        )
    users = users_of_closed_windows(events, window, delay)
    count_users = partial(active_users, window=window)
    return _start_result_job(
        users, ACTIVE_USERS, deployment, mode="append", finish=count_users
    )


def start_product_analytics(messages: DataFrame, deployment: Deployment) -> Job:
    """Maintain per-product totals. Late events are always included and state never expires."""
    if "payload" in messages.columns:
        messages = messages.filter(may_have_field(F.col("payload"), "product_id"))
    events = _events(
        messages, [*products.COUNTED_KEY, *products.DESCRIPTION_COLUMNS, "total_amount"]
    )
    return _start_result_job(
        running_product_totals(events), PRODUCTS, deployment, mode="update"
    )


def running_product_totals(events: DataFrame) -> DataFrame:
    """Compute running totals for the products updated by each batch, in one pass over the stream.

    Each event updates two state entries: one keyed by event id, which only records when the id was
    first seen, and one aggregating its product's deliveries. Ids are not stored as a set in the
    product's row, so the cost of a batch depends on its size, not on a product's event history.
    """
    product_attributes = {
        **{name: F.col(name) for name in products.DESCRIPTION_COLUMNS},
        "update_time": F.col("event_timestamp"),
    }
    is_id = F.col("is_id")
    state_entries = (
        events.filter(has("product_id"))
        .withColumn("is_id", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(~is_id | products.is_counted())
        # In streaming this is the batch timestamp, which a replay restores from the checkpoint.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "product_id", *(F.when(is_id, F.col(key)).alias(key) for key in _EVENT_KEY)
        )
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *(
                F.max(F.when(~is_id, value)).alias(name)
                for name, value in product_attributes.items()
            ),
            F.sum(F.when(~is_id, revenue_amount())).alias("revenue"),
            F.count_if(~is_id).alias("deliveries"),
        )
    )
    counters = (
        F.count_if(F.col("is_new") & is_type(event_type)).alias(name)
        for name, event_type in products.COUNTERS.items()
    )
    return state_entries.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in product_attributes),
        *counters,
        F.max_by("revenue", "deliveries").alias("revenue"),
    )


def start_session_analytics(messages: DataFrame, deployment: Deployment) -> Job:
    """Maintain per-session totals, attributing each session to its most recently seen user."""
    events = _events(messages, ["session_id", "user_id", "event_type", "total_amount"])
    return _start_result_job(session_by_id(events), SESSIONS, deployment, mode="update")


AGGREGATIONS = {
    ACTIVE_USERS.name: start_active_users,
    PRODUCTS.name: start_product_analytics,
    SESSIONS.name: start_session_analytics,
}


def aggregation_stages(
    messages: DataFrame, deployment: Deployment, results: Sequence[ResultSpec] = RESULTS
) -> list[Iterator[StreamingQuery]]:
    """Build the stages that maintain ``results``, parsing each message once for all of them."""

    def decode() -> Iterator[StreamingQuery]:
        yield start_decoding(messages, deployment).query

    def aggregate(source: DataFrame) -> Iterator[StreamingQuery]:
        return (
            AGGREGATIONS[result.name](source, deployment).query for result in results
        )

    if len(results) == 1:
        return [aggregate(messages)]
    return [decode(), aggregate(decoded_events(messages.sparkSession, deployment))]


def run_event_analytics(messages: DataFrame, deployment: Deployment) -> DataFrame:
    """Run all three aggregations concurrently and summarize their tables once they terminate."""
    run_stages(deployment, *aggregation_stages(messages, deployment))
    spark = messages.sparkSession
    return union_by_name(
        *(summarize(result_table(spark, deployment, r).read(), r) for r in RESULTS)
    )


def summarize(df: DataFrame, result: ResultSpec) -> DataFrame:
    """Return the row count and the sum of ``result.measure`` for the current rows in ``df``."""
    return df.agg(
        F.lit(result.name).alias("result_table"),
        F.count("*").alias("row_count"),
        sum_or_zero(result.measure).cast("double").alias("total"),
    )


def start_approx_product_counts(events: DataFrame, deployment: Deployment) -> Job:
    """Maintain approximate event counts and exact revenue per product from typed events.

    The state holds three bounded-size HLL sketches per product instead of every event id.
    """
    name = "approx_product_counts"
    schema = schema_of(
        product_id=STRING, **dict.fromkeys(products.COUNTERS, LONG), revenue=DOUBLE
    )
    table = KeyedTable(
        events.sparkSession, deployment.table_path(name), schema, PRODUCTS.keys
    )

    def estimate_count(event_type: str) -> Column:
        return F.hll_sketch_estimate(
            distinct_sketch(F.when(is_type(event_type), F.col("event_id")))
        )

    estimates = (
        estimate_count(event_type).alias(column)
        for column, event_type in products.COUNTERS.items()
    )
    totals = (
        events.filter(has("product_id"))
        .groupBy("product_id")
        .agg(*estimates, sum_or_zero(revenue_amount()).alias("revenue"))
    )
    return start_table_job(totals, name, deployment, table, mode="update")


def _events(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode messages into timestamped events, or return the input if it is already decoded."""
    return (
        decode_timestamped_events(messages, fields)
        if "payload" in messages.columns
        else messages
    )


def _start_result_job(
    changes: DataFrame,
    result: ResultSpec,
    deployment: Deployment,
    mode: str,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> Job:
    table = result_table(changes.sparkSession, deployment, result)
    log = update_log(changes.sparkSession, deployment, result)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(finish(batch), batch_id)
        committed_rows = table.read_batch(batch_id)
        log.commit(
            encode_updates(committed_rows, result, batch_id * OFFSETS_PER_BATCH),
            batch_id,
        )

    return start_table_job(changes, result.name, deployment, table, write_batch, mode)
