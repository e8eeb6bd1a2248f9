"""Keyed update messages that deliver aggregation results to the serving tables."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has
from clickledger.functions.json_text import to_json_object, with_json_fields
from clickledger.functions.times import to_ms, utc_date
from clickledger.schemas import (
    ACTIVE_USERS,
    PRODUCTS,
    RESULTS,
    SESSIONS,
    STRING,
    TIMESTAMP,
    ResultSpec,
)

# Timestamp format in updates: UTC with millisecond precision and no zone suffix.
UPDATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Defaults that serving tables store for null strings and null numbers.
TEXT_DEFAULT = "null"
NUMBER_DEFAULT = 0

# An update is slow if its arrival lags its latest event time by more than this.
FRESHNESS_TARGET = timedelta(seconds=30)
_FRESHNESS_FIELDS = {
    ACTIVE_USERS.name: "window_end",
    PRODUCTS.name: "update_time",
    SESSIONS.name: "session_end",
}

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def encode_updates(df: DataFrame, result: ResultSpec, first_offset: int) -> DataFrame:
    """Serialize changed rows of ``result`` as messages with a JSON key and a JSON value.

    Offsets are unique and start at ``first_offset``. They are assigned round-robin across
    partitions, which avoids a shuffle and leaves few gaps.
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    relative_offset = (
        row_in_partition * df.rdd.getNumPartitions() + F.spark_partition_id()
    )
    return df.select(
        (relative_offset + first_offset).alias("log_offset"),
        F.lit(result.name).alias("topic"),
        F.current_timestamp().alias("arrived_at"),
        *key_and_payload(result),
    )


def key_and_payload(result: ResultSpec) -> tuple[Column, Column]:
    """Return the JSON ``message_key`` and ``payload`` columns for a row of ``result``."""
    return (
        to_json_object(result.keys, UPDATE_TIME_FORMAT).alias("message_key"),
        to_json_object(tuple(result.columns), UPDATE_TIME_FORMAT).alias("payload"),
    )


def filter_by_topic(messages: DataFrame, result: ResultSpec) -> DataFrame:
    """Return the messages whose topic matches ``result``."""
    return messages.filter(F.col("topic") == result.name)


def with_payload_fields(messages: DataFrame, result: ResultSpec) -> DataFrame:
    """Parse the JSON payload, adding ``is_object`` and the columns of ``result``."""
    return with_json_fields(messages, "payload", result.columns, time_separator=" ")


def to_serving_rows(
    messages: DataFrame, result: ResultSpec, fill_defaults: bool = True
) -> DataFrame:
    """Convert each update of ``result`` that has a valid timestamp to a serving row.

    Tombstones and malformed messages are skipped. Timestamps become epoch milliseconds. Nulls
    are filled with the serving defaults unless ``fill_defaults`` is False.
    """

    def to_serving_column(name: str) -> Column:
        data_type = result.columns[name]
        value = F.unix_millis(name) if data_type == TIMESTAMP else F.col(name)
        if fill_defaults:
            value = F.coalesce(
                value, F.lit(TEXT_DEFAULT if data_type == STRING else NUMBER_DEFAULT)
            )
        return value.alias(name)

    return (
        with_payload_fields(filter_by_topic(messages, result), result)
        .filter(has(result.time_column))
        .select("log_offset", *map(to_serving_column, result.columns))
    )


def update_freshness(
    messages: DataFrame, target: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Summarize update lag from event time to arrival, per topic and arrival date.

    Duplicate rows count once. Tombstones and updates without a valid timestamp are excluded. A few
    redeliveries dominate the mean, so percentiles are included too (relative error 1/10,000).
    """
    lag = (F.unix_millis("arrived_at") - F.col("time_ms")).alias("lag")
    return (
        _with_time(messages, _FRESHNESS_FIELDS)
        .select(
            "log_offset", "topic", utc_date("arrived_at").alias("arrival_date"), lag
        )
        .filter(has("lag"))
        .distinct()
        .groupBy("topic", "arrival_date")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("lag") > to_ms(target)).alias("slow_updates"),
            F.avg("lag").alias("mean_lag_ms"),
            F.percentile_approx("lag", 0.5).alias("p50_lag_ms"),
            F.percentile_approx("lag", 0.95).alias("p95_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def reconcile(messages: DataFrame) -> DataFrame:
    """Return the keys whose latest message does not match the serving tables, with the reason.

    ``deleted_but_served``: serving ignores tombstones. ``outdated``: the latest update is
    malformed, so an earlier one is served. ``missing``: it is malformed and nothing is served.
    """
    loaded_offset = F.when(has("time_ms"), F.col("log_offset"))
    is_served = has("served_offset")
    mismatch_reason = (
        F.when(F.col("is_deleted"), F.when(is_served, "deleted_but_served"))
        .when(~is_served, "missing")
        .when(F.col("served_offset") < F.col("last_offset"), "outdated")
    )
    return (
        _with_time(messages, {result.name: result.time_column for result in RESULTS})
        .groupBy("topic", "message_key")
        .agg(
            F.max_by(F.isnull("payload"), "log_offset").alias("is_deleted"),
            F.max("log_offset").alias("last_offset"),
            F.max(loaded_offset).alias("served_offset"),
            F.max_by("time_ms", loaded_offset).alias("served_ms"),
        )
        .withColumn("problem", mismatch_reason)
        .filter(has("problem"))
        .select(
            "topic",
            "message_key",
            "problem",
            "last_offset",
            "served_offset",
            "served_ms",
        )
    )


def _with_time(messages: DataFrame, field_by_topic: Mapping[str, str]) -> DataFrame:
    """Filter to the given topics and parse each topic's timestamp field into ``time_ms``."""
    topic = F.col("topic")
    fields = dict.fromkeys(field_by_topic.values(), TIMESTAMP)
    timestamp = F.coalesce(
        *(F.when(topic == name, F.col(f)) for name, f in field_by_topic.items())
    )
    filtered_df = messages.filter(topic.isin(*field_by_topic))
    parsed_df = with_json_fields(filtered_df, "payload", fields, time_separator=" ")
    return parsed_df.withColumn("time_ms", F.unix_millis(timestamp))
