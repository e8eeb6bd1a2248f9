"""Seed the keyed result topics from stored data to bootstrap a new or rebuilt consumer."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.json_text import to_json_object
from clickledger.metrics.active_users import active_users
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import (
    ACTIVE_USERS,
    LONG,
    PRODUCTS,
    SESSIONS,
    STRING,
    TIMESTAMP,
    ResultSpec,
    schema_of,
)
from clickledger.serving.updates import key_and_payload
from clickledger.serving.versions import latest_versions
from clickledger.sources.files import read_parquet

# Default topic on which each result is published to external consumers.
TOPICS = {
    ACTIVE_USERS.name: "active-users-per-minute",
    PRODUCTS.name: "product-analytics",
    SESSIONS.name: "user-session-analytics",
}

# Tables in the data directory that ``seed_messages`` takes as input, in parameter order.
SEED_TABLES = ("product_versions", "session_versions", "raw_events")

SEED_MESSAGES = schema_of(
    topic=STRING, row_key=STRING, source_offset=LONG, message_key=STRING, payload=STRING
)


@dataclass(frozen=True)
class TopicLog:
    """A brokerless sink that writes messages to a new Parquet directory, partitioned by topic."""

    path: str

    def send(self, messages: DataFrame) -> None:
        messages.write.partitionBy("topic").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, SEED_MESSAGES)


def seed_messages(
    product_versions: DataFrame,
    session_versions: DataFrame,
    events: DataFrame,
    topics: Mapping[str, str] = TOPICS,
) -> DataFrame:
    """Build one message per current product, current session and minute with events.

    ``topics`` overrides the default topic per result. ``row_key`` is the human-readable key, and
    ``source_offset`` is the offset of the version that a message republishes.
    """
    topic_names = TOPICS | dict(topics)
    minute_key = F.get_json_object(
        to_json_object(("window_start",), "yyyy-MM-dd HH:mm:ss"), "$.window_start"
    )
    sources = (
        (_current_rows(product_versions, PRODUCTS), PRODUCTS),
        (_current_rows(session_versions, SESSIONS), SESSIONS),
        (active_users(events).withColumn("row_key", minute_key), ACTIVE_USERS),
    )
    message_dfs = (
        df.select(
            "*",
            F.lit(topic_names[result.name]).alias("topic"),
            *key_and_payload(result)
        )
        for df, result in sources
    )
    return union_by_name(*message_dfs).select(*SEED_MESSAGES.names)


def _current_rows(versions: DataFrame, result: ResultSpec) -> DataFrame:
    timestamp_cols = [
        name for name, data_type in result.columns.items() if data_type == TIMESTAMP
    ]
    return latest_versions(versions, result).withColumns(
        {name: F.timestamp_millis(name) for name in timestamp_cols}
        | {"row_key": F.col(result.keys[0]), "source_offset": F.col("log_offset")}
    )
