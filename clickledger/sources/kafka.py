"""Kafka source and sink for message logs. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.keyed import latest_by_key

# Kafka offsets are per partition. Interleaving them gives an offset that is unique within the
# topic and preserves per-partition ordering, and therefore per-key ordering.
MAX_PARTITIONS = 2**16


def stream_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream ``topic`` from its earliest offset. ``options`` are passed to the Kafka source."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_records(
        spark.readStream.format("kafka").options(**defaults | options).load()
    )


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with both the event log and update log columns."""
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("log_offset"),
        F.col("partition").alias("source_partition"),
        "topic",
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert keyed messages to Kafka records.

    If ``log_offset`` is present, only the latest message per topic and key is kept, because
    send order is not guaranteed across tasks.
    """
    if "log_offset" in messages.columns:
        messages = latest_by_key(messages, ["topic", "message_key"], "log_offset")
    return messages.select(
        "topic", F.col("message_key").alias("key"), F.col("payload").alias("value")
    )


@dataclass(frozen=True)
class Broker:
    """A Kafka sink with bootstrap ``servers`` and ``producer`` options such as ``acks``."""

    servers: str
    producer: Mapping[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's Kafka sink."""
        settings = {"bootstrap.servers": self.servers, **self.producer}
        return {
            f"kafka.{name.removeprefix('kafka.')}": value
            for name, value in settings.items()
        }

    def send(self, messages: DataFrame) -> None:
        """Send each keyed message to the topic in its ``topic`` column."""
        to_records(messages).write.format("kafka").options(**self.options).save()
