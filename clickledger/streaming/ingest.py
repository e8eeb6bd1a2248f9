"""Ingest message logs into tables: events into storage, keyed updates into serving tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType

from clickledger.events.validation import (
    ACCEPTED,
    INVALID,
    classify_messages,
    violations,
)
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import EVENT_FIELDS, LOG_FIELDS, STRING, ResultSpec, schema_of
from clickledger.serving.table import ServingTable
from clickledger.serving.topics import TOPICS
from clickledger.serving.updates import filter_by_topic, to_serving_rows
from clickledger.session import cached
from clickledger.sources.kafka import Broker
from clickledger.sources.tables import AppendTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job, start_query

ACCEPTED_EVENTS = schema_of(**LOG_FIELDS, **EVENT_FIELDS, event_date=DateType())
QUARANTINE = schema_of(
    **LOG_FIELDS,
    payload=STRING,
    outcome=STRING,
    violations=ArrayType(schema_of(field_name=STRING, problem=STRING)),
    event_date=DateType(),
)


def accepted_table(spark: SparkSession, deployment: Deployment) -> AppendTable:
    """Return the date-partitioned table of valid typed events, a substitute for ``raw_events``."""
    path = deployment.table_path("accepted_events")
    return AppendTable(spark, path, ACCEPTED_EVENTS, partition_by=["event_date"])


def quarantine_table(spark: SparkSession, deployment: Deployment) -> AppendTable:
    """Return the table of rejected messages, each with its payload and rejection reason."""
    return AppendTable(spark, deployment.table_path("quarantine"), QUARANTINE)


def serving_table(
    spark: SparkSession, deployment: Deployment, result: ResultSpec
) -> ServingTable:
    """Return the append-only table of every received version of ``result``."""
    return ServingTable(spark, deployment.table_path(f"serving/{result.name}"), result)


def start_event_ingest(messages: DataFrame, deployment: Deployment) -> Job:
    """Decode and validate each message once, then route it to the accepted or quarantine table."""
    accepted = accepted_table(messages.sparkSession, deployment)
    quarantine = quarantine_table(messages.sparkSession, deployment)
    is_accepted = F.col("outcome") == ACCEPTED
    rule_violations = F.when(F.col("outcome") == INVALID, violations())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Rebalance so small date partitions get one file and large ones span several tasks.
            accepted.commit(
                batch.filter(is_accepted).hint("rebalance", "event_date"), batch_id
            )
            rejected = batch.filter(~is_accepted).withColumn(
                "violations", rule_violations
            )
            quarantine.commit(rejected, batch_id)

    rejected_payload = F.when(~is_accepted, F.col("payload"))
    classified = classify_messages(messages).withColumn("payload", rejected_payload)
    return start_table_job(
        classified, "event_ingest", deployment, accepted, write_batch
    )


def ingest_outcomes(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Read the outcome of each ingested message from the accepted and quarantine tables."""
    accepted = (
        accepted_table(spark, deployment).read().withColumn("outcome", F.lit(ACCEPTED))
    )
    outcomes = union_by_name(accepted, quarantine_table(spark, deployment).read())
    return outcomes.select("log_offset", "outcome", "event_date")


def start_serving_ingest(
    updates: DataFrame,
    deployment: Deployment,
    result: ResultSpec,
    fill_defaults: bool = True,
    offsets_repeat: bool = True,
) -> Job:
    """Append each parseable update of ``result`` to its serving table, once per offset.

    The query is stateless and only reads stored rows if ``offsets_repeat`` is true.
    """
    table = serving_table(updates.sparkSession, deployment, result)
    rows = to_serving_rows(updates, result, fill_defaults)
    write_batch = partial(table.commit, offsets_repeat=offsets_repeat)
    return start_table_job(
        rows, f"serving_{result.name}", deployment, table, write_batch
    )


def start_forwarding(
    updates: DataFrame,
    deployment: Deployment,
    result: ResultSpec,
    broker: Broker,
    topic: str | None = None,
) -> StreamingQuery:
    """Publish updates of ``result`` to ``topic`` or its default, with at-least-once delivery."""
    outgoing = filter_by_topic(updates, result).withColumn(
        "topic", F.lit(topic or TOPICS[result.name])
    )
    name = f"forward_{result.name}"
    return start_query(outgoing, name, deployment, lambda batch, _: broker.send(batch))
