"""Decode event messages once into a narrow typed log shared by multiple aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.events.codec import decode_timestamped_events
from clickledger.functions.events import has
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import EVENT_FIELDS, LONG, schema_of
from clickledger.sources.tables import AppendTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job

# Column holding the maximum event time across all previous batches. It lets a reader identify late
# events even when it consumes several batches at once.
NEWEST_BEFORE = "newest_before_ms"

AGGREGATED_FIELDS = (
    "event_timestamp",
    "event_id",
    "event_type",
    "user_id",
    "session_id",
    "product_id",
    "product_name",
    "product_category",
    "total_amount",
)
_DECODED_SCHEMA = schema_of(
    **{f: EVENT_FIELDS[f] for f in AGGREGATED_FIELDS}, **{NEWEST_BEFORE: LONG}
)
_NAME = "decoded_events"


def start_decoding(messages: DataFrame, deployment: Deployment) -> Job:
    """Append events with a valid timestamp, keeping only the fields the aggregations need."""
    spark = messages.sparkSession
    log = AppendTable(spark, deployment.table_path(_NAME), _DECODED_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous_max_ms = None
        if batch_id:
            row_max_ms = F.greatest(F.unix_millis("event_timestamp"), NEWEST_BEFORE)
            (previous_max_ms,) = (
                log.read_batch(batch_id - 1).agg(F.max(row_max_ms)).first()
            )
        # Add a marker row to propagate the maximum event time even if the batch is empty.
        rows = union_by_name(batch, spark.range(1, numPartitions=1))
        log.commit(
            rows.withColumn(NEWEST_BEFORE, F.lit(previous_max_ms).cast(LONG)), batch_id
        )

    return start_table_job(
        decode_timestamped_events(messages, AGGREGATED_FIELDS),
        _NAME,
        deployment,
        log,
        write_batch,
    )


def decoded_events(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return a stream of the existing and future events written by ``start_decoding``."""
    log = AppendTable(spark, deployment.table_path(_NAME), _DECODED_SCHEMA)
    return log.stream().filter(has("event_timestamp"))
