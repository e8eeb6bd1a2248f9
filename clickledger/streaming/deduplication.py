"""Streaming deduplication by event id.

``dropDuplicates`` shuffles all duplicates of a key to one task and keeps an arbitrary row. An
aggregation instead combines duplicates before the shuffle and stores one small state entry per key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import has
from clickledger.operators.keyed import union_by_name
from clickledger.schemas import EVENT_FIELDS, LONG, schema_of
from clickledger.sources.tables import AppendTable
from clickledger.streaming.runtime import Deployment, Job, start_table_job


def append_admitted(
    rows: DataFrame,
    admitted_offsets: DataFrame,
    name: str,
    deployment: Deployment,
    table: AppendTable,
) -> Job:
    """Append the ``rows`` whose ``log_offset`` appears in ``admitted_offsets`` in the same batch.

    The two streams are matched only within a batch, so full rows never enter the state store.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_admitted = F.bool_or("admitted").over(Window.partitionBy("log_offset"))
        flagged_rows = batch.withColumn("admitted", is_admitted)
        table.commit(
            flagged_rows.filter(has("row", "admitted")).select("row.*"), batch_id
        )

    combined = union_by_name(
        rows.select("log_offset", F.struct(*table.schema.names).alias("row")),
        admitted_offsets.select("log_offset", F.lit(True).alias("admitted")),
    )
    return start_table_job(
        combined, name, deployment, table, write_batch, mode="update"
    )


def start_event_deduplication(events: DataFrame, deployment: Deployment) -> Job:
    """Append the row with the lowest offset for each event id, plus all rows with a null id.

    Deduplication state never expires. Offsets must increase from one batch to the next.
    """
    name = "unique_events"
    schema = schema_of(log_offset=LONG, **EVENT_FIELDS)
    table = AppendTable(events.sparkSession, deployment.table_path(name), schema)
    first_offsets = (
        events.filter(has("event_id"))
        .groupBy("event_id")
        .agg(F.min("log_offset").alias("log_offset"))
    )
    null_id_offsets = events.filter(F.isnull("event_id")).select("log_offset")
    return append_admitted(
        events, union_by_name(first_offsets, null_id_offsets), name, deployment, table
    )
