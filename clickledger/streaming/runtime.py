"""Helpers for running streaming queries with exactly-once table writes."""

import threading
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.times import format_duration
from clickledger.session import is_single_machine, new_workspace
from clickledger.sources.filesystem import FileSystem
from clickledger.sources.tables import Table

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Spark rejects chained aggregations in update mode because a watermark could make the second drop
# rows from the first. The update-mode jobs have no watermark, so the check can be disabled.
_UPDATE_MODE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# To support chained stateful operators, Spark filters late events by the previous batch's
# watermark, so a closed window would accept events for one more batch. The append-mode jobs have
# only one stateful operator.
_APPEND_MODE_SETTINGS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Applied unless already set on the session.
_DEFAULT_SETTINGS = {
    # Keep state on disk rather than on the heap, and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle to limit skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Batches are cached only briefly, and compressing one costs as much as decoding it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# On a local disk Hadoop already keeps a checksum for each file, and Spark's default checkpoint
# file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Deployment:
    """Output location, checkpoint location and trigger interval for streaming jobs.

    Without an ``interval`` a job processes the available data and stops; with one it keeps running.
    Restarting a job in the same deployment resumes it from its checkpoint.
    """

    output: str
    checkpoints: str
    interval: timedelta | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Deployment":
        """Create a single-run deployment in the session's shared directory."""
        root = new_workspace(spark, purpose)
        return cls(f"{root}/tables", f"{root}/checkpoints")

    def table_path(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Job:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: Table

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its table."""
        await_queries([self.query])
        return self.table.read()


def start_table_job(
    stream: DataFrame,
    name: str,
    deployment: Deployment,
    table: Table,
    batch_writer: Callable[[DataFrame, int], object] | None = None,
    mode: str = "append",
) -> Job:
    """Start committing micro-batches of ``stream`` to ``table``, using ``batch_writer`` if given.

    After a crash Spark replays the last batch with the same batch id. The table ignores the
    replay, and any other side effects of ``batch_writer`` must also be idempotent.
    """
    checkpoint = deployment.checkpoint_path(name)
    if table.batch_ids() and not FileSystem(stream.sparkSession, checkpoint).exists(
        checkpoint
    ):
        raise ValueError(
            f"{table.path} was filled by a query whose checkpoint is not {checkpoint}"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already committed, but it must be evaluated to advance the query state.
            batch.write.format("noop").mode("append").save()
        (batch_writer or table.commit)(batch, batch_id)

    return Job(start_query(stream, name, deployment, write_batch, mode), table)


def start_query(
    stream: DataFrame,
    name: str,
    deployment: Deployment,
    batch_writer: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``batch_writer``."""
    spark = stream.sparkSession
    checkpoint = deployment.checkpoint_path(name)
    writer = (
        stream.writeStream.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer)
    )
    if deployment.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(deployment.interval))

    mode_settings = _UPDATE_MODE_SETTINGS if mode == "update" else _APPEND_MODE_SETTINGS
    defaults = _DEFAULT_SETTINGS | mode_settings
    if is_single_machine(spark):
        # Each shuffle partition has its own state store, and the default 200 overload a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if FileSystem(spark, checkpoint).is_local:
            defaults |= _LOCAL_DISK_SETTINGS
    with _start_lock, _temporary_settings(spark, defaults):
        return writer.start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, or fails to start, stop the others."""
    running = []
    try:
        running.extend(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def run_stages(deployment: Deployment, *stages: Iterable[StreamingQuery]) -> None:
    """Run lazily started ``stages``, each of which reads the previous stage's output."""
    if deployment.interval is not None:
        return await_queries(chain(*stages))
    # Run stages sequentially: an availableNow query must not start before its input exists.
    for stage in stages:
        await_queries(stage)


@contextmanager
def _temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for keys that are not set on the session.

    A query copies the session's settings at startup, so they can be unset once it has started.
    """
    applied = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in applied.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)
