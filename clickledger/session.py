"""Spark session setup and management of intermediate data in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Micro-batches and iterations repeat the same plans, so reuse their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialized within this thread's innermost ``releasing`` block.
_TO_RELEASE: ContextVar[list[DataFrame]] = ContextVar("to_release")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that displays times in UTC. Results are time zone independent."""
    builder = SparkSession.builder.appName("clickledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. Previously unset keys are unset again on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is
    deleted with all its workspaces when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = Path(tempfile.mkdtemp(prefix="clickledger-")).as_uri()
    FileSystem(spark, temp_dir).remove_on_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/clickledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner an accurate size. A
    checkpoint inherits a size estimate, which each iteration would raise to a power.
    The files are deleted by ``release``, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, "intermediate")
    rows.write.parquet(path)
    FileSystem(spark, path).remove_on_exit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED[materialized_df] = path
    _TO_RELEASE.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize`` that are no longer needed.

    Other DataFrames are ignored, so the first iteration of a loop needs no special case.
    """
    for df in dfs:
        if path := _MATERIALIZED.pop(df, None):
            FileSystem(df.sparkSession, path).remove(path)


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release the one it was derived from."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def releasing() -> Iterator[None]:
    """Release everything materialized in the block, to bound storage in long-running applications.

    Results must be written or collected inside the block.
    """
    materialized_dfs: list[DataFrame] = []
    token = _TO_RELEASE.set(materialized_dfs)
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        release(*materialized_dfs)


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache ``batch`` for the duration of the block, so it is decoded only once when reused."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
