"""Parquet tables with exactly-once commits by batch ID.

A batch is written to a hidden staging directory and then renamed to ``batch=N``. Readers
therefore see only complete batches, a crash leaves the table unchanged, and a replayed batch is
ignored. Nothing is overwritten. Each table supports a single writer and, like a streaming
checkpoint, requires a file system with atomic renames.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from clickledger.operators.keyed import latest_by_key, anti_join
from clickledger.schemas import LONG
from clickledger.session import shuffle_partitions
from clickledger.sources.files import empty_dataframe, read_parquet, stream_parquet
from clickledger.sources.filesystem import FileSystem

BATCH_COLUMN = "batch"
SCHEMA_FILE = "_schema.json"


class Table(ABC):
    """Base class for tables with a declared schema and numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """Open the table at ``path``, creating it if it is missing."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, path)
        if (
            StructType.fromJson(json.loads(self._declare(SCHEMA_FILE, schema.json())))
            != schema
        ):
            raise ValueError(
                f"the table at {self.path} was created with another schema"
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def batch_ids(self) -> Sequence[int]:
        """Return the IDs of the stored batches in ascending order."""

    @abstractmethod
    def has(self, batch_id: int) -> bool:
        """Return whether the table contains this batch."""

    @abstractmethod
    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Commit ``df`` as this batch. Return False without evaluating it if already committed."""

    def require_next(self, batch_id: int) -> None:
        """Raise ``ValueError`` if the preceding batch is missing."""
        if batch_id and not self.has(batch_id - 1):
            raise ValueError(
                f"{self.path} lacks batch {batch_id - 1}, so cannot take {batch_id}"
            )

    def _staging_path(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _create(self, path: str, text: str) -> None:
        staging_path = self._staging_path()
        self._files.create_text(staging_path, text)
        self._files.publish(staging_path, path)

    def _declare(self, file_name: str, default_text: str) -> str:
        """Return a metadata file's contents, creating it with ``default_text`` if it is missing."""
        metadata_path = f"{self.path}/{file_name}"
        if self._files.exists(metadata_path):
            return self._files.read_text(metadata_path)
        self._create(metadata_path, default_text)
        return default_text


class BatchedTable(Table):
    """A table that stores each batch in a separate directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._partition_by = list(partition_by)

    def batch_ids(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._files.names(self.path))
        return sorted(
            int(value) for column, _, value in name_parts if column == BATCH_COLUMN
        )

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows committed under ``batch_id``."""
        return self._read([batch_id]).drop(BATCH_COLUMN)

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        if self.has(batch_id):
            return False
        staging_path = self._staging_path()
        self._write(df.to(self.schema), staging_path)
        self._files.publish(staging_path, self._folder(batch_id))
        return True

    def _write(self, df: DataFrame, output_dir: str) -> None:
        df.write.partitionBy(self._partition_by).parquet(output_dir)

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LONG)])
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class AppendTable(BatchedTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)

    def stream(self) -> DataFrame:
        """Stream all existing rows, then each new batch. Partition columns are read as null."""
        return stream_parquet(self.spark, self.path, self.schema)


class KeySet(AppendTable):
    """An append-only set of keys, hash-bucketed so that lookups never shuffle the stored data.

    The bucket count is fixed to the number of shuffle partitions at table creation.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._buckets = int(self._declare("_buckets", str(shuffle_partitions(spark))))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that are not in the set. Keys must not contain nulls."""
        keys = self.schema.names
        incoming_df = df.select(*self.schema.names).distinct()
        if not self.batch_ids():
            return incoming_df
        with self._catalog_entry(df.sparkSession) as table_name:
            df.sparkSession.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet"
                f" OPTIONS (recursiveFileLookup true, path {self._files.absolute(self.path)!r})"
                f" CLUSTERED BY ({', '.join(keys)}) INTO {self._buckets} BUCKETS"
            )
            existing_df = df.sparkSession.table(table_name)
        matched_df = existing_df.join(
            incoming_df.hint("shuffle_hash"), keys, "left_semi"
        )
        return incoming_df.join(matched_df, keys, "left_anti")

    def _write(self, df: DataFrame, output_dir: str) -> None:
        keys = self.schema.names
        writer = df.repartition(self._buckets, *keys).write.bucketBy(
            self._buckets, *keys
        )
        with self._catalog_entry(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=self._files.absolute(output_dir)
            )

    @staticmethod
    @contextmanager
    def _catalog_entry(spark: SparkSession) -> Iterator[str]:
        """Yield a unique catalog table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        table_name = f"clickledger_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class SnapshotTable(BatchedTable):
    """A table in which each batch is a full snapshot that replaces the previous one.

    To bound storage, a writer deletes its own snapshots once ``RETAINED`` newer ones exist, which
    gives in-flight readers time to finish. Snapshots from earlier runs are never deleted.
    """

    RETAINED = 10

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._written: list[str] = []

    def read(self) -> DataFrame:
        return self._read(self.batch_ids()[-1:]).drop(BATCH_COLUMN)

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the snapshot preceding ``batch_id``, which is empty for the first batch."""
        return self._read([batch_id - 1] if batch_id else []).drop(BATCH_COLUMN)

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        if not super().commit(df, batch_id):
            return False
        self._written.append(self._folder(batch_id))
        if len(self._written) > self.RETAINED:
            self._files.remove(self._written.pop(0))
        return True

    def replace(self, df: DataFrame) -> None:
        """Commit ``df`` as the next snapshot. It may be derived from the current one."""
        self.commit(df, max(self.batch_ids(), default=-1) + 1)


class KeyedTable(BatchedTable):
    """A merge-on-read table in which each batch upserts at most one row per key.

    Write cost depends on batch size, not table size. Reads merge the latest snapshot with later
    batches, and every ``compact_every`` batches the result is compacted into a new snapshot.
    Batch IDs are consecutive from 0. If ``keep_history`` is False, a writer deletes its own
    batches once two snapshots cover them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_every: int = 32,
        keep_history: bool = True,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self._compact_every = compact_every
        self._keep_history = keep_history
        self._removable: list[int] = []
        self._snapshots = SnapshotTable(
            spark, f"{self.path}/_snapshots", schema, partition_by
        )

    def read(self) -> DataFrame:
        return self.read_before(max(self.batch_ids(), default=-1) + 1)

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``."""
        snapshot_ids = [i for i in self._snapshots.batch_ids() if i < batch_id]
        if snapshot_ids:
            base_id = snapshot_ids[-1]
            base_df = self._snapshots.read_batch(snapshot_ids[-1])
        else:
            base_id = 0
            base_df = self._read([0] if batch_id else []).drop(BATCH_COLUMN)
        delta_ids = range(base_id + 1, batch_id)
        if not delta_ids:
            return base_df
        delta_df = self._read(delta_ids)
        # The anti join only filters the base, so it is not shuffled as long as the delta is small.
        unchanged_df = anti_join(base_df, delta_df, self.keys)
        return unchanged_df.unionByName(
            latest_by_key(delta_df, self.keys, BATCH_COLUMN).drop(BATCH_COLUMN)
        )

    def changelog(self) -> DataFrame:
        """Return every stored version of every key, with the ID of the batch that wrote it."""
        return self._read(self.batch_ids())

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        self.require_next(batch_id)
        if not super().commit(df, batch_id):
            return False
        if not self._keep_history:
            self._removable.append(batch_id)
        last_snapshot_id = max(self._snapshots.batch_ids(), default=0)
        if batch_id - last_snapshot_id >= self._compact_every:
            self._snapshots.commit(self.read_before(batch_id + 1), batch_id)
            while self._removable and self._removable[0] < last_snapshot_id:
                self._files.remove(self._folder(self._removable.pop(0)))
        return True
