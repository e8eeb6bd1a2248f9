"""Append-only serving tables, partitioned by the UTC date of their time column.

An append or compaction writes one *segment* (a ``piece`` in paths and manifests) per affected day,
followed by a new manifest listing the table's segments. Readers use the latest manifest, so they
see every row exactly once even if a writer fails midway. Each table supports a single writer.
"""

import json
import uuid
from collections import Counter, deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickledger.functions.times import DAY_MS, utc_date_from_ms
from clickledger.schemas import LONG, STRING, ResultSpec
from clickledger.serving.ranges import TimeRange
from clickledger.session import cached, overriding
from clickledger.sources.files import empty_dataframe, read_parquet, stream_parquet
from clickledger.sources.filesystem import FileSystem
from clickledger.sources.tables import BATCH_COLUMN, SCHEMA_FILE, Table

DAY_COLUMN = "serving_date"

# Segments under FULL_SEGMENT_ROWS are small. A day is auto-compacted at MAX_SMALL_PIECES of them.
FULL_SEGMENT_ROWS = 4_000_000
MAX_SMALL_PIECES = 16

# Even a small batch opens one file per day, so it is worth parallelizing the write across cores.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

_MANIFEST_DIR = "_manifests"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Segment:
    """Manifest entry for a data folder, with its epoch day, row count and offset range."""

    folder: str
    day: int | None
    rows: int
    first_offset: int
    last_offset: int


class ServingTable(Table):
    """A table of all received versions of one result, deduplicated by ``log_offset``.

    A writer deletes its own manifests and compacted segments once ``RETAINED`` newer manifests
    exist, which gives in-flight readers time to finish.
    """

    RETAINED = 10

    def __init__(self, spark: SparkSession, path: str, result: ResultSpec):
        super().__init__(spark, path, result.serving_schema)
        self._time = F.col(result.time_column)
        self._written: set[Segment] = set()
        self._expiring: deque[tuple[str, list[Segment]]] = deque()

    def batch_ids(self) -> range:
        return range(self._manifest()[1])

    def has(self, batch_id: int) -> bool:
        return batch_id in self.batch_ids()

    def pieces(self) -> list[Segment]:
        """Return the segments listed in the latest manifest."""
        return self._manifest()[2]

    def read(self, period: TimeRange | None = None) -> DataFrame:
        """Read all rows, or only those in ``period``, pruning partitions outside it."""
        return self.read_stored(period).select(*self.schema.names)

    def read_stored(self, period: TimeRange | None = None) -> DataFrame:
        """Like ``read``, with each row's ``serving_date`` and the ``batch`` that appended it."""
        if period is None:
            return self._read(self.pieces())
        days = range(period.start_ms // DAY_MS, period.end_ms // DAY_MS + 1)
        df = self._read(
            [s for s in self.pieces() if s.day is not None and s.day in days]
        )
        partition_filter = F.col(DAY_COLUMN).between(
            *(F.date_from_unix_date(F.lit(days[i])) for i in (0, -1))
        )
        return df.filter(partition_filter & period.contains(self._time))

    def commit(self, df: DataFrame, batch_id: int, offsets_repeat: bool = True) -> bool:
        """Append ``df`` as the next batch. Return False without evaluating it if already committed.

        With ``offsets_repeat``, rows are deduplicated, and rows sharing an offset must be identical.
        Only segments with the same day and an overlapping offset range are checked for duplicates.
        """
        version, batch_count, segments = self._manifest()
        if batch_id < batch_count:
            return False
        df = df.to(self.schema)
        df = df.withColumns(
            {
                BATCH_COLUMN: F.lit(batch_id).cast(LONG),
                DAY_COLUMN: utc_date_from_ms(self._time),
            }
        )
        if offsets_repeat and segments:
            with cached(df):
                new_segments = self._write(self._unseen(df, segments).distinct())
        else:
            new_segments = self._write(df.distinct() if offsets_repeat else df)
        self._publish(version + 1, batch_id + 1, segments + new_segments)
        self.merge(MAX_SMALL_PIECES)
        return True

    def merge(self, min_segments: int = 2) -> None:
        """Compact the small segments of each day that has at least ``min_segments`` of them."""
        version, batch_count, segments = self._manifest()
        small_segments = [
            segment for segment in segments if segment.rows < FULL_SEGMENT_ROWS
        ]
        counts_by_day = Counter(segment.day for segment in small_segments)
        if replaced := [
            s for s in small_segments if counts_by_day[s.day] >= min_segments
        ]:
            retained = sorted(
                set(segments).difference(replaced), key=lambda s: s.folder
            )
            self._publish(
                version + 1,
                batch_count,
                retained + self._write(self._read(replaced)),
                replaced,
            )

    def _unseen(self, df: DataFrame, pieces: Sequence[Segment]) -> DataFrame:
        ranges_df = df.groupBy(F.unix_date(DAY_COLUMN)).agg(
            F.min("log_offset"), F.max("log_offset")
        )
        offset_ranges = {day: (first, last) for day, first, last in ranges_df.collect()}

        def overlaps(segment: Segment) -> bool:
            first, last = offset_ranges[segment.day]
            return segment.first_offset <= last and first <= segment.last_offset

        if not (
            overlapping := [s for s in pieces if s.day in offset_ranges and overlaps(s)]
        ):
            return df
        starts, ends = zip(*offset_ranges.values())
        existing_df = self._read(overlapping).filter(
            F.col("log_offset").between(min(starts), max(ends))
        )
        return df.distinct().join(existing_df, "log_offset", "left_anti")

    def _write(self, df: DataFrame) -> list[Segment]:
        staging_path = self._staging_path()
        dir_name = f"piece={uuid.uuid4().hex}"
        with overriding(df.sparkSession, _SMALL_TASK_SETTINGS):
            # Rebalance so small partitions get one file and skewed ones are split across tasks.
            df.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(
                staging_path
            )
        day_stats = (
            self.spark.read.schema(df.schema)
            .parquet(staging_path)
            .groupBy(F.col(DAY_COLUMN).cast(STRING), F.unix_date(DAY_COLUMN))
            .agg(F.count("*"), F.min("log_offset"), F.max("log_offset"))
            .collect()
        )
        if day_stats:
            self._files.publish(staging_path, f"{self.path}/{dir_name}")
        else:
            self._files.remove(staging_path)
        segments = [
            Segment(f"{dir_name}/{DAY_COLUMN}={date or _NULL_DAY}", *stats)
            for date, *stats in day_stats
        ]
        self._written.update(segments)
        return segments

    def _read(self, pieces: Sequence[Segment]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(BATCH_COLUMN, LONG),
                StructField(DAY_COLUMN, DateType()),
            ]
        )
        if not pieces:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("piece", STRING)])
        )
        paths = (f"{self.path}/{segment.folder}" for segment in pieces)
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )

    def _manifest(self) -> tuple[int, int, list[Segment]]:
        """Return the version, batch count and segments of the latest manifest."""
        if not (file_names := self._files.names(f"{self.path}/{_MANIFEST_DIR}")):
            return 0, 0, []
        version = max(map(int, file_names))
        manifest = json.loads(
            self._files.read_text(f"{self.path}/{_MANIFEST_DIR}/{version}")
        )
        return (
            version,
            manifest["batches"],
            [Segment(**entry) for entry in manifest["pieces"]],
        )

    def _publish(
        self,
        version: int,
        batches: int,
        pieces: Sequence[Segment],
        replaced: Sequence[Segment] = (),
    ) -> None:
        manifest_path = f"{self.path}/{_MANIFEST_DIR}/{version}"
        self._create(
            manifest_path,
            json.dumps({"batches": batches, "pieces": [*map(asdict, pieces)]}),
        )
        self._expiring.append(
            (manifest_path, [s for s in replaced if s in self._written])
        )
        if len(self._expiring) > self.RETAINED:
            self._expire(*self._expiring.popleft())

    def _expire(self, manifest_path: str, owned_segments: Sequence[Segment]) -> None:
        self._files.remove(manifest_path)
        for segment in owned_segments:
            self._written.remove(segment)
            segment_path = f"{self.path}/{segment.folder}"
            self._files.remove(segment_path)
            parent = segment_path.rpartition("/")[0]
            if not any(
                name.startswith(DAY_COLUMN) for name in self._files.names(parent)
            ):
                self._files.remove(parent)


def read_serving_table(
    spark: SparkSession, path: str, result: ResultSpec, period: TimeRange | None = None
) -> DataFrame:
    """Read a serving table or a plain Parquet export of one, optionally filtered to ``period``."""
    if FileSystem(spark, path).exists(f"{path}/{SCHEMA_FILE}"):
        return ServingTable(spark, path, result).read(period)
    df = read_parquet(spark, path, result.serving_schema)
    return df.filter(period.contains(F.col(result.time_column))) if period else df


def stream_serving_table(
    spark: SparkSession, path: str, result: ResultSpec, **options: str
) -> DataFrame:
    """Stream every version at ``path`` at least once, for consumers that keep the latest per key.

    Compaction redelivers the rows it rewrites, so deleted segments can safely be ignored.
    """
    return stream_parquet(
        spark, path, result.serving_schema, ignoreMissingFiles="true", **options
    )
