"""Log compaction for keyed update logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.events import has
from clickledger.operators.keyed import latest_by_key
from clickledger.schemas import LONG, STRING, schema_of
from clickledger.sources.tables import SnapshotTable

_KEY = ["topic", "message_key"]
_SCHEMA = schema_of(
    topic=STRING, message_key=STRING, log_offset=LONG, payload=STRING, versions=LONG
)


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message and the ``versions`` count per key, excluding deleted keys.

    Versions are counted in a separate aggregation to avoid shuffling superseded payloads.
    """
    latest = latest_by_key(
        messages.select(*_KEY, "log_offset", "payload"), _KEY, "log_offset"
    )
    version_counts = messages.groupBy(*_KEY).agg(
        F.count_distinct("log_offset").alias("versions")
    )
    return latest.filter(has("payload")).join(version_counts, _KEY)


class CompactedLog:
    """A compacted log table, partitioned by topic."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA, partition_by=["topic"])

    def rebuild(self, messages: DataFrame) -> None:
        """Compact ``messages``. The old snapshot stays readable until the new one is complete."""
        self._table.replace(compact(messages))

    def read(self) -> DataFrame:
        """Read the log as of the last completed rebuild."""
        # Partition paths do not distinguish empty strings from null, and topics are never null.
        return self._table.read().fillna({"topic": ""})
