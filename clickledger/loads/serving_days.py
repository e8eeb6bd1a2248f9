"""Batch loads into the three serving tables, with compaction of each daily partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.keyed import union_by_name
from clickledger.schemas import DOUBLE, RESULTS
from clickledger.serving.table import DAY_COLUMN, ServingTable
from clickledger.serving.updates import to_serving_rows
from clickledger.sources.tables import BATCH_COLUMN


class ServingDays:
    """One serving table per result, each stored at ``<path>/<result name>``."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = [
            (r, ServingTable(spark, f"{path}/{r.name}", r)) for r in RESULTS
        ]

    def apply(self, messages: DataFrame, load: int) -> None:
        """Append ``messages`` as load number ``load``, then compact the affected partitions.

        Offsets that are already stored add no rows, and reapplying a load is a no-op.
        """
        for result, table in self._tables:
            table.require_next(load)
            table.commit(to_serving_rows(messages, result), load)
            table.merge()

    def days(self, load: int) -> DataFrame:
        """Return statistics per table and day, including the rows appended by ``load``."""
        return union_by_name(
            *(
                table.read_stored()
                .groupBy(F.lit(result.name).alias("serving_table"), DAY_COLUMN)
                .agg(
                    F.count("*").alias("stored_rows"),
                    F.count_if(F.col(BATCH_COLUMN) == load).alias("appended_rows"),
                    F.min(result.time_column).alias("first_ms"),
                    F.max(result.time_column).alias("last_ms"),
                    F.sum(F.col(result.measure).cast(DOUBLE)).alias("measure_total"),
                )
                for result, table in self._tables
            )
        )
