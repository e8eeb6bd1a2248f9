"""Daily revenue table, restated for late-arriving purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType

from clickledger.functions.events import has, is_type
from clickledger.functions.numbers import sum_or_zero
from clickledger.functions.times import utc_date
from clickledger.operators.keyed import semi_join, union_by_name
from clickledger.schemas import DOUBLE, LONG, PURCHASE, schema_of
from clickledger.session import shuffle_partitions
from clickledger.sources.tables import KeyedTable

_SUMS = {
    "first_revenue": DOUBLE,
    "final_revenue": DOUBLE,
    "purchase_rows": LONG,
    "late_rows": LONG,
}
_SCHEMA = schema_of(event_date=DateType(), **_SUMS, restated_on=ArrayType(DateType()))


def is_late_arrival() -> Column:
    """Return whether an event's UTC arrival date is later than its UTC event date."""
    return utc_date("arrived_at") > utc_date("event_timestamp")


class DailyRevenue:
    """A revenue table partitioned by ``event_date``. Loads rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _SCHEMA, ["event_date"], partition_by=["event_date"]
        )

    def apply(self, events: DataFrame, load: int) -> None:
        """Idempotently merge ``events`` as load number ``load`` (zero-based)."""
        is_late = is_late_arrival()
        amount = F.col("total_amount")
        increments = (
            events.filter(is_type(PURCHASE) & has("event_timestamp"))
            .groupBy(
                utc_date("event_timestamp").alias("event_date"),
                F.when(is_late, F.array(utc_date("arrived_at"))).alias("restated_on"),
            )
            .agg(
                F.sum(F.when(~is_late, amount)).alias("first_revenue"),
                F.sum(amount).alias("final_revenue"),
                F.count("*").alias("purchase_rows"),
                F.count_if(is_late).alias("late_rows"),
            )
        )
        totals = (
            union_by_name(
                semi_join(self._table.read(), increments, ["event_date"]), increments
            )
            .groupBy("event_date")
            .agg(
                *(sum_or_zero(name).alias(name) for name in _SUMS),
                # At most one entry per arrival date, regardless of row count.
                F.array_distinct(F.flatten(F.collect_list("restated_on"))).alias(
                    "restated_on"
                ),
            )
        )
        # Repartition so that a single task does not write every date partition sequentially.
        repartitioned = totals.repartition(
            shuffle_partitions(events.sparkSession), "event_date"
        )
        self._table.commit(repartitioned, load)

    def read(self) -> DataFrame:
        """Read each date's initial and final revenue and its number of restatement dates."""
        restatements = F.size("restated_on").cast("long").alias("restatements")
        return self._table.read().select("event_date", *_SUMS, restatements)
