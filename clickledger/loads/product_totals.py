"""Incrementally updated product totals with exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.metrics import products
from clickledger.operators.keyed import semi_join, anti_join, union_by_name
from clickledger.schemas import PRODUCTS, STRING, schema_of
from clickledger.sources.tables import KeyedTable, KeySet

_COUNTED_SCHEMA = schema_of(**dict.fromkeys(products.COUNTED_KEY, STRING))


class ProductTotals:
    """Per-product totals, stored with the ids of already counted events for deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        self._counted = KeySet(spark, f"{path}/counted_events", _COUNTED_SCHEMA)
        self._totals = KeyedTable(
            spark, f"{path}/totals", PRODUCTS.schema, PRODUCTS.keys
        )

    def apply(self, events: DataFrame, load: int) -> None:
        """Idempotently merge ``events`` as load number ``load`` (zero-based).

        New event ids are committed first and the counters are derived from them, so a run that
        fails between the two writes is safe to retry. Earlier loads are never reprocessed.
        """
        self._totals.require_next(load)
        self._counted.commit(
            self._counted.unseen(products.counted_events(events)), load
        )

        delivery_totals = products.delivery_totals(events)
        affected = semi_join(
            self._totals.read_before(load), delivery_totals, PRODUCTS.keys
        )
        counter_totals = products.counter_totals(self._counted.read_batch(load))
        self._totals.commit(
            products.merge_totals(affected, delivery_totals, counter_totals), load
        )

    def read(self) -> DataFrame:
        """Read the cumulative totals across all committed loads."""
        return self._totals.read()

    def outcomes(self, load: int) -> DataFrame:
        """Return each product's totals after ``load``, labeled inserted, updated or unchanged."""
        previous = self._totals.read_before(load)
        upserted = self._totals.read_batch(load)
        existing = previous.select("product_id", F.lit("updated").alias("outcome"))
        return union_by_name(
            upserted.join(existing, "product_id", "left").fillna(
                {"outcome": "inserted"}
            ),
            anti_join(previous, upserted, PRODUCTS.keys).withColumn(
                "outcome", F.lit("unchanged")
            ),
        ).select("product_id", "outcome", *products.COUNTERS, "revenue", "update_time")
