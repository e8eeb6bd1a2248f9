"""Current-state product table, maintained from keyed upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from clickledger.functions.events import has
from clickledger.functions.json_text import with_json_fields
from clickledger.operators.keyed import latest_by_key, newer_than
from clickledger.schemas import LONG, PRODUCTS, STRING, schema_of
from clickledger.serving.updates import filter_by_topic, with_payload_fields
from clickledger.sources.tables import KeyedTable

_SCHEMA = schema_of(**PRODUCTS.columns, log_offset=LONG, deleted=BooleanType())


def product_changes(messages: DataFrame) -> DataFrame:
    """Return the latest parseable update or delete per product, identified by the message key."""
    keyed = with_json_fields(
        filter_by_topic(messages, PRODUCTS), "message_key", {"product_id": STRING}
    )
    keyed = keyed.filter(has("product_id")).withColumnRenamed("product_id", "key")
    changes = (
        with_payload_fields(keyed, PRODUCTS)
        .withColumns({"product_id": F.col("key"), "deleted": F.isnull("payload")})
        .filter("deleted OR is_object")
    )
    return latest_by_key(changes.select(*_SCHEMA.names), ["product_id"], "log_offset")


class CurrentProducts:
    """A table with one row per product, taken from the message with the highest offset.

    Deletes are kept as tombstones so a stale update in a later load cannot reinsert the product.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["product_id"])

    def apply(self, messages: DataFrame, load: int) -> None:
        """Idempotently merge ``messages`` as load number ``load`` (zero-based)."""
        changes = product_changes(messages)
        existing = self._table.read()
        self._table.commit(
            newer_than(changes, existing, PRODUCTS.keys, "log_offset"), load
        )

    def read(self) -> DataFrame:
        """Read the current products, excluding tombstones."""
        return self._table.read().filter("NOT deleted").drop("deleted")

    def outcomes(self, load: int) -> DataFrame:
        """Return the merge outcome for each product that existed before or after ``load``."""
        previous_offsets = (
            self._table.read_before(load)
            .filter("NOT deleted")
            .select("product_id", F.col("log_offset").alias("offset_before"))
        )
        outcome = (
            F.when(F.col("deleted"), "deleted")
            .when(F.isnull("offset_before"), "inserted")
            .when(F.col("offset_before") != F.col("log_offset"), "updated")
            .otherwise("unchanged")
        )
        return (
            self._table.read_before(load + 1)
            .join(previous_offsets, "product_id", "left")
            .filter(has("offset_before") | ~F.col("deleted"))
            .select(
                "product_id",
                outcome.alias("outcome"),
                "log_offset",
                "view_count",
                "cart_adds",
                "purchases",
                "revenue",
            )
        )
