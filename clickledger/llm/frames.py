"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.session import materialize, overriding, shuffle_partitions

# Broadcast a join side only if it contains at most this many fixed-width values.
MAX_BROADCAST_VALUES = 1_000_000

_MATERIALIZE_CONF = {
    # Recovery from executor loss rereads the materialized table, so shuffle files are not needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts are processed in small chunks, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with small Arrow batches and eagerly delete upstream shuffle files."""
    with overriding(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    ``values_per_row`` must be provided for variable-width rows.
    """
    row_size = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    (total_values,) = df.agg(F.sum(row_size)).first()
    return (total_values or 0) <= MAX_BROADCAST_VALUES


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it ``is_broadcastable``.

    Otherwise, return it unchanged for a shuffle join.
    """
    return F.broadcast(df) if is_broadcastable(df, values_per_row) else df


def constant(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, regardless of its element count."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(constant(rows, f"array<struct<{schema}>>"))
    )


def qualified_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, escaped and bound to ``rows`` so they stay unambiguous after a join."""
    return [rows["`" + name.replace("`", "``") + "`"] for name in rows.columns]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators whose output references rows by key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_col``
    value is kept. Only the keys are shuffled unless duplicates exist.
    """
    keyed_df = rows.filter(F.col(key).isNotNull())
    if not keyed_df.groupBy(key).count().filter("count > 1").count():
        return keyed_df
    row_struct = F.struct(*qualified_columns(keyed_df))
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
    return keyed_df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a non-null ``text`` for each document, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )


def exclude_documents(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``materialized_ids`` on ``doc_id``, preserving all columns."""
    excluded_ids = broadcast_if_small(
        materialized_ids.select(F.col("doc_id").alias("unwanted"))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )


def find_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate's ``key`` and ``original``, the smallest key with the same ``digest``.

    ``df`` must be materialized. To avoid skew, rows are salted by key and each original is
    replicated to the salts in its group, which spreads large groups across all tasks.
    """
    salt = F.pmod(F.xxhash64(key), F.lit(4 * shuffle_partitions(df.sparkSession)))
    salted = df.select(key, "digest", salt.alias("salt"))
    originals = (
        salted.groupBy("digest")
        .agg(F.min(key), F.max(key), F.collect_set("salt"))
        .toDF("digest", "original", "last", "salt")
        .filter("original < last")
        .withColumn("salt", F.explode("salt"))
    )
    duplicates = salted.join(originals, ["digest", "salt"])
    return duplicates.filter(F.col(key) != F.col("original")).select(key, "original")
