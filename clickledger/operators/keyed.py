"""Deduplication, ranking and joins by key that avoid sending all of a key's rows to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` per key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so each task shuffles only one row per key and
    unused columns are pruned.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        *(F.max_by(name, version).alias(name) for name in value_cols)
    )
    return latest.select(*df.columns)


def newer_than(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return rows whose key is missing from ``stored`` or has a lower ``version`` there."""
    stored_versions = stored.select(*keys, F.col(version).alias("_stored_version"))
    return (
        df.join(stored_versions, list(keys), "left")
        .filter(
            F.isnull("_stored_version") | (F.col(version) > F.col("_stored_version"))
        )
        .select(*df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group costs no more to shuffle
    than a small one.
    """
    row_num = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).filter(F.col(rank_col) <= n)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` with a matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` with no matching key in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to ``lookup`` (few rows per key) so neither side is broadcast.

    Spark estimates table size from compressed files, so millions of numeric edges can look small.
    It would collect them on the driver to broadcast them, in every pass of an iterative algorithm.
    """
    return lookup.hint("shuffle_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(F.col(name).alias(f"_other_{name}") for name in keys))
    join_condition = [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys]
    return df.join(other_keys, join_condition, how)
