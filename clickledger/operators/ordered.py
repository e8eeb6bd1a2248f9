"""Running sums, ranks and lags over window partitions too large for one task.

A standard window sends all rows of a key to one task. ``with_window_aggregates`` instead
range-partitions each hot key into chunks of similar size, using sampled boundaries. A window runs
within each chunk, and per-chunk aggregates are carried forward to later chunks. The result matches
the standard window's, and the rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.operators.skew import HotKeys, sample_values, key_hash
from clickledger.session import shuffle_partitions

_THROUGH_ROW = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_ROW = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate whose partial results can be merged across adjacent chunks.

    ``fold`` aggregates over ``frame`` within a chunk, ``summarize`` reduces a chunk to one value
    and ``combine`` merges the carry value from other chunks with the chunk's local result.
    """

    value: Column | str
    frame: tuple[int, int]
    fold: Callable[[Column | str], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum ``value`` up to and including the current row; null if all those values are null."""
    return WindowAggregate(value, _THROUGH_ROW, F.sum, F.sum, _null_safe_add)


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over the preceding rows; null if all those values are null."""
    return WindowAggregate(value, _BEFORE_ROW, F.sum, F.sum, _null_safe_add)


def total(value: Column | str) -> WindowAggregate:
    """Sum ``value`` over the entire window partition."""
    return WindowAggregate(value, _ALL_ROWS, F.sum, F.sum, F.coalesce)


def row_number() -> WindowAggregate:
    """Number the rows of each window partition, starting at 1."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> WindowAggregate:
    """Take the maximum ``value`` up to and including the current row."""
    return WindowAggregate(value, _THROUGH_ROW, F.max, F.max, F.greatest)


def max_before(value: Column | str) -> WindowAggregate:
    """Take the maximum ``value`` over the preceding rows."""
    return WindowAggregate(value, _BEFORE_ROW, F.max, F.max, F.greatest)


def previous_non_null(value: Column | str) -> WindowAggregate:
    """Take the last non-null ``value`` from the preceding rows."""
    return WindowAggregate(
        value,
        _BEFORE_ROW,
        fold=lambda v: F.last(v, ignorenulls=True),
        summarize=lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_position"))),
        combine=lambda carried, own: F.coalesce(own, carried),
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    Empty ``keys`` give a global window. ``order_by`` sorts ascending, nulls first, and must be
    unique within each key. ``df`` is sampled eagerly and scanned up to twice more: materialize it
    first if it is expensive to compute or ordered by a floating-point sum.
    """
    order_cols = (
        _to_column(col).alias(f"order_{index}") for index, col in enumerate(order_by)
    )
    position = F.struct(key_hash(keys).alias("key"), *order_cols)
    samples = (
        sample_values(df, position).select("value.key", F.to_json("value")).collect()
    )
    hot_keys = HotKeys.among(
        [key for key, _ in samples], keys, shuffle_partitions(df.sparkSession)
    )
    passthrough_cols = [name for name in df.columns if name not in aggs]
    if not hot_keys.pieces:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.select(
            *passthrough_cols,
            *(
                _aggregate_over_window(agg, key_window).alias(name)
                for name, agg in aggs.items()
            ),
        )

    chunked = _with_chunk(df, position, hot_keys, _chunk_boundaries(samples, hot_keys))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    local_aggs = {
        f"_own_{name}": _aggregate_over_window(agg, chunk_window)
        for name, agg in aggs.items()
    }
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carry_{name}")) for name in (*keys, "_chunk")
    ]
    result_cols = (
        agg.combine(F.col(f"_carry_{name}"), F.col(f"_own_{name}")).alias(name)
        for name, agg in aggs.items()
    )
    # One row per chunk boundary plus one per hot key, so the sample size bounds the broadcast.
    carry_values = F.broadcast(
        _chunk_carry_values(chunked.filter(hot_keys.is_hot()), keys, aggs)
    )
    return (
        chunked.withColumns(local_aggs)
        .join(carry_values, join_condition, "left")
        .select(*passthrough_cols, *result_cols)
    )


def _chunk_boundaries(samples: Sequence[Row], hot_keys: HotKeys) -> list[str]:
    """Return the positions in the sorted sample that split each hot key into equal chunks."""
    boundaries = []
    for key, group in groupby(samples, key=itemgetter(0)):
        positions, num_chunks = [
            position for _, position in group
        ], hot_keys.pieces.get(key, 1)
        boundaries += [
            positions[i * len(positions) // num_chunks] for i in range(1, num_chunks)
        ]
    return boundaries


def _with_chunk(
    df: DataFrame, position: Column, hot_keys: HotKeys, boundaries: list[str]
) -> DataFrame:
    """Add ``_position`` and, for hot keys, ``_chunk``: the number of preceding ``boundaries``.

    Boundaries are ascending positions encoded as JSON, so values of any type can be embedded in the
    query plan. Each projection is one binary search step and includes only the boundaries it tests.
    """
    position_type = df.select(position).dtypes[0][1]
    chunk = F.col("_chunk")
    df = df.withColumns(
        {
            "_position": position.cast(position_type),
            "_chunk": F.when(hot_keys.is_hot(), 0),
        }
    )
    for power in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(boundaries[2**power - 1 :: 2 * 2**power])
        pivot = F.get(
            F.from_json(F.lit(f"[{pivots_json}]"), f"array<{position_type}>"), chunk
        )
        is_after_pivot = F.when(pivot < F.col("_position"), 1).otherwise(0)
        df = df.withColumn("_chunk", 2 * chunk + is_after_pivot)
    return df


def _chunk_carry_values(
    chunked: DataFrame, keys: Sequence[str], aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute each chunk's carry value per aggregate from the other chunks of the same key."""
    carry_window = Window.partitionBy(*keys).orderBy("_chunk")

    def build_carry_col(name: str, agg: WindowAggregate) -> Column:
        frame = _ALL_ROWS if agg.frame == _ALL_ROWS else _BEFORE_ROW
        return agg.fold(name).over(carry_window.rowsBetween(*frame))

    value_cols = (_to_column(agg.value).alias(name) for name, agg in aggs.items())
    return (
        chunked.select(*keys, "_chunk", "_position", *value_cols)
        .groupBy(*keys, "_chunk")
        .agg(*(agg.summarize(F.col(name)).alias(name) for name, agg in aggs.items()))
        .select(
            *keys, "_chunk", *(build_carry_col(name, agg) for name, agg in aggs.items())
        )
        .toDF(*(f"_carry_{name}" for name in (*keys, "_chunk", *aggs)))
    )


def _aggregate_over_window(agg: WindowAggregate, window: WindowSpec) -> Column:
    return agg.fold(agg.value).over(window.rowsBetween(*agg.frame))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried + own, carried, own)
