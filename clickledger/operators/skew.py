"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a small sample. The sample only affects how work is distributed:
false positives and false negatives do not change the result.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.session import shuffle_partitions

# Sample one row in this many, or fewer if the sample would exceed its maximum size.
ROWS_PER_DRAW = 512
MAX_DRAWS = 2**16

# A key is hot if it would fill half a shuffle partition and is sampled at least this many times,
# which takes about 8,000 rows. Splitting a smaller key costs more than it saves.
MIN_HOT_DRAWS = 16

# Split hot keys into about this many chunks per shuffle partition, provided there are a few
# sampled rows for each chunk.
CHUNKS_PER_PARTITION = 32
DRAWS_PER_PIECE = 4


def sample_values(df: DataFrame, value: Column) -> DataFrame:
    """Return ``value``, aliased to that name, for a uniform sample of at most ``MAX_DRAWS`` rows.

    Each sample bucket keeps the row with the lowest random number, so downsampling runs in
    parallel. Values are sorted in ascending order.
    """
    return (
        df.sample(1 / ROWS_PER_DRAW, seed=1)
        .select(value.alias("value"), F.rand(seed=2**40).alias("ticket"))
        .groupBy(F.floor(F.col("ticket") * MAX_DRAWS))
        .agg(F.min_by("value", "ticket").alias("value"))
        .select("value")
        .orderBy("value")
        .limit(MAX_DRAWS)
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. If ``keys`` is empty, all rows share one hash."""
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``keys`` columns, stored as a mapping from key hash to chunk count."""

    keys: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Eagerly sample ``df`` for hot keys. Reusable for DataFrames joined or mapped from it."""
        hashes = [row.value for row in sample_values(df, key_hash(keys)).collect()]
        return cls.among(hashes, keys, shuffle_partitions(df.sparkSession))

    @classmethod
    def among(
        cls, hashes: Sequence[int], keys: Sequence[str], num_partitions: int
    ) -> "HotKeys":
        """Detect hot keys from sampled key ``hashes``, given the number of shuffle partitions."""
        chunk_counts = {}
        for hash_value, count in Counter(hashes).items():
            partitions_filled = num_partitions * count / len(hashes)
            if count >= MIN_HOT_DRAWS and partitions_filled >= 0.5:
                num_chunks = min(
                    partitions_filled * CHUNKS_PER_PARTITION, count / DRAWS_PER_PIECE
                )
                chunk_counts[hash_value] = max(2, round(num_chunks))
        return cls(tuple(keys), chunk_counts)

    def on(self, *keys: str) -> "HotKeys":
        """Return the same hot values bound to different key columns."""
        return HotKeys(keys, self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return key_hash(self.keys).isin(list(self.pieces))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to a ``lookup`` with few rows per key, salting hot keys.

        Hot key rows are salted by their source partition ID, which is deterministic across task
        retries, and only the lookup rows of hot keys are replicated to every salt. Adaptive query
        execution is no substitute: it does not split a hot key if an aggregation on that key
        precedes or follows the join.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup join is inner or left, not {how!r}")
        if any(
            df.schema[key].dataType != lookup.schema[key].dataType for key in self.keys
        ):
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )
        if not self.pieces:
            return df.join(lookup, list(self.keys), how)
        num_salts = F.when(self.is_hot(), max(self.pieces.values())).otherwise(1)
        salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and apply ``HotKeys.join``. ``df`` should be cheap to rescan for sampling."""
    return HotKeys.of(df, *keys).join(df, lookup, how)
