"""Approximate aggregations that use bounded-size sketches to avoid shuffling every id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from clickledger.functions.events import has
from clickledger.functions.times import start_of_week, utc_date
from clickledger.operators.skew import join_lookup
from clickledger.schemas import schema_of
from clickledger.session import materialize, shuffle_partitions
from clickledger.sources.tables import AppendTable

# Log2 of the sketch sizes: standard errors of 0.8% (at most 16 KB) and 0.4% (512 KB).
HLL_PRECISION = 14
THETA_PRECISION = 16

CATEGORIES_PER_TILE = 32

HOT_KEY_FIELDS = ("product_id", "user_id", "session_id", "page_url")
HOT_KEY_SHARE = 0.01

# With this many counters, the frequency error stays below this fraction of all rows.
_FREQUENCY_COUNTERS = 3000
_FREQUENCY_ERROR = 0.001

# Partial sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(ids: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null ``ids``."""
    return F.hll_sketch_agg(_hash_ids(ids), HLL_PRECISION)


class DailyUserSketches:
    """Persisted active-user HLL sketches, one per day and load, merged for longer periods."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, schema_of(day=DateType(), users=BinaryType())
        )

    def apply(self, events: DataFrame, load: int) -> None:
        """Commit daily sketches under load id ``load``. Overlapping loads do not double-count."""
        daily_sketches = (
            events.filter(has("user_id", "event_timestamp"))
            .groupBy(utc_date("event_timestamp").alias("day"), _merge_group())
            .agg(distinct_sketch(F.col("user_id")).alias("users"))
            .groupBy("day")
            .agg(F.hll_union_agg("users").alias("users"))
        )
        self._table.commit(daily_sketches, load)

    def active_users(self) -> DataFrame:
        """Estimate distinct users per day, per week and overall from the stored sketches alone."""
        starts = {
            "day": F.col("day"),
            "week": start_of_week("day"),
            "all": F.lit(None).cast("date"),
        }
        periods = [
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        ]
        return (
            self._table.read()
            .select(F.inline(F.array(*periods)), "users")
            .groupBy("grain", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
        )


def hot_keys(
    events: DataFrame,
    fields: tuple[str, ...] = HOT_KEY_FIELDS,
    min_share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Find values of ``fields`` that occur in at least ``min_share`` of all rows, in one scan.

    There are no false negatives, but values slightly below ``min_share`` may also be reported.
    """
    if min_share <= 2 * _FREQUENCY_ERROR:
        raise ValueError(f"the share must be above {2 * _FREQUENCY_ERROR}")
    threshold = min_share - _FREQUENCY_ERROR
    counters = F.lit(_FREQUENCY_COUNTERS)
    top_k = F.lit(int(2 / threshold))
    return (
        events.unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", _merge_group())
        .agg(
            F.call_function("approx_top_k_accumulate", "value", counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("field_name")
        .agg(
            F.call_function("approx_top_k_combine", "sketch", counters).alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "field_name",
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(has("item") & (F.col("count") >= threshold * F.col("rows")))
        .select(
            "field_name",
            F.col("item").alias("field_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def audience_overlap(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of catalog categories.

    Each category is aggregated to one theta sketch. The sketches are hashed into tiles and
    self-joined by tile pair, so each is replicated once per tile instead of per category pair.
    """
    categories = catalog.filter(has("product_category")).select(
        "product_id", "product_category"
    )
    interactions = events.filter(has("user_id", "product_id")).select(
        "product_id", _hash_ids(F.col("user_id")).alias("user")
    )
    audiences = materialize(
        join_lookup(interactions, categories, "product_id")
        .groupBy(F.col("product_category").alias("category"), _merge_group())
        .agg(F.theta_sketch_agg("user", THETA_PRECISION).alias("users"))
        .groupBy("category")
        .agg(F.theta_union_agg("users", THETA_PRECISION).alias("users"))
    )
    num_tiles = audiences.count() // CATEGORIES_PER_TILE + 1
    tile_id = F.pmod(F.xxhash64("category"), F.lit(num_tiles))
    num_partitions = shuffle_partitions(events.sparkSession)

    def replicate_sketches(
        tile_col: str, other_col: str, other_tiles: Column
    ) -> DataFrame:
        tiled = audiences.withColumn(tile_col, tile_id).withColumn(
            other_col, F.explode(other_tiles)
        )
        return tiled.repartition(num_partitions, "low", "high").hint("merge")

    left = replicate_sketches("low", "high", F.sequence(tile_id, F.lit(num_tiles - 1)))
    right = replicate_sketches("high", "low", F.sequence(F.lit(0), tile_id))
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return (
        left.alias("a")
        .join(right.alias("b"), ["low", "high"])
        .filter("low < high OR a.category < b.category")
        .select(
            F.least("a.category", "b.category").alias("category_a"),
            F.greatest("a.category", "b.category").alias("category_b"),
            union_size.alias("users_either"),
            intersection_size.alias("users_both"),
        )
        .withColumn("users_both", F.least("users_both", "users_either"))
    )


def _hash_ids(ids: Column) -> Column:
    """Hash non-null ids, since sketches would otherwise skip the empty string, a valid id."""
    return F.when(ids.isNotNull(), F.xxhash64(ids))


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS
