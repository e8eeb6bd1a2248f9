"""Exact co-occurrence counts for item pairs in at least two baskets, for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.keyed import union_by_name
from clickledger.operators.skew import HotKeys, join_lookup
from clickledger.session import materialize, release

ITEMS_PER_TILE = 256
MAX_TILES = 1024

# Maximum number of baskets treated as large. Affects how pairs are generated, not the result.
MAX_LARGE_BASKETS = 4096


def repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that co-occur at least twice, given distinct ``basket, item`` rows.

    Returns ``item_a < item_b`` with ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). With
    baskets ordered by size, two items that share two baskets also share one that is neither item's
    largest. Candidate generation therefore excludes each item from its largest basket, which is
    checked afterwards with one lookup per pair. Large baskets are never self-joined: only their
    pairwise intersections are, and every pair in an intersection belongs to the result.
    """
    sizes = materialize(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    with_size = join_lookup(basket_items, sizes, "basket")
    sort_key = F.struct("size", F.col("basket").alias("id"))
    item_stats = with_size.groupBy("item").agg(
        F.count("*").alias("baskets"), F.max(sort_key).alias("largest")
    )
    hot_items = HotKeys.of(basket_items, "item")
    large_baskets = _find_large_baskets(basket_items, sizes)
    # Safe to broadcast: there are at most ``MAX_LARGE_BASKETS`` rows.
    regular_entries = (
        with_size.join(F.broadcast(large_baskets), "basket", "left_anti")
        if large_baskets
        else with_size
    )
    prefixes = hot_items.join(regular_entries.filter("size > 1"), item_stats).filter(
        sort_key < F.col("largest")
    )
    pairs = _pair_up(materialize(prefixes)).withColumn("together", F.lit(1))
    if large_baskets:
        memberships = materialize(_basket_memberships(basket_items, large_baskets))
        intersections = materialize(
            _basket_intersections(memberships.join(item_stats, "item"))
        )
        intersection_sizes = intersections.groupBy("basket").agg(
            F.count("*").alias("size")
        )
        pairs = union_by_name(
            pairs, _pair_up(join_lookup(intersections, intersection_sizes, "basket"))
        )

    pair_count = F.count("together").alias("baskets_both")
    candidates = materialize(
        pairs.groupBy(*pairs.drop("together").columns).agg(pair_count)
    )
    members = regular_entries.selectExpr(
        "basket AS open_basket", "item AS open_item", "1 AS in_open"
    )
    pair_counts = join_lookup(
        candidates, members, "open_basket", "open_item", how="left"
    )
    support = F.col("baskets_both") + F.coalesce("in_open", F.lit(0))
    if large_baskets:
        for item_col, baskets_col in (("item_a", "giants_a"), ("item_b", "giants_b")):
            lookup = memberships.toDF(item_col, baskets_col)
            pair_counts = HotKeys.of(candidates, item_col).join(
                pair_counts, lookup, how="left"
            )
        support += F.coalesce(
            F.array_size(F.array_intersect("giants_a", "giants_b")), F.lit(0)
        )
    return (
        pair_counts.withColumn("baskets_both", support)
        .filter("baskets_both >= 2")
        .select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
    )


def _find_large_baskets(basket_items: DataFrame, sizes: DataFrame) -> DataFrame | None:
    """Return the largest baskets, ranked, if intersecting them yields fewer pairs; else None."""
    order_by = F.desc("size"), F.desc("basket")
    large_baskets = materialize(
        sizes.filter(F.col("size") > ITEMS_PER_TILE)
        .orderBy(*order_by)
        .limit(MAX_LARGE_BASKETS)
        .withColumn("giant", F.row_number().over(Window.orderBy(*order_by)))
        .filter("giant <= size")
    )
    if large_baskets.count() > 2:
        memberships = _basket_memberships(basket_items, large_baskets)
        prefixes = memberships.select(
            F.explode(F.slice("giants", 2, MAX_LARGE_BASKETS)).alias("basket")
        )
        if _count_pairs(_basket_intersections(memberships)) < _count_pairs(prefixes):
            return large_baskets
    release(large_baskets)
    return None


def _basket_memberships(basket_items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the sorted ranks of the large baskets that contain it."""
    large_entries = basket_items.join(F.broadcast(large_baskets), "basket")
    return large_entries.groupBy("item").agg(
        F.sort_array(F.collect_list("giant")).alias("giants")
    )


def _basket_intersections(memberships: DataFrame) -> DataFrame:
    """Return the items shared by each pair of large baskets as a synthetic ``basket``."""
    return (
        memberships.withColumn("one", F.explode("giants"))
        .withColumn("other", F.explode("giants"))
        .filter("one < other")
        .withColumn("basket", F.col("one") * MAX_LARGE_BASKETS + F.col("other"))
        .drop("giants", "one", "other")
    )


def _count_pairs(basket_items: DataFrame) -> float:
    counts = basket_items.groupBy("basket").count()
    return counts.selectExpr("coalesce(sum(count / 2 * (count - 1)), 0)").first()[0]


def _pair_up(entries: DataFrame) -> DataFrame:
    """Self-join each basket's entries into item pairs, tiling large baskets across tasks."""
    num_tiles = F.least(F.ceil(F.col("size") / ITEMS_PER_TILE), F.lit(MAX_TILES))
    tiled = entries.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles))
    replicated = entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return (
        tiled.alias("a")
        .join(replicated.alias("b").hint("merge"), ["basket", "tile"])
        .filter("a.item < b.item")
        .select(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            # Of the two items' largest baskets, only the smaller can contain both items.
            F.least("a.largest", "b.largest")["id"].alias("open_basket"),
            F.expr("if(a.largest < b.largest, b.item, a.item)").alias("open_item"),
        )
    )
