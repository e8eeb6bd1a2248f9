"""Connected components and shortest paths implemented as iterative joins.

Each pass is materialized to a table, so losing an executor costs at most one pass. Adjacency
lists are never collected: a high-degree node is just a hot key in an aggregation or a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.keyed import with_shuffle_hint, union_by_name
from clickledger.operators.skew import HotKeys
from clickledger.session import materialize, release, materialize_and_release

HOPS_PER_PASS = 4


def find_hubs(edges: DataFrame, *endpoint_cols: str) -> HotKeys:
    """Detect high-degree nodes across all ``endpoint_cols`` from a single sample."""
    return HotKeys.of(
        edges.select(F.explode(F.array(*endpoint_cols)).alias("node")), "node"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``src, dst`` edges to its ``component``.

    A component's ID is its minimum node, which has no row of its own. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), halving the length of a chain in each pass.
    """
    current_edges = materialize(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        hubs = find_hubs(current_edges, "high", "low")
        next_edges = _small_star(
            _large_star(current_edges, hubs.on("low")), hubs.on("high")
        )
        current_edges = materialize_and_release(current_edges, next_edges)
    return current_edges.toDF("node", "component")


def shortest_depths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum ``depth`` of each ``node`` from ``sources`` via directed ``src, dst`` edges.

    Unreachable nodes are omitted. The breadth-first search runs until the frontier is empty.
    """
    # Zero-cost self-loops retain visited nodes across the hops of a pass.
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("src"))
    edges_with_loops = materialize(
        union_by_name(
            edges.select("src", "dst", F.lit(1).alias("cost")),
            endpoints.select("src", F.col("src").alias("dst"), F.lit(0).alias("cost")),
        ).distinct()
    )
    hubs = HotKeys.of(edges_with_loops, "src")
    visited = sources.select(F.col("node").alias("src"), F.lit(0).alias("depth"))
    frontier_depth = 0
    while True:
        frontier = visited.filter(F.col("depth") == frontier_depth)
        for _ in range(HOPS_PER_PASS):
            frontier = (
                hubs.join(edges_with_loops, with_shuffle_hint(frontier))
                .groupBy(F.col("dst").alias("src"))
                .agg(F.min(F.col("depth") + F.col("cost")).alias("depth"))
            )
        frontier_depth += HOPS_PER_PASS
        min_depths = (
            union_by_name(visited, frontier)
            .groupBy("src")
            .agg(F.min("depth").alias("depth"))
        )
        visited = materialize_and_release(visited, min_depths)
        if visited.filter(F.col("depth") == frontier_depth).isEmpty():
            release(edges_with_loops)
            return visited.withColumnRenamed("src", "node")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = hubs.join(edges, _min_neighbours(edges, "low"), how="left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    child_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        hubs.join(edges, _min_neighbours(edges, "high"))
        .select(child_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("follows"), F.count("*").alias("neighbours"))
        .filter("follows = 1 AND neighbours > 1")
        .isEmpty()
    )
