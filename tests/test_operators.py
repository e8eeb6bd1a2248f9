"""Tests comparing the skew-resistant operators with naive implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickledger.operators import cooccurrence, ordered, skew
from clickledger.operators.graphs import connected_components, shortest_depths
from clickledger.operators.linear import solve
from clickledger.operators.skew import HotKeys, join_lookup
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    collect_tuples,
)

LARGE_ROW_COUNT = 1_200_000


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on key 0.

    AQE and automatic broadcast joins are disabled so Spark does not mitigate the skew itself.
    """
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000 + 1)
    return spark.range(LARGE_ROW_COUNT, numPartitions=64).withColumn("key", key)


def get_max_partition_fraction(df, required_column: str) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_column))
        .collect()
    )
    return max(size for _, size, _ in partition_stats) / LARGE_ROW_COUNT


def test_window_aggregates_split_hot_key_despite_ties_on_first_sort_column(skewed):
    numbered = ordered.with_window_aggregates(
        skewed, ["key"], ["key", "id"], place=ordered.row_number()
    )
    assert get_max_partition_fraction(numbered, "place") < 0.2
    assert numbered.filter("key = 0 AND place <> id / 3 + 1").isEmpty()


def test_lookup_join_splits_hot_key_across_partitions(spark, skewed):
    joined = join_lookup(
        skewed, spark.range(1001).selectExpr("id AS key", "-id AS found"), "key"
    )
    assert get_max_partition_fraction(joined, "found") < 0.2
    assert joined.filter("found = -key").count() == LARGE_ROW_COUNT


def test_window_aggregates_use_single_shuffle_without_hot_keys(skewed):
    numbered = ordered.with_window_aggregates(
        skewed.filter("key > 0"), ["key"], ["id"], place=ordered.row_number()
    )
    assert get_physical_plan(numbered).count("Exchange") == 1


def test_bounded_sample_detects_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_DRAW", 10)
    monkeypatch.setattr(skew, "MAX_DRAWS", 200)
    assert skew.sample_values(skewed, F.col("key")).count() == 200
    hot_keys = HotKeys.of(skewed, "key")
    assert collect_tuples(
        skewed.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [(0,)]


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "flag"]])
@pytest.mark.parametrize("first", ["time", "number", "text"])
def test_window_aggregates_match_native_window_functions(
    spark, eager_splitting, keys, first
):
    choice = random.Random(3).choice
    df = spark.createDataFrame(
        [
            (
                choice(["hot", "hot", None, "", f"cold{row_id % 40}"]),
                choice([True, None]),
                choice(
                    [
                        None,
                        timestamp_at(0),
                        timestamp_at(0.0004),
                        timestamp_at(0.0005),
                        timestamp_at(days=-30_000),
                    ]
                ),
                choice([None, -0.0, 0.0, 1.5, math.inf, math.nan]),
                choice([None, "", 'a"\\', "\ufffd", "\U0001f600"]),
                row_id,
                choice([None] * 8 + [-3, 1, 8]),
            )
            for row_id in range(400)
        ],
        "key string, flag boolean, time timestamp, number double, text string, id int, value int",
    )
    window = Window.partitionBy(*keys).orderBy(first, "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "place": (ordered.row_number(), F.row_number().over(window)),
        "running_sum": (ordered.running_sum("value"), F.sum("value").over(window)),
        "sum_before": (
            ordered.sum_before("value"),
            F.sum("value").over(preceding_window),
        ),
        "total": (
            ordered.total("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
        "running_max": (ordered.running_max("value"), F.max("value").over(window)),
        "max_before": (
            ordered.max_before("value"),
            F.max("value").over(preceding_window),
        ),
        "previous": (
            ordered.previous_non_null("value"),
            F.last("value", True).over(preceding_window),
        ),
    }
    actual = ordered.with_window_aggregates(
        df, keys, [first, "id"], **{name: agg for name, (agg, _) in cases.items()}
    )
    expected = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert "_chunk" in get_physical_plan(actual)
    assert collect_tuples(actual, "id", *cases) == collect_tuples(
        expected, "id", *cases
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_native_join(spark, eager_splitting, how):
    keys = ["hot", None, "hot but unknown"] * 60 + ["cold", "cold and unknown"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, found int"
    )
    joined = join_lookup(df, lookup, "key", how=how)
    assert "_salt" in get_physical_plan(joined)
    assert collect_tuples(joined) == collect_tuples(df.join(lookup, "key", how))


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        join_lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_connected_components_handle_long_chains_and_hubs(spark, eager_splitting):
    chain = random.Random(5).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    actual = connected_components(spark.createDataFrame(edges, "src int, dst int"))
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 200) for node in (*range(201, 300), 999)]
    assert_same_rows(collect_tuples(actual), expected)


def test_shortest_depths_follow_directed_edges_without_depth_limit(spark):
    edges = [*((node, node + 1) for node in range(13)), (0, 2), (9, 1), (50, 0)]
    depths = shortest_depths(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(0,)], "node int"),
    )
    assert collect_tuples(depths) == [
        (0, 0),
        (1, 1),
        *((node, node - 1) for node in range(2, 14)),
    ]


def test_solver_is_accurate_for_tiny_values_and_slowly_converging_cycles(spark):
    num_nodes = 20
    decaying_chain = [(node, node + 1, 0.1) for node in range(14)]
    slow_cycle = [(0, 15, 0.5), (15, 16, 0.999), (16, 17, 0.999), (17, 15, 0.999)]
    edges = [*decaying_chain, *slow_cycle, (18, 19, 0.5), (19, 18, 0.5)]
    weights = np.zeros((num_nodes, num_nodes))
    constants = np.eye(num_nodes)[0]
    for src, dst, weight in edges:
        weights[dst, src] = weight

    solution = solve(
        spark.createDataFrame(
            list(enumerate(constants.tolist())), "node int, constant double"
        ),
        spark.createDataFrame(edges, "src int, dst int, weight double"),
        tolerance=1e-7,
    )
    expected = np.linalg.solve(np.eye(num_nodes) - weights, constants)
    assert [value for _, value in collect_tuples(solution)] == pytest.approx(
        expected, rel=1e-3, abs=0
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_pairs_match_brute_force_counts(
    spark, eager_splitting, monkeypatch, seed
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 4)
    rng = random.Random(seed)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [35, 20, 20, *[1, 2, 3, 5] * 12]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = cooccurrence.repeated_pairs(
        spark.createDataFrame(basket_items, "basket int, item int")
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(collect_tuples(actual), expected)


def test_candidate_pair_count_stays_near_result_size_for_large_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", 16)
    rng = random.Random(1)
    candidate_counts = []
    original_pair_up = cooccurrence._pair_up
    baskets = [sorted(rng.sample(range(900), size)) for size in [100] * 12 + [6] * 60]
    baskets += [basket[:3] for basket in baskets[::5]]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    def pair_up_spy(entries):
        candidate_counts.append(original_pair_up(entries).count())
        return original_pair_up(entries)

    monkeypatch.setattr(cooccurrence, "_pair_up", pair_up_spy)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = cooccurrence.repeated_pairs(
        spark.createDataFrame(basket_items, "basket int, item int")
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert collect_tuples(actual, "item_a", "item_b", "baskets_both") == expected
    assert sum(candidate_counts) < 1.4 * len(expected)
