"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickledger.analytics import sketches
from clickledger.functions.times import epoch_ms
from clickledger.metrics.products import COUNTERS
from clickledger.plans import events, jobs, reports
from tests.support import (
    timestamp_at,
    collect_dicts,
    event,
    frame,
    get_physical_plan,
    stored_rows,
    collect_tuples,
)


def test_approx_active_users_within_tolerance_for_each_period(spark, data_dir):
    users_by_period = defaultdict(set)
    for row in stored_rows(data_dir, "raw_events"):
        if row["user_id"] is not None and row["event_timestamp"]:
            day = row["event_timestamp"].date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ):
                users_by_period[period].add(row["user_id"])

    actual = collect_tuples(reports.approx_active_users(spark, data_dir))
    expected = {period: len(ids) for period, ids in users_by_period.items()}
    assert {(grain, start): n for grain, start, n in actual} == pytest.approx(
        expected, 0.05, 2
    )


def test_overlapping_loads_count_each_user_once(spark, tmp_path):
    daily_sketches = sketches.DailyUserSketches(spark, str(tmp_path))
    for load_id, users in enumerate(["abc", "cd"]):
        daily_sketches.apply(
            frame(spark, [event(None, timestamp_at(), user_id=user) for user in users]),
            load_id,
        )
    assert collect_tuples(daily_sketches.active_users(), "active_users") == [(4,)] * 3


def test_arrival_delay_percentiles_within_rank_error(spark, data_dir):
    delays_by_date = defaultdict(list)
    for row in stored_rows(data_dir, "raw_events"):
        if row["event_timestamp"]:
            delay = epoch_ms(row["arrived_at"]) - epoch_ms(row["event_timestamp"])
            delays_by_date[row["arrived_at"].date()].append(delay)

    daily_stats = collect_dicts(events.approx_arrival_delay(spark, data_dir))
    assert sorted(stats["arrival_date"] for stats in daily_stats) == sorted(
        delays_by_date
    )
    for stats in daily_stats:
        sorted_delays = sorted(delays_by_date[stats["arrival_date"]])
        row_count = len(sorted_delays)
        assert (stats["event_rows"], stats["over_5s"]) == (
            row_count,
            sum(ms > 5000 for ms in sorted_delays),
        )
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = [
                rank for rank, ms in enumerate(sorted_delays, 1) if ms == stats[column]
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.002 * row_count + 1
            )


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = stored_rows(data_dir, "raw_events")
    counts = Counter(
        (field, row[field]) for row in rows for field in sketches.HOT_KEY_FIELDS
    )

    def get_frequent_keys(min_share: float) -> set:
        return {
            key
            for key, n in counts.items()
            if n >= min_share * len(rows) and key[1] is not None
        }

    estimates = {
        key[:2]: key[2]
        for key in collect_tuples(reports.approx_hot_keys(spark, data_dir))
    }
    assert get_frequent_keys(0.01) <= estimates.keys() <= get_frequent_keys(0.008)
    assert all(
        abs(n - counts[key]) <= 0.002 * len(rows) for key, n in estimates.items()
    )


def test_audience_overlap_within_tolerance_for_each_category_pair(spark, data_dir):
    catalog = stored_rows(data_dir, "product_catalog")
    category_by_product = {
        row["product_id"]: row["product_category"] for row in catalog
    }
    audiences = defaultdict(set)
    for row in stored_rows(data_dir, "raw_events"):
        if None not in (category_by_product.get(row["product_id"]), row["user_id"]):
            audiences[category_by_product[row["product_id"]]].add(row["user_id"])

    actual = collect_tuples(reports.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, *estimates in actual:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.03 * union_size)
        )


def test_approx_product_counts_within_tolerance_and_revenue_is_exact(spark, data_dir):
    columns = ("product_id", "revenue", *COUNTERS)
    estimated = collect_tuples(jobs.approx_product_counts(spark, data_dir), *columns)
    exact = collect_tuples(
        events.product_analytics(spark, data_dir).fillna({"revenue": 0}), *columns
    )
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[0] == expected[0] and math.isclose(
            actual[1], expected[1], abs_tol=1e-6
        )
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)
        assert [count == 0 for count in actual[2:]] == [
            count == 0 for count in expected[2:]
        ]


def test_estimates_within_tolerance_at_high_cardinality(spark, tmp_path):
    events_df = spark.range(900_000).select(
        (F.col("id") % 600_000).cast("string").alias("user_id"),
        F.when(F.col("id") < 500_000, "a").otherwise("b").alias("product_id"),
        F.when(F.col("id") % 100 > 0, F.col("id"))
        .otherwise(-1)
        .cast("string")
        .alias("session_id"),
        F.lit(timestamp_at()).alias("event_timestamp"),
    )
    daily_sketches = sketches.DailyUserSketches(spark, str(tmp_path))
    daily_sketches.apply(events_df, load=0)
    assert daily_sketches.active_users().first().active_users == pytest.approx(
        600_000, rel=0.05
    )

    catalog_df = spark.createDataFrame(
        [("a", "A"), ("b", "B")], ["product_id", "product_category"]
    )
    (overlap,) = collect_tuples(
        sketches.audience_overlap(events_df, catalog_df), "users_either", "users_both"
    )
    assert overlap == pytest.approx((600_000, 300_000), abs=0.03 * 600_000)

    hot_keys = collect_tuples(sketches.hot_keys(events_df, ("user_id", "session_id")))
    assert hot_keys == [("session_id", "-1", pytest.approx(9000, abs=0.002 * 900_000))]


def test_audience_overlap_pairs_categories_in_parallel_without_broadcast(spark):
    catalog_df = spark.range(400).selectExpr(
        "string(id) product_id", "string(id) product_category"
    )
    events_df = spark.range(10**6).selectExpr(
        "string(id % 400) product_id", "string(id) user_id"
    )
    pairs_df = sketches.audience_overlap(events_df, catalog_df)
    assert "Broadcast" not in get_physical_plan(
        pairs_df
    ) and "SinglePartition" not in get_physical_plan(pairs_df)
    partition_counts = collect_tuples(
        pairs_df.groupBy(F.spark_partition_id(), "users_either", "users_both").count()
    )
    assert len(partition_counts) == 8 and {row[1:3] for row in partition_counts} == {
        (5_000, 0)
    }
    assert sum(row[3] for row in partition_counts) == 79_800
