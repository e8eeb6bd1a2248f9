"""Tests for model accuracy on held-out data and for data leakage across the cutoff."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.analytics.sales import hourly_revenue
from clickledger.functions.times import timestamp_literal
from clickledger.models import conversion, recommendations
from clickledger.models import segments as segmentation
from clickledger.models.conversion import score_carts
from clickledger.models.forecast import forecast_revenue
from clickledger.models.segments import FEATURE_COLUMNS, segment_users
from clickledger.plans import reference_sql
from clickledger.plans.defaults import CUTOFF
from clickledger.sources.files import read_events
from tests.support import assert_matches_sql, event, frame, stored_rows, collect_tuples


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_conversion_model_meets_auc_threshold(spark, large_dir):
    scored = collect_tuples(
        score_carts(read_events(spark, large_dir), CUTOFF), "bought", "probability"
    )
    positive_scores, negative_scores = (
        np.array([p for bought, p in scored if bought == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.63


def test_scores_all_edge_case_sessions_after_cutoff(
    spark, awkward_dir, eager_splitting
):
    scored = score_carts(read_events(spark, awkward_dir), CUTOFF)
    assert_matches_sql(
        scored.drop("probability"), awkward_dir, reference_sql("cart_decisions")
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_tuples(scored, "probability")
    )


def test_events_after_cart_add_do_not_leak_into_conversion_probability(
    spark, awkward_dir
):
    def make_session_events(
        session_id: str, timeline: list[tuple[int, str]]
    ) -> list[dict]:
        fields = {
            "session_id": session_id,
            "user_id": session_id,
            "referrer_url": "https://ads.test/",
        }
        return [
            event(event_type, CUTOFF + timedelta(seconds=s), **fields)
            for s, event_type in timeline
        ]

    initial_events = [(0, "product_view"), (10, "add_to_cart")]
    later_events = [
        (10, "page_view"),
        (10, "product_view"),
        (10, "purchase"),
        (20, "add_to_cart"),
    ]
    paired_sessions = frame(
        spark,
        make_session_events("twin 1", initial_events)
        + make_session_events("twin 2", initial_events + later_events),
    )
    scored = score_carts(read_events(spark, awkward_dir).union(paired_sessions), CUTOFF)
    abandoned, converted = collect_tuples(
        scored.filter("session_id LIKE 'twin%'"), "bought", "probability"
    )
    assert (abandoned[0], converted[0]) == (False, True)
    assert abandoned[1] == converted[1]


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, large_dir):
    rows = np.array(
        collect_tuples(
            segment_users(read_events(spark, large_dir)), *FEATURE_COLUMNS, "segment"
        )
    )
    log_features = np.log1p(np.maximum(rows[:, :-1], 0))
    segments = rows[:, -1].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("seed", [2, 3])
def test_crawler_outlier_does_not_form_its_own_segment(spark, data_root, seed):
    users = segment_users(read_events(spark, str(data_root / "sf0.01")), seed=seed)
    sizes = Counter(collect_tuples(users, "segment"))
    assert len(sizes) == 4
    assert min(sizes.values()) >= 0.01 * sizes.total()


def test_assigns_segment_to_all_edge_case_users(spark, awkward_dir):
    users = segment_users(read_events(spark, awkward_dir))
    assert_matches_sql(
        users.drop("segment"), awkward_dir, reference_sql("user_figures")
    )
    assert set(collect_tuples(users, "segment")) <= {(0,), (1,), (2,), (3,)}


def test_users_with_identical_features_share_one_segment(spark):
    events = frame(spark, [event("page_view", None, user_id=user) for user in "abc"])
    assert collect_tuples(segment_users(events), "segment") == [(0,)] * 3


def split_products_by_user(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's products into train (before the cutoff) and test (at or after) sets."""
    train, test = defaultdict(set), defaultdict(set)
    for row in stored_rows(data_dir, "raw_events"):
        user = row["user_id"]
        product = row["product_id"]
        event_time = row["event_timestamp"]
        is_interaction = row["event_type"] in (
            "product_view",
            "add_to_cart",
            "purchase",
        )
        if is_interaction and None not in (user, product, event_time):
            (train if event_time < CUTOFF else test)[user].add(product)
    return train, test


def get_recommendations_by_user(
    spark, data_dir: str, size: int
) -> dict[str, list[tuple]]:
    recs_by_user = defaultdict(list)
    for user, *rest in collect_tuples(
        recommendations.recommend(read_events(spark, data_dir), CUTOFF, size)
    ):
        recs_by_user[user].append(tuple(rest))
    return recs_by_user


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    train, test = split_products_by_user(large_dir)
    user_counts = Counter(
        product for seen_products in train.values() for product in seen_products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    recs_by_user = get_recommendations_by_user(spark, large_dir, size=10)

    hits = baseline_hits = 0
    for user in train.keys() & test.keys():
        hits += any(product in test[user] for _, product, _ in recs_by_user[user])
        baseline_recs = [product for product in popular if product not in train[user]][
            :10
        ]
        baseline_hits += any(product in test[user] for product in baseline_recs)
    assert hits > baseline_hits


def test_recommendations_are_exact_top_k_of_unseen_products(
    spark, awkward_dir, eager_splitting, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 7)
    train, _ = split_products_by_user(awkward_dir)
    products = set().union(*train.values())
    top_recs, all_recs = (
        get_recommendations_by_user(spark, awkward_dir, n) for n in (10, len(products))
    )
    assert top_recs.keys() <= train.keys()
    for user, seen_products in train.items():
        ranked = all_recs[user]
        assert sorted(product for _, product, _ in ranked) == sorted(
            products - seen_products
        )
        assert ranked == sorted(ranked, key=lambda row: (-row[2], row[1]))
        assert top_recs[user] == ranked[:10]


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    events = read_events(spark, large_dir)
    (historical_mean,) = (
        hourly_revenue(events, CUTOFF - timedelta(days=35), CUTOFF)
        .agg(F.avg("revenue"))
        .first()
    )
    hourly_rows = collect_tuples(
        forecast_revenue(events, CUTOFF), "actual_revenue", "forecast_revenue"
    )
    actual, forecast = np.array(hourly_rows).T
    assert np.abs(actual - forecast).mean() < np.abs(actual - historical_mean).mean()


def test_forecast_covers_every_hour_without_data_leakage(spark, data_dir):
    events = read_events(spark, data_dir)
    train_events = events.filter(F.col("event_timestamp") < timestamp_literal(CUTOFF))
    full_forecast, train_only_forecast = (
        dict(
            collect_tuples(
                forecast_revenue(df, CUTOFF), "hour_start", "forecast_revenue"
            )
        )
        for df in (events, train_events)
    )
    assert list(full_forecast) == [
        CUTOFF + timedelta(hours=hour) for hour in range(7 * 24)
    ]
    assert all(0 <= value < math.inf for value in full_forecast.values())
    assert full_forecast == pytest.approx(train_only_forecast)


def test_forecast_trains_on_full_sales_history(spark):
    event_times = (CUTOFF - timedelta(days=days, hours=1) for days in (40, 20_000))
    sales = frame(
        spark,
        [event("purchase", event_time, total_amount=6.0) for event_time in event_times],
    )
    hourly_rows = collect_tuples(
        forecast_revenue(sales, CUTOFF, horizon_days=1),
        "hour_start",
        "forecast_revenue",
    )
    assert [forecast for _, forecast in hourly_rows] == [0.0] * 23 + [6.0]


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    events = read_events(spark, awkward_dir)
    for module in (conversion, segmentation):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    for fit in (lambda: score_carts(events, CUTOFF), lambda: segment_users(events)):
        with pytest.raises(RuntimeError, match="did not converge"):
            fit()


def test_recommends_weak_associations_of_hot_product_with_linear_candidate_count(
    spark, monkeypatch
):
    def make_views(user: str, *products: str) -> list[dict]:
        event_time = CUTOFF - timedelta(days=1)
        return [
            event("product_view", event_time, user_id=user, product_id=p)
            for p in products
        ]

    rows = [
        row
        for n in range(200)
        for row in make_views(f"mover {n}", "hot", f"next {n:03}")
    ]
    rows += (
        make_views("asker", "hot")
        + make_views("a", "popular")
        + make_views("b", "popular")
    )
    candidate_dfs = []
    generate_candidates = recommendations._associated_offers
    monkeypatch.setattr(
        recommendations,
        "_associated_offers",
        lambda *args: candidate_dfs.append(generate_candidates(*args))
        or candidate_dfs[0],
    )
    recs = recommendations.recommend(frame(spark, rows), CUTOFF, size=2)
    target_user_recs = recs.filter("user_id = 'asker'")
    assert collect_tuples(target_user_recs, "product_id") == [
        ("next 000",),
        ("next 001",),
    ]
    assert candidate_dfs[0].count() < 3 * len(rows)
