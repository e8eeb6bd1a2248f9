"""Tests for the product, session and active user metrics on handcrafted events."""

from clickledger.metrics.active_users import active_users
from clickledger.metrics.products import product_analytics, product_changelog
from clickledger.metrics.sessions import (
    session_analytics,
    session_by_id,
    session_key_conflicts,
)
from clickledger.schemas import PRODUCTS
from clickledger.serving.versions import latest_versions
from clickledger.sources.files import read_events
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    frame,
    get_physical_plan,
    collect_tuples,
)

IDS = {"product_id": "p", "session_id": "s", "user_id": "u"}


def test_redelivered_events_are_deduplicated_only_in_product_counts(spark):
    unique_rows = [
        event("purchase", timestamp_at(), event_id="e1", total_amount=10.0, **IDS),
        event("product_view", timestamp_at(), event_id="e2", **IDS),
    ]
    events = frame(spark, unique_rows * 2)
    products = product_analytics(events)
    sessions = session_analytics(events)
    assert collect_tuples(
        products, "view_count", "cart_adds", "purchases", "revenue"
    ) == [(1, 0, 1, 20.0)]
    assert collect_tuples(sessions, "product_views", "purchases", "total_spent") == [
        (2, 2, 20.0)
    ]


def test_revenue_is_null_only_when_all_events_are_purchases_with_null_amount(spark):
    rows = [event("purchase", timestamp_at(), product_id=product) for product in "ab"]
    products = product_analytics(
        frame(spark, [*rows, event("product_view", timestamp_at(), product_id="b")])
    )
    assert collect_tuples(products, "product_id", "revenue") == [
        ("a", None),
        ("b", 0.0),
    ]


def test_product_attributes_and_update_time_use_max_across_all_event_types(spark):
    rows = [
        event(
            "product_view",
            timestamp_at(0),
            product_name="Zed",
            product_category="A",
            **IDS
        ),
        event(
            "error", timestamp_at(9), product_name="Abe", product_category="B", **IDS
        ),
    ]
    products = product_analytics(frame(spark, rows))
    assert collect_tuples(
        products, "product_name", "product_category", "update_time"
    ) == [("Zed", "B", timestamp_at(9))]


def test_latest_changelog_version_matches_product_totals(spark, data_dir):
    events = read_events(spark, data_dir)
    latest = latest_versions(product_changelog(events), PRODUCTS).drop(
        "log_offset", "update_time"
    )
    assert_same_rows(
        collect_tuples(latest),
        collect_tuples(product_analytics(events).drop("update_time")),
    )


def test_product_totals_push_down_filter_prune_columns_and_avoid_expand(
    spark, data_root, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        product_analytics(read_events(spark, str(data_root / "sf0.001")))
    )
    assert "IsNotNull(product_id)" in plan
    assert "page_url" not in plan and "user_id" not in plan
    assert "Expand" not in plan


def test_session_key_conflict_resolves_to_latest_user(spark):
    rows = [
        event(
            "purchase", timestamp_at(5), session_id="s", user_id="zoe", total_amount=7.0
        ),
        event(
            "purchase", timestamp_at(9), session_id="s", user_id="al", total_amount=1.0
        ),
        event("page_view", timestamp_at(9), session_id="s"),
    ]
    events = frame(spark, rows)
    assert session_analytics(events).count() == 3
    assert collect_tuples(session_by_id(events), "user_id", "total_spent") == [
        ("al", 1.0)
    ]
    assert collect_tuples(session_key_conflicts(events)) == [("s", 3, "al", 1, 2, 7.0)]


def test_window_with_only_anonymous_events_has_zero_active_users(spark):
    rows = [
        event("page_view", timestamp_at(59.999)),
        event("page_view", timestamp_at(60), user_id=""),
        event("page_view", timestamp_at(61), user_id=""),
        event("page_view", None, user_id="untimed"),
    ]
    assert collect_tuples(active_users(frame(spark, rows))) == [
        (timestamp_at(0), timestamp_at(60), 0),
        (timestamp_at(60), timestamp_at(120), 1),
    ]
