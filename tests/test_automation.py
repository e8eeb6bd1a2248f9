"""Tests for bot detection using synthetic traffic."""

import pytest
from pyspark.sql import functions as F

from clickledger.analytics.automation import automated_actors, daily_human_traffic
from clickledger.functions.times import utc_date
from clickledger.sources.files import read_events
from tests.support import timestamp_at, event, frame, collect_tuples


@pytest.fixture
def traffic(spark):
    crawler_events = [
        event(
            event_type,
            timestamp_at(hours=hour),
            user_id="crawler",
            session_id="endless",
        )
        for hour in range(-12, 12)
        for event_type in ("page_view", "product_view")
    ]
    anonymous_burst = [
        event("page_view", timestamp_at(second), session_id="burst")
        for second in range(40)
    ]
    shopper_fields = {"user_id": "regular", "referrer_url": "https://shop.example/"}
    shopper_events = [
        event(
            event_type,
            timestamp_at(days=day, minutes=minute),
            session_id=f"day {day}",
            **shopper_fields,
        )
        for day in range(10)
        for minute, event_type in enumerate(
            ("page_view", "product_view", "add_to_cart", "purchase")
        )
    ]
    blank_events = [event(None, None, user_id="", session_id="")] * 50
    return frame(
        spark, crawler_events + anonymous_burst + shopper_events + blank_events
    )


def test_flags_bots_but_not_frequent_shoppers(traffic):
    assert collect_tuples(
        automated_actors(traffic), "actor_field", "actor_id", "signs"
    ) == [
        ("session_id", "burst", "never_shops,no_referrer,too_fast"),
        ("session_id", "endless", "never_shops,no_referrer,never_sleeps"),
        ("user_id", "crawler", "never_shops,no_referrer,never_sleeps"),
    ]


def test_human_traffic_excludes_flagged_actors(traffic, eager_splitting):
    first_day, *later_days = collect_tuples(daily_human_traffic(traffic))
    assert first_day == (timestamp_at().date(), 2, 1, 25, 1)
    assert [metrics for _, *metrics in later_days] == [[1, 1, 1, 1]] * 9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flags_only_user_with_long_running_session_in_sample_data(
    spark, data_root, scale
):
    events_df = read_events(spark, str(data_root / scale))
    by_session = events_df.filter("user_id <> '' AND session_id <> ''").groupBy(
        "user_id", "session_id"
    )
    active_days_df = by_session.agg(
        F.count_distinct(utc_date("event_timestamp")).alias("days")
    )
    crawlers = collect_tuples(active_days_df.filter("days > 30"), "user_id")
    assert len(crawlers) == 1
    assert (
        collect_tuples(
            automated_actors(events_df).filter("actor_field = 'user_id'"), "actor_id"
        )
        == crawlers
    )
