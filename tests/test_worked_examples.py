"""Test reports on small inputs against expected results calculated by hand, without any SQL."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

import pytest

from clickledger.functions.times import epoch_ms
from clickledger.plans import all_plans
from clickledger.plans.defaults import LAST_7_DAYS, LAST_30_DAYS, NOW
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_checks_concurrently,
    event,
    collect_tuples,
    write_tables,
)

DAY = timestamp_at().date()
NEXT_DAY = DAY + timedelta(days=1)


@dataclass(frozen=True)
class WorkedExample:
    """Input ``tables`` and the ``expected`` output rows after applying the SQL filter ``shown``."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    shown: str = "true"


def version(
    product,
    counts=(0, 0, 0),
    revenue=None,
    time_ms=epoch_ms(timestamp_at()),
    category=None,
):
    counters = dict(zip(("view_count", "cart_adds", "purchases"), counts))
    attributes = {"product_id": product, "product_category": category}
    return {**attributes, **counters, "revenue": revenue, "update_time": time_ms}


def session(session_id, start_ms, end_ms, user_id=None):
    counters = dict.fromkeys(
        ("page_views", "product_views", "cart_adds", "purchases"), 1
    )
    timestamps = {"session_start": start_ms, "session_end": end_ms}
    return {"session_id": session_id, "user_id": user_id, **timestamps, **counters}


def make_purchase(event_time, amount, **fields):
    return event("purchase", event_time, total_amount=amount, **fields)


def make_user_page_view(user_id, event_time, **fields):
    return event("page_view", event_time, user_id=user_id, **fields)


def make_session_event(
    event_type, offset_seconds, session_id="s", product="p", **fields
):
    return event(
        event_type,
        timestamp_at(offset_seconds),
        session_id=session_id,
        product_id=product,
        **fields,
    )


def make_session_page_view(url, offset_seconds, session_id="s", **fields):
    return event(
        "page_view",
        timestamp_at(offset_seconds),
        page_url=url,
        session_id=session_id,
        **fields,
    )


def update(offset, lag_seconds, payload='{"update_time": "2025-04-01 12:00:00"}'):
    metadata = {"log_offset": offset, "arrived_at": timestamp_at(lag_seconds)}
    return {
        **metadata,
        "topic": "product_analytics",
        "message_key": "k",
        "payload": payload,
    }


# The third row closes the 12:00 one-minute window in partition 0; it never closes in partition 1.
OUT_OF_ORDER_EVENTS = [
    make_user_page_view("a", timestamp_at(64.998)),
    make_user_page_view("a", timestamp_at(1)),
    make_user_page_view("b", timestamp_at(64.999)),
    make_user_page_view("a", timestamp_at(2)),
    make_user_page_view("late", timestamp_at(3)),
    make_user_page_view(None, timestamp_at(4)),
    make_user_page_view("elsewhere", timestamp_at(5), source_partition=1),
]
BLANK_REQUIRED_FIELDS = dict.fromkeys(
    ("event_id", "user_id", "session_id", "device_type", "os", "browser", "location"),
    "",
)

EXAMPLES = {
    "conversion_funnel": WorkedExample(
        {
            "product_versions": [
                version("a", (9, 9, 9)),
                version("a", (4, 0, 6), time_ms=LAST_30_DAYS.start_ms),
                version("b", (7, 7, 7), time_ms=LAST_30_DAYS.end_ms + 1),
            ]
        },
        [
            (1, "views", 4, None, 100.0),
            (2, "cart_adds", 0, 0.0, 0.0),
            (3, "purchases", 6, None, 150.0),
        ],
    ),
    "revenue_by_category": WorkedExample(
        {
            "product_versions": [
                version("a", (0, 0, 1), 99.0, category="left"),
                version("a", (0, 0, 2), 10.0),
                version("b", (0, 0, 3), 10.0, category="toys"),
                version("c", (0, 0, 1), None, category="toys"),
                version("d", (0, 0, 1), 30.0, category="Toys"),
            ]
        },
        [
            ("Toys", 30.0, 1, 50.0, 60.0, 1),
            ("toys", 10.0, 4, 50.0, 20.0, 2),
            (None, 10.0, 2, 50.0, 20.0, 3),
        ],
    ),
    "sessions_in_range": WorkedExample(
        {
            "session_versions": [
                session("moved out", LAST_7_DAYS.start_ms, None),
                session("moved out", LAST_7_DAYS.start_ms - 1, None),
                session("first", LAST_7_DAYS.start_ms, LAST_7_DAYS.start_ms + 5, "u"),
                session("last", LAST_7_DAYS.end_ms, None),
            ]
        },
        [
            (
                "first",
                "u",
                LAST_7_DAYS.start_ms,
                LAST_7_DAYS.start_ms + 5,
                1,
                1,
                1,
                1,
                None,
                5,
            ),
            ("last", None, LAST_7_DAYS.end_ms, None, 1, 1, 1, 1, None, None),
        ],
    ),
    "revenue_per_minute": WorkedExample(
        {
            "raw_events": [
                *[make_purchase(timestamp_at(59.999), 5.0, event_id="e")] * 2,
                make_purchase(timestamp_at(60), None),
                make_purchase(timestamp_at(600), -4.0, event_id="refund"),
                make_purchase(None, 100.0),
            ]
        },
        [
            (timestamp_at(0), 1, 10.0, 10.0),
            (timestamp_at(60), 0, 0.0, 10.0),
            (timestamp_at(600), 1, -4.0, 6.0),
        ],
    ),
    "peak_active_users": WorkedExample(
        {
            "raw_events": [
                *(
                    make_user_page_view(user_id, timestamp_at(second))
                    for user_id in "aab"
                    for second in (60, 120)
                ),
                make_user_page_view(None, timestamp_at(0)),
                make_user_page_view("a", timestamp_at(180)),
                *(
                    make_user_page_view("a", NOW + timedelta(seconds=second))
                    for second in (59, 60)
                ),
            ]
        },
        [(DAY, 4, 2, timestamp_at(60), 1.25), (NOW.date(), 1, 1, NOW, 1.0)],
    ),
    "active_users_late_loss": WorkedExample(
        {"raw_events": OUT_OF_ORDER_EVENTS},
        [(timestamp_at(0), 3, 2, 3), (timestamp_at(60), 2, 2, 0)],
    ),
    "watermark_tradeoff": WorkedExample(
        {"raw_events": OUT_OF_ORDER_EVENTS},
        [(0, 4, 4 / 7, 2, 2 / 5), (5, 3, 3 / 7, 1, 1 / 5), (30, 0, 0.0, 0, 0.0)],
        shown="delay_seconds <= 30",
    ),
    "daily_event_validity": WorkedExample(
        {
            "raw_events": [
                event(
                    "page_view", timestamp_at(), page_url="/", **BLANK_REQUIRED_FIELDS
                ),
                event("page_view", timestamp_at(), **BLANK_REQUIRED_FIELDS),
                event(
                    "Purchase",
                    timestamp_at(),
                    arrived_at=timestamp_at(hours=12),
                    **BLANK_REQUIRED_FIELDS,
                ),
            ]
        },
        [(DAY, "page_view", 2, 1, 0.5), (NEXT_DAY, "Purchase", 1, 1, 1.0)],
    ),
    "stale_products": WorkedExample(
        {
            "product_versions": [
                *(version("counters", (views, 0, 0)) for views in (1, 3, 1)),
                *(version("revenue", revenue=revenue) for revenue in (5.0, 10.0, 5.0)),
                *(version("time", time_ms=time_ms) for time_ms in (1, 2, 1)),
                *(version("refunded", revenue=revenue) for revenue in (5.0, 0.0, 0.0)),
            ]
        },
        [
            ("counters", 2, 1, 2, 0, 0, 0.0),
            ("revenue", 5, 4, 0, 0, 0, 5.0),
            ("time", 8, 7, 0, 0, 0, 0.0),
        ],
    ),
    "update_freshness": WorkedExample(
        {
            "result_messages": [
                *(
                    update(offset, lag)
                    for offset, lag in [(1, 1), (2, 30), (3, 89), (3, 89)]
                ),
                update(4, 9, payload=None),
            ]
        },
        [("product_analytics", DAY, 3, 1, 40_000.0, 30_000, 89_000, 89_000)],
    ),
    "changelog_overcount": WorkedExample(
        {
            "product_versions": [
                version("a", (1, 0, 0), 2.0),
                *[version("a", (2, 0, 0), 4.0) | {"log_offset": 1}] * 2,
                version("b", (1, 0, 0), 3.0),
                version("b", (1, 0, 0), None),
            ]
        },
        [("a", 3, 5, 2, 10.0, 4.0, 2.5), ("b", 2, 2, 1, 3.0, 0.0, None)],
    ),
    "daily_product_activity": WorkedExample(
        {
            "product_versions": [
                version("a", (9, 9, 9), 9.0),
                version("a", (5, 2, 1), 7.5),
                version("a", (8, 1, 1), None, epoch_ms(timestamp_at(days=3))),
                version("a", (99, 0, 0), time_ms=None),
            ]
        },
        [("a", DAY, 5, 2, 1, 7.5), ("a", date(2025, 4, 4), 3, -1, 0, -7.5)],
    ),
    "concurrent_sessions": WorkedExample(
        {
            "session_versions": [
                session(
                    "long", epoch_ms(timestamp_at(0)), epoch_ms(timestamp_at(days=1))
                ),
                session(
                    "short", epoch_ms(timestamp_at(120)), epoch_ms(timestamp_at(179))
                ),
                session(
                    "backwards", epoch_ms(timestamp_at(1)), epoch_ms(timestamp_at(0))
                ),
                session("open", epoch_ms(timestamp_at(0)), None),
            ]
        },
        [
            (timestamp_at(0), 1, 0, 1),
            (timestamp_at(120), 1, 1, 2),
            (timestamp_at(days=1), 0, 1, 1),
        ],
    ),
    "rolling_active_users": WorkedExample(
        {
            "raw_events": [
                make_user_page_view(u, timestamp_at(days=d))
                for u, d in [("a", 0), ("", 6), ("", 7), ("c", 30)]
            ]
        },
        [
            (DAY, 1, 1, 1, 1),
            (date(2025, 4, 7), 1, 2, 2, 1),
            (date(2025, 4, 8), 1, 1, 2, 0),
            (date(2025, 5, 1), 1, 1, 2, 1),
        ],
    ),
    "weekly_retention": WorkedExample(
        {
            "raw_events": [
                make_user_page_view("a", timestamp_at()),
                make_user_page_view("sunday night", timestamp_at(-1, days=5.5)),
                *[make_purchase(timestamp_at(days=12.5), 1.0, user_id="a")] * 2,
            ]
        },
        [(date(2025, 3, 31), 0, 2, 2, 0, 1.0), (date(2025, 3, 31), 2, 2, 1, 1, 0.5)],
    ),
    "user_lifetime_value": WorkedExample(
        {
            "raw_events": [
                make_purchase(
                    timestamp_at(),
                    5.0,
                    user_id="a",
                    order_id="o",
                    session_id="s",
                    product_category="b",
                ),
                make_purchase(
                    timestamp_at(1),
                    -2.0,
                    user_id="a",
                    order_id="o",
                    product_category="B",
                ),
                make_user_page_view(
                    "a",
                    timestamp_at(days=2),
                    order_id="not bought",
                    session_id="",
                    product_category="b",
                ),
                make_user_page_view("untimed", None),
            ]
        },
        [
            ("a", timestamp_at(), timestamp_at(days=2), 2, 2, 1, 3.0, "B"),
            ("untimed", None, None, 0, 0, 0, 0.0, None),
        ],
    ),
    "ordered_funnel": WorkedExample(
        {
            "raw_events": [
                make_session_event("purchase", 1.5),
                make_session_event("purchase", -1),
                make_session_event("add_to_cart", 0),
                make_session_event("product_view", 0),
                make_session_event("add_to_cart", 0, "carted first"),
                make_session_event("product_view", 1, "carted first"),
                make_session_event("purchase", 2, "carted first"),
                make_session_event("purchase", 0, product="never viewed"),
            ]
        },
        [("p", 2, 1, 1, 1.5)],
    ),
    "segment_funnel_cube": WorkedExample(
        {
            "raw_events": [
                make_purchase(None, 2.0, user_id="u", event_id="e", os=os)
                for os in ("x", None)
            ]
        },
        [
            ("all", None, None, None, None, 1, 0, 0, 1, 4.0),
            ("location", None, None, None, None, 1, 0, 0, 1, 4.0),
            ("os,browser", None, "x", None, None, 1, 0, 0, 1, 2.0),
            ("os,browser", None, None, None, None, 1, 0, 0, 1, 2.0),
        ],
        shown="grouped_by IN ('all', 'location', 'os,browser')",
    ),
    "daily_session_summary": WorkedExample(
        {
            "raw_events": [
                *(make_session_page_view("/", second, "bounce") for second in (0, 0)),
                *(make_session_page_view("/", second, "short") for second in (0, 1)),
                *(make_session_page_view("/", second, "medium") for second in (0, 2)),
                make_session_page_view("/", 0, "overnight"),
                make_purchase(timestamp_at(days=1), 3.0, session_id="overnight"),
            ]
        },
        [(DAY, 4, 1, 1, 3.0, 1_000, 86_400_000)],
    ),
    "referrer_attribution": WorkedExample(
        {
            "raw_events": [
                make_user_page_view(
                    "a", timestamp_at(), referrer_url="https://tied.test/"
                ),
                make_user_page_view(
                    "a", timestamp_at(), referrer_url="https://ADS.test:8080/?q"
                ),
                make_user_page_view(
                    "a", timestamp_at(1), referrer_url="https://shop.example/"
                ),
                make_user_page_view("a", timestamp_at(2), referrer_url="no scheme"),
                make_purchase(timestamp_at(), 1.0, user_id="a"),
                make_purchase(timestamp_at(days=7), 2.0, user_id="a"),
                make_purchase(timestamp_at(0.001, days=7), 4.0, user_id="a"),
                make_purchase(timestamp_at(), None),
            ]
        },
        [("ads.test", 2, 1, 3.0), (None, 2, 1, 4.0)],
    ),
    "page_engagement": WorkedExample(
        {
            "raw_events": [
                make_session_page_view("/a?x", 0, user_id="u", time_spent=1.0),
                make_session_page_view("/b", 0),
                *(
                    make_session_page_view("/a#y", 0, None, time_spent=seconds)
                    for seconds in (2.0, 4.0, 93.0)
                ),
                make_session_page_view("?only", 5),
            ]
        },
        [("/a", 4, 1, 25.0, 3.0, 1, 0), ("/b", 1, 0, None, None, 0, 1)],
    ),
    "page_transitions": WorkedExample(
        {
            "raw_events": [
                make_session_page_view(url, 0)
                for url in "h h?x g h g h a h b h c h d h e h f".split()
            ]
        },
        [
            ("h", 1, "g", 2, 0.25),
            *(
                ("h", rank, next_page, 1, 0.125)
                for rank, next_page in enumerate("abcd", 2)
            ),
        ],
        shown="page = 'h'",
    ),
    "revenue_anomalies": WorkedExample(
        {
            "raw_events": [
                make_purchase(timestamp_at(days=-7), 7.0),
                make_purchase(timestamp_at(3599), 15.0),
                make_purchase(timestamp_at(3600), 1.0),
            ]
        },
        [
            (timestamp_at(days=-7), 7.0, 0.0, 0.0, None, False),
            (timestamp_at(0), 15.0, 1.0, math.sqrt(7), 14 / math.sqrt(7), True),
            (timestamp_at(3600), 1.0, 0.0, 0.0, None, False),
        ],
        shown="revenue > 0",
    ),
    "daily_order_value": WorkedExample(
        {
            "raw_events": [
                make_purchase(
                    timestamp_at(), 10.0, order_id="a", event_id="e", quantity=2
                ),
                make_purchase(
                    timestamp_at(days=-1), 99.0, order_id="a", event_id="e", quantity=9
                ),
                make_purchase(timestamp_at(days=1), -4.0, order_id="a"),
                *[make_purchase(timestamp_at(), 1.0, order_id="b", quantity=1)] * 2,
                make_purchase(timestamp_at(), 50.0),
            ]
        },
        [(DAY, 2, 4, 4, 8.0, 4.0, 6.0)],
    ),
    "product_revenue_pareto": WorkedExample(
        {
            "raw_events": [
                make_purchase(None, amount, product_id=product)
                for product, amount in zip("bacxx", [2.0, 2.001, 6.0, 3.0, -3.0])
            ]
        },
        [("c", 6.0, 1, 6.0, 0.6), ("a", 2.0, 2, 8.0, 0.8), ("b", 2.0, 3, 10.0, 1.0)],
    ),
    "top_products_per_category": WorkedExample(
        {
            "raw_events": [
                *(
                    make_purchase(timestamp_at(), 1.0, product_id=product)
                    for product in "kjihgfedcba"
                ),
                make_purchase(
                    timestamp_at(),
                    None,
                    product_id="listed",
                    product_category="as sent",
                ),
            ],
            "product_catalog": [
                {"product_id": "listed", "product_name": "N", "product_category": "C"}
            ],
        },
        [
            (DAY, "C", 1, "listed", "N", 0.0),
            *(
                (DAY, None, rank, product, None, 1.0)
                for rank, product in enumerate("abcdefghij", 1)
            ),
        ],
    ),
    "catalog_coverage": WorkedExample(
        {
            "raw_events": [
                make_purchase(None, 2.0, product_id="both", product_name="mug"),
                make_purchase(None, None, product_id="both", product_category="any"),
                make_user_page_view("u", None, product_id="new", product_name="New"),
            ],
            "product_catalog": [
                {"product_id": p, "product_name": "Mug"} for p in ("both", "idle")
            ],
        },
        [
            ("both", "matched", "Mug", None, 2, 2.0, 1),
            ("idle", "unseen", "Mug", None, 0, 0.0, 0),
            ("new", "unlisted", None, None, 1, 0.0, 0),
        ],
    ),
    "price_history": WorkedExample(
        {
            "raw_events": [
                make_session_event("purchase", 1, price=5.0),
                make_session_event("product_view", 0, price=5.0),
                make_session_event("product_view", 1, price=None),
                make_session_event("add_to_cart", 2, price=0.0),
                make_session_event("product_view", 2, price=5.0),
            ]
        },
        [
            ("p", 1, 5.0, timestamp_at(0), timestamp_at(2), 1, 1),
            ("p", 2, 0.0, timestamp_at(2), timestamp_at(2), 0, 0),
            ("p", 3, 5.0, timestamp_at(2), None, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_checks(request, spark, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def check_example(name: str) -> None:
        example = EXAMPLES[name]
        result_df = all_plans()[name](
            spark, write_tables(input_dirs[name], **example.tables)
        )
        assert_same_rows(
            collect_tuples(result_df.filter(example.shown)), example.expected
        )

    return run_checks_concurrently(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_rows(example_checks, name):
    example_checks[name].result()
