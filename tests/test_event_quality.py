"""Tests for event validation rules and delivery audits. The invalid events are synthetic."""

import math

from clickledger.events import delivery, validation
from clickledger.schemas import EVENT_MESSAGES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    event,
    frame,
    message,
    collect_tuples,
)

BLANK_REQUIRED_FIELDS = dict.fromkeys(
    ["event_id", "user_id", "session_id", "device_type", "os", "browser", "location"],
    "",
)
PRODUCT_FIELDS = {
    "product_id": "p",
    "product_name": "Mug",
    "product_category": "Home",
    "price": -1.0,
}


def test_validates_required_fields_per_event_type(spark):
    rows = [
        event("page_view", timestamp_at(), **BLANK_REQUIRED_FIELDS, page_url="/"),
        event(
            "product_view",
            timestamp_at(),
            **BLANK_REQUIRED_FIELDS,
            **PRODUCT_FIELDS,
            order_id="stray",
        ),
        event("page_view", None, **BLANK_REQUIRED_FIELDS),
        event(
            "purchase",
            timestamp_at(),
            **BLANK_REQUIRED_FIELDS,
            **PRODUCT_FIELDS,
            quantity=0,
        ),
        event("Purchase", timestamp_at(), **BLANK_REQUIRED_FIELDS),
        event(None, timestamp_at(), **BLANK_REQUIRED_FIELDS),
    ]
    violations_df = validation.validate_events(frame(spark, rows))
    assert collect_tuples(violations_df, "log_offset", "field_name", "problem") == [
        (2, "event_timestamp", "missing"),
        (2, "page_url", "missing"),
        (3, "order_id", "missing"),
        (3, "total_amount", "missing"),
        (4, "event_type", "unknown_type"),
        (5, "event_type", "missing"),
    ]


def test_classifies_messages_by_first_matching_outcome(spark):
    rows = [
        {"payload": "ping"},
        {"payload": "{}"},
        message(
            "add_to_cart",
            timestamp_at(),
            **BLANK_REQUIRED_FIELDS,
            **PRODUCT_FIELDS,
            quantity=1.5,
        ),
        message(
            "add_to_cart",
            timestamp_at(),
            **BLANK_REQUIRED_FIELDS,
            **PRODUCT_FIELDS,
            quantity="2",
        ),
    ]
    classified_df = validation.classify_messages(frame(spark, rows, EVENT_MESSAGES))
    assert collect_tuples(classified_df, "log_offset", "outcome", "event_date") == [
        (0, "unparseable", None),
        (1, "untimed", None),
        (2, "invalid", timestamp_at().date()),
        (3, "accepted", timestamp_at().date()),
    ]


def test_amount_check_uses_half_cent_tolerance(spark):
    prices_and_totals = [
        (0.1, 0.3),
        (0.1, 0.304),
        (0.1, 0.31),
        (math.nan, 1.0),
        (0.1, math.inf),
    ]
    rows = [
        event("purchase", timestamp_at(), price=price, quantity=3, total_amount=total)
        for price, total in prices_and_totals
    ]
    mismatches_df = validation.purchase_amount_check(frame(spark, rows))
    assert collect_tuples(mismatches_df, "log_offset", "expected_amount") == [(2, 0.3)]


def test_schema_drift_reports_raw_json_types(spark):
    payload = r'{"price": 1, "price": "1", "a\"b": [{"c": 1}], "": {}, "os": null, "s": false}'
    drift_df = validation.message_field_drift(
        frame(spark, [{"payload": payload}], EVENT_MESSAGES)
    )
    assert collect_tuples(drift_df, "field_name", "json_kind", "declared") == [
        ("", "object", False),
        ('a"b', "array", False),
        ("os", "null", True),
        ("price", "string", True),
        ("s", "boolean", False),
    ]


def test_event_is_late_once_partition_watermark_closes_its_window(spark):
    rows = [
        event("page_view", timestamp_at(64.998)),
        event("page_view", timestamp_at(10)),
        event("page_view", timestamp_at(64.999)),
        event("page_view", timestamp_at(20)),
        event("page_view", timestamp_at(30), source_partition=1),
    ]
    late_df = delivery.late_event_audit(frame(spark, rows))
    assert collect_tuples(late_df, "log_offset", "watermark_time", "behind_ms") == [
        (3, timestamp_at(59.999), 39_999)
    ]


def test_non_finite_first_amount_does_not_affect_redelivered_revenue(spark):
    amounts_by_product = {
        "a": [math.nan, 5.0],
        "b": [math.inf, math.inf],
        "c": [1.0, math.inf, -math.inf],
    }
    rows = [
        event(
            "purchase",
            timestamp_at(),
            event_id="e",
            product_id=product_id,
            total_amount=amount,
        )
        for product_id, amounts in amounts_by_product.items()
        for amount in amounts
    ]
    impact = collect_tuples(
        delivery.redelivery_impact(frame(spark, rows)), "product_id", "repeat_revenue"
    )
    assert_same_rows(impact, [("a", 5.0), ("b", math.inf), ("c", math.nan)])
