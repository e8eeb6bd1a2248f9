"""Validation rules for each event type, and data quality reports."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type
from clickledger.functions.json_text import explode_field_kinds, with_json_fields
from clickledger.functions.numbers import is_finite
from clickledger.functions.times import utc_date
from clickledger.schemas import (
    COMMON_FIELDS,
    EVENT_FIELDS,
    FIELDS_BY_TYPE,
    OPTIONAL_FIELDS,
    PURCHASE,
)

ACCEPTED = "accepted"
INVALID = "invalid"
AMOUNT_TOLERANCE = 0.005


def _build_validation_rules() -> list[tuple[str, str, Column]]:
    """Return (field, problem, violation condition) tuples. The conditions are never null."""
    rules = []
    for name in EVENT_FIELDS:
        if name in COMMON_FIELDS:
            rules.append((name, "missing", F.isnull(name)))
        elif name not in OPTIONAL_FIELDS:
            is_required = is_type(
                *(
                    event_type
                    for event_type, fields in FIELDS_BY_TYPE.items()
                    if name in fields
                )
            )
            rules.append(
                (name, "missing", F.isnull(name) & is_required.eqNullSafe(True))
            )
    rules.append(
        ("event_type", "unknown_type", is_type(*FIELDS_BY_TYPE).eqNullSafe(False))
    )
    return rules


def is_invalid() -> Column:
    """Return true if an event has an unknown type or is missing a required field."""
    return reduce(
        operator.or_, (is_violated for _, _, is_violated in _build_validation_rules())
    )


def violations() -> Column:
    """Return an array of ``field_name, problem`` structs, one per violated rule."""
    rule_results = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("field_name"), F.lit(problem).alias("problem")),
        )
        for name, problem, is_violated in _build_validation_rules()
    ]
    return F.array_compact(F.array(*rule_results))


def validate_events(events: DataFrame) -> DataFrame:
    """Return one row per event and field that fails validation."""
    return events.filter(is_invalid()).select(
        "log_offset", F.inline(violations()), "event_type"
    )


def daily_validity(events: DataFrame) -> DataFrame:
    """Compute total rows, invalid rows and the invalid share per arrival date and event type."""
    return (
        events.groupBy(utc_date("arrived_at").alias("arrival_date"), "event_type")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_if(is_invalid()).alias("invalid_rows"),
        )
        .withColumn("invalid_share", F.col("invalid_rows") / F.col("event_rows"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add typed fields, ``event_date`` and a validation ``outcome`` to every message.

    ``outcome`` is the first match among ``unparseable`` (not a single JSON object), ``untimed``
    (no valid event timestamp), ``invalid`` (violates a rule) and ``accepted``.
    """
    outcome = (
        F.when(~F.col("is_object"), "unparseable")
        .when(F.isnull("event_timestamp"), "untimed")
        .when(is_invalid(), INVALID)
        .otherwise(ACCEPTED)
    )
    return (
        with_json_fields(messages, "payload", EVENT_FIELDS)
        .withColumns({"outcome": outcome, "event_date": utc_date("event_timestamp")})
        .drop("is_object")
    )


def purchase_amount_check(events: DataFrame) -> DataFrame:
    """Return purchases whose total differs from price times quantity by at least half a cent."""
    expected_amount = F.bround(F.col("price") * F.col("quantity"), 2)
    return (
        events.filter(
            is_type(PURCHASE) & is_finite("price") & is_finite("total_amount")
        )
        .withColumn("expected_amount", expected_amount)
        .select(
            "log_offset", "order_id", "product_id", "total_amount", "expected_amount"
        )
        .filter(
            F.abs(F.col("total_amount") - F.col("expected_amount")) >= AMOUNT_TOLERANCE
        )
    )


def message_field_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level field and JSON type to detect schema drift.

    This exposes the undeclared fields and type changes that lenient decoding hides.
    """
    payloads = messages.select(utc_date("arrived_at").alias("arrival_date"), "payload")
    return (
        explode_field_kinds(payloads, "payload")
        .groupBy("arrival_date", "field_name", "json_kind")
        .agg(F.count("*").alias("messages"))
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )
