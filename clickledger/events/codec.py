"""Conversion between JSON event messages and typed event rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import has, is_type
from clickledger.functions.json_text import to_json_object, with_json_fields
from clickledger.schemas import COMMON_FIELDS, EVENT_FIELDS, FIELDS_BY_TYPE

# Timestamp format used by producers: UTC with microsecond precision and no zone suffix.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def decode_events(
    messages: DataFrame, fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Replace ``payload`` with typed ``fields``, dropping rows that are not a single JSON object.

    Missing or uncastable fields become null. Unknown event types and redeliveries are kept.
    """
    decoded = with_json_fields(
        messages, "payload", {name: EVENT_FIELDS[name] for name in fields}
    )
    return decoded.filter("is_object").drop("is_object", "payload")


def decode_timestamped_events(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Decode only ``event_timestamp`` and ``fields``, dropping events without a valid timestamp."""
    events = decode_events(messages.select("payload"), ["event_timestamp", *fields])
    return events.filter(has("event_timestamp"))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON ``payload`` in the producer format, with its ``field_count``.

    Known event types use the fields defined for that type. Unknown types include all fields so
    that replay is lossless.
    """

    def build_payload(fields: tuple[str, ...]) -> Column:
        return to_json_object(fields, EVENT_TIME_FORMAT)

    layouts = [
        (is_type(event_type), COMMON_FIELDS + fields)
        for event_type, fields in FIELDS_BY_TYPE.items()
    ]
    layouts.append((F.lit(True), tuple(EVENT_FIELDS)))
    payload = F.coalesce(
        *(F.when(condition, build_payload(fields)) for condition, fields in layouts)
    )
    field_count = F.coalesce(
        *(F.when(condition, len(fields)) for condition, fields in layouts)
    )
    return events.select(
        "log_offset", payload.alias("payload"), field_count.alias("field_count")
    )


def write_replay(encoded_events: DataFrame, path: str) -> None:
    """Write encoded events to a new directory at ``path``, one UTF-8 message per line."""
    encoded_events.select("payload").write.text(path)


def events_basic(events: DataFrame) -> DataFrame:
    """Select the nine fields common to all event types."""
    return events.select(*COMMON_FIELDS)
