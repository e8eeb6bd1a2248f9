"""Tests for the event wire format. The malformed messages are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from clickledger.events.codec import decode_events, encode_events, write_replay
from clickledger.schemas import (
    COMMON_FIELDS,
    EVENT_FIELDS,
    EVENT_MESSAGES,
    FIELDS_BY_TYPE,
)
from clickledger.sources.files import read_events
from tests.support import (
    timestamp_at,
    collect_dicts,
    event,
    frame,
    get_physical_plan,
    stored_rows,
)


def decode(spark, payloads: list[str | None]) -> list[dict]:
    messages_df = frame(
        spark, [{"payload": payload} for payload in payloads], EVENT_MESSAGES
    )
    return sorted(
        collect_dicts(decode_events(messages_df)), key=lambda row: row["log_offset"]
    )


def test_decodes_only_single_json_objects(spark):
    valid_payloads = ["{}", ' \n{"user_id": "u"}\t', '{"other": {"user_id": [1, {}]}}']
    invalid_payloads = [
        None,
        "",
        " ",
        "ping",
        "7",
        "null",
        '"text"',
        "[]",
        "[{}]",
        '{"user_id": "u"',
    ]
    invalid_payloads += [
        "{} {}",
        "{},{}",
        "{}}",
        "{} x",
        "{'user_id': 'u'}",
        '{"price": NaN}',
        '{"a": 1,}',
    ]
    invalid_payloads += ["{},null]", "{},{}] x", '{},{"_end": ""}]']
    invalid_payloads += ['{"user_id": 01}', '{"user_id": 1.}', '{"user_id": 1.5.2}']
    decoded = decode(spark, valid_payloads + invalid_payloads)
    assert [(row["log_offset"], row["user_id"]) for row in decoded] == [
        (0, None),
        (1, "u"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "quantity",
            {"3": 3, '"3"': 3, "-2": -2, "2.0": 2, "1e2": 100}
            | dict.fromkeys(
                ["1.5", '"1.5"', "2147483648", '""', "true", "[1]", "null"]
            ),
        ),
        (
            "price",
            {"2.5": 2.5, '"2.5"': 2.5, "7": 7.0, "-1E-2": -0.01}
            | dict.fromkeys(
                ['"n/a"', '"12,50"', '""', '"NaN"', '"5d"', '{"value": 1}']
            ),
        ),
        (
            "product_name",
            {'" Mug "': " Mug ", '""': "", r'"caf\u00e9\t\""': 'café\t"', "null": None}
            | {"42": "42", "9" * 25: "9" * 25, "2.25": "2.25", "true": "true"}
            | {
                number: number
                for number in ("1.50", "12345678.5", "0.0001", "-0", "1E+2", "1e999")
            }
            | {r'"\"product_name\": 1.50"': '"product_name": 1.50'},
        ),
        (
            "event_timestamp",
            {
                '"2025-04-01T12:00:00"': timestamp_at(0),
                '"2025-04-01T12:00:00.5"': timestamp_at(0.5),
                '"2025-04-01T12:00:00.999999999"': timestamp_at(0.999),
                '"1969-12-31T23:59:59.9999"': datetime(
                    1969, 12, 31, 23, 59, 59, 999_000, UTC
                ),
            }
            | dict.fromkeys(
                ['"2025-04-01"', '"2025-04-01 12:00:00"', '"2025-04-01T12:00:00Z"']
            )
            | dict.fromkeys(
                ['"2025-02-30T12:00:00"', '"2025-04-01T24:00:01"', "1743508800"]
            ),
        ),
    ],
)
def test_casts_field_without_affecting_other_columns(spark, field, readings):
    decoded = decode(
        spark, [f'{{"{field}": {raw_value}, "user_id": "u"}}' for raw_value in readings]
    )
    assert dict(zip(readings, (row[field] for row in decoded), strict=True)) == readings
    assert {row["user_id"] for row in decoded} == {"u"}


def test_field_names_are_case_sensitive_and_duplicate_keys_use_last_value(spark):
    (row,) = decode(spark, ['{"User_ID": "a", "os": "first", "\\u006fs": "last"}'])
    assert (row["user_id"], row["os"]) == (None, "last")


def test_filtering_decoded_events_parses_json_once(spark):
    events_df = decode_events(
        frame(spark, [{"payload": "{}"}], EVENT_MESSAGES).repartition(2)
    )
    assert (
        get_physical_plan(events_df.filter("price > 1 AND user_id <> ''")).count(
            "from_json"
        )
        == 1
    )


def test_round_trip_preserves_fields_for_each_event_type(spark, data_dir):
    encoded_df = encode_events(read_events(spark, data_dir))
    messages = {row["log_offset"]: row for row in collect_dicts(encoded_df)}
    decoded = {
        row["log_offset"]: row for row in collect_dicts(decode_events(encoded_df))
    }
    for original in stored_rows(data_dir, "raw_events"):
        offset, type_fields = original["log_offset"], FIELDS_BY_TYPE.get(
            original["event_type"]
        )
        fields = COMMON_FIELDS + type_fields if type_fields else tuple(EVENT_FIELDS)
        assert tuple(json.loads(messages[offset]["payload"])) == fields
        assert messages[offset]["field_count"] == len(fields)
        assert all(decoded[offset][name] == original[name] for name in fields)


def test_replay_writes_one_message_per_line(spark, tmp_path):
    names = ["two\nlines", "\r\x00\u2028\U0001f600"]
    events_df = frame(
        spark,
        [
            event("product_view", timestamp_at(0.12), product_name=name)
            for name in names
        ],
    )
    write_replay(encode_events(events_df), str(tmp_path / "replay"))

    content = b"".join(
        file.read_bytes() for file in (tmp_path / "replay").glob("part-*")
    )
    messages = [json.loads(line) for line in content.splitlines()]
    assert sorted(message["product_name"] for message in messages) == sorted(names)
    assert {message["event_timestamp"] for message in messages} == {
        "2025-04-01T12:00:00.120000"
    }
