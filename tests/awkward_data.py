"""Small synthetic test tables with many ties, boundary values and malformed values.

Ids and timestamps have low cardinality so that collisions are common, and each id column is
skewed so that one hot key holds a third of the rows. The malformed messages are also synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from clickledger.functions.times import epoch_ms
from clickledger.schemas import (
    EVENT_FIELDS,
    FIELDS_BY_TYPE,
    PRODUCTS,
    RESULTS,
    SESSIONS,
    TIMESTAMP,
)

# The Unix epoch, the boundaries of the preset date ranges, and the cutoff between loads.
_BASE_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC)
    for day in [(1970, 1, 1), (2025, 3, 15), (2025, 3, 24), (2025, 3, 31), (2025, 4, 7)]
    + [(2025, 4, 13), (2025, 4, 14)]
]
# Offsets around the day, minute, watermark delay and half-hour boundaries.
_SHIFTS_MS = [-90_000, -1, 0, 0, 1, 5000, 59_999, 60_000, 64_999, 65_000]
_SHIFTS_MS += [1_799_999, 1_800_000, 1_800_001, 1_805_000]

# U+FFFD sorts before the emoji by code point but after it in UTF-16.
_TEXTS = ["", " ", "null", "Mug", "mug", "caf\u00e9", "cafe\u0301", 'a"b\t\\']
_TEXTS += ["\ufffd", "\U0001f600"]
_PAGES = [
    f"https://shop.example/{path}" for path in ("", "a", "a?x=1", "b#top", *"cdef")
]
_EXTERNAL_REFERRERS = [
    "https://Ads.test:8443/r",
    "http://\u00c9cho.test?to=a://b",
    "unknown",
    "x:///",
    "",
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "  ",
    "ping",
    "null",
    "7",
    "[{}]",
    '{"event_id":"e1"',
    "{} {}",
    "{}}",
]


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[dict]]:
    """Generate rows for each standard table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    catalog = [
        {
            "product_id": product_id,
            "product_name": generator.text(),
            "product_category": generator.text(),
        }
        for product_id in ["", "never-seen", *(f"p{number}" for number in range(9))]
    ]
    return {
        "raw_events": generator.log([generator.event() for _ in range(size)]),
        "event_messages": generator.log(
            [{"payload": generator.event_message()} for _ in range(size)]
        ),
        "result_messages": generator.with_copies(
            [generator.update() for _ in range(size // 2)]
        ),
        "product_versions": generator.with_copies(
            [generator.version(PRODUCTS) for _ in range(size // 4)]
        ),
        "session_versions": generator.with_copies(
            [generator.version(SESSIONS) for _ in range(size // 4)]
        ),
        "product_catalog": catalog,
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def id(self, prefix, count):
        if self.random() < 1 / 3:
            return f"{prefix}0"
        return self.choice(
            ["", f"{prefix.upper()}0", *(f"{prefix}{n}" for n in range(1, count))]
        )

    def text(self):
        return self.maybe(self.choice(_TEXTS), 0.15)

    def time(self):
        return self.choice(_BASE_TIMESTAMPS) + timedelta(
            milliseconds=self.choice(_SHIFTS_MS)
        )

    def money(self):
        return self.maybe(self.choice([0.0, 10.0, 10.0, 20.0, 19.75, -10.0]), 0.15)

    def log(self, rows):
        offsets = self.sample(range(-100, 100 * len(rows)), len(rows))
        return [
            row
            | {
                "log_offset": offset,
                "source_partition": offset % 23,
                "arrived_at": self.time(),
            }
            for row, offset in zip(rows, offsets)
        ]

    def with_copies(self, rows):
        rows = self.log(rows)
        return rows + self.choices(rows, k=len(rows) // 5)

    def event(self):
        values = {
            "event_id": self.id("e", 400),
            "event_timestamp": self.time(),
            "event_type": self.choice([*FIELDS_BY_TYPE] * 4 + ["Purchase"]),
            "user_id": self.id("u", 25),
            "session_id": self.id("s", self.choice([10, 150])),
            "device_type": self.choice(["phone", "PHONE", ""]),
            "os": self.choice(["one", "two"]),
            "browser": self.choice(["one", "two"]),
            "location": self.text(),
            "page_url": self.choice([*_PAGES, "", "?only=query"]),
            "referrer_url": self.choice(_PAGES + _EXTERNAL_REFERRERS),
            "time_spent": self.choice([-1.0, 5.0, 5.0, 7.5, 300.0, 86_400.0]),
            "product_id": self.id("p", self.choice([6, 60])),
            "product_name": self.text(),
            "product_category": self.text(),
            "price": self.money(),
            "quantity": self.choice([-1, 0, 1, 1, 2]),
            "total_amount": self.money(),
            "order_id": self.id("o", 60),
        }
        return {name: self.maybe(values[name]) for name in EVENT_FIELDS}

    def result_row(self, result):
        def generate_value(name, data_type):
            if name.endswith("_id"):
                return (
                    self.id(name[0], 40)
                    if name in result.keys
                    else self.maybe(self.id("u", 9))
                )
            values_by_type = {
                "timestamp": self.maybe(self.time()),
                "string": self.text(),
                "double": self.money(),
                "bigint": self.choice([0, 1, 3, 16, 400]),
            }
            return values_by_type[data_type.simpleString()]

        return {
            name: generate_value(name, data_type)
            for name, data_type in result.columns.items()
        }

    def version(self, result):
        return {
            name: (
                epoch_ms(value)
                if value and result.columns[name] == TIMESTAMP
                else value
            )
            for name, value in self.result_row(result).items()
        }

    def event_message(self):
        return self.message(self.event(), "T")

    def update(self):
        result = self.choice(RESULTS)
        row = self.result_row(result)
        key = json.dumps({name: row[name] for name in result.keys}, default=str)
        return {
            "topic": self.choice([result.name] * 20 + ["", "Other/topic"]),
            "message_key": self.choice([key] * 20 + ["{}", "broken"]),
            "payload": self.maybe(self.message(row, " "), 0.2),
        }

    def message(self, row, separator):
        def serialize_with_noise(value):
            if isinstance(value, datetime):
                timestamp = value.replace(tzinfo=None) + timedelta(
                    microseconds=self.choice([0, 999])
                )
                return self.choice(
                    [timestamp.isoformat(separator)] * 20 + ["pending", "2025-04-01"]
                )
            if isinstance(value, int | float):
                return self.choice(
                    [value] * 12 + [str(value), "n/a", "12,50", "", {"value": 1}]
                )
            return value

        if self.random() < 0.08:
            return self.choice([*_NON_OBJECT_PAYLOADS, "{}"])
        fields = {
            name: serialize_with_noise(value)
            for name, value in row.items()
            if self.random() > 0.02
        }
        fields |= self.choice(
            [{}, {"extra": {"event_id": [1]}}, {"flag": True, "tags": []}]
        )
        return json.dumps(fields, ensure_ascii=self.random() < 0.5) + self.choice(
            ["", " \n"]
        )
