"""Default shop host and reporting dates for the plans."""

from datetime import UTC, date, datetime

from clickledger.serving.ranges import TimeRange

SHOP_HOST = "shop.example"

NOW = datetime(2025, 4, 14, tzinfo=UTC)

# Start of the last week. Models train on earlier data, and incremental loads are split here.
CUTOFF = datetime(2025, 4, 7, tzinfo=UTC)

LAST_7_DAYS = TimeRange.preset("last_7d", NOW)
LAST_30_DAYS = TimeRange.preset("last_30d", NOW)
CUSTOM_DATES = (date(2025, 3, 24), date(2025, 4, 6))
