"""Preset and custom time ranges for the dashboard."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from clickledger.functions.times import epoch_ms, to_ms

# Lookback duration for each preset.
PRESETS = {
    "last_24h": timedelta(days=1),
    "last_7d": timedelta(days=7),
    "last_30d": timedelta(days=30),
}


@dataclass(frozen=True)
class TimeRange:
    """A named time range with inclusive bounds in epoch milliseconds."""

    name: str
    start_ms: int
    end_ms: int

    def __post_init__(self):
        if self.end_ms < self.start_ms:
            raise ValueError(f"the range {self.name!r} ends before it starts")

    @classmethod
    def preset(cls, name: str, now: datetime) -> "TimeRange":
        """Create the named range from ``PRESETS``, ending at ``now``."""
        if name not in PRESETS:
            raise ValueError(
                f"unknown preset {name!r}; choose from {', '.join(PRESETS)}"
            )
        return cls(name, epoch_ms(now) - to_ms(PRESETS[name]), epoch_ms(now))

    @classmethod
    def presets(cls, now: datetime) -> list["TimeRange"]:
        """Create a range for each entry in ``PRESETS``, ending at ``now``."""
        return [cls.preset(name, now) for name in PRESETS]

    @classmethod
    def custom(cls, start_date: date, end_date: date) -> "TimeRange":
        """Create a range covering full UTC days from ``start_date`` to ``end_date``, inclusive."""
        start = datetime.combine(start_date, time.min)
        end = datetime.combine(end_date, time.max)
        return cls("custom", epoch_ms(start), epoch_ms(end))

    def contains(self, timestamp_ms: Column) -> Column:
        """Check whether a timestamp in epoch milliseconds falls within the range."""
        return timestamp_ms.between(self.start_ms, self.end_ms)
