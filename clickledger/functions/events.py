"""Column expressions for event data."""

import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.schemas import PURCHASE


def has(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def is_type(*event_types: str) -> Column:
    """Return true where ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def count_type(event_type: str) -> Column:
    """Count rows of the given event type, including redeliveries."""
    return F.count_if(is_type(event_type))


def revenue_amount() -> Column:
    """Return the nullable ``total_amount`` for purchases and 0 for all other events."""
    return F.when(is_type(PURCHASE), F.col("total_amount")).otherwise(0.0)


def normalize_page_url(url: Column | str) -> Column:
    """Strip the query string and fragment from ``url``, returning null if the result is empty."""
    return F.nullif(
        F.substring_index(F.substring_index(url, "?", 1), "#", 1), F.lit("")
    )


def extract_host(url: Column | str) -> Column:
    """Return the host of ``url`` with ASCII letters lowercased, or an empty string if absent."""
    host = F.regexp_extract(url, "://([^/:?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)
