"""Time range, activity and spending per session.

Sessions are defined by the producer's ``session_id``, with no inactivity timeout. Totals are
aggregated per session and user but stored per session, so multiple users can conflict on one key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import revenue_amount, count_type, has
from clickledger.functions.numbers import sum_excluding
from clickledger.schemas import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE, SESSIONS

COUNTERS = {
    "page_views": PAGE_VIEW,
    "product_views": PRODUCT_VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
}

# A session's row comes from its primary user, the one with the latest event. The row count only
# breaks ties between two streaming versions of the same user's totals, in favour of the newer one.
_PRECEDENCE = ("session_end", "user_id", "event_rows")


def session_analytics(events: DataFrame) -> DataFrame:
    """Return totals per session and user, including null users and duplicate deliveries."""
    return _user_totals(events).drop("event_rows")


def session_by_id(events: DataFrame) -> DataFrame:
    """Return the totals of each session's last active user, breaking ties by highest user id."""
    return (
        _user_totals(events)
        .groupBy("session_id")
        .agg(
            _primary_user_totals("session_start", *COUNTERS, "total_spent").alias(
                "holder"
            )
        )
        .select("session_id", "holder.*")
        .select(*SESSIONS.columns)
    )


def session_key_conflicts(events: DataFrame) -> DataFrame:
    """Return multi-user sessions with the primary user and the others' excluded rows and spend."""
    primary_user = _primary_user_totals("total_spent")
    return (
        _user_totals(events)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("user_groups"),
            primary_user["user_id"].alias("kept_user_id"),
            primary_user["event_rows"].alias("kept_rows"),
            (F.sum("event_rows") - primary_user["event_rows"]).alias("hidden_rows"),
            sum_excluding(F.col("total_spent"), primary_user["total_spent"]).alias(
                "hidden_spent"
            ),
        )
        .filter("user_groups > 1")
    )


def _user_totals(events: DataFrame) -> DataFrame:
    return (
        events.filter(has("session_id"))
        .groupBy("session_id", "user_id")
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            *(
                count_type(event_type).alias(name)
                for name, event_type in COUNTERS.items()
            ),
            F.sum(revenue_amount()).alias("total_spent"),
            F.count("*").alias("event_rows"),
        )
    )


def _primary_user_totals(*metric_cols: str) -> Column:
    return F.max(F.struct(*_PRECEDENCE, *metric_cols))
