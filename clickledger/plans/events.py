"""Plans that decode and audit the event log and backfill the core metrics from it."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.events import codec, delivery, validation
from clickledger.metrics import active_users, products, sessions
from clickledger.plans.defaults import LAST_30_DAYS
from clickledger.serving.ranges import TimeRange
from clickledger.session import new_workspace
from clickledger.sources.files import read_events, read_table


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into typed rows. Values that cannot be cast become null."""
    messages = read_table(spark, data_dir, "event_messages")
    return codec.decode_events(messages.select("log_offset", "payload"))


def encode_events(
    spark: SparkSession, data_dir: str, replay_dir: str | None = None
) -> DataFrame:
    """Serialize events to JSON messages, write them to a replay directory and return them."""
    encoded = codec.encode_events(read_events(spark, data_dir))
    codec.write_replay(encoded, replay_dir or new_workspace(spark, "replay"))
    return encoded


def events_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine fields common to all event types."""
    return codec.events_basic(read_events(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required fields and unknown event types by row."""
    return validation.validate_events(read_events(spark, data_dir))


def daily_event_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid event rate per arrival day and event type."""
    return validation.daily_validity(read_events(spark, data_dir))


def purchase_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose total does not equal price times quantity."""
    return validation.purchase_amount_check(read_events(spark, data_dir))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by reporting the fields and JSON types producers sent each day."""
    return validation.message_field_drift(read_table(spark, data_dir, "event_messages"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after the watermark had closed their one-minute window."""
    return delivery.late_event_audit(read_events(spark, data_dir))


def active_users_late_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active users per minute with and without late events."""
    return delivery.active_users_late_loss(read_events(spark, data_dir))


def watermark_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and active users that each candidate watermark delay would drop."""
    return delivery.watermark_tradeoff(read_events(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each product's revenue comes from redelivered purchase events."""
    return delivery.redelivery_impact(read_events(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of event arrival delay."""
    return delivery.approx_arrival_delay(read_events(spark, data_dir))


def active_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per minute, including late events."""
    return active_users.active_users(read_events(spark, data_dir))


def peak_active_users(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Return each day's peak minute and mean active users per minute."""
    return active_users.peak_active_users(read_events(spark, data_dir), period)


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, cart adds, purchases and revenue per product."""
    return products.product_analytics(read_events(spark, data_dir))


def product_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per product after each of its events."""
    return products.product_changelog(read_events(spark, data_dir))


def session_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start and end times, event counts and spend per session and user."""
    return sessions.session_analytics(read_events(spark, data_dir))


def session_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed session table from stored events, with one row per session."""
    return sessions.session_by_id(read_events(spark, data_dir))


def session_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-user sessions whose single stored row omits the other users' activity."""
    return sessions.session_key_conflicts(read_events(spark, data_dir))
