"""Explicit schemas for events, logs, result tables and serving tables. No schema is inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PAGE_VIEW = "page_view"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# The wire format: all four event types flattened into one sparse row.
EVENT_FIELDS = {
    "event_id": STRING,
    "event_timestamp": TIMESTAMP,
    "event_type": STRING,
    "user_id": STRING,
    "session_id": STRING,
    "device_type": STRING,
    "os": STRING,
    "browser": STRING,
    "location": STRING,
    "page_url": STRING,
    "referrer_url": STRING,
    "time_spent": DOUBLE,
    "product_id": STRING,
    "product_name": STRING,
    "product_category": STRING,
    "price": DOUBLE,
    "quantity": INT,
    "total_amount": DOUBLE,
    "order_id": STRING,
}

# The fields of each event type, and the two optional fields that producers may omit.
COMMON_FIELDS = (
    "event_id",
    "event_timestamp",
    "event_type",
    "user_id",
    "session_id",
    "device_type",
    "os",
    "browser",
    "location",
)
PRODUCT_FIELDS = ("product_id", "product_name", "product_category", "price")
FIELDS_BY_TYPE = {
    PAGE_VIEW: ("page_url", "referrer_url", "time_spent"),
    PRODUCT_VIEW: PRODUCT_FIELDS,
    ADD_TO_CART: (*PRODUCT_FIELDS, "quantity"),
    PURCHASE: (*PRODUCT_FIELDS, "quantity", "total_amount", "order_id"),
}
OPTIONAL_FIELDS = ("referrer_url", "time_spent")


@dataclass(frozen=True)
class ResultSpec:
    """Specification of a streaming result. ``name`` identifies both its table and update topic."""

    name: str
    columns: dict[str, DataType]
    keys: tuple[str, ...]
    time_column: str
    measure: str

    @property
    def schema(self) -> StructType:
        """Schema of the keyed result table."""
        return schema_of(**self.columns)

    @property
    def serving_schema(self) -> StructType:
        """Schema of the serving table: versioned by log offset, timestamps in epoch milliseconds."""
        fields = {
            name: LONG if dtype == TIMESTAMP else dtype
            for name, dtype in self.columns.items()
        }
        return schema_of(log_offset=LONG, **fields)


ACTIVE_USERS = ResultSpec(
    name="active_users",
    columns={"window_start": TIMESTAMP, "window_end": TIMESTAMP, "active_users": LONG},
    keys=("window_start", "window_end"),
    time_column="window_start",
    measure="active_users",
)
PRODUCTS = ResultSpec(
    name="product_analytics",
    columns={
        "product_id": STRING,
        "product_name": STRING,
        "product_category": STRING,
        "view_count": LONG,
        "cart_adds": LONG,
        "purchases": LONG,
        "revenue": DOUBLE,
        "update_time": TIMESTAMP,
    },
    keys=("product_id",),
    time_column="update_time",
    measure="revenue",
)
SESSIONS = ResultSpec(
    name="user_sessions",
    columns={
        "session_id": STRING,
        "user_id": STRING,
        "session_start": TIMESTAMP,
        "session_end": TIMESTAMP,
        "page_views": LONG,
        "product_views": LONG,
        "cart_adds": LONG,
        "purchases": LONG,
        "total_spent": DOUBLE,
    },
    keys=("session_id",),
    time_column="session_start",
    measure="total_spent",
)
RESULTS = (ACTIVE_USERS, PRODUCTS, SESSIONS)

LOG_FIELDS = {"log_offset": LONG, "source_partition": INT, "arrived_at": TIMESTAMP}
RAW_EVENTS = schema_of(**LOG_FIELDS, **EVENT_FIELDS)
EVENT_MESSAGES = schema_of(**LOG_FIELDS, payload=STRING)
RESULT_MESSAGES = schema_of(
    log_offset=LONG,
    topic=STRING,
    arrived_at=TIMESTAMP,
    message_key=STRING,
    payload=STRING,
)
PRODUCT_CATALOG = schema_of(**{name: EVENT_FIELDS[name] for name in PRODUCT_FIELDS})

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "result_messages": RESULT_MESSAGES,
    "product_versions": PRODUCTS.serving_schema,
    "session_versions": SESSIONS.serving_schema,
    "product_catalog": PRODUCT_CATALOG,
}
