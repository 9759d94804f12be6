"""Fixed schemas of the inputs and results; nothing is inferred from data."""

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

BLOCK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

BLACKLIST_REGISTRY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_level", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("total_visits", T.LongType()),
    T.StructField("is_online", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

COUNTER_SNAPSHOT = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
])

# Columns of a parsed behavior event, in payload order.
EVENT_FIELDS = (
    "user_id", "user_name", "action", "page", "event_time",
    "region", "device", "source", "duration", "user_level",
)

# The clean event log: one row per accepted, not blocked event.
CLEAN_EVENT_COLUMNS = ("seq", "batch_time") + EVENT_FIELDS

CLEAN_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("user_level", T.StringType()),
])


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more field (``StructType.add`` would modify it)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


CLEAN_LOG_FILES = with_field(CLEAN_EVENT, "batch_date", T.DateType())
