"""Table schemas, declared once so that no read or write relies on inference."""

from pyspark.sql import types as T

TOPIC_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("event_data", T.VariantType()),
    T.StructField("corrupt_payload", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The eight payload fields, in message order, with the column each lands in.
EVENT_FIELDS = ("event_id", "user_id", "session_id", "event_type",
                "product_id", "product_name", "price", "timestamp")

STG_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FCT_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("viewed_product", T.StringType()),
    T.StructField("purchased_product", T.StringType()),
    T.StructField("viewed", T.IntegerType()),
    T.StructField("added_to_cart", T.IntegerType()),
    T.StructField("purchased", T.IntegerType()),
    T.StructField("session_revenue", T.DoubleType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("session_duration_seconds", T.LongType()),
    T.StructField("total_events", T.LongType()),
])

FCT_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("total_view_sessions", T.LongType()),
    T.StructField("total_cart_sessions", T.LongType()),
    T.StructField("total_purchase_sessions", T.LongType()),
    T.StructField("lifetime_revenue", T.DoubleType()),
    T.StructField("purchase_rate", T.DoubleType()),
    T.StructField("most_viewed_product", T.StringType()),
    T.StructField("most_viewed_product_count", T.LongType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

SESSION_INTENT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("intent", T.StringType()),
    T.StructField("reasoning", T.StringType()),
    T.StructField("classified_at", T.TimestampNTZType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()),
])

# The anomaly log as the dashboard reads it; runs of this library also keep
# the rule's details sentence.
SESSION_ANOMALIES = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("ai_reasoning", T.StringType()),
    T.StructField("flagged_at", T.TimestampNTZType()),
])

ANOMALY_LOG = T.StructType(
    SESSION_ANOMALIES.fields[:3]
    + [T.StructField("details", T.StringType())]
    + SESSION_ANOMALIES.fields[3:]
)

ANOMALY_FLAGS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("details", T.StringType()),
])

QUALITY_RESULT = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("metric", T.LongType()),
])

DATA_QUALITY_LOG = T.StructType(
    QUALITY_RESULT.fields
    + [T.StructField("ai_explanation", T.StringType()),
       T.StructField("checked_at", T.TimestampNTZType())]
)

# The finished versions of the customer records, newest last.
GENERATIONS = T.StructType([
    T.StructField("generation", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

# The finished runs of the message archive, newest last.
ARCHIVE_RUNS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("cut_off", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])
