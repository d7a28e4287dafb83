"""Fixed schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine raw fields of one shop event, in file order.
RAW_FIELDS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

# The fields that identify one event; price and position are not part of it.
IDENTITY_KEYS = ["event_time", "event_type", "product_id", "user_id", "user_session"]

# Accepted event types, in funnel order.
EVENT_TYPES = ["view", "cart", "purchase"]

RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_FIELDS])

# A logged message: position in the log, arrival time, key and payload.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("source_partition", T.IntegerType(), False),
    T.StructField("source_offset", T.LongType(), False),
    T.StructField("source_timestamp", T.TimestampType(), False),
    T.StructField("message_key", T.StringType(), True),
    T.StructField("message_value", T.BinaryType(), True),
])

# A row of a dropped CSV file, as listed in an inbox table.
CSV_ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False),
     T.StructField("line_number", T.LongType(), False)]
    + [T.StructField(n, T.StringType(), True) for n in RAW_FIELDS])

FACT_COLUMNS = [
    "event_time", "event_date", "event_hour", "hour_of_day", "day_of_week",
    "event_type", "product_id", "category_id", "category_code",
    "primary_category", "sub_category", "category_depth", "brand", "price",
    "user_id", "user_session", "dq_flags", "source_partition", "source_offset",
    "ingested_at",
]

FACT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_hour", T.TimestampType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("primary_category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("category_depth", T.IntegerType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("dq_flags", T.ArrayType(T.StringType())),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("quarantined_at", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("source_timestamp", T.TimestampType()),
    T.StructField("raw_value", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
    T.StructField("duplicates_removed", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
])

CHECK_SCHEMA = T.StructType([
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("expected", T.StringType()),
    T.StructField("detail", T.StringType()),
])

CHECK_RESULT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("expected", T.StringType()),
    T.StructField("detail", T.StringType()),
])
