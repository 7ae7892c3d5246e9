"""Explicit schemas of the raw input tables and of the tables the jobs write.

Every reader passes one of these schemas, so no job depends on inference.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INSTRUMENTS = _schema(
    ("commodity", StringType()), ("display_name", StringType()), ("ticker", StringType()),
    ("ordinal", IntegerType()), ("base_price", DoubleType()),
)

PRICE_TICKS = _schema(
    ("tick_id", LongType()), ("commodity", StringType()), ("price", DoubleType()),
    ("timestamp", TimestampType()), ("source", StringType()), ("received_at", TimestampType()),
)

OHLCV_BARS = _schema(
    ("commodity", StringType()), ("country", StringType()), ("date", TimestampType()),
    ("open", FloatType()), ("high", FloatType()), ("low", FloatType()), ("close", FloatType()),
    ("volume", FloatType()),
)

ALERT_RULES = _schema(
    ("id", LongType()), ("commodity", StringType()), ("condition", StringType()),
    ("threshold", DoubleType()), ("active", BooleanType()), ("created_at", TimestampType()),
)

SUBSCRIPTIONS = _schema(
    ("id", LongType()), ("user_id", StringType()), ("commodity", StringType()),
    ("condition", StringType()), ("target_price", DoubleType()), ("created_at", TimestampType()),
)

QUOTE_PAYLOADS = _schema(
    ("payload_id", LongType()), ("poll_id", LongType()), ("feed", StringType()),
    ("commodity", StringType()), ("fetched_at", TimestampType()), ("http_status", IntegerType()),
    ("body", StringType()),
)

RESUME_FILES = _schema(
    ("file_id", LongType()), ("file_name", StringType()), ("content", BinaryType()),
    ("uploaded_at", TimestampType()),
)

JOB_POSTINGS = _schema(
    ("jd_id", LongType()), ("title", StringType()), ("mode", StringType()), ("text", StringType()),
    ("url", StringType()), ("http_status", IntegerType()), ("html", StringType()),
    ("posted_at", TimestampType()),
)

LLM_REPLIES = _schema(
    ("reply_id", LongType()), ("resume_file_id", LongType()), ("jd_id", LongType()),
    ("model", StringType()), ("requested_at", TimestampType()), ("raw_output", StringType()),
    ("error", StringType()),
)

RAW_TABLES = {
    "instruments": INSTRUMENTS,
    "price_ticks": PRICE_TICKS,
    "ohlcv_bars": OHLCV_BARS,
    "alert_rules": ALERT_RULES,
    "subscriptions": SUBSCRIPTIONS,
    "quote_payloads": QUOTE_PAYLOADS,
    "resume_files": RESUME_FILES,
    "job_postings": JOB_POSTINGS,
    "llm_replies": LLM_REPLIES,
}

# Stored (validated) ticks: the tick table and the streaming sink share it.
TICKS = _schema(
    ("tick_id", LongType()), ("commodity", StringType()), ("price", DoubleType()),
    ("timestamp", TimestampType()), ("source", StringType()), ("received_at", TimestampType()),
)

ALERTS = _schema(
    ("rule_id", LongType()), ("tick_id", LongType()), ("commodity", StringType()),
    ("price", DoubleType()), ("condition", StringType()), ("threshold", DoubleType()),
    ("triggered_at", TimestampType()), ("message", StringType()),
)

QUOTE_TICKS = _schema(
    ("payload_id", LongType()), ("poll_id", LongType()), ("commodity", StringType()),
    ("price", DoubleType()), ("timestamp", TimestampType()), ("source", StringType()),
)

EDGE_ALERTS = StructType([*ALERTS.fields[:3], StructField("previous_price", DoubleType()), *ALERTS.fields[3:]])
