"""Declared schemas of the input tables and a reader that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per delivery of a queue message.
QUEUE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("receipt_handle", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("sender_id", T.StringType()),
])

# One row per call of the direct insert entry point.
API_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("caller", T.StringType()),
    T.StructField("context_text", T.StringType()),
    T.StructField("context", T.StructType([
        T.StructField("sensor_type", T.StringType()),
        T.StructField("building_id", T.StringType()),
        T.StructField("data", T.StringType()),
    ])),
])

# One row per line of a JSON-lines backfill file of bare readings.
RECORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# One row per acknowledgement (delete) attempt of a consumer.
ACK_LOG_SCHEMA = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("receipt_handle", T.StringType()),
    T.StructField("acked_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("worker", T.StringType()),
])

# Air-quality readings stored by earlier loads.
IAQ_HISTORY_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("measurement_point_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# Columns of each target table that exists before a load.
TARGET_TABLES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]))),
])

# Configured target table per sensor type.
SENSOR_ROUTES_SCHEMA = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "queue_messages": QUEUE_MESSAGES_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
    "ack_log": ACK_LOG_SCHEMA,
    "sensor_routes": SENSOR_ROUTES_SCHEMA,
    "iaq_history": IAQ_HISTORY_SCHEMA,
    "target_tables": TARGET_TABLES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
