"""Sources: the message inbox and companion tables, read with fixed schemas."""

from meterflow.sources.tables import (
    ACK_LOG_SCHEMA,
    API_REQUESTS_SCHEMA,
    QUEUE_MESSAGES_SCHEMA,
    RECORD_LINES_SCHEMA,
    SENSOR_ROUTES_SCHEMA,
    read_table,
)
from meterflow.sources.inbox import land_heartbeat, read_inbox_stream, stage_inbox, stream_table

__all__ = [
    "ACK_LOG_SCHEMA",
    "API_REQUESTS_SCHEMA",
    "QUEUE_MESSAGES_SCHEMA",
    "RECORD_LINES_SCHEMA",
    "SENSOR_ROUTES_SCHEMA",
    "land_heartbeat",
    "read_inbox_stream",
    "read_table",
    "stage_inbox",
    "stream_table",
]
