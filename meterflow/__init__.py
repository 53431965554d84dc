"""meterflow: building-sensor telemetry ingestion and analytics on Spark.

JSON messages from power (gems), air-quality (iaq), heat, gas and test sensors
are validated, flattened into typed time-series rows and appended to one
table per sensor type.  Every step is a DataFrame or Structured Streaming
operation, so one set of operators serves backfills and live streams.
"""

from meterflow.schemas import KNOWN_TYPES, SENSOR_MEASURES

__all__ = ["KNOWN_TYPES", "SENSOR_MEASURES"]
