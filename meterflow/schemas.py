"""Sensor types and their fixed reading schemas.

Every reading table has the same frame: ``building_id`` and
``measurement_point_id`` (required strings), the type's measures (nullable
doubles, in the order below) and ``recorded_at``.  Incoming ``recorded_at`` is
text; in the stored table it is a timestamp.  The schemas are generated from
the measure lists so that a new sensor type is one new entry here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Measures of each known sensor type, in table column order.
SENSOR_MEASURES: dict[str, tuple[str, ...]] = {
    "gems": (
        "wire", "total_a", "total_w", "total_pf",
        "r_v", "r_a", "r_w", "r_pf",
        "s_v", "s_a", "s_w", "s_pf",
        "t_v", "t_a", "t_w", "t_pf",
        "kwh_sum", "kwh_export_sum",
    ),
    "iaq": ("value",),
    "heat": (
        "instant_flow", "instant_heat", "supply_temperature",
        "return_temperature", "cumulative_flow", "cumulative_heat",
    ),
    "gas": ("cumulative_flow", "instant_flow", "pressure", "temp"),
    "test": ("value",),
}

KNOWN_TYPES: tuple[str, ...] = tuple(SENSOR_MEASURES)

# Types that have a declared strict reading model (the audit skips the others).
AUDITED_TYPES: tuple[str, ...] = ("gems", "iaq", "heat", "gas")

# Cumulative counters per type: they only rise, except at a meter reset.
COUNTER_COLUMNS: dict[str, tuple[str, ...]] = {
    "gems": ("kwh_sum", "kwh_export_sum"),
    "heat": ("cumulative_flow", "cumulative_heat"),
    "gas": ("cumulative_flow",),
}

# Device error code that some firmware writes in place of a measure.
SENTINEL_VALUE = -9999.0

ID_FIELDS = ("building_id", "measurement_point_id")
TIME_FIELD = "recorded_at"

MAX_MEASURES = max(len(m) for m in SENSOR_MEASURES.values())


def field_names(sensor_type: str) -> list[str]:
    """All fields of a reading of ``sensor_type``, in positional order."""
    return [*ID_FIELDS, *SENSOR_MEASURES[sensor_type], TIME_FIELD]


def record_width(sensor_type: str) -> int:
    """Length a positional (array) reading of ``sensor_type`` must have."""
    return len(field_names(sensor_type))


def input_schema(sensor_type: str) -> T.StructType:
    """Schema of a reading as sent: ids and time as text."""
    if sensor_type not in SENSOR_MEASURES:
        raise ValueError(f"unknown sensor type: {sensor_type!r}")
    return T.StructType(
        [T.StructField(n, T.StringType(), False) for n in ID_FIELDS]
        + [T.StructField(m, T.DoubleType(), True) for m in SENSOR_MEASURES[sensor_type]]
        + [T.StructField(TIME_FIELD, T.StringType(), False)]
    )


def table_schema(sensor_type: str) -> T.StructType:
    """Schema of the stored reading table: ``recorded_at`` is a timestamp."""
    if sensor_type not in SENSOR_MEASURES:
        raise ValueError(f"unknown sensor type: {sensor_type!r}")
    return T.StructType(
        [T.StructField(n, T.StringType(), True) for n in ID_FIELDS]
        + [T.StructField(m, T.DoubleType(), True) for m in SENSOR_MEASURES[sensor_type]]
        + [T.StructField(TIME_FIELD, T.TimestampType(), True)]
    )
