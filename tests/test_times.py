"""Times as text: the usual form is read by a cast, all others are taken apart, with the same result."""

import pytest
from pyspark.sql import functions as F

from meterflow.functions import times

USUAL = {
    "2026-03-04T10:15:00": 1772619300_000000,
    "2026-03-04 10:15:00Z": 1772619300_000000,
    "2026-03-04T10:15:00.123456789": 1772619300_123456,
    "2026-03-04T10:15:00.5+09:00": 1772586900_500000,
    "2026-03-04T10:15:00-17:59": 1772684040_000000,
    "2026-02-30T10:15:00Z": None,
    "2026-03-04T24:00:00": None,
    "2026-03-04T10:15:60": None,
}
OTHERS = ["2026-03-04T10:15:00+23:59", "2026-3-4 1:5", "2026-03", " 2026-03-04T10:15:00Z\n", "2026-03-04T10:15:00 UTC", "2026/03/04 10:15:00", "10:15:00", "now", "", None]


def _micros(spark, texts, read):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.text: r.at for r in rows.select("text", F.unix_micros(read(F.col("text"))).alias("at")).collect()}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_usual_times_are_not_taken_apart(spark, monkeypatch, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    parts = times._from_parts
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        texts = [*USUAL, *OTHERS]
        assert _micros(spark, texts, times.parse_iso_timestamp) == _micros(spark, texts, parts)
        monkeypatch.setattr(times, "_from_parts", lambda text: F.lit(None).cast("timestamp"))
        assert _micros(spark, USUAL, times.parse_iso_timestamp) == USUAL
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_json_types_of_fields_are_worked_out_once(spark):
    """Asking for a type costs as much as reading the value, and each field is checked several times."""
    from meterflow.operators.readings import _SLOTS, _fitted_column

    assert str(_fitted_column(False)).count("schema_of_variant") <= len(_SLOTS) + 3
