"""ISO 8601 date-time text to a UTC timestamp, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year[-month[-day]]; after a full date 'T' or one space and hour:minute[:second[.fraction]]; after a
# time 'Z' or an offset +hh:mm / -hh:mm.  Parts other than the year may have one digit.
ISO_PATTERN = (
    r"^[ \t\n\x0B\f\r]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?)?)?[ \t\n\x0B\f\r]*\z"
)

# The usual form, which Spark's own cast reads in the same way.
_PLAIN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Read ``text`` as an ISO 8601 date-time; NULL when it is not one.

    A missing month or day is the first, a missing time midnight.  ASCII white space around
    the text is ignored.  Text without an offset is UTC; an offset is
    applied to give the UTC instant.  Fraction digits beyond microseconds are
    cut, not rounded.  Impossible dates (February 30), hour 24 and above,
    minute or second 60 and above, slashes, epoch numbers and empty text give
    NULL.  Built from native functions only, so it stays in the JVM.  Only texts
    in an unusual form are taken apart, which costs many times a cast.
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    plain = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    return F.when(text.rlike(_PLAIN), plain).otherwise(_from_parts(text))


def _from_parts(text: Column) -> Column:
    """An ISO 8601 date-time in any of its accepted forms."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_PATTERN, i)

    def num(i: int, missing: int = 0) -> Column:
        return F.when(part(i) != "", part(i).cast("int")).otherwise(F.lit(missing))

    hour, minute, second = num(4), num(5), num(6)
    zone = part(8)
    fraction = part(7)
    micros = F.when(fraction != "", F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("long")).otherwise(F.lit(0))
    offset_seconds = (
        F.when((zone == "") | (zone == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60)
        )
    )
    zone_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") < 24) & (F.substring(zone, 5, 2).cast("int") < 60)
    )
    base = F.try_make_timestamp(
        part(1).cast("int"), num(2, 1), num(3, 1),
        hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"),
    )
    valid = text.rlike(ISO_PATTERN) & (hour < 24) & (minute < 60) & (second < 60) & zone_ok
    return F.when(
        valid & base.isNotNull(),
        F.timestamp_micros(F.unix_micros(base) + micros - offset_seconds.cast("long") * 1_000_000),
    )


def utc_hour(ts: Column) -> Column:
    """The UTC hour an instant falls in, as a timestamp (session zone plays no part)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant (session zone plays no part)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
