"""Column expressions shared by the operators (JSON decoding, time parsing)."""

from meterflow.functions.json import (
    json_kind,
    json_text,
    json_truthy,
    parse_json_text,
)
from meterflow.functions.times import parse_iso_timestamp

__all__ = ["json_kind", "json_text", "json_truthy", "parse_json_text", "parse_iso_timestamp"]
