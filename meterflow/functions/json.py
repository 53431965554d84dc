"""JSON decoding with exact value types, as Column expressions.

Text is decoded with Spark's JSON reader into a VARIANT, so that a value keeps
its JSON type (string, number, boolean, null, object, array).  The accepted
language is standard JSON plus a bare ``NaN`` number, with white space around
the value; a repeated key in an object takes its last value (see
``meterflow.session.prepare_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A JSON string, to be taken out before looking for bare words.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

#: Stands before the text of a number that is held as a string, since decoding would write it in another way.
EXACT_NUMBER = "\ufdd0"

# Numbers that lose their text: 7.0 is decoded as 7, 1e3 as 1000.0 and -0 as 0.
_INEXACT = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0"
_INEXACT_ID = rf'("(?<!\\")(?:building_id|measurement_point_id|recorded_at)"[ \t\r\n]*:[ \t\r\n]*)({_INEXACT})(?=[ \t\r\n]*[,}}])'
# The same as an element of an array, where a reading may have its ids by position.
_INEXACT_ELEMENT = rf"([\[,][ \t\r\n]*)({_INEXACT})(?=[ \t\r\n]*[,\]])"
# Such an array starts with a value of its own; that is quick to find, and rare.
_ARRAY_OF_VALUES = r"\[[ \t\r\n]*[^ \t\r\n{\[\]]"


def _with_exact_numbers(text: Column) -> Column:
    """The JSON text with ids, and numbers in arrays, as marked strings where decoding would change their text."""
    marked = f'$1"{EXACT_NUMBER}$2"'
    named = F.regexp_replace(text, _INEXACT_ID, marked)
    # Only outside of strings; few texts have such arrays, so the others are not taken apart.
    parts = F.regexp_extract_all(named, F.lit(_STRING + '|[^"]++|"'), F.lit(0))
    outside = F.transform(parts, lambda part: F.when(part.startswith('"'), part).otherwise(F.regexp_replace(part, _INEXACT_ELEMENT, marked)))
    return F.when(text.rlike(_ARRAY_OF_VALUES), F.array_join(outside, "")).otherwise(named)


def parse_json_text(text: Column) -> Column:
    """Decode JSON text into a VARIANT; NULL when the text is not JSON.

    The reader stops after the first complete value and ignores what follows.  The text is therefore
    read as the first element of an array whose second and last one is the text's hash: anything after
    the value breaks the array.  The reader also takes a bare ``Infinity`` or ``INF`` for a number; texts
    that have one outside their strings are refused.  Ids given as numbers keep their text, see
    ``EXACT_NUMBER``; ``json_kind`` and ``json_text`` know of it.
    """
    mark = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), _with_exact_numbers(text), F.lit(","), mark.cast("string"), F.lit("]")), "variant", {"allowSingleQuotes": "false"})
    endless = (text.contains("INF") | text.contains("Infinity")) & F.regexp_replace(text, _STRING, "").rlike("INF|Infinity")

    def first(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "long") == mark) & F.variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole & ~endless, F.variant_get(pair, "$[0]", "variant"))

    # As a lambda's argument, the decoded text is worked out once, however often it is used.
    return F.get(F.transform(F.array(pair), first), F.lit(0))


def is_exact_number(string: Column) -> Column:
    """Whether a VARIANT string holds the text of a number."""
    return F.variant_get(string, "$", "string").startswith(EXACT_NUMBER)


def text_of_id(value: Column) -> Column:
    """The value of a VARIANT string, or the text of a number."""
    return F.replace(F.variant_get(value, "$", "string"), F.lit(EXACT_NUMBER), F.lit(""))


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT: absent, null, object, array, string, number, boolean."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.when(is_exact_number(value), F.lit("number")).otherwise(F.lit("string")))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(is_numeric_schema(schema), F.lit("number"))
        .otherwise(F.lit("other"))
    )


_INTEGRAL_OR_FLOAT = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_numeric_schema(schema: Column) -> Column:
    """True when a ``schema_of_variant`` result names a number type (set lookup, no regex)."""
    return schema.isin(*_INTEGRAL_OR_FLOAT) | schema.startswith("DECIMAL")


def json_text(value: Column, kind: Column) -> Column:
    """String value of a JSON string, or the text of a JSON number; else NULL."""
    return F.when(kind.isin("string", "number"), text_of_id(value))


def json_string(value: Column, kind: Column) -> Column:
    """Value of a JSON string; NULL for every other type."""
    return F.when(kind == "string", F.variant_get(value, "$", "string"))


def json_truthy(value: Column, kind: Column) -> Column:
    """Python truthiness of a JSON value.

    Falsy: absent, null, ``""``, a number equal to 0, ``false``, ``[]`` and
    ``{}``.  Everything else, including the text ``"0"`` and ``"false"``, is
    truthy.
    """
    return (
        F.when(kind.isin("absent", "null"), F.lit(False))
        .when(kind == "string", F.variant_get(value, "$", "string") != "")
        .when(kind == "number", F.coalesce(json_text(value, kind).try_cast("double") != 0, F.lit(True)))
        .when(kind == "boolean", F.variant_get(value, "$", "boolean"))
        .when(kind == "array", F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
        .when(kind == "object", F.schema_of_variant(value) != "OBJECT<>")
        .otherwise(F.lit(True))
    )
