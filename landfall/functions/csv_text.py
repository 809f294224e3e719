"""Strict parsing of landed CSV text, without the inference and error recovery of Spark's CSV reader.

A field either contains no commas or quotes, or is fully quoted with backslash as the escape character.
The regexes use possessive quantifiers, so they run in linear time and cannot overflow the stack on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^,"]*+)'
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}Z"
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)\G({_FIELD}),"), 1
    )
    quoted_fields = F.when(_full_match(line, rf"(?s){_FIELD}(?:,{_FIELD})*+"), fields)
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field without trimming it. An unquoted empty field becomes null."""
    unquoted = F.substr(raw, F.lit(2), F.length(raw) - 2)
    return F.when(
        raw.startswith('"'), F.regexp_replace(unquoted, r"(?s)\\(.)", "$1")
    ).when(raw != "", raw)


def count_unescaped_quotes(line: Column) -> Column:
    """Count the double quotes in a line that are not backslash-escaped."""
    return F.length(F.regexp_replace(line, r'(?s)[^"\\]++|\\.?', ""))


def as_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint. Invalid input yields null, as in the parsers below."""
    return F.when(_full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def as_money(text: Column) -> Column:
    return F.when(
        _full_match(text, r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"),
        text.try_cast("decimal(14,2)"),
    )


def as_date(text: Column) -> Column:
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def as_boolean(text: Column) -> Column:
    return F.when(text.isin("true", "false"), text == "true")


def as_text(text: Column) -> Column:
    return text


def type_match_conditions(text: Column) -> dict[str, Column]:
    """Return a predicate per type, narrowest first, that tests whether ``text`` parses as that type.

    Values with leading zeros are treated as codes rather than numbers.
    """
    return {
        "integer": _full_match(text, _INTEGER),
        "decimal": _full_match(text, rf"{_INTEGER}(?:\.[0-9]++)?"),
        "boolean": as_boolean(text).isNotNull(),
        "date": as_date(text).isNotNull(),
        "timestamp": _full_match(text, f"{_DATE}T{_TIME}")
        & F.substring_index(text, "T", 1).try_cast("date").isNotNull(),
    }


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
