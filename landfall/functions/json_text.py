"""Extract typed values from JSON text with stricter validation than ``from_json`` alone.

``from_json`` accepts trailing text, continues after errors, coerces any value to a string if the
schema asks for one, and does not reliably keep the last of two duplicate keys when one has the
wrong type. To work around this, every string is first prefixed with a tag and all members are read
as strings. A tagged result was a JSON string; any other is the raw JSON of a number, array, object
or boolean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from landfall.functions.columns import once
from landfall.functions.json_limits import clamp_to_parser_limits

_TAG = "$"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# These keys are untagged, so they cannot collide with keys from the input.
_ITEMS, _END, _ERROR = "items", "end", "error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the members named in ``keys``. Return null unless ``text`` is exactly one valid JSON object."""
    tagged = F.regexp_replace(clamp_to_parser_limits(text), _STRING, rf'"\{_TAG}$1')
    # The sentinel is the second item only if nothing but whitespace follows the object.
    wrapped = F.concat(F.lit(f'{{"{_ITEMS}":['), tagged, F.lit(f',{{"{_END}":""}}]}}'))
    schema = (
        StructType()
        .add(_ITEMS, ArrayType(_members_schema(keys).add(_END, StringType())))
        .add(_ERROR, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_valid = (
            parsed[_ERROR].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END].isNotNull()
        )
        return F.when(is_valid, F.get(items, 0))

    return F.when(
        text.rlike(r"\A[ \t\r\n]*+\{"),
        once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap),
    )


def object_member(members: Column, key: str, nested_keys: Sequence[str]) -> Column:
    """Parse ``nested_keys`` from the object at ``key``. Return null if the value is not an object."""
    raw_json = members[_TAG + key]
    return F.when(
        raw_json.startswith("{"), F.from_json(raw_json, _members_schema(nested_keys))
    )


def string_member(members: Column, key: str) -> Column:
    """Return the string at ``key`` without its tag, or null if the value is not a string."""
    return F.get(F.split(members[_TAG + key], rf"\A\{_TAG}", 2), 1)


def integer_member(members: Column, key: str) -> Column:
    """Return the number at ``key`` if it has no fraction or exponent and fits in a bigint, otherwise null."""
    raw_json = members[_TAG + key]
    return F.when(raw_json.rlike(r"\A-?[0-9]+\z"), raw_json.try_cast("bigint"))


def array_member_length(members: Column, key: str) -> Column:
    raw_json = members[_TAG + key]
    return F.when(raw_json.startswith("["), F.json_array_length(raw_json))


def _members_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(_TAG + key, StringType()) for key in keys])
