"""Clamp valid JSON to the limits of Spark's parser, which treats input exceeding them as malformed.

The limits are 1,000 nesting levels, 1,000 digits per number and 50,000 characters per key.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEPTH, _DIGITS, _KEY_LENGTH = 900, 300, 40_000
_TOKEN = re.compile(
    r"""[ \t\r\n]*(?:
        (?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")
        |(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
        |(?P<sign>.|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")


def clamp_to_parser_limits(text: Column) -> Column:
    """Replace anything in ``text`` that exceeds a parser limit with a placeholder of the same JSON type.

    Only the rare values close to a limit are passed to the Python UDF. Invalid JSON stays invalid.
    """
    is_near_limit = (F.octet_length(text) > _DEPTH) & (
        (F.octet_length(text) > _KEY_LENGTH)
        | (F.regexp_count(text, F.lit(r"[\[{]")) > _DEPTH)
        | text.rlike(f"[0-9]{{{_DIGITS}}}")
    )
    return F.coalesce(
        F.arrow_udf(_clamp_json_batch, "string")(F.when(is_near_limit, text)), text
    )


def _clamp_json_batch(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return texts
    return pa.array(
        [text and _clamp_json(text) for text in texts.to_pylist()], pa.string()
    )


def _clamp_json(text: str) -> str | None:
    """Validate and clamp ``text`` in a single non-recursive pass. Return None if it is not valid JSON."""
    output_tokens: list[str] = []
    bracket_stack: list[str] = []
    expected: tuple[str, ...] = _VALUE_START_TOKENS
    for match in _TOKEN.finditer(text):
        token = match[match.lastgroup]
        kind = token if match.lastgroup == "sign" else match.lastgroup
        kind = "key" if kind == "string" and "key" in expected else kind
        if kind not in expected:
            return None
        if not token:
            return "".join(output_tokens)
        if kind in ("}", "]"):
            bracket_stack.pop()
        if len(bracket_stack) <= _DEPTH:
            is_too_long = len(token) > {"scalar": _DIGITS, "key": _KEY_LENGTH}.get(
                kind, len(token)
            )
            output_tokens.append(
                {"scalar": "0.0", "key": '"an overlong key"'}[kind]
                if is_too_long
                else token
            )

        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
        if kind in ("{", "[", ","):
            member_start_tokens = (
                ("key",) if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
            )
            expected = (
                member_start_tokens
                if kind == ","
                else (*member_start_tokens, bracket_stack[-1])
            )
        elif kind in ("key", ":"):
            expected = (":",) if kind == "key" else _VALUE_START_TOKENS
        else:
            expected = (",", bracket_stack[-1]) if bracket_stack else ("",)
