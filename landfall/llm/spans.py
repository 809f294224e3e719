"""Built-in expressions for spans of a text: structs with ``start`` and ``end``, in code points, end exclusive.

None of them takes time in the square of a text's length or of its number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import once


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals of an integer array. Each pass doubles how far back an entry has looked."""

    def look_back(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, at: F.coalesce(
                combine(total, F.get(totals, at - stride)), total
            ),
        )

    def scan(first: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(first))) - 1)
        return F.aggregate(
            F.transform(passes, lambda n: F.call_function("shiftleft", F.lit(1), n)),
            first,
            look_back,
        )

    return once(values.cast("array<int>"), scan)


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that matches no empty string, as spans with a ``value``."""

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = running(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        located = F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return once(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def span(start: Column, end: Column, **more: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for name, value in {"start": start, "end": end, **more}.items()
        )
    )


def between(text: Column, spans: Column) -> Column:
    """The text before, between and after ``spans``, which are sorted by start and may overlap.

    That is one piece more than there are spans. ``spans`` is evaluated twice, so pass a stored value.
    """
    starts = F.array_prepend(running(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(text))

    def cut(characters: Column) -> Column:
        pieces = F.zip_with(
            starts,
            ends,
            lambda a, b: F.slice(characters, a + 1, F.greatest(b - a, F.lit(0))),
        )
        return F.transform(pieces, lambda piece: F.array_join(piece, ""))

    # ``substring`` would count code points from the start of the text for every piece.
    return once(F.split(text, ""), cut)


def listed(spans: Column) -> Column:
    """Spans that have a ``kind``, as ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
