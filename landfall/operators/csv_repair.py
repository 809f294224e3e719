"""Recover records and column types from a legacy CSV landing.

The input has one row per physical line: ``file_path``, ``line_no`` and ``line_text``. The line with
the lowest number in each file is its header. No file has to fit in a single task.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import lower_case
from landfall.functions.csv_text import (
    unquote_field,
    count_unescaped_quotes,
    split_raw_fields,
    type_match_conditions,
)
from landfall.operators.ordered import OrderedGroups
from landfall.operators.skew import (
    get_first_row_per_key,
    skew_aware_join,
    materialize_for_size_stats,
)
from landfall.runtime import spread

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, merging lines that were split by newlines inside quoted values.

    A line starts a record if an even number of quotes precede it in the file. ``complete`` is
    false for a final record with an unclosed quote.
    """
    files = OrderedGroups.of(lines, ["file_path"], ["line_no"])
    quote_counts = files.running_sum(
        lines.withColumn("quotes", count_unescaped_quotes(F.col("line_text"))),
        "so_far",
        F.col("quotes"),
    )
    starts_record = (F.col("so_far") - F.col("quotes")) % 2 == 0
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    return (
        files.running_sum(quote_counts, "record_no", starts_record.cast("int"))
        .groupBy("file_path", "record_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count(F.lit(1)).alias("line_count"),
            F.array_join(sorted_lines["line_text"], "\n").alias("record_text"),
            (F.max("so_far") % 2 == 0).alias("complete"),
        )
    )


def parse_lines(
    lines: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse and validate non-header lines, returning ``file_path``, ``line_no``, ``line_text``, ``status`` and values.

    ``parsers`` maps the lower-case name of each column to extract to a function that returns
    null for invalid text. Columns are resolved against each file's own header. Values are null
    unless the line's status is ok.
    """
    # Resolve column positions once per file rather than once per line.
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0)).cast("int")
        for name in parsers
    ]
    headers = (
        _parse_headers(lines).withColumn("places", F.array(*positions)).drop("names")
    )
    field_texts = F.transform(
        "places", lambda position: unquote_field(F.try_element_at("fields", position))
    )
    parsed = _split_data_lines(lines, headers).withColumn("texts", field_texts)

    text_by_name = {name: F.col("texts")[index] for index, name in enumerate(parsers)}
    values = F.struct(
        *(parse(text_by_name[name]).alias(name) for name, parse in parsers.items())
    )
    parse_errors = (
        text_by_name[name].isNotNull() & F.col("values")[name].isNull()
        for name in parsers
    )
    status = (
        F.when(~_matches_header_width(), MALFORMED)
        .when(reduce(operator.or_, parse_errors), BAD_VALUE)
        .otherwise(OK)
    )
    return (
        parsed.withColumn("values", values)
        .withColumn("status", status)
        .select(
            "file_path",
            "line_no",
            "line_text",
            "status",
            *(
                F.when(F.col("status") == OK, F.col("values")[name]).alias(name)
                for name in parsers
            ),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value in well-formed lines, per source and column name."""
    headers = _parse_headers(lines)
    source = F.substring_index("file_path", "/", 1).alias("source")
    cells = _split_data_lines(lines, headers).select(
        source,
        F.inline(F.when(_matches_header_width(), F.arrays_zip("names", "fields"))),
    )
    value = F.col("value")
    type_checks = type_match_conditions(value)
    column_stats = (
        cells.select(
            "source",
            F.col("names").alias("column_name"),
            unquote_field(F.col("fields")).alias("value"),
        )
        .groupBy("source", "column_name")
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            *(
                F.bool_and(F.when(value.isNotNull(), check)).alias(name)
                for name, check in type_checks.items()
            ),
        )
    )
    narrowest_type = F.coalesce(
        *(F.when(F.col(name), name) for name in type_checks), F.lit("string")
    )
    header_columns = headers.select(
        source, F.explode("names").alias("column_name")
    ).distinct()
    return (
        header_columns.join(column_stats, ["source", "column_name"], "left")
        .select(
            "source",
            "column_name",
            "value_count",
            "null_count",
            narrowest_type.alias("inferred_type"),
        )
        .fillna(0)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    first_lines = get_first_row_per_key(lines, ["file_path"], ["line_no"])
    names = F.split(lower_case(F.col("line_text")), ",")
    return materialize_for_size_stats(
        first_lines.select(
            "file_path",
            F.col("line_no").alias("header_no"),
            names.alias("names"),
            F.size(names).alias("width"),
        )
    )


def _split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    joined = skew_aware_join(spread(lines), headers, ["file_path"], skewed_like=lines)
    return joined.filter(F.col("line_no") != F.col("header_no")).withColumn(
        "fields", split_raw_fields(F.col("line_text"))
    )


def _matches_header_width() -> Column:
    return F.array_size("fields").eqNullSafe(F.col("width"))
