"""Classify and parse the log messages of an extraction run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four types of progress message. Each pattern must match the entire message.
TABLE_LIST_PATTERN = r"(?s)\A\[.*?\] Extracting [0-9]+ table\(s\): \[(.*)\]\z"
TABLE_START_PATTERN = r"(?s)\A *→ Extracting table: (.*)\z"
TABLE_WRITE_PATTERN = r"\A *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)\z"
DONE_SUFFIX = "] Extraction complete."


def parse_table_list(message: Column) -> Column:
    """Return the table names in a table-list message, or an empty array for any other message."""
    return F.regexp_extract_all(
        F.regexp_extract(message, TABLE_LIST_PATTERN, 1), F.lit("'([^']*)'"), 1
    )


def parse_started_table(message: Column) -> Column:
    """Return the table name in a table-start message, or null for any other message."""
    return F.when(
        message.rlike(TABLE_START_PATTERN),
        F.regexp_extract(message, TABLE_START_PATTERN, 1),
    )


def is_write(message: Column) -> Column:
    return message.rlike(TABLE_WRITE_PATTERN)


def parse_write_message(message: Column) -> dict[str, Column]:
    """Extract the bucket, source, table and row count from a message that matches ``is_write``."""
    parts = F.split(message, "/")
    return {
        "bucket_name": F.get(parts, 2),
        "source_schema": F.get(parts, 3),
        "source_table": F.get(parts, 4),
        "row_count": F.btrim(F.get(parts, 5), F.lit(" (rows)")).try_cast("bigint"),
    }


def is_done(message: Column) -> Column:
    return message.startswith("[") & message.endswith(DONE_SUFFIX)


def is_error(message: Column) -> Column:
    return message.startswith("ERROR")
