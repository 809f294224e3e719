"""Lineage columns that record each row's extraction time, source and table.

They are appended after the table's own columns. A source column with the same name
(case-insensitive) keeps its position and has its values overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXTRACTION_TS = "_extraction_ts"
SOURCE_SCHEMA = "_source_schema"
SOURCE_TABLE = "_source_table"


def add_extraction_ts(
    df: DataFrame, extraction_ts: datetime | Column | None = None
) -> DataFrame:
    """Add the extraction timestamp, defaulting to the start time of the query that writes the rows."""
    if isinstance(extraction_ts, datetime) and extraction_ts.tzinfo is None:
        raise ValueError("the extraction time needs a time zone")
    return df.withColumn(
        EXTRACTION_TS,
        F.current_timestamp() if extraction_ts is None else F.lit(extraction_ts),
    )


def add_source_columns(
    df: DataFrame, source_name: str | Column, table: str
) -> DataFrame:
    """Add the logical source name and the table name."""
    return df.withColumns(
        {SOURCE_SCHEMA: F.lit(source_name), SOURCE_TABLE: F.lit(table)}
    )


def stamp(
    df: DataFrame,
    source_name: str | Column,
    table: str,
    extraction_ts: datetime | Column | None = None,
) -> DataFrame:
    """Add all three lineage columns."""
    return add_source_columns(add_extraction_ts(df, extraction_ts), source_name, table)
