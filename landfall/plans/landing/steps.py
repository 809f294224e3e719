"""Individual extraction steps, each run against the trade database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import lineage
from landfall.plans.ledgers import EXPORT_TIME, TRADE
from landfall.runtime import parallel_map, create_report_df
from landfall.sinks.formats import STANDARD_CSV
from landfall.sinks.lake import Lake
from landfall.sources.export import Export


def stamp_extraction_ts(
    spark: SparkSession, data_dir: str, at: datetime = EXPORT_TIME
) -> DataFrame:
    """Add the extraction timestamp to the ``supplier`` table."""
    return lineage.add_extraction_ts(Export(spark, data_dir).table("supplier"), at)


def stamp_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source schema and source table lineage columns to the ``part`` table."""
    return lineage.add_source_columns(
        Export(spark, data_dir).table("part"), TRADE.name, "part"
    )


def row_count_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write three tables and report the row count observed during each write."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)

    def write_table(table: str) -> tuple:
        return (
            table,
            TRADE.path(table),
            lake.replace(export.table(table), TRADE.folder(table)),
        )

    report_rows = parallel_map(spark, write_table, ["customer", "orders", "lineitem"])
    return create_report_df(
        spark, report_rows, "source_table string, path string, row_count bigint"
    )


def parquet_sink(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the line items as Parquet and read them back."""
    return Lake(spark, lake_root).store(
        Export(spark, data_dir).table("lineitem"), TRADE.folder("lineitem")
    )


def csv_sink(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the events as standard CSV and read them back, preserving JSON strings and microsecond precision."""
    return Lake(spark, lake_root, STANDARD_CSV).store(
        Export(spark, data_dir).table("events"), TRADE.folder("events")
    )
