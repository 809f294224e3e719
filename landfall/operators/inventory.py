"""Read-only reports on an object listing of the landing buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.run_history import RUN_ORDER
from landfall.operators.run_logs import LANDED_TABLE_KEYS
from landfall.operators.skew import latest, skew_aware_join, materialize_for_size_stats

SMALL_FILE_BYTES = 8 * 1024**2


def folder_inventory(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Summarize each table folder's data files, file format and temporary data left by incomplete writes."""
    rel_path = F.col("_rest")
    size = F.col("size_bytes")
    is_visible = (
        ~rel_path.contains("/") & ~rel_path.startswith("_") & ~rel_path.startswith(".")
    )
    file_format = F.when(is_visible & rel_path.endswith(".parquet"), "parquet").when(
        is_visible & rel_path.endswith(".csv"), "csv"
    )
    is_data = file_format.isNotNull()

    def sum_bytes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, size).otherwise(0))

    return (
        _parse_object_keys(objects)
        .groupBy(LANDED_TABLE_KEYS)
        .agg(
            F.count_if(is_data).alias("data_files"),
            sum_bytes_if(is_data).alias("data_bytes"),
            F.count_if(is_data & (size < small_file_bytes)).alias("small_files"),
            F.when(F.min(file_format) != F.max(file_format), "mixed")
            .otherwise(F.min(file_format))
            .alias("format"),
            F.bool_or(rel_path == "_SUCCESS").alias("has_success"),
            sum_bytes_if(rel_path.startswith("_temporary/")).alias("temporary_bytes"),
        )
    )


def dropped_table_folders(
    objects: DataFrame, runs: DataFrame, columns: DataFrame
) -> DataFrame:
    """Return folders whose table is missing from the latest schema snapshot of the database their latest run read."""
    folders = materialize_for_size_stats(
        _parse_object_keys(objects)
        .groupBy(LANDED_TABLE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    source_keys = ["bucket_name", "source_schema"]
    latest_runs = latest(
        runs.withColumnRenamed("target_bucket", "bucket_name"), source_keys, RUN_ORDER
    )
    tables_seen = materialize_for_size_stats(
        columns.groupBy(
            F.col("table_schema").alias("source_db"),
            F.col("table_name").alias("source_table"),
        ).agg(F.max("captured_on").alias("last_seen_on"))
    )
    latest_snapshots = tables_seen.groupBy("source_db").agg(
        F.max("last_seen_on").alias("_captured_on")
    )
    source_snapshots = skew_aware_join(
        latest_runs.select(*source_keys, "source_db"),
        materialize_for_size_stats(latest_snapshots),
        ["source_db"],
    )
    return (
        skew_aware_join(
            skew_aware_join(
                folders, materialize_for_size_stats(source_snapshots), source_keys
            ),
            tables_seen,
            ["source_db", "source_table"],
            "left",
        )
        .filter(~F.col("last_seen_on").eqNullSafe(F.col("_captured_on")))
        .select(
            *LANDED_TABLE_KEYS,
            "source_db",
            "object_count",
            "total_bytes",
            "last_modified_at",
            "last_seen_on",
        )
    )


def _parse_object_keys(objects: DataFrame) -> DataFrame:
    """Split ``<source>/<table>/<rest>`` object keys into three columns, dropping objects that do not match."""
    parts = F.split("object_key", "/", 3)
    parsed = objects.withColumns(
        {
            "source_schema": F.get(parts, 0),
            "source_table": F.get(parts, 1),
            "_rest": F.get(parts, 2),
        }
    )
    return parsed.filter(
        (F.col("source_schema") != "")
        & (F.col("source_table") != "")
        & F.col("_rest").isNotNull()
    )
