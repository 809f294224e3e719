"""Jobs that write lossless CSV and recover data from legacy CSV landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import csv_text
from landfall.operators.csv_repair import (
    OK,
    infer_types,
    parse_lines,
    merge_multiline_records,
)
from landfall.runtime import parallel_map, union_all
from landfall.scratch import materialize, scratch_scope
from landfall.sinks.formats import LOSSLESS_CSV
from landfall.sinks.lake import QUARANTINE_DIR, Lake
from landfall.sources.export import Export

PAYOUT_COLUMNS = {
    "payout_id": csv_text.as_id,
    "payee": csv_text.as_text,
    "amount": csv_text.as_money,
    "paid_on": csv_text.as_date,
    "settled": csv_text.as_boolean,
}


def csv_lossless_round_trip(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the memos as CSV and read them back, preserving exact bytes, nulls and microsecond precision."""
    return Lake(spark, lake_root, LOSSLESS_CSV).store(
        Export(spark, data_dir).table("memos"), "csv/memos"
    )


def csv_to_parquet(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse payout files with differing headers into one typed table and quarantine malformed lines."""
    lake = Lake(spark, lake_root)
    is_valid = F.col("status") == OK
    with scratch_scope(spark):
        parsed = parse_lines(Export(spark, data_dir).table("csv_lines"), PAYOUT_COLUMNS)
        # Materialize so that the lines are parsed only once for both outputs.
        lines = materialize(
            parsed.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        )
        outputs = {
            "typed/payouts": lines.filter(is_valid).drop("line_text", "status"),
            f"{QUARANTINE_DIR}/typed/payouts": lines.filter(~is_valid).drop(
                *PAYOUT_COLUMNS
            ),
        }
        with lake.staging() as stage:
            parallel_map(spark, lambda path: stage.write(outputs[path], path), outputs)
    stored = union_all(lake.read(path, df.schema) for path, df in outputs.items())
    return stored.fillna({"status": OK}).select(lines.drop("line_text").columns)


def csv_rejoin_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline records that were split by newlines inside quoted fields."""
    return merge_multiline_records(Export(spark, data_dir).table("csv_lines"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's column types from all the values in its CSV files."""
    return infer_types(Export(spark, data_dir).table("csv_lines"))
