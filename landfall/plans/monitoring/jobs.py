"""Reports and forecasts based on job run history, logs and bucket listings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.clock import utc_datetime
from landfall.operators import inventory, run_history, run_logs, run_models
from landfall.operators.error_causes import error_causes
from landfall.plans.ledgers import EXPORT_TIME
from landfall.sinks.lake import Lake
from landfall.sources.export import Export

# Local midnight at the start of the export's last week. Models are trained on runs before this cutoff.
TRAINING_CUTOFF = utc_datetime(2023, 12, 27, 5)


def run_log_manifest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse the run logs and store a manifest of the tables written by each run."""
    export = Export(spark, data_dir)
    manifest_df = run_logs.run_manifest(
        export.table("run_log"), export.table("job_runs")
    )
    return Lake(spark, lake_root).store(manifest_df, "monitoring/run_manifest")


def unlanded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables that a run logged for extraction but never wrote, so they can be retried."""
    export = Export(spark, data_dir)
    return run_logs.unlanded_tables(export.table("run_log"), export.table("job_runs"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each landed table and flag those that missed their daily refresh."""
    return run_logs.freshness(Export(spark, data_dir).table("run_log"))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag writes whose row count dropped or spiked sharply relative to the table's trailing week."""
    return run_logs.row_count_anomalies(Export(spark, data_dir).table("run_log"))


def forecast_table_growth(
    spark: SparkSession,
    data_dir: str,
    today: date = EXPORT_TIME.date(),
    days_ahead: int = 30,
) -> DataFrame:
    """Forecast growth from logged row counts to identify tables that will outgrow daily full loads."""
    return run_logs.growth_forecast(
        Export(spark, data_dir).table("run_log"), today, days_ahead
    )


def cluster_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages by cause, returning one row per cause and affected job with a sample message."""
    export = Export(spark, data_dir)
    return error_causes(export.table("run_log"), export.table("job_runs"))


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job succeeded, needed a retry, failed or did not run on each day."""
    return run_history.daily_outcomes(Export(spark, data_dir).table("job_runs"))


def host_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per database host and day."""
    return run_history.peak_concurrency(Export(spark, data_dir).table("job_runs"))


def learn_run_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of runs at or after ``cutoff`` to identify jobs at risk of timing out."""
    return run_models.predict_durations(
        Export(spark, data_dir).table("job_runs"), cutoff
    )


def learn_run_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failures for runs at or after ``cutoff``, using features available at run start."""
    return run_models.predict_failures(
        Export(spark, data_dir).table("job_runs"), cutoff
    )


def lake_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed folder's size, small files, mixed formats and leftover files from incomplete writes."""
    return inventory.folder_inventory(Export(spark, data_dir).table("lake_objects"))


def dropped_table_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned folders whose source table was dropped, and report their storage usage."""
    export = Export(spark, data_dir)
    return inventory.dropped_table_folders(
        *map(export.table, ["lake_objects", "job_runs", "db_columns"])
    )
