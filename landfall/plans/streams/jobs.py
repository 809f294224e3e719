"""Streaming jobs over the exported tables. Ingestion jobs stop after their first micro-batch, then resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.pooled import fan_out_to_sources
from landfall.plans.ledgers import ACCOUNT_KEY, ACCOUNT_VALUES
from landfall.sinks.lake import Lake
from landfall.sources.export import DATABASE, Export
from landfall.streaming import monitors
from landfall.streaming.feed import TableFeed
from landfall.streaming.tables import StreamTable


def stream_land_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest postings with lineage columns, partitioned by source, exactly once across a restart."""
    export = Export(spark, data_dir)
    sources = export.sources()
    feed, sink = _open_feed_and_sink(export, "postings", lake_root, "streamed/postings")
    for stream_df in feed.sittings():
        landed_df = sink.append_by_source(
            fan_out_to_sources(stream_df, sources, "postings")
        )
    return landed_df


def stream_merge_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Merge CDC events into the accounts table, handling duplicate, late and out-of-order events."""
    export = Export(spark, data_dir)
    feed, sink = _open_feed_and_sink(
        export, "account_deltas", lake_root, "streamed/accounts"
    )
    initial_df = export.table("accounts").select(*ACCOUNT_KEY, *ACCOUNT_VALUES)
    for stream_df in feed.sittings():
        merged_df = sink.merge(stream_df, initial_df, ACCOUNT_KEY)
    return merged_df


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once change feed into a journal table with one row per change."""
    feed, sink = _open_feed_and_sink(
        Export(spark, data_dir), "account_deltas", lake_root, "streamed/account_journal"
    )
    for stream_df in feed.sittings():
        journal_df = sink.append_once(stream_df, [DATABASE, "change_id"])
    return journal_df


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track hourly posting counts and commit lag for each database."""
    feed, sink = _open_feed_and_sink(
        Export(spark, data_dir), "postings", lake_root, "monitoring/hourly_volume"
    )
    return sink.update(
        monitors.hourly_volume(feed.stream(), DATABASE), [DATABASE, "hour_start"]
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track each run's progress from its streamed log lines.

    The stored totals are exact. Reading the report fails if any total overflows a bigint.
    """
    feed, sink = _open_feed_and_sink(
        Export(spark, data_dir), "run_log", lake_root, "monitoring/run_progress"
    )
    run_log_df = Export(spark, data_dir).table("run_log")
    progress_df = sink.update(
        monitors.run_progress(feed.stream(), run_log_df), ["run_id"]
    )
    total = F.col("rows_written")
    overflow_error = F.raise_error(
        F.format_string("run %d reports %s rows", "run_id", total.cast("string"))
    )
    return progress_df.withColumn(
        "rows_written", F.coalesce(total.try_cast("bigint"), overflow_error)
    )


def stream_table_durations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Measure each table's copy duration by matching start and write log lines, which may arrive in either order."""
    feed, sink = _open_feed_and_sink(
        Export(spark, data_dir), "run_log", lake_root, "monitoring/table_durations"
    )
    return monitors.track_table_durations(feed.stream(), sink)


def _open_feed_and_sink(
    export: Export, table: str, lake_root: str | None, folder: str
) -> tuple[TableFeed, StreamTable]:
    lake = Lake(export.spark, lake_root)
    feed = TableFeed(lake, export.path(table))
    return feed, StreamTable(lake, folder, feed.state_partitions)
