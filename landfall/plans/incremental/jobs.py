"""Bookmark-based incremental loads, merges and backfills."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.clock import local_date, utc_datetime
from landfall.functions.columns import sum_amounts
from landfall.functions.lineage import EXTRACTION_TS, SOURCE_SCHEMA
from landfall.operators import merge
from landfall.operators.dated import DatePartitionedBySource
from landfall.operators.incremental import (
    RECOVERED,
    BatchedTable,
    find_rows_missed_by_bookmark,
)
from landfall.operators.pooled import fan_out_to_sources
from landfall.plans.ledgers import (
    ACCOUNT_KEY,
    ACCOUNT_VALUES,
    EXPORT_TIME,
    account_reads,
    filter_committed_postings,
    get_latest_account_snapshot,
)
from landfall.sinks.lake import Lake
from landfall.sources.export import DATABASE, Export

LOAD_TIMES = (
    utc_datetime(2023, 12, 27, 10),
    utc_datetime(2023, 12, 30, 10),
    EXPORT_TIME,
)


def extract_incremental(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_times: Sequence[datetime] = (*LOAD_TIMES, EXPORT_TIME),
) -> DataFrame:
    """Load postings incrementally using a ``posting_id`` bookmark per source, and return all batches.

    A run with no new rows, such as a rerun, does not append a batch.
    """
    export = Export(spark, data_dir)
    sources = export.sources()
    postings = export.table("postings")
    table = BatchedTable(
        Lake(spark, lake_root), sources, "postings", cursor="posting_id"
    )
    for run_time in run_times:
        table.append_new(filter_committed_postings(postings, run_time), run_time)
    return table.read(fan_out_to_sources(postings, sources, "postings").schema)


def extract_incremental_lookback(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_times: Sequence[datetime] = LOAD_TIMES,
    lookback: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Load postings by ``created_at`` with a lookback window for late arrivals, deduplicating on ``posting_id``."""
    export = Export(spark, data_dir)
    sources = export.sources()
    postings = export.table("postings")
    table = BatchedTable(
        Lake(spark, lake_root), sources, "postings", cursor="created_at"
    )
    for run_time in run_times:
        table.append_with_lookback(
            filter_committed_postings(postings, run_time),
            ["posting_id"],
            lookback,
            run_time,
        )
    landed_df = table.read(
        fan_out_to_sources(postings, sources, "postings")
        .withColumn(RECOVERED, F.lit(False))
        .schema
    )
    return landed_df.select(
        SOURCE_SCHEMA,
        "posting_id",
        "amount",
        "created_at",
        EXTRACTION_TS,
        F.col(RECOVERED).alias("recovered"),
    )


def incremental_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that a daily ID bookmark would permanently skip because a higher ID committed first."""
    columns = [DATABASE, "posting_id", "amount", "committed_at"]
    postings = Export(spark, data_dir).table("postings").select(columns)
    return find_rows_missed_by_bookmark(
        postings, DATABASE, "posting_id", "committed_at"
    ).select(*columns, "first_run", "mark")


def cursor_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account changes that an ``updated_at`` bookmark would capture and miss in each snapshot."""
    return account_reads(Export(spark, data_dir)).cursor_coverage("updated_at")


def merge_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the accounts table, merge its change log into it, and return the resulting accounts."""
    export = Export(spark, data_dir)
    accounts = export.table("accounts").select(*ACCOUNT_KEY, *ACCOUNT_VALUES)
    table = merge.KeyedTable.create(
        Lake(spark, lake_root), "merged/accounts", accounts, ACCOUNT_KEY
    )
    table.merge(export.table("account_deltas"))
    return table.read()


def merge_full_read(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Upsert the current accounts into the latest snapshot and soft-delete missing rows.

    Only changed rows get a new extraction timestamp.
    """
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    baseline_df = get_latest_account_snapshot(export).select(
        *ACCOUNT_KEY,
        *ACCOUNT_VALUES,
        F.col("read_at").alias(EXTRACTION_TS),
        F.lit(False).alias(merge.IS_DELETED),
    )
    target_df = lake.store(baseline_df, "tracked/accounts")
    return lake.store(
        merge.merge_full_read(target_df, export.table("accounts"), ACCOUNT_KEY, at),
        "tracked/accounts",
    )


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
    full_load_at: datetime = utc_datetime(2023, 12, 30, 10),
    start_date: date = date(2023, 12, 29),
    end_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Partition postings by local date, backfill a date range for late arrivals, and return partition totals."""
    export = Export(spark, data_dir)
    sources = export.sources()
    postings = export.table("postings").withColumn(
        "created_date", local_date("created_at")
    )
    tables = DatePartitionedBySource(
        Lake(spark, lake_root), sources, "postings", "created_date"
    )

    full_load_df = fan_out_to_sources(
        filter_committed_postings(postings, full_load_at),
        sources,
        "postings",
        full_load_at,
    )
    tables.replace_dates(full_load_df, rebalance=True)
    tables.backfill(
        fan_out_to_sources(
            filter_committed_postings(postings, at), sources, "postings", at
        ),
        start_date,
        end_date,
    )
    return (
        tables.read(full_load_df.schema)
        .groupBy(F.col(SOURCE_SCHEMA).alias("source_schema"), "created_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_amounts("amount").alias("amount_sum"),
            F.max(EXTRACTION_TS).alias("extraction_ts"),
        )
    )
