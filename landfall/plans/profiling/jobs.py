"""Column statistics and partition bounds for balanced scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.clock import local_date
from landfall.operators import profile, splits
from landfall.plans.ledgers import LEDGER_TABLES
from landfall.runtime import union_all
from landfall.sinks.lake import Lake
from landfall.sources.export import DATABASE, Export


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each postings column per database: nulls, exact distinct counts, blanks and lengths."""
    return profile.column_profile(Export(spark, data_dir).table("postings"), DATABASE)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every ledger table column to identify candidate keys and split columns."""
    export = Export(spark, data_dir)
    return union_all(
        profile.estimate_distinct(export.table(table), DATABASE).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in LEDGER_TABLES
    )


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate byte-size percentiles of memo bodies and attachments to choose fetch sizes that fit in memory."""
    memos = Export(spark, data_dir).table("memos")
    return profile.size_percentiles(
        memos, DATABASE, ["body", "attachment"], percentiles=[50, 90, 99]
    )


def approx_rolling_distinct(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store cardinality sketches per database and day, and use them to estimate daily and weekly active accounts."""
    postings = Export(spark, data_dir).table("postings")
    sketches_df = profile.daily_summaries(
        postings, DATABASE, local_date("committed_at"), "account_id"
    )
    stored_df = Lake(spark, lake_root).store(sketches_df, "summaries/active_accounts")
    weekly_df = profile.rolling_distinct(stored_df, DATABASE, days=7)
    return weekly_df.withColumnsRenamed(
        {"day_keys": "day_accounts", "period_keys": "week_accounts"}
    )


def split_range_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew from splitting postings into eight equal-width ranges on each candidate column."""
    return splits.compute_equal_width_skew(
        Export(spark, data_dir).table("postings"),
        DATABASE,
        ["posting_id", "account_id"],
    )


def keyset_chunks(
    spark: SparkSession, data_dir: str, chunk_rows: int = 1000
) -> DataFrame:
    """Split each database's postings into ID ranges of ``chunk_rows`` rows for resumable keyset pagination."""
    return splits.keyset_chunks(
        Export(spark, data_dir).table("postings"), DATABASE, "posting_id", chunk_rows
    )


def approx_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 8
) -> DataFrame:
    """Compute split points that divide each database's postings into balanced ranges, even with ID gaps."""
    return splits.compute_split_points(
        Export(spark, data_dir).table("postings"), DATABASE, "posting_id", num_ranges
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot account keys that would skew a task: all with at least 2% of a database's postings, none under 1%."""
    return splits.find_frequent_keys(
        Export(spark, data_dir).table("postings"), DATABASE, "account_id", share=0.015
    )
