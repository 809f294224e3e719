"""Quarantine, reconciliation, duplicate detection and referential integrity checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import sum_amounts
from landfall.functions.lineage import SOURCE_SCHEMA
from landfall.operators.pooled import fan_out_to_sources
from landfall.operators.quality import (
    REJECTED_FOR,
    count_row_occurrences,
    find_mismatched_ranges,
    land_with_quarantine,
    find_orphan_keys,
    reconcile,
)
from landfall.plans.ledgers import EXPORT_TIME, get_latest_account_snapshot
from landfall.runtime import union_all
from landfall.sinks.lake import Lake
from landfall.sources.export import DATABASE, Export


def extract_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write valid postings, quarantine invalid ones with a reason, and return totals by source and outcome."""
    export = Export(spark, data_dir)
    sources = export.sources()
    rules = {
        "no_account": F.col("account_id").isNotNull(),
        "no_amount": F.col("amount").isNotNull(),
        "no_time": F.col("created_at").isNotNull(),
        "bad_currency": F.col("currency").rlike(r"\A[A-Z]{3}\z"),
    }
    extracted_df = fan_out_to_sources(export.table("postings"), sources, "postings", at)
    written_df = union_all(
        land_with_quarantine(
            Lake(spark, lake_root), extracted_df, sources, "postings", rules
        )
    )
    outcome = F.coalesce(REJECTED_FOR, F.lit("landed"))
    return written_df.groupBy(
        F.col(SOURCE_SCHEMA).alias("source_schema"), outcome.alias("outcome")
    ).agg(
        F.count(F.lit(1)).alias("row_count"), sum_amounts("amount").alias("amount_sum")
    )


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each database's latest account snapshot with the source: matching, changed, missing and extra rows."""
    export = Export(spark, data_dir)
    return reconcile(
        export.table("accounts"),
        get_latest_account_snapshot(export),
        DATABASE,
        ["account_id"],
        "balance",
    )


def changed_key_ranges(
    spark: SparkSession, data_dir: str, range_width: int = 64
) -> DataFrame:
    """Find the ID ranges where landed accounts differ from the source, so only those need to be reloaded."""
    export = Export(spark, data_dir)
    return find_mismatched_ranges(
        export.table("accounts"),
        get_latest_account_snapshot(export),
        DATABASE,
        "account_id",
        range_width,
    )


def duplicate_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store deduplicated memos with their occurrence counts, and return those that had duplicates."""
    deduplicated_df = Lake(spark, lake_root).store(
        count_row_occurrences(Export(spark, data_dir).table("memos")), "distinct/memos"
    )
    return deduplicated_df.filter(F.col("copies") > 1)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in postings, memos and child accounts with no matching account in the same database."""
    export = Export(spark, data_dir)
    accounts = export.table("accounts")
    child_tables = {
        "postings": (export.table("postings"), "account_id"),
        "memos": (export.table("memos"), "account_id"),
        "accounts": (accounts, "parent_id"),
    }
    return find_orphan_keys(accounts, DATABASE, "account_id", child_tables)
