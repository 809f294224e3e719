"""Shared table metadata and snapshot helpers for the exported databases."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.clock import local_date, utc_datetime
from landfall.operators.pooled import fan_out_to_sources
from landfall.operators.skew import filter_latest_version
from landfall.operators.versions import TableSnapshots
from landfall.runtime import collect_bounded
from landfall.settings import Source
from landfall.sources.export import DATABASE, Export

# Timestamp of the export, used as the default run time for jobs.
EXPORT_TIME = utc_datetime(2024, 1, 2, 10)

# Pooled tables common to all ledger databases, and the tables of the single trade database.
LEDGER_TABLES = ("accounts", "postings", "memos")
TRADE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
TRADE = Source("trade", "trade_db")

ACCOUNT_KEY = [DATABASE, "account_id"]
ACCOUNT_VALUES = ["parent_id", "holder", "status", "balance", "opened_on", "updated_at"]
LEDGER_KEYS = {
    "accounts": ACCOUNT_KEY,
    "postings": [DATABASE, "posting_id"],
    "memos": None,
}

# Each snapshot corresponds to one run of a source, so this limit allows for years of hourly runs.
_MAX_RUNS = 1_000_000


class Snapshot(NamedTuple):
    """Identifies one full snapshot of a database's accounts table."""

    database: str
    at: datetime
    local_date: date


def filter_committed_postings(postings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the postings committed at or before ``as_of``."""
    return postings.filter(F.col("committed_at") <= F.lit(as_of))


def account_reads(export: Export) -> TableSnapshots:
    """Return the account snapshots captured by previous runs."""
    return TableSnapshots(
        export.table("account_reads"), DATABASE, "read_at", ["account_id"]
    )


def get_latest_account_snapshot(export: Export) -> DataFrame:
    return filter_latest_version(export.table("account_reads"), [DATABASE], "read_at")


def add_snapshot_lineage(snapshots_df: DataFrame, sources: list[Source]) -> DataFrame:
    """Add per-source lineage columns to account snapshots, using ``read_at`` as the extraction timestamp."""
    return fan_out_to_sources(snapshots_df, sources, "accounts", F.col("read_at")).drop(
        "read_at"
    )


def list_snapshots_by_database(
    snapshots_df: DataFrame, sources: Iterable[Source]
) -> dict[str, list[Snapshot]]:
    """List snapshots chronologically for each configured database that has any, in a single two-column scan."""
    configured_df = snapshots_df.filter(
        F.col(DATABASE).isin([source.database for source in sources])
    )
    runs_df = configured_df.select(DATABASE, "read_at").distinct()
    run_times_df = runs_df.select(
        DATABASE, F.unix_micros("read_at"), local_date("read_at")
    )
    snapshots_by_db = defaultdict(list)
    for database, epoch_micros, snapshot_date in sorted(
        collect_bounded(run_times_df, _MAX_RUNS, "runs")
    ):
        snapshots_by_db[database].append(
            Snapshot(
                database,
                utc_datetime(1970, 1, 1) + timedelta(microseconds=epoch_micros),
                snapshot_date,
            )
        )
    return dict(snapshots_by_db)


def only(snapshots_df: DataFrame, wanted: Iterable[Snapshot]) -> DataFrame:
    """Filter to the ``wanted`` snapshots, using literal comparisons to enable Parquet predicate pushdown."""
    timestamps_by_db = defaultdict(list)
    for snapshot in wanted:
        timestamps_by_db[snapshot.database].append(
            f"TIMESTAMP_LTZ '{snapshot.at.isoformat()}'"
        )
    predicates = (
        (F.col(DATABASE) == db)
        & F.expr(f"read_at IN ({', '.join(timestamps_by_db[db])})")
        for db in timestamps_by_db
    )
    return snapshots_df.filter(reduce(operator.or_, predicates, F.lit(False)))
