"""Retention, validation, catalog registration and comparison of daily account snapshots."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.clock import local_date
from landfall.functions.columns import sum_amounts
from landfall.functions.lineage import EXTRACTION_TS, SOURCE_SCHEMA
from landfall.operators.dated import (
    EXTRACTION_DATE,
    DatePartitionedByDatabase,
    DatePartitionedBySource,
    with_extraction_date,
)
from landfall.operators.pooled import database_folder
from landfall.operators.skew import filter_latest_version, skew_aware_join
from landfall.operators.versions import TableSnapshots
from landfall.plans.ledgers import (
    Snapshot,
    account_reads,
    only,
    list_snapshots_by_database,
    add_snapshot_lineage,
)
from landfall.runtime import parallel_map, create_report_df, union_all
from landfall.scratch import materialize, scratch_scope
from landfall.settings import Source
from landfall.sinks.catalog import (
    SourceCatalog,
    build_catalog_name,
    find_name_collisions,
)
from landfall.sinks.lake import QUARANTINE_DIR, Lake
from landfall.sources.export import DATABASE, Export


def daily_snapshot(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Keep one snapshot per source and local date by replaying runs in order, each overwriting its date partition."""
    export = Export(spark, data_dir)
    sources = export.sources()
    snapshots_df = with_extraction_date(
        add_snapshot_lineage(export.table("account_reads"), sources)
    )
    tables = DatePartitionedBySource(Lake(spark, lake_root), sources, "accounts")
    tables.replay(snapshots_df)
    return tables.read(snapshots_df.schema)


def register_daily_partitions(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    project: str = "lake",
    environment: str = "dev",
) -> DataFrame:
    """Register each source's earlier snapshots as a partitioned table, then add the latest partition.

    Returns per-partition totals, queried through the catalog.
    """
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources, snapshots_df = export.sources(), export.table("account_reads")
    snapshots_by_db = list_snapshots_by_database(snapshots_df, sources)
    sources = [source for source in sources if source.database in snapshots_by_db]
    latest_snapshots = {snapshots[-1] for snapshots in snapshots_by_db.values()}
    earlier_snapshots = (
        _get_latest_daily_snapshots(
            snapshot for snapshots in snapshots_by_db.values() for snapshot in snapshots
        )
        - latest_snapshots
    )
    earlier_df, latest_df = (
        with_extraction_date(
            add_snapshot_lineage(only(snapshots_df, selected), sources)
        )
        for selected in (earlier_snapshots, latest_snapshots)
    )
    tables = DatePartitionedBySource(lake, sources, "accounts")
    colliding_names = find_name_collisions(source.name for source in sources)

    def register_table(source: Source) -> SourceCatalog:
        suffix = [source.name.encode().hex()] if source.name in colliding_names else []
        catalog = SourceCatalog(
            lake,
            source,
            build_catalog_name(project, "history", environment, source.name, *suffix),
        )
        catalog.register("accounts", latest_df.schema, partition_by=[EXTRACTION_DATE])
        return catalog

    def add_latest_partition(catalog: SourceCatalog) -> DataFrame:
        catalog.add_partition(
            "accounts",
            EXTRACTION_DATE,
            str(snapshots_by_db[catalog.source.database][-1].local_date),
        )
        return catalog.read("accounts")

    tables.replace_dates(earlier_df)
    catalogs = parallel_map(spark, register_table, sources)
    tables.replace_dates(latest_df)
    return (
        union_all(parallel_map(spark, add_latest_partition, catalogs) or [latest_df])
        .groupBy(SOURCE_SCHEMA, EXTRACTION_DATE)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_amounts("balance").alias("balance_sum"),
            F.max(EXTRACTION_TS).alias(EXTRACTION_TS),
        )
    )


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    keep_latest: int = 3,
) -> DataFrame:
    """Write each database's daily snapshots, purge expired ones, and report row counts before and after.

    Retains the ``keep_latest`` most recent snapshots and the first snapshot of each month.
    """
    dated_df = (
        Export(spark, data_dir)
        .table("account_reads")
        .withColumn("snapshot_date", local_date("read_at"))
    )
    snapshot_keys = [DATABASE, "snapshot_date"]
    snapshots_df = filter_latest_version(dated_df, snapshot_keys, "read_at")
    lake = Lake(spark, lake_root, purgeable=True)
    tables = DatePartitionedByDatabase(lake, "snapshots/accounts", "snapshot_date")

    def count_snapshot_rows(output_col: str) -> DataFrame:
        return (
            tables.read(snapshots_df.schema)
            .groupBy(snapshot_keys)
            .agg(F.count(F.lit(1)).alias(output_col))
        )

    tables.replace_dates(snapshots_df)
    initial_counts = materialize(count_snapshot_rows("row_count")).withColumn(
        "folder", tables.partition_of_row()
    )
    lake.purge(expired_folders := tables.expire(keep_latest))
    expired_df = create_report_df(
        spark,
        [(folder, False) for folder in expired_folders],
        "folder string, kept boolean",
    )
    report = initial_counts.join(expired_df, "folder", "left").join(
        count_snapshot_rows("rows_left"), snapshot_keys, "left"
    )
    return report.drop("folder").fillna({"kept": True, "rows_left": 0})


def guarded_overwrite(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Decide whether to publish each snapshot, quarantining any whose row count dropped by more than half.

    Each database's folder ends up with its latest published snapshot. Returns the publication decisions.
    """
    snapshots = account_reads(Export(spark, data_dir))
    lake = Lake(spark, lake_root)
    decisions = materialize(snapshots.publication_decisions())
    served_df = decisions.groupBy(DATABASE).agg(
        F.max("serving_read_at").alias("read_at")
    )
    snapshots_by_target = {
        "published/accounts": served_df,
        f"{QUARANTINE_DIR}/published/accounts": decisions.filter(~F.col("published")),
    }
    destinations = union_all(
        df.select(DATABASE, "read_at", database_folder(table).alias("destination"))
        for table, df in snapshots_by_target.items()
    )
    routed_df = skew_aware_join(snapshots.rows, destinations, [DATABASE, "read_at"])
    with lake.staging() as stage:
        stage.write_each(
            routed_df, F.col("destination"), omit=["destination"], rebalance=True
        )
    return decisions


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from each database's consecutive account snapshots."""
    return account_reads(Export(spark, data_dir)).diff()


def snapshot_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 history table from the snapshots, with one row per account version."""
    lake = Lake(spark, lake_root)
    with scratch_scope(spark):
        return lake.store(
            account_reads(Export(spark, data_dir)).history(), "history/accounts"
        )


def snapshot_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to its account's status and balance in the latest snapshot as of ``created_at``."""
    export = Export(spark, data_dir)
    snapshots_df = export.table("account_reads").select(
        DATABASE, "read_at", "account_id", "status", "balance"
    )
    postings = export.table("postings").select(
        DATABASE, "posting_id", "account_id", "created_at"
    )
    joined_df = TableSnapshots(snapshots_df, DATABASE, "read_at", ["account_id"]).as_of(
        postings, "created_at"
    )
    return joined_df.select(
        DATABASE, "posting_id", "account_id", "read_at", "found", "status", "balance"
    )


def _get_latest_daily_snapshots(snapshots: Iterable[Snapshot]) -> set[Snapshot]:
    return set(
        {
            (snapshot.database, snapshot.local_date): snapshot for snapshot in snapshots
        }.values()
    )
