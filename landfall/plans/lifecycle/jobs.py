"""Versioned publishing, load rollback and data erasure."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.clock import utc_datetime
from landfall.functions.lineage import EXTRACTION_TS, SOURCE_SCHEMA
from landfall.operators.corrections import (
    UNTOUCHED,
    delete_matching_rows,
    rollback_load,
)
from landfall.operators.layout import require_layout
from landfall.operators.pooled import (
    land_copies,
    land_tables_together,
    lookup_by_source,
    fan_out_to_sources,
    stage_copies,
    table_folder,
)
from landfall.plans.ledgers import (
    EXPORT_TIME,
    LEDGER_TABLES,
    only,
    list_snapshots_by_database,
    add_snapshot_lineage,
)
from landfall.runtime import parallel_map, create_report_df, union_all
from landfall.scratch import materialize
from landfall.settings import Source
from landfall.sinks.lake import Lake
from landfall.sinks.versioned import VersionedLake
from landfall.sources.export import Export

_READ_AT = "_read_at"


def publish_table_versions(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    unpublished_dates: Collection[date] = (date(2023, 12, 31),),
    keep_versions: int = 2,
) -> DataFrame:
    """Publish each source's snapshots in order, purge old versions, and report the version served after each load.

    Publishing does not move data. Snapshots taken on the UTC dates in ``unpublished_dates`` are
    written but not published.
    """
    export = Export(spark, data_dir)
    lake = VersionedLake(spark, lake_root, purgeable=True)
    sources = export.sources()
    snapshots_df = export.table("account_reads")
    snapshots_by_db = list_snapshots_by_database(snapshots_df, sources)
    schema = add_snapshot_lineage(snapshots_df, sources).schema
    folders = {
        source: source.folder("accounts")
        for source in sources
        if source.database in snapshots_by_db
    }
    require_layout(lake, folders.values(), partition_column=None)

    report_rows = []
    for index in range(max(map(len, snapshots_by_db.values()), default=0)):
        batch = {
            source: snapshots_by_db[source.database][index]
            for source in folders
            if snapshots_by_db[source.database][index:]
        }
        with lake.staging() as stage:
            written_counts = stage_copies(
                lake,
                stage,
                add_snapshot_lineage(only(snapshots_df, batch.values()), [*batch]),
                [*batch],
                "accounts",
            )
            lake.hold_back(
                stage,
                [
                    folders[source]
                    for source in batch
                    if batch[source].at.date() in unpublished_dates
                ],
            )
        served_by_source = lake.read(
            [folders[source] for source in batch], schema
        ).groupBy(SOURCE_SCHEMA)
        stats_rows = served_by_source.agg(
            F.max(F.unix_micros(EXTRACTION_TS)), F.count("*")
        ).collect()
        served_stats = {
            name: (served_at, row_count) for name, served_at, row_count in stats_rows
        }
        for source, snapshot in batch.items():
            report_rows.append(
                (
                    source.name,
                    index + 1,
                    snapshot.at,
                    written_counts[source.name],
                    *served_stats.get(source.name, (None, 0)),
                )
            )

    lake.purge(folders.values(), keep=keep_versions - 1)
    report = create_report_df(
        spark,
        report_rows,
        "source_schema string, version_no int, read_at timestamp, row_count bigint,"
        " served_at timestamp, served_rows bigint",
    )
    join_keys = ["source_schema", "read_at"]
    remaining_counts = (
        lake.read_all_versions(schema)
        .groupBy(SOURCE_SCHEMA, EXTRACTION_TS)
        .count()
        .toDF(*join_keys, "rows_left")
    )
    return (
        report.join(remaining_counts, join_keys, "left")
        .select(*report.columns, "rows_left")
        .fillna({"rows_left": 0})
    )


def roll_back_load(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: datetime = utc_datetime(2024, 1, 1, 10),
) -> DataFrame:
    """Overwrite each source's previous snapshot with its latest, rolling back if that is at or after ``cutoff``.

    Returns the resulting rows with each source's rollback outcome.
    """
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources, snapshots_df = export.sources(), export.table("account_reads")
    snapshots_by_db = list_snapshots_by_database(snapshots_df, sources)
    sources = [source for source in sources if source.database in snapshots_by_db]
    for offset in (2, 1):
        batch = {
            source: snapshots_by_db[source.database][-offset]
            for source in sources
            if len(snapshots_by_db[source.database]) >= offset
        }
        extracted_df = add_snapshot_lineage(
            only(snapshots_df, batch.values()), [*batch]
        )
        land_copies(lake, extracted_df, [*batch], "accounts")

    def rollback_if_needed(source: Source) -> str:
        loaded_at = snapshots_by_db[source.database][-1].at
        return (
            rollback_load(lake, source.folder("accounts"), loaded_at)
            if loaded_at >= cutoff
            else UNTOUCHED
        )

    outcomes = dict(zip(sources, parallel_map(spark, rollback_if_needed, sources)))
    landed_df = lake.read(
        [source.folder("accounts") for source in sources], extracted_df.schema
    )
    return landed_df.withColumn("outcome", lookup_by_source(sources, outcomes.get))


def erase_from_landing(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
    status: str = "closed",
) -> DataFrame:
    """Write each source's ledger and history, erase all rows for accounts with ``status``, and report counts."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root, purgeable=True)
    sources = export.sources()
    snapshots_df = export.table("account_reads")
    extracted_dfs = {
        table: fan_out_to_sources(export.table(table), sources, table, at)
        for table in LEDGER_TABLES
    }
    land_tables_together(lake, extracted_dfs, sources)
    table_specs = {
        table: (
            [source.folder(table) for source in sources],
            df.schema,
            table_folder(sources, table),
        )
        for table, df in extracted_dfs.items()
    }

    history_df = fan_out_to_sources(
        snapshots_df, sources, "account_reads", F.col("read_at")
    )
    partition_path = F.format_string(
        f"%s/{_READ_AT}=%d",
        table_folder(sources, "account_reads"),
        F.unix_micros("read_at"),
    )
    require_layout(
        lake, [source.folder("account_reads") for source in sources], _READ_AT
    )
    with lake.staging() as stage:
        table_specs["account_reads"] = (
            stage.write_each(history_df, partition_path),
            history_df.schema,
            partition_path,
        )

    accounts = lake.read(*table_specs["accounts"][:2])
    keys_to_erase = materialize(
        accounts.filter(F.col("status") == status).select("account_id", SOURCE_SCHEMA)
    )
    sources_df = create_report_df(
        spark, [(source.name,) for source in sources], f"{SOURCE_SCHEMA} string"
    )

    def erase_table(table: str) -> DataFrame:
        erased_by_source = delete_matching_rows(
            lake, *table_specs[table], keys_to_erase
        ).groupBy(SOURCE_SCHEMA)
        erased_counts = erased_by_source.agg(
            F.sum("erased_rows").alias("erased_rows"),
            F.count("*").alias("erased_accounts"),
        )
        remaining_counts = (
            lake.read(*table_specs[table][:2])
            .groupBy(SOURCE_SCHEMA)
            .agg(F.count("*").alias("rows_left"))
        )
        tables_df = sources_df.withColumn("source_table", F.lit(table))
        return tables_df.join(erased_counts, SOURCE_SCHEMA, "left").join(
            remaining_counts, SOURCE_SCHEMA, "left"
        )

    # Erase from accounts last so the keys to erase can still be recovered from it after an interrupted run.
    reports = [
        *parallel_map(spark, erase_table, table_specs.keys() - {"accounts"}),
        erase_table("accounts"),
    ]
    return (
        union_all(reports).withColumnRenamed(SOURCE_SCHEMA, "source_schema").fillna(0)
    )
