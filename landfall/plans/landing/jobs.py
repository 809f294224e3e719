"""Daily full loads and single-table extractions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.job import JobArguments, run_job
from landfall.operators.consistent import replay
from landfall.operators.extract import LANDED, TableOutcome, manifest
from landfall.operators.pooled import (
    extract_pooled_sources,
    summarize_folders,
    land_and_register,
    land_copies,
    land_pooled,
    land_tables_together,
    fan_out_to_sources,
)
from landfall.plans.ledgers import (
    EXPORT_TIME,
    LEDGER_KEYS,
    LEDGER_TABLES,
    TRADE,
    TRADE_TABLES,
    only,
    list_snapshots_by_database,
    add_snapshot_lineage,
)
from landfall.runtime import parallel_map, create_report_df, union_all
from landfall.scratch import new_scratch_path, scratch_scope
from landfall.sinks.formats import CSV, get_file_format
from landfall.sinks.lake import Lake
from landfall.sources.export import BASE_TABLE, DATABASE, Export, ExportedDatabase


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base tables in each source's database, excluding views and unconfigured databases."""
    export = Export(spark, data_dir)
    sources = export.table("source_configs").select(
        F.col("source_name").alias("source_schema"), DATABASE
    )
    tables = export.table("db_tables").filter(F.col("table_type") == BASE_TABLE)
    return sources.join(tables, F.col(DATABASE) == F.col("table_schema")).select(
        "source_schema", "table_name"
    )


def extract_sources(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the daily extraction for all sources, and report each table as landed, failed or skipped."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root, get_file_format(file_format))
    outcomes = extract_pooled_sources(lake, export, export.sources(), LEDGER_TABLES, at)
    return manifest(spark, outcomes).drop("column_count")


def extract_sources_csv(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the daily extraction to CSV, and report each landed table's path, header and row count."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root, get_file_format("csv"))
    outcomes = extract_pooled_sources(lake, export, export.sources(), LEDGER_TABLES, at)

    def build_report_row(outcome: TableOutcome) -> tuple:
        header = lake.storage.first_line(lake.data_files(outcome.folder)[0])
        return (
            outcome.source.name,
            outcome.table,
            outcome.source.path(outcome.table),
            header,
            outcome.row_count,
        )

    return create_report_df(
        spark,
        parallel_map(
            spark,
            build_report_row,
            [outcome for outcome in outcomes if outcome.status == LANDED],
        ),
        "source_schema string, source_table string, path string, header string, row_count bigint",
    )


def extract_schema(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the trade database job with a blank table list to discover and extract all base tables."""
    database = ExportedDatabase(Export(spark, data_dir), TRADE.database, TRADE_TABLES)
    outcomes = run_job(
        spark,
        _build_trade_arguments(spark, lake_root, "parquet", " , "),
        database,
        at=at,
    )
    return manifest(spark, outcomes).drop("position", "status")


def extract_selected_tables(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
    file_format: str = "Parquet",
    tables: str = " orders, ,events,customer,orders ",
) -> DataFrame:
    """Run the trade database job with an explicit table list, which skips discovery and may include views."""
    database = ExportedDatabase(
        Export(spark, data_dir), TRADE.database, (*TRADE_TABLES, "events")
    )
    outcomes = run_job(
        spark,
        _build_trade_arguments(spark, lake_root, file_format, tables),
        database,
        at=at,
    )
    report = manifest(spark, outcomes).withColumn(
        "format", F.lit(get_file_format(file_format).name)
    )
    return report.select(
        "position", "source_schema", "source_table", "path", "format", "row_count"
    )


def extract_table(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write each source's postings as Parquet, preserving values and types, and read them back."""
    export = Export(spark, data_dir)
    return land_pooled(
        Lake(spark, lake_root),
        export.table("postings"),
        export.sources(),
        "postings",
        at,
    )


def extract_keyless_table(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write each source's memos, preserving duplicate and all-null rows, and read them back.

    The table's existing ``_source_table`` column is overwritten in place by the lineage column.
    """
    export = Export(spark, data_dir)
    return land_pooled(
        Lake(spark, lake_root), export.table("memos"), export.sources(), "memos", at
    )


def extract_table_csv(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write each source's accounts as CSV and read them back with trimmed strings and millisecond timestamps."""
    export = Export(spark, data_dir)
    return land_pooled(
        Lake(spark, lake_root, CSV),
        export.table("accounts"),
        export.sources(),
        "accounts",
        at,
    )


def overwrite_snapshot(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each source's earliest account snapshot, overwrite it with the latest, and return the result."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources, snapshots_df = export.sources(), export.table("account_reads")
    snapshots_by_db = list_snapshots_by_database(snapshots_df, sources)
    sources = [source for source in sources if source.database in snapshots_by_db]
    for select_snapshot in (min, max):
        extracted_df = add_snapshot_lineage(
            only(snapshots_df, map(select_snapshot, snapshots_by_db.values())), sources
        )
        land_copies(lake, extracted_df, sources, "accounts")
    return lake.read(
        [source.folder("accounts") for source in sources], extracted_df.schema
    )


def extract_consistent_source(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: datetime = EXPORT_TIME + timedelta(minutes=30),
    read_at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Extract a point-in-time snapshot of each source's ledger under concurrent writes, and return control totals.

    The tables were read at ``read_at``, and ``source_journal`` logs the changes around that time. Changes
    committed by ``as_of`` are replayed, so each transaction appears in all of its tables or in none.
    """
    if as_of < read_at:
        raise ValueError("a journal can only bring a read forward")
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources = export.sources()
    journal = export.table("source_journal").filter(
        F.col("committed_at") <= F.lit(as_of)
    )

    def build_snapshot(table: str) -> DataFrame:
        changes = journal.filter(F.col("table_name") == table)
        keys = LEDGER_KEYS[table]
        # Keyed replay is idempotent, regardless of when a range was read. Keyless changes must not be applied twice.
        changes_to_apply = (
            changes if keys else changes.filter(F.col("committed_at") > F.lit(read_at))
        )
        return fan_out_to_sources(
            replay(export.table(table), changes_to_apply, keys, "log_no"),
            sources,
            table,
            as_of,
        )

    with scratch_scope(spark):
        land_tables_together(
            lake,
            dict(zip(LEDGER_KEYS, parallel_map(spark, build_snapshot, LEDGER_KEYS))),
            sources,
        )
    control_columns = {"accounts": "balance", "postings": "amount", "memos": None}
    return summarize_folders(lake, sources, control_columns).drop("extraction_ts")


def register_catalog(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    at: datetime = EXPORT_TIME,
    project: str = "lake",
    environment: str = "dev",
) -> DataFrame:
    """Extract all base tables, register them in one catalog database per source, and count rows via the catalog.

    Rerunning reloads the tables, and the catalog then reflects the new data and schema.
    All sources with colliding catalog database names are skipped.
    """
    catalog_entries = land_and_register(
        Lake(spark, lake_root),
        Export(spark, data_dir),
        LEDGER_TABLES,
        project,
        environment,
        at,
    )
    table_dfs = parallel_map(
        spark, lambda entry: entry[0].read(entry[1]), catalog_entries
    )
    report = create_report_df(
        spark,
        [
            (
                index,
                catalog.database,
                table,
                catalog.source.name,
                len(table_dfs[index].columns),
            )
            for index, (catalog, table) in enumerate(catalog_entries)
        ],
        "number int, database_name string, table_name string, source_schema string, column_count int",
    )
    indexed_dfs = [
        df.select(F.lit(index).alias("number")) for index, df in enumerate(table_dfs)
    ]
    row_counts = (
        union_all(indexed_dfs or [report])
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        report.join(row_counts, "number", "left")
        .drop("number")
        .fillna({"row_count": 0})
    )


def _build_trade_arguments(
    spark: SparkSession, lake_root: str | None, file_format: str, tables: str
) -> JobArguments:
    return JobArguments.from_mapping(
        {
            "JOB_NAME": f"{TRADE.name}-extract",
            "SOURCE_SCHEMA": TRADE.name,
            "SOURCE_DB": TRADE.database,
            "TARGET_BUCKET": lake_root or new_scratch_path(spark, "lake"),
            "TARGET_PREFIX": TRADE.name,
            "TARGET_FORMAT": file_format,
            "TABLES_TO_EXTRACT": tables,
        }
    )
