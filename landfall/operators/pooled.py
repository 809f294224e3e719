"""Land a pooled table, which contains rows from many databases, for all sources in one pass.

Filtering the table per source would scan it up to 36 times. Instead, it is scanned once, and a
literal map routes each row to its sources' folders. No join or shuffle is needed, so even a
database with a third of all rows stays distributed across all tasks.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import map_lookup, sum_amounts
from landfall.functions.lineage import EXTRACTION_TS, SOURCE_SCHEMA, stamp
from landfall.operators.extract import (
    LANDED,
    TableOutcome,
    log_complete,
    log_failure,
    log_table_list,
    log_written,
    failed_and_skipped_outcomes,
)
from landfall.operators.layout import require_layout
from landfall.runtime import parallel_map, create_report_df, union_all
from landfall.settings import Source, validate_sources
from landfall.sinks.audit import rows_per_source, observe_source_counts
from landfall.sinks.catalog import (
    SourceCatalog,
    build_catalog_name,
    find_name_collisions,
)
from landfall.sinks.lake import Lake, StagingArea
from landfall.sources.export import DATABASE, Export, base_tables

log = logging.getLogger(__name__)

DATABASE_FOLDER = "_database"

_READER = "_landfall_reader"


def fan_out_to_sources(
    pooled_df: DataFrame,
    sources: Sequence[Source],
    table: str,
    extraction_ts: datetime | Column | None = None,
) -> DataFrame:
    """Replicate each row for every source of its database, add lineage columns and drop ``db_name``."""
    sources_by_db = defaultdict(list)
    for source in sources:
        sources_by_db[source.database].append(source.name)
    database = F.col(DATABASE)
    routed_df = pooled_df.filter(database.isin(list(sources_by_db))).withColumn(
        _READER, F.explode(map_lookup(database, sources_by_db, "array<string>"))
    )
    return stamp(routed_df, F.col(_READER), table, extraction_ts).drop(
        DATABASE, _READER
    )


def lookup_by_source(
    sources: Sequence[Source],
    getter: Callable[[Source], object],
    value_type: str = "string",
) -> Column:
    """Return a column that maps each row's source lineage column to ``getter(source)``."""
    return map_lookup(
        F.col(SOURCE_SCHEMA),
        {source.name: getter(source) for source in sources},
        value_type,
    )


def table_folder(sources: Sequence[Source], table: str) -> Column:
    """Return each row's output folder for ``table``, based on its source lineage column."""
    return lookup_by_source(sources, lambda source: source.folder(table))


def database_folder(parent: str) -> Column:
    """Return a pooled row's database partition path under ``parent``. The value is URL-encoded and never empty."""
    return F.concat(F.lit(f"{parent}/{DATABASE_FOLDER}=db-"), F.url_encode(DATABASE))


def stage_copies(
    lake: Lake, stage: StagingArea, df: DataFrame, sources: Sequence[Source], table: str
) -> dict[str, int]:
    """Stage rows with lineage columns as a full load of each source's ``table``. Return row counts by source name."""
    folders = [source.folder(table) for source in sources]
    folder_col = table_folder(sources, table)
    if not sources:
        return {}
    if lake.format.is_parquet:
        return rows_per_source(
            stage.read(stage.write_each(df, folder_col, folders), df.schema)
        )
    # Count CSV rows during the write to avoid parsing the files afterwards.
    observed_df, get_counts = observe_source_counts(
        df, [source.name for source in sources]
    )
    stage.write_each(observed_df, folder_col, folders)
    return get_counts()


def land_tables_together(
    lake: Lake, table_dfs: Mapping[str, DataFrame], sources: Sequence[Source]
) -> list[TableOutcome]:
    """Overwrite the tables for every source, publishing only after all of them are staged.

    The DataFrames must have lineage columns. A source with no rows gets an empty table.
    """
    require_layout(
        lake,
        [source.folder(table) for source in sources for table in table_dfs],
        partition_column=None,
    )
    with lake.staging() as stage:
        counts = parallel_map(
            lake.spark,
            lambda table: stage_copies(lake, stage, table_dfs[table], sources, table),
            table_dfs,
        )
    counts_by_table = dict(zip(table_dfs, counts))
    outcomes = [
        TableOutcome(
            source,
            table,
            LANDED,
            counts_by_table[table].get(source.name, 0),
            df.schema,
            position=position,
        )
        for source in sources
        for position, (table, df) in enumerate(table_dfs.items(), 1)
    ]
    for outcome in outcomes:
        log_written(lake, outcome)
    return outcomes


def land_copies(
    lake: Lake, df: DataFrame, sources: Sequence[Source], table: str
) -> list[TableOutcome]:
    """Land a single table with ``land_tables_together``."""
    return land_tables_together(lake, {table: df}, sources)


def land_pooled(
    lake: Lake,
    pooled_df: DataFrame,
    sources: Sequence[Source],
    table: str,
    extraction_ts: datetime | Column | None = None,
) -> DataFrame:
    """Land one pooled table for ``sources`` and read back the landed rows."""
    routed_df = fan_out_to_sources(pooled_df, sources, table, extraction_ts)
    outcomes = land_copies(lake, routed_df, sources, table)
    return lake.read([outcome.folder for outcome in outcomes], routed_df.schema)


def land_sequentially(
    lake: Lake,
    pooled_dfs: Mapping[str, DataFrame],
    sources: Sequence[Source],
    extraction_ts: datetime | None = None,
) -> list[TableOutcome]:
    """Land pooled tables sequentially. On failure, earlier tables stay published and the rest are unchanged."""
    return [
        replace(outcome, position=position)
        for position, (table, df) in enumerate(pooled_dfs.items(), 1)
        for outcome in land_copies(
            lake, fan_out_to_sources(df, sources, table, extraction_ts), sources, table
        )
    ]


def summarize_folders(
    lake: Lake, sources: Sequence[Source], control_cols: Mapping[str, str | None]
) -> DataFrame:
    """Return the current ``row_count``, earliest ``extraction_ts`` and ``control_total`` per source and table.

    ``control_cols`` maps each table to the amount column to sum, or None.
    """
    join_keys = ["source_schema", "source_table"]
    folders_df = create_report_df(
        lake.spark,
        [
            (source.name, table, source.path(table))
            for source in sources
            for table in control_cols
        ],
        "source_schema string, source_table string, path string",
    )

    def summarize(table: str) -> DataFrame:
        df = lake.read([source.folder(table) for source in sources])
        return df.groupBy(
            F.col(SOURCE_SCHEMA).alias("source_schema"),
            F.lit(table).alias("source_table"),
        ).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(EXTRACTION_TS).alias("extraction_ts"),
            sum_amounts(control_cols[table] or F.lit(None)).alias("control_total"),
        )

    if not sources:
        metric_types = {
            "row_count": "bigint",
            "extraction_ts": "timestamp",
            "control_total": "decimal(38,2)",
        }
        return folders_df.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in metric_types.items()
            }
        )
    return folders_df.join(
        union_all(parallel_map(lake.spark, summarize, control_cols)), join_keys, "left"
    ).fillna({"row_count": 0})


def extract_pooled_sources(
    lake: Lake,
    export: Export,
    sources: Sequence[Source],
    exported: Collection[str],
    extraction_ts: datetime | None = None,
) -> list[TableOutcome]:
    """Run the daily extraction on an export whose ``exported`` tables are pooled.

    Each source extracts its configured tables, defaulting to its base tables. A table is readable
    if it is exported and listed in the directory for the source's database. A source stops at its
    first unreadable or failed table, without affecting other sources.
    """
    validate_sources(sources)
    directory = export.directory(source.database for source in sources)
    requested, readable = {}, {}
    for source in sources:
        db_tables = directory[source.database]
        requested[source] = source.tables or base_tables(db_tables)
        readable[source] = list(
            takewhile(
                lambda table: table in exported and table in db_tables,
                requested[source],
            )
        )
        log_table_list(source, requested[source])

    outcomes = []
    for source, landed in land_tables(lake, export, readable, extraction_ts).items():
        outcomes += [
            *landed,
            *failed_and_skipped_outcomes(source, requested[source], len(landed)),
        ]
        if len(landed) == len(requested[source]):
            log_complete(source)
        elif len(landed) == len(readable[source]):
            log_failure(
                source, requested[source][len(landed)], "the export has no such table"
            )
    return outcomes


def land_and_register(
    lake: Lake,
    export: Export,
    exported: Collection[str],
    project: str,
    environment: str,
    extraction_ts: datetime | None = None,
) -> list[tuple[SourceCatalog, str]]:
    """Land each source's ``exported`` base tables and register the successful ones in its catalog database.

    All sources with colliding catalog database names are skipped.
    """
    sources = export.sources()
    if collisions := find_name_collisions(source.name for source in sources):
        log.warning(
            "WARN these sources would share a catalog database: %s", sorted(collisions)
        )
    directory = export.directory(source.database for source in sources)
    tables = {
        source: [
            table
            for table in base_tables(directory[source.database])
            if table in exported
        ]
        for source in sources
        if source.name not in collisions
    }
    landed = land_tables(lake, export, tables, extraction_ts)

    def register(source: Source) -> list[tuple[SourceCatalog, str]]:
        catalog = SourceCatalog(
            lake, source, build_catalog_name(project, environment, source.name)
        )
        for outcome in landed[source]:
            catalog.register(outcome.table, outcome.schema)
        return [(catalog, outcome.table) for outcome in landed[source]]

    return [
        entry
        for entries in parallel_map(lake.spark, register, tables)
        for entry in entries
    ]


def land_tables(
    lake: Lake,
    export: Export,
    tables: dict[Source, list[str]],
    extraction_ts: datetime | None = None,
) -> dict[Source, list[TableOutcome]]:
    """Land each source's ``tables`` from the export and return the successful outcomes by source.

    Each pooled table is read and staged once for all sources. Each source then publishes its tables
    in list order and stops at its first failure, which is logged and does not block other sources.
    """
    with lake.staging() as stage:

        def stage_table(
            table: str, sources: list[Source]
        ) -> dict[Source, TableOutcome | Exception]:
            try:
                routed_df = fan_out_to_sources(
                    export.table(table), sources, table, extraction_ts
                )
                counts = stage_copies(lake, stage, routed_df, sources, table)
                return {
                    s: TableOutcome(
                        s, table, LANDED, counts.get(s.name, 0), routed_df.schema
                    )
                    for s in sources
                }
            except Exception as error:
                if len(sources) == 1:
                    return {sources[0]: error}
                # One database's rows may have caused the failure, so bisect the sources to isolate it.
                return stage_table(table, sources[::2]) | stage_table(
                    table, sources[1::2]
                )

        def publish(source: Source) -> list[TableOutcome]:
            landed = []
            for position, table in enumerate(tables[source], 1):
                try:
                    if isinstance(outcome := staged[table][source], Exception):
                        raise outcome
                    require_layout(lake, [outcome.folder], partition_column=None)
                    lake.publish(stage, [outcome.folder])
                except Exception as error:
                    log_failure(source, table, str(error))
                    break
                landed.append(replace(outcome, position=position))
                log_written(lake, outcome)
            return landed

        table_sources = {
            table: [s for s in tables if table in tables[s]]
            for names in tables.values()
            for table in names
        }
        staged = dict(
            zip(
                table_sources,
                parallel_map(
                    lake.spark, lambda item: stage_table(*item), table_sources.items()
                ),
            )
        )
        outcomes = dict(zip(tables, parallel_map(lake.spark, publish, tables)))
        stage.take()
    return outcomes
