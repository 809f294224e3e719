"""Read a Parquet export of a deployment and its databases.

Each table is stored as ``<name>.parquet``. ``source_configs`` lists the sources and ``db_tables``
is the table catalog of their hosts. A *pooled* table combines the same table from many databases,
identified by a ``db_name`` column; other tables belong to a single database.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import quoted
from landfall.runtime import collect_bounded
from landfall.settings import Source, parse_table_list
from landfall.sinks.formats import PARQUET
from landfall.sources.jdbc import MAX_TABLES

DATABASE = "db_name"
BASE_TABLE = "BASE TABLE"

_MAX_CONFIGURED_SOURCES = 1000


@dataclass(frozen=True)
class Export:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return PARQUET.read(self.spark, [self.path(name)])

    def sources(self) -> list[Source]:
        """Return the configured sources sorted by name. Credentials are never read."""
        configs_df = self.table("source_configs").select(
            "source_name", DATABASE, "table_list"
        )
        rows = collect_bounded(configs_df, _MAX_CONFIGURED_SOURCES, "sources")
        sources = (
            Source(name, database, parse_table_list(tables))
            for name, database, tables in rows
        )
        return sorted(sources, key=lambda source: source.name)

    def directory(self, databases: Iterable[str]) -> dict[str, dict[str, str]]:
        """Return ``{database: {table_name: table_type}}`` for the tables and views in ``databases``."""
        catalog: dict[str, dict[str, str]] = {database: {} for database in databases}
        tables_df = self.table("db_tables").filter(
            F.col("table_schema").isin(list(catalog))
        )
        entries_df = tables_df.select("table_schema", "table_name", "table_type")
        for database, table, table_type in collect_bounded(
            entries_df, MAX_TABLES, "tables"
        ):
            catalog[database][table] = table_type
        return catalog


@dataclass(frozen=True)
class ExportedDatabase:
    """An exported database with the read interface of a live one. Only ``exported`` tables have data files."""

    export: Export
    name: str
    exported: Collection[str]

    def base_tables(self) -> list[str]:
        table_types = self.export.directory([self.name])[self.name]
        return [table for table in base_tables(table_types) if table in self.exported]

    def read(self, table: str) -> DataFrame:
        if table not in self.exported:
            raise LookupError(f"the export of {self.name} has no table {table!r}")
        return self.export.table(table)

    def read_for_tail(self, table: str, cursor_column: str, bookmark: int) -> DataFrame:
        return self.read(table)

    def count_nulls(self, table: str, column: str) -> int:
        return self.read(table).filter(F.isnull(quoted(column))).count()


def base_tables(table_types: dict[str, str]) -> list[str]:
    """Return the base table names in one database's catalog, sorted by code point."""
    return sorted(
        table for table, table_type in table_types.items() if table_type == BASE_TABLE
    )
