"""Catalog registration for landed data: one database per source, one external table per directory."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from landfall.functions.columns import quoted
from landfall.functions.widening import common_schema
from landfall.settings import Source
from landfall.sinks.evolution import by_schema, plain_schema, widening
from landfall.sinks.lake import INTERNAL_DIR, Lake
from landfall.sinks.storage import escape_glob


def build_catalog_name(*parts: str) -> str:
    """Join and sanitize ``parts`` into an identifier that is valid in any catalog."""
    return re.sub(r"[^A-Za-z0-9]", "_", "_".join(parts)).lower()


def find_name_collisions(names: Iterable[str]) -> set[str]:
    """Return the names that normalize to the same catalog name, such as ``a-b`` and ``A_b``."""
    names = set(names)
    name_counts = Counter(build_catalog_name(name) for name in names)
    return {name for name in names if name_counts[build_catalog_name(name)] > 1}


class SourceCatalog:
    """The catalog database for one source. Registration is idempotent and copies no data."""

    def __init__(self, lake: Lake, source: Source, database: str):
        self._lake = lake
        self._spark = lake.spark
        self.source = source
        self.database = database
        location = _sql_string_literal(
            lake.storage.qualified(lake.path(f"{INTERNAL_DIR}/databases/{database}"))
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )

    def name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(build_catalog_name(table))}"

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self.name(table))

    def register(
        self,
        table: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the table's files in the catalog. Call this after each load with that load's ``schema``.

        If omitted, the schema is inferred from the files, which for CSV makes every column a string. If the
        schema is unchanged, the entry is refreshed in place and the table stays available. If schemas
        differ between partitions, it is registered as a view of all columns, widened to their common types.
        """
        folder = self.source.folder(table)
        name = build_catalog_name(table)
        schema = plain_schema(schema or self._lake.read(folder).schema)
        partitions_by_schema = (
            self._eras(folder, schema, *partition_by) if len(partition_by) == 1 else {}
        )
        if set(partitions_by_schema) <= {schema}:
            self._define(name, folder, schema, partition_by)
            if partition_by:
                self._spark.sql(f"MSCK REPAIR TABLE {self.name(name)} SYNC PARTITIONS")
            return

        merged_schema = common_schema([*partitions_by_schema, schema])
        selects = []
        for version, (version_schema, values) in enumerate(
            partitions_by_schema.items(), 1
        ):
            version_table = f"{name}__schema_{version}"
            self._define(version_table, folder, version_schema, partition_by)
            self._spark.sql(
                f"MSCK REPAIR TABLE {self.name(version_table)} SYNC PARTITIONS"
            )
            partition_filter = f"CAST({quoted(partition_by[0])} AS STRING) IN ({', '.join(map(_sql_string_literal, values))})"
            selects.append(
                f"SELECT {', '.join(widening(version_schema, merged_schema))} FROM {self.name(version_table)} WHERE {partition_filter}"
            )
        if self._kind(name) == "EXTERNAL":
            self._spark.sql(f"DROP TABLE {self.name(name)}")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(name)} AS {' UNION ALL '.join(selects)}"
        )

    def add_partition(self, table: str, column: str, value: str) -> None:
        """Register one new partition without listing or modifying the others."""
        partition_spec = f"{quoted(column)} = {_sql_string_literal(value)}"
        self._spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({partition_spec})"
        )

    def _eras(
        self, folder: str, latest_schema: StructType, partition_col: str
    ) -> dict[StructType, list[str]]:
        """Group the values of ``partition_col`` by the schema used to read their files."""
        value_by_path = {
            path: value
            for value, path in self._lake.partitions(folder, partition_col).items()
        }
        data_schema = StructType(
            [field for field in latest_schema if field.name != partition_col]
        )

        def resolve_read_schema(file_schema: StructType) -> StructType:
            # CSV files store column names but not types.
            is_latest = (
                file_schema == data_schema
                if self._lake.format.is_parquet
                else file_schema.names == data_schema.names
            )
            return (
                latest_schema
                if is_latest
                else StructType([*file_schema, latest_schema[partition_col]])
            )

        paths_by_schema = by_schema(self._lake, value_by_path)
        return {
            resolve_read_schema(schema): [value_by_path[path] for path in paths]
            for schema, paths in paths_by_schema.items()
        }

    def _define(
        self, table: str, folder: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        name = self.name(table)
        file_format = self._lake.format
        storage = self._lake.storage
        location = storage.qualified(self._lake.location(folder))
        storage.make_folder(location)
        options = dict(file_format.read_options)
        if escape_glob(location) != location:
            options["__globPaths__"] = "false"
        clauses = [
            f"CREATE TABLE {name} ({', '.join(map(_column_ddl, schema))}) USING {file_format.name}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {_sql_string_literal(value)}' for key, value in options.items())})"
            )
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        # Each partition has its own location, so SET LOCATION is not enough to relocate a partitioned table.
        definition = " ".join([*clauses, location if partition_by else ""])
        comment = f"landed table, definition {hashlib.sha256(definition.encode()).hexdigest()[:16]}"

        table_type = self._kind(table)
        if (
            table_type == "EXTERNAL"
            and self._spark.catalog.getTable(name).description == comment
        ):
            self._spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(location)}"
            )
            self._spark.catalog.refreshTable(name)
            return
        if table_type:
            self._spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}"
            )
        self._spark.sql(
            " ".join(
                [
                    *clauses,
                    f"LOCATION {_sql_string_literal(location)} COMMENT {_sql_string_literal(comment)}",
                ]
            )
        )

    def _kind(self, table: str) -> str | None:
        """Return the table type, if any. Raise unless it is an external table or view, whose files survive a DROP."""
        name = self.name(table)
        catalog = self._spark.catalog
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(f"{name} exists and is not an external table")
        return table_type


def _column_ddl(field: StructField) -> str:
    return f"{quoted(field.name)} {field.dataType.simpleString()}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
