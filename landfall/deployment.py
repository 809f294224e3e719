"""Daily ingestion of all of a deployment's source databases into one lake and catalog."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from landfall.job import DEFAULT_SCHEME, SecretReader, lake_root, read_secret_file
from landfall.operators.consistent import JournalTables, land_consistent_snapshot
from landfall.operators.dated import daily_snapshot
from landfall.operators.extract import (
    LANDED,
    Database,
    ExtractionError,
    TableLoad,
    TableOutcome,
    extract_schema,
    extract_sources,
    extract_table,
)
from landfall.operators.incremental import extract_incremental
from landfall.settings import Credentials, Source, validate_sources
from landfall.sinks.catalog import (
    SourceCatalog,
    build_catalog_name,
    find_name_collisions,
)
from landfall.sinks.formats import get_file_format
from landfall.sinks.lake import Lake
from landfall.sinks.versioned import get_lake_class
from landfall.sources.jdbc import Connection, JdbcDatabase

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceSettings:
    """Connection and load settings for one source.

    Set ``db_host`` for MySQL or ``url`` for any supported database. Tables are overwritten on every
    run unless they are listed in ``cursors`` (incremental load by cursor column) or ``keep_daily``
    (daily snapshots).

    If ``journalled`` is set, only those tables are loaded, as a consistent point-in-time snapshot.
    It maps each table to its key columns or to null. The database must maintain their journal
    tables as described in ``consistent.JournalTables``.
    """

    name: str
    db_name: str
    secret_ref: str
    db_host: str | None = None
    db_port: int = 3306
    url: str | None = field(default=None, repr=False)
    tables: Sequence[str] = ()
    cursors: Mapping[str, str] = field(default_factory=dict)
    keep_daily: Sequence[str] = ()
    split_columns: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    max_ranges: int = 8
    rows_per_range: int = 1_000_000
    journalled: Mapping[str, Sequence[str] | None] = field(default_factory=dict)
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.db_host is None) == (self.url is None):
            raise ValueError(f"source {self.name} needs either db_host or url")
        if overlap := set(self.cursors) & set(self.keep_daily):
            raise ValueError(
                f"source {self.name} cannot load {sorted(overlap)} both incrementally and daily"
            )
        if self.journalled and (self.tables or self.cursors or self.keep_daily):
            raise ValueError(
                f"source {self.name} is journalled, so it takes no tables, cursors or keep_daily"
            )

    @property
    def source(self) -> Source:
        # Unlike in the comma-separated job argument, table names in this list may contain commas.
        return Source(
            self.name, self.db_name, tuple(filter(None, map(str.strip, self.tables)))
        )

    def open(self, spark: SparkSession, read_secret: SecretReader) -> JdbcDatabase:
        credentials = Credentials.from_json(read_secret(spark, self.secret_ref))
        if self.url:
            connection = Connection(
                self.url, self.db_name, credentials, self.jdbc_options
            )
        else:
            connection = Connection.mysql(
                self.db_host,
                self.db_port,
                self.db_name,
                credentials,
                **self.jdbc_options,
            )
        return JdbcDatabase(
            spark, connection, self.split_columns, self.max_ranges, self.rows_per_range
        )


@dataclass(frozen=True)
class Deployment:
    """Deployment settings, validated on construction before connecting to any database."""

    project: str
    sources: Sequence[SourceSettings]
    environment: str = "dev"
    landing_bucket: str = "dev-landing"
    landing_scheme: str = DEFAULT_SCHEME
    publish_mode: str = "rename"
    output_format: str = "parquet"
    format_options: Mapping[str, str] = field(default_factory=dict)
    max_parallel: int = 4
    tables_in_flight: int = 4
    max_retries: int = 1

    def __post_init__(self) -> None:
        validate_sources([settings.source for settings in self.sources])
        get_file_format(self.output_format)
        get_lake_class(self.publish_mode)
        if collisions := find_name_collisions(
            settings.name for settings in self.sources
        ):
            raise ValueError(
                f"these sources would share a catalog database: {sorted(collisions)}"
            )

    @classmethod
    def from_json(cls, text: str) -> Deployment:
        config = json.loads(text)
        return cls(
            **{
                **config,
                "sources": [
                    SourceSettings(**source) for source in config.get("sources", [])
                ],
            }
        )

    def run(
        self,
        spark: SparkSession,
        read_secret: SecretReader = read_secret_file,
        run_ts: datetime | None = None,
    ) -> list[TableOutcome]:
        """Ingest all sources and register the landed tables in the catalog.

        Tables that loaded successfully are registered even when ``ExtractionError`` is raised.
        """
        file_format = get_file_format(self.output_format).with_options(
            **self.format_options
        )
        lake = get_lake_class(self.publish_mode)(
            spark, lake_root(self.landing_bucket, self.landing_scheme), file_format
        )
        settings_by_source = {settings.source: settings for settings in self.sources}

        def connect(source: Source) -> JdbcDatabase:
            return settings_by_source[source].open(spark, read_secret)

        def load(
            lake: Lake,
            db: Database,
            source: Source,
            table: str,
            run_ts: datetime | None,
        ) -> TableOutcome:
            settings = settings_by_source[source]
            if table in settings.cursors:
                return extract_incremental(
                    lake, db, source, table, run_ts, cursor=settings.cursors[table]
                )
            if table in settings.keep_daily:
                return daily_snapshot(lake, db, source, table, run_ts)
            return extract_table(lake, db, source, table, run_ts)

        def extract(
            lake: Lake,
            db: JdbcDatabase,
            source: Source,
            run_ts: datetime | None,
            load: TableLoad,
            concurrency: int,
        ) -> list[TableOutcome]:
            if keys := settings_by_source[source].journalled:
                return land_consistent_snapshot(
                    lake, [source], db.read, JournalTables(db, [*keys]), keys, run_ts
                )
            return extract_schema(lake, db, source, run_ts, load, concurrency)

        limits = self.tables_in_flight, self.max_parallel, self.max_retries
        try:
            outcomes = extract_sources(
                lake, list(settings_by_source), connect, run_ts, load, *limits, extract
            )
        except ExtractionError as error:
            self._register(lake, error.outcomes)
            raise
        self._register(lake, outcomes)
        return outcomes

    def _register(self, lake: Lake, outcomes: Sequence[TableOutcome]) -> None:
        for source in (settings.source for settings in self.sources):
            catalog = SourceCatalog(
                lake,
                source,
                build_catalog_name(self.project, self.environment, source.name),
            )
            landed = [
                outcome
                for outcome in outcomes
                if outcome.source == source and outcome.status == LANDED
            ]
            if collisions := find_name_collisions(outcome.table for outcome in landed):
                log.warning(
                    "WARN these tables of %s would share a catalog name: %s",
                    source.name,
                    sorted(collisions),
                )
            for outcome in landed:
                if outcome.table not in collisions:
                    catalog.register(
                        outcome.table, outcome.schema, outcome.partition_by
                    )
