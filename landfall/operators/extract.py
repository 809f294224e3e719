"""Daily database extraction: discover tables, add lineage columns, overwrite and count rows.

Each table takes one scan and one write, with no shuffle; rows are counted during the
write. Progress is logged in the format that ``functions.log_lines`` parses.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.lineage import stamp
from landfall.operators.layout import require_layout
from landfall.runtime import (
    parallel_map,
    parallel_map_ordered,
    job_description,
    create_report_df,
)
from landfall.settings import Source, validate_sources
from landfall.sinks.lake import Lake

log = logging.getLogger(__name__)

Result = TypeVar("Result")

LANDED = "landed"
FAILED = "failed"
SKIPPED = "skipped"
MAX_CONCURRENT_TABLES = 4


class Database(Protocol):
    """Interface for listing and reading tables, implemented by e.g. ``JdbcDatabase`` and ``ExportedDatabase``."""

    def base_tables(self) -> list[str]: ...

    def read(self, table: str) -> DataFrame: ...

    def read_for_tail(self, table: str, cursor: str, watermark: int) -> DataFrame:
        """Return the whole table for a caller that will filter it to rows with ``cursor`` above ``watermark``."""

    def count_nulls(self, table: str, column: str) -> int: ...


@dataclass(frozen=True)
class TableOutcome:
    """The result of extracting one table in a run.

    ``row_count`` is the number of rows written, ``schema`` and ``partition_by`` describe the table
    as readers see it, and ``position`` is its 1-based index in the source's table list.
    ``null_cursor_rows`` counts the source rows that an incremental load skipped for having a null cursor.
    """

    source: Source
    table: str
    status: str
    row_count: int | None = None
    schema: StructType | None = field(default=None, repr=False)
    partition_by: tuple[str, ...] = ()
    position: int = 1
    null_cursor_rows: int = 0

    @property
    def folder(self) -> str:
        return self.source.folder(self.table)


# Loads one table: ``extract_table``, or an incremental or daily load with its settings bound.
TableLoad = Callable[[Lake, Database, Source, str, datetime | None], TableOutcome]
# Loads one source, e.g. ``extract_schema``.
SourceLoad = Callable[
    [Lake, Database, Source, datetime | None, TableLoad, int], list[TableOutcome]
]


class ExtractionError(RuntimeError):
    """One or more sources failed. ``outcomes`` holds the per-table results and ``causes`` the per-source errors."""

    def __init__(self, causes: dict[str, Exception], outcomes: Sequence[TableOutcome]):
        super().__init__(f"extraction failed for {sorted(causes)}")
        self.causes = causes
        self.outcomes = list(outcomes)


def extract_table(
    lake: Lake,
    database: Database,
    source: Source,
    table: str,
    at: datetime | None = None,
) -> TableOutcome:
    """Overwrite the table's folder with a full copy plus lineage columns. Nothing is cast, filtered or deduplicated."""
    folder = source.folder(table)
    require_layout(lake, [folder], partition_column=None)
    df = stamp(database.read(table), source.name, table, at)
    return TableOutcome(source, table, LANDED, lake.replace(df, folder), df.schema)


def extract_selected_tables(
    lake: Lake,
    database: Database,
    source: Source,
    tables: Iterable[str],
    at: datetime | None = None,
    load: TableLoad = extract_table,
    in_flight: int = MAX_CONCURRENT_TABLES,
) -> list[TableOutcome]:
    """Extract each distinct table or view in ``tables``, up to ``in_flight`` at a time.

    Tables are published in list order, and the first failure aborts the run with an
    ``ExtractionError``: earlier tables stay published, and all others keep their previous copy.
    """
    tables = list(dict.fromkeys(tables))
    log_table_list(source, tables)

    def load_table(table: str, wait_for_earlier: Callable[[], object]) -> TableOutcome:
        log.info("  → Extracting table: %s", table)
        return load(
            lake.publishing_after(wait_for_earlier), database, source, table, at
        )

    outcomes: list[TableOutcome] = []
    try:
        for position, outcome in enumerate(
            parallel_map_ordered(lake.spark, load_table, tables, in_flight), 1
        ):
            outcomes.append(replace(outcome, position=position))
            log_written(lake, outcome)
    except Exception as error:
        log_failure(source, tables[len(outcomes)], str(error))
        outcomes += failed_and_skipped_outcomes(source, tables, len(outcomes))
        raise ExtractionError({source.name: error}, outcomes) from error
    log_complete(source)
    return outcomes


def extract_schema(
    lake: Lake,
    database: Database,
    source: Source,
    at: datetime | None = None,
    load: TableLoad = extract_table,
    in_flight: int = MAX_CONCURRENT_TABLES,
) -> list[TableOutcome]:
    """Extract the source's configured tables, or every base table if none are configured."""
    tables = source.tables or database.base_tables()
    return extract_selected_tables(lake, database, source, tables, at, load, in_flight)


def extract_sources(
    lake: Lake,
    sources: Sequence[Source],
    connect: Callable[[Source], Database],
    at: datetime | None = None,
    load: TableLoad = extract_table,
    in_flight: int = MAX_CONCURRENT_TABLES,
    max_parallel: int = 4,
    retries: int = 1,
    extract: SourceLoad = extract_schema,
) -> list[TableOutcome]:
    """Run ``extract`` for multiple sources concurrently in one session, each with its own connection and retries.

    A failing source does not stop the others. Once all finish, a single ``ExtractionError`` reports the failures.
    """
    validate_sources(sources)
    causes: dict[str, Exception] = {}

    def load_source(source: Source) -> list[TableOutcome]:
        try:
            with job_description(lake.spark, f"extract {source.name}"):
                return with_retries(
                    lambda: extract(lake, connect(source), source, at, load, in_flight),
                    retries,
                )
        except ExtractionError as error:
            causes.update(error.causes)
            return error.outcomes
        except Exception as error:
            log.error("ERROR %s could not be listed: %s", source.name, error)
            causes[source.name] = error
            return []

    outcomes = [
        outcome
        for results in parallel_map(lake.spark, load_source, sources, max_parallel)
        for outcome in results
    ]
    if causes:
        raise ExtractionError(causes, outcomes) from next(iter(causes.values()))
    return outcomes


def with_retries(func: Callable[[], Result], retries: int = 1) -> Result:
    """Call ``func``, retrying from the start on failure. This is safe because overwriting folders is idempotent."""
    for _ in range(retries):
        try:
            return func()
        except Exception as error:
            log.warning("WARN starting again after %s", type(error).__name__)
    return func()


def failed_and_skipped_outcomes(
    source: Source, tables: Sequence[str], landed_count: int
) -> list[TableOutcome]:
    """Return outcomes for the tables after the first ``landed_count``: the next one failed, the rest were skipped."""
    return [
        TableOutcome(
            source,
            table,
            FAILED if position == landed_count + 1 else SKIPPED,
            position=position,
        )
        for position, table in enumerate(tables[landed_count:], landed_count + 1)
    ]


def manifest(spark: SparkSession, outcomes: Iterable[TableOutcome]) -> DataFrame:
    """Return the run's report as a DataFrame. Path and counts are null for failed or skipped tables."""

    def to_row(outcome: TableOutcome) -> tuple:
        base_fields = (
            outcome.source.name,
            outcome.table,
            outcome.position,
            outcome.status,
        )
        if outcome.status != LANDED:
            return (*base_fields, None, None, None)
        return (
            *base_fields,
            outcome.source.path(outcome.table),
            len(outcome.schema),
            outcome.row_count,
        )

    return create_report_df(
        spark,
        map(to_row, outcomes),
        "source_schema string, source_table string, position int, status string,"
        " path string, column_count int, row_count bigint",
    )


def log_table_list(source: Source, tables: Sequence[str]) -> None:
    log.info("[%s] Extracting %d table(s): %s", source.name, len(tables), list(tables))


def log_written(lake: Lake, outcome: TableOutcome) -> None:
    uri = re.sub("^s3a:", "s3:", lake.path(outcome.folder))
    log.info("     Written to %s/  (%d rows)", uri, outcome.row_count)


def log_failure(source: Source, table: str, reason: str) -> None:
    log.error("ERROR %r of %r was not landed: %s", table, source.name, reason)


def log_complete(source: Source) -> None:
    log.info("[%s] Extraction complete.", source.name)
