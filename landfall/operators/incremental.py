"""Incremental loads: each run appends only the rows past the source's bookmark.

A batch is the folder ``<source>/<table>/_batch=<n>/``. The bookmark is stored as metadata inside it,
so a single rename publishes the batch and advances the bookmark, and a crash cannot leave them out of sync.
"""

from __future__ import annotations

import logging
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from landfall.functions.clock import to_microseconds, next_daily_run
from landfall.functions.columns import column, map_lookup, sum_amounts
from landfall.functions.cursors import cursor_number, cursor_value
from landfall.functions.lineage import SOURCE_SCHEMA, stamp
from landfall.functions.widening import common_schema
from landfall.operators.extract import LANDED, Database, TableOutcome
from landfall.operators.layout import require_layout
from landfall.operators.pooled import lookup_by_source, fan_out_to_sources
from landfall.operators.skew import skew_aware_join, materialize_for_size_stats
from landfall.runtime import parallel_map, session_settings, union_all
from landfall.settings import Source
from landfall.sinks.audit import rows_per_source
from landfall.sinks.evolution import by_schema, widening
from landfall.sinks.lake import Lake, StagingArea
from landfall.sources.export import DATABASE

log = logging.getLogger(__name__)

BATCH = "_batch"
RECOVERED = "_recovered"

_METADATA_KEY = "bookmark"
_COMPACTED = "compacted"
_PLACE = "_place"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Bookmark:
    """A source's latest batch number and its watermark: the maximum landed cursor value as a ``cursor_number``."""

    batch: int | None = None
    mark: int | None = None


@dataclass(frozen=True)
class Compaction:
    """The result of compacting ``batch_count`` batches of ``source`` into a single batch in ``folder``."""

    source: Source
    batch_count: int
    folder: str


class BatchedTable:
    """One table across several sources, loaded in batches using an integer, date or timestamp ``cursor``.

    All sources are loaded from a pooled table in one pass. If ``pooled`` is false, there
    is a single source and all input rows belong to it.
    """

    def __init__(
        self,
        lake: Lake,
        sources: Sequence[Source],
        table: str,
        cursor: str,
        pooled: bool = True,
    ):
        if not lake.format.is_parquet:
            raise ValueError(
                "batches need Parquet, since CSV keeps neither types nor microseconds"
            )
        self.lake = lake
        self.sources = list(sources)
        self.table = table
        self.cursor = cursor
        self._pooled = pooled
        self._folders = [source.folder(table) for source in sources]

    def bookmarks(self) -> dict[Source, Bookmark]:
        """Return each source's bookmark. Reads folder names and one metadata entry per source, but no rows."""
        batches = self._batches()
        return dict(
            zip(
                batches,
                parallel_map(
                    self.lake.spark, lambda item: self._bookmark(*item), batches.items()
                ),
            )
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all landed rows, with the columns of ``schema`` followed by the batch number."""
        return self.lake.read_partitioned(self._folders, _with_batch_field(schema))

    def append_new(self, rows: DataFrame, at: datetime | None = None) -> dict[str, int]:
        """Append rows above their source's watermark, with lineage columns; return counts for sources with new rows.

        A row that becomes visible only after a greater cursor value has landed is never loaded;
        ``find_rows_missed_by_bookmark`` shows how often that happens. After the first batch, rows
        with a null cursor are skipped too; they are counted and logged as a warning.
        """
        bookmarks = self.bookmarks()
        if loaded_sources := {
            source.name: source
            for source, bookmark in bookmarks.items()
            if bookmark.batch is not None
        }:
            for name, count in rows_per_source(
                self._copies(rows.filter(column(self.cursor).isNull()), at)
            ).items():
                if name in loaded_sources:
                    _warn_of_null_cursors(
                        loaded_sources[name], self.table, self.cursor, count
                    )
        return self.append_past(bookmarks, rows, at)

    def append_past(
        self, bookmarks: dict[Source, Bookmark], rows: DataFrame, at: datetime | None
    ) -> dict[str, int]:
        """Like ``append_new``, but the caller supplies the ``bookmarks`` and reports null cursors."""
        rows = self._recent_copies(rows, bookmarks, at)
        cursor_num = self._position(rows)
        watermark = self._marks(bookmarks)
        is_first_batch = lookup_by_source(
            self.sources, lambda source: bookmarks[source].batch is None, "boolean"
        )
        return self._append(
            rows.filter(
                F.coalesce(
                    cursor_num > watermark, cursor_num.isNotNull() | is_first_batch
                )
            ),
            bookmarks,
        )

    def reload(self, rows: DataFrame, at: datetime | None = None) -> dict[str, int]:
        """Replace all batches with a single batch of ``rows``. Later loads resume from its watermark."""
        targets = {
            source: Bookmark(max(batch_ids, default=0) + 1)
            for source, batch_ids in self._batches().items()
        }
        with self.lake.staging() as stage:
            counts = self._stage(
                stage, self._copies(rows, at), targets, even_empty=True
            )
            parallel_map(self.lake.spark, stage.replace_whole, self._folders)
        return counts

    def append_with_lookback(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        lookback: timedelta,
        at: datetime | None = None,
    ) -> dict[str, int]:
        """Append new rows of an append-only table, with lineage columns, using a lookback window for late arrivals.

        Rows with a null cursor are always considered. Only the same window of the landed data is
        read to exclude ``keys`` that already exist. ``_recovered`` is true for rows
        that the watermark alone would have missed.
        """
        if not isinstance(
            rows.schema[self.cursor].dataType, (TimestampType, TimestampNTZType)
        ):
            raise TypeError("looking back needs a timestamp cursor")
        bookmarks = self.bookmarks()
        rows = self._recent_copies(rows, bookmarks, at, lookback)
        cursor_num = self._position(rows)
        watermark = self._marks(bookmarks)
        watermarks = {
            source.name: bookmark.mark for source, bookmark in bookmarks.items()
        }
        in_window = self._past_marks(
            rows, F.col(SOURCE_SCHEMA), watermarks.items(), lookback
        )

        new_rows = rows.filter(in_window)
        if loaded_sources := [
            source
            for source, bookmark in bookmarks.items()
            if bookmark.batch is not None
        ]:
            join_keys = [*keys, SOURCE_SCHEMA]
            existing_keys = (
                self._scan(loaded_sources, rows.schema)
                .filter(in_window)
                .select(join_keys)
            )
            new_rows = new_rows.join(existing_keys, join_keys, "left_anti")
        is_recovered = F.coalesce(cursor_num <= watermark, F.lit(False)).alias(
            RECOVERED
        )
        return self._append(
            new_rows.select(*map(column, rows.columns), is_recovered), bookmarks
        )

    def compact(self, rows_per_file: int = 2_000_000) -> list[Compaction]:
        """Rewrite each source's batches since its last compaction as one batch with few files.

        The last compacted batch is included if it has fewer than ``rows_per_file`` rows; older ones are
        never rewritten. Columns are widened to a common type. The new batch keeps the latest batch
        number and the watermark, and replaces the old batches only if the row counts match.
        """
        batches = {
            source: batch_ids
            for source, batch_ids in self._batches().items()
            if batch_ids
        }
        results = parallel_map(
            self.lake.spark,
            lambda item: self._loose(*item, rows_per_file),
            batches.items(),
        )
        candidates = dict(zip(batches, results))
        if to_merge := {
            source: batch_ids for source, batch_ids in candidates.items() if batch_ids
        }:
            self._merge(to_merge, batches, rows_per_file)
            self.lake.retire(
                [
                    self._batch_folder(source, n)
                    for source in to_merge
                    for n in to_merge[source][:-1]
                ]
            )
        return [
            Compaction(
                s, len(candidates[s]) or 1, self._batch_folder(s, batches[s][-1])
            )
            for s in batches
        ]

    def describe(
        self, compactions: Sequence[Compaction], schema: StructType, control_col: str
    ) -> DataFrame:
        """Report each source's previous batch count and current row count, control total, watermark and file count."""
        batch_counts = {
            compaction.source: compaction.batch_count for compaction in compactions
        }
        return (
            self.lake.read([compaction.folder for compaction in compactions], schema)
            .groupBy(SOURCE_SCHEMA)
            .agg(
                lookup_by_source(self.sources, batch_counts.get, "bigint").alias(
                    "batch_count"
                ),
                F.count(F.lit(1)).alias("row_count"),
                sum_amounts(control_col).alias(f"{control_col}_sum"),
                F.max(column(self.cursor)).alias("mark"),
                F.count_distinct("_metadata.file_path").alias("file_count"),
            )
            .withColumnRenamed(SOURCE_SCHEMA, "source_schema")
        )

    def _loose(
        self, source: Source, batches: list[int], rows_per_file: int
    ) -> list[int]:
        """Return the batches eligible for compaction."""
        for index in reversed(range(len(batches))):
            if metadata := self.lake.note(
                self._batch_folder(source, batches[index]), _COMPACTED
            ):
                newer = batches[index + 1 :]
                return (
                    batches[index:]
                    if newer and metadata["rows"] < rows_per_file
                    else newer
                )
        return batches

    def _merge(
        self,
        to_merge: dict[Source, list[int]],
        batches: dict[Source, list[int]],
        rows_per_file: int,
    ) -> None:
        folders_by_schema = by_schema(
            self.lake,
            [
                self._batch_folder(source, n)
                for source in to_merge
                for n in to_merge[source]
            ],
        )
        target_schema = common_schema(folders_by_schema)
        # File path and row index distinguish even duplicate rows, and are stable across task retries.
        location_hash = (
            f"xxhash64(_metadata.file_path, _metadata.row_index) AS {_PLACE}"
        )
        rows = union_all(
            self.lake.read(folders, schema).selectExpr(
                *widening(schema, target_schema), location_hash
            )
            for schema, folders in folders_by_schema.items()
        )

        expected = rows_per_source(rows)
        file_counts = {
            name: max(1, count // rows_per_file) for name, count in expected.items()
        }
        offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
        name = F.col(SOURCE_SCHEMA)
        partition_id = map_lookup(name, offsets, "int") + F.pmod(
            _PLACE, map_lookup(name, file_counts, "int")
        ).cast("int")
        repartitioned = rows.repartitionById(
            sum(file_counts.values()) or 1, partition_id
        ).drop(_PLACE)
        # A full compaction derives the watermark from its rows; a partial one must not lower it.
        targets = {
            source: (
                Bookmark(batch_ids[-1])
                if batch_ids == batches[source]
                else self._bookmark(source, batches[source])
            )
            for source, batch_ids in to_merge.items()
        }
        # Each task writes to one folder, but Spark still sorts its rows by folder unless concurrent writers are enabled.
        writer_conf = (
            {_MAX_WRITERS_CONF: "2"}
            if int(self.lake.spark.conf.get(_MAX_WRITERS_CONF)) < 2
            else {}
        )
        with session_settings(
            self.lake.spark, writer_conf
        ), self.lake.staging() as stage:
            if (
                actual := self._stage(stage, repartitioned, targets, even_empty=True)
            ) != expected:
                raise RuntimeError(
                    f"compaction of {self.table} gave {actual} rows instead of {expected}"
                )
            for source, batch_ids in to_merge.items():
                metadata = {"first": batch_ids[0], "rows": actual.get(source.name, 0)}
                stage.annotate(
                    self._batch_folder(source, batch_ids[-1]), _COMPACTED, metadata
                )

    def _append(
        self, rows: DataFrame, bookmarks: dict[Source, Bookmark]
    ) -> dict[str, int]:
        targets = {
            source: Bookmark((last.batch or 0) + 1, last.mark)
            for source, last in bookmarks.items()
        }
        with self.lake.staging() as stage:
            return self._stage(stage, rows, targets)

    def _stage(
        self,
        stage: StagingArea,
        rows: DataFrame,
        targets: dict[Source, Bookmark],
        even_empty: bool = False,
    ) -> dict[str, int]:
        """Stage each source's rows as its target batch, with a watermark no lower than the target's."""
        folders = {
            source: self._batch_folder(source, target.batch)
            for source, target in targets.items()
        }
        metrics = [
            F.count("*").alias("rows"),
            F.max(self._position(rows)).alias("mark"),
        ]
        observation = Observation()
        output_df = rows if self._pooled else rows.observe(observation, *metrics)
        folder_col = lookup_by_source(self.sources, folders.get)
        written_folders = stage.write_each(
            output_df, folder_col, tables=folders.values() if even_empty else ()
        )
        if self._pooled:
            # With many sources, reading two columns back is cheaper than observing two metrics per source.
            stats = (
                stage.read(written_folders, rows.schema)
                .groupBy(SOURCE_SCHEMA)
                .agg(*metrics)
                .collect()
            )
        else:
            stats = (
                [
                    (
                        self.sources[0].name,
                        observation.get["rows"],
                        observation.get["mark"],
                    )
                ]
                if written_folders
                else []
            )
        max_cursors = {name: watermark for name, _, watermark in stats}

        def advance_bookmark(source: Source) -> None:
            candidates = (targets[source].mark, max_cursors.get(source.name))
            watermark = max(
                (value for value in candidates if value is not None), default=None
            )
            stage.annotate(
                folders[source],
                _METADATA_KEY,
                {"cursor": self.cursor, "mark": watermark},
            )

        parallel_map(
            self.lake.spark,
            advance_bookmark,
            [source for source in targets if folders[source] in stage.staged],
        )
        return {name: count for name, count, _ in stats}

    def _batch_folder(self, source: Source, batch: int) -> str:
        return f"{source.folder(self.table)}/{BATCH}={batch}"

    def _batches(self) -> dict[Source, list[int]]:
        """Return each source's sorted batch numbers, after removing batches left by an interrupted compaction."""
        require_layout(self.lake, self._folders, BATCH)

        def clean_and_list_batches(source: Source) -> list[int]:
            batch_ids = sorted(
                map(int, self.lake.partitions(source.folder(self.table), BATCH))
            )
            metadata = (
                self.lake.note(self._batch_folder(source, batch_ids[-1]), _COMPACTED)
                if len(batch_ids) > 1
                else None
            )
            superseded = [
                batch_id
                for batch_id in batch_ids[:-1]
                if metadata and batch_id >= metadata["first"]
            ]
            self.lake.retire(
                [self._batch_folder(source, batch_id) for batch_id in superseded]
            )
            return [batch_id for batch_id in batch_ids if batch_id not in superseded]

        return dict(
            zip(
                self.sources,
                parallel_map(self.lake.spark, clean_and_list_batches, self.sources),
            )
        )

    def _bookmark(self, source: Source, batches: list[int]) -> Bookmark:
        if not batches:
            return Bookmark()
        metadata = self.lake.note(
            self._batch_folder(source, max(batches)), _METADATA_KEY
        )
        if metadata is not None and metadata["cursor"] == self.cursor:
            return Bookmark(max(batches), metadata["mark"])
        # The batches were written by another tool or with another cursor, so derive the watermark from the rows.
        landed = self.lake.read(source.folder(self.table))
        return Bookmark(
            max(batches), landed.agg(F.max(self._position(landed))).first()[0]
        )

    def _scan(self, sources: Iterable[Source], schema: StructType) -> DataFrame:
        return self.lake.read(
            [source.folder(self.table) for source in sources],
            schema,
            recursiveFileLookup="true",
        )

    def _marks(self, bookmarks: dict[Source, Bookmark]) -> Column:
        return lookup_by_source(
            self.sources, lambda source: bookmarks[source].mark, "bigint"
        )

    def _recent_copies(
        self,
        rows: DataFrame,
        bookmarks: dict[Source, Bookmark],
        at: datetime | None,
        lookback: timedelta | None = None,
    ) -> DataFrame:
        """Return per-source copies, with lineage columns, of rows that any source of their database may be missing."""
        watermarks = [
            (source.database, bookmark.mark) for source, bookmark in bookmarks.items()
        ]
        database = F.col(DATABASE) if self._pooled else F.lit(self.sources[0].database)
        return self._copies(
            rows.filter(self._past_marks(rows, database, watermarks, lookback)), at
        )

    def _copies(self, rows: DataFrame, at: datetime | None) -> DataFrame:
        if self._pooled:
            return fan_out_to_sources(rows, self.sources, self.table, at)
        (source,) = self.sources
        return stamp(rows, source.name, self.table, at)

    def _past_marks(
        self,
        rows: DataFrame,
        owner: Column,
        watermarks: Iterable[tuple[str, int | None]],
        lookback: timedelta | None,
    ) -> Column:
        """Build a per-owner watermark filter from simple comparisons that push down to a database or Parquet."""
        cursor = column(self.cursor)
        cursor_type = rows.schema[self.cursor].dataType

        def build_predicate(watermark: int | None) -> Column:
            if watermark is None:
                return F.lit(True)
            if lookback is not None:
                return cursor.isNull() | (
                    cursor
                    >= cursor_value(watermark - to_microseconds(lookback), cursor_type)
                )
            return cursor > cursor_value(watermark, cursor_type)

        owners_by_watermark = defaultdict(set)
        for name, watermark in watermarks:
            owners_by_watermark[watermark].add(name)
        predicates = (
            owner.isin(sorted(names)) & build_predicate(watermark)
            for watermark, names in owners_by_watermark.items()
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def _position(self, rows: DataFrame) -> Column:
        return cursor_number(column(self.cursor), rows.schema[self.cursor].dataType)


def extract_incremental(
    lake: Lake,
    database: Database,
    source: Source,
    table: str,
    at: datetime | None = None,
    *,
    cursor: str,
    use_bookmark: bool = True,
) -> TableOutcome:
    """Append the rows past the table's bookmark as a new batch. The filter is pushed down to the database.

    Rows with a null cursor are skipped and counted in the outcome. If there is no watermark
    yet, or ``use_bookmark`` is false, the table is replaced by a full load instead.
    """
    batched_table = BatchedTable(lake.in_place(), [source], table, cursor, pooled=False)
    bookmarks = batched_table.bookmarks()
    if use_bookmark and (watermark := bookmarks[source].mark) is not None:
        rows = database.read_for_tail(table, cursor, watermark)
        if null_count := database.count_nulls(table, cursor):
            _warn_of_null_cursors(source, table, cursor, null_count)
        counts = batched_table.append_past(bookmarks, rows, at)
    else:
        rows, null_count = database.read(table), 0
        counts = batched_table.reload(rows, at)
    schema = _with_batch_field(stamp(rows, source.name, table).schema)
    return TableOutcome(
        source,
        table,
        LANDED,
        counts.get(source.name, 0),
        schema,
        (BATCH,),
        null_cursor_rows=null_count,
    )


def find_rows_missed_by_bookmark(
    rows: DataFrame, database: str, cursor: str, committed_at: str
) -> DataFrame:
    """Return the rows that daily incremental loads miss because a greater ``cursor`` value committed first.

    Adds ``first_run``, the first daily run that could see the row, and ``mark``, the watermark at
    that time. Watermarks are computed from one row per database and day, which avoids sorting all rows.
    """
    rows = rows.withColumn("first_run", next_daily_run(committed_at))
    earlier_runs = (
        Window.partitionBy(database)
        .orderBy("first_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        rows.groupBy(database, "first_run")
        .agg(F.max(cursor).alias("mark"))
        .withColumn("mark", F.max("mark").over(earlier_runs))
    )
    return skew_aware_join(
        rows, materialize_for_size_stats(watermarks), [database, "first_run"]
    ).filter(F.col(cursor) < F.col("mark"))


def _warn_of_null_cursors(source: Source, table: str, cursor: str, count: int) -> None:
    log.warning(
        "WARN %d rows of %r in %r have no %s; only a full load lands them",
        count,
        table,
        source.name,
        cursor,
    )


def _with_batch_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH, IntegerType())])
