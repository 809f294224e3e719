"""Change data capture (CDC), version history and as-of joins over successive full snapshots of a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.functions.clock import local_date
from landfall.functions.columns import column, struct_of_columns
from landfall.operators.ordered import OrderedGroups
from landfall.operators.skew import skew_aware_join, materialize_for_size_stats
from landfall.runtime import fits_broadcast, union_all
from landfall.scratch import materialize

BEFORE, AFTER = "_before", "_after"
PREVIOUS, NEXT = "_previous_read", "_next_read"

_MIN_VERSION = -(2**63)


class TableSnapshots:
    """Full snapshots of one table. A *snapshot* is all rows with the same ``database`` and ``read_at``.

    ``keys`` uniquely identify a row within a snapshot and must not be null.
    """

    def __init__(
        self, rows: DataFrame, database: str, read_at: str, keys: Sequence[str]
    ):
        self.rows = rows
        self.database = database
        self.read_at = read_at
        self.keys = list(keys)
        self.values = [
            name for name in rows.columns if name not in (database, read_at, *keys)
        ]
        self._read = [database, read_at]

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per snapshot, with the timestamps of its database's previous and next snapshots."""
        snapshots = self._reads_in_time.neighbours(
            self._reads, "_times", F.col(self.read_at)
        )
        timestamps = F.col("_times")
        return materialize_for_size_stats(
            snapshots.select(
                *self._read,
                timestamps["previous"].alias(PREVIOUS),
                timestamps["next"].alias(NEXT),
            )
        )

    def changes(self) -> DataFrame:
        """Return one row per snapshot and key that changed since the previous snapshot.

        ``_before`` and ``_after`` are structs of the value columns, null for inserts and deletes respectively.
        The table is shuffled only once: each row emits its own insert or update, plus a delete
        if its key is missing from the next snapshot.
        """
        rows = self._with_neighbours()
        read_at = F.col(self.read_at)
        before = F.col(BEFORE)
        after = F.col(AFTER)
        null_struct = F.lit(None).cast(rows.schema[AFTER].dataType)

        def build_change(
            changed_at: Column, previous_at: Column, old: Column, new: Column
        ) -> Column:
            return F.struct(
                changed_at.alias(self.read_at),
                previous_at.alias(PREVIOUS),
                old.alias(BEFORE),
                new.alias(AFTER),
            )

        is_upsert = F.col(PREVIOUS).isNotNull() & ~before.eqNullSafe(after)
        is_deleted_next = F.col(NEXT).isNotNull() & F.col("_following").isNull()
        change_records = F.array(
            F.when(is_upsert, build_change(read_at, F.col(PREVIOUS), before, after)),
            F.when(
                is_deleted_next, build_change(F.col(NEXT), read_at, after, null_struct)
            ),
        )
        changes = rows.filter(is_upsert | is_deleted_next).select(
            self.database, *self.keys, F.inline(change_records)
        )
        return changes.filter(F.col(self.read_at).isNotNull())

    def diff(self) -> DataFrame:
        """Return ``changes`` as a changelog of inserts, updates and deletes, listing each update's changed columns."""
        before, after = F.col(BEFORE), F.col(AFTER)
        change_type = (
            F.when(before.isNull(), "insert")
            .when(after.isNull(), "delete")
            .otherwise("update")
        )
        changed_cols = (
            F.when(~before[name].eqNullSafe(after[name]), name) for name in self.values
        )
        return self.changes().select(
            *self._read,
            *self.keys,
            F.col(PREVIOUS).alias(f"previous_{self.read_at}"),
            change_type.alias("change"),
            F.when(change_type == "update", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )

    def history(self) -> DataFrame:
        """Build SCD Type 2 history, with one version per run of consecutive snapshots in which a row is unchanged.

        ``valid_to`` is the timestamp of the snapshot that ended the version, or null for the current version.
        """
        is_version_start = ~F.col(BEFORE).eqNullSafe(F.col(AFTER))
        is_version_end = ~F.col("_following").eqNullSafe(F.col(AFTER))
        boundaries = self._with_neighbours().filter(is_version_start | is_version_end)
        # Among the boundary rows, a version's start row is immediately followed by its end row.
        versions = self._copies_in_time.neighbours(
            boundaries, "_edges", F.struct(NEXT)
        ).filter(is_version_start)
        return self._copies_in_time.row_number(versions, "version_no").select(
            self.database,
            *self.keys,
            F.col("version_no").cast("int"),
            *(F.col(AFTER)[name].alias(name) for name in self.values),
            F.col(self.read_at).alias("valid_from"),
            F.when(is_version_end, F.col(NEXT))
            .otherwise(F.col("_edges.next")[NEXT])
            .alias("valid_to"),
        )

    def cursor_coverage(self, cursor: str) -> DataFrame:
        """Count the changes a high watermark on ``cursor`` would capture and miss, for each snapshot after the first."""
        max_cursors = (
            self.rows.groupBy(self._read)
            .agg(F.max(cursor))
            .toDF(self.database, PREVIOUS, "mark")
        )
        watermarks = materialize(
            self.calendar.join(max_cursors, [self.database, PREVIOUS]).select(
                *self._read, "mark"
            )
        )
        cursor_value = F.col(AFTER)[cursor]
        is_deleted = F.col(AFTER).isNull()
        is_captured = cursor_value.isNotNull() & (
            F.col("mark").isNull() | (cursor_value > F.col("mark"))
        )
        conditions = {
            "caught_rows": is_captured,
            "missed_rows": ~is_deleted & ~is_captured,
            "deleted_rows": is_deleted,
        }
        counts = (
            skew_aware_join(
                self.changes(), watermarks, self._read, skewed_like=self.rows
            )
            .groupBy(self._read)
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )
        return watermarks.join(counts, self._read, "left").fillna(0, list(conditions))

    def as_of(
        self, events: DataFrame, event_time: str, daily_snapshot_limit: int = 48
    ) -> DataFrame:
        """Join each event to its key's values in the latest snapshot as of ``event_time``.

        Adds the snapshot timestamp, ``found`` and the value columns. The snapshot lookup needs no shuffle,
        except for events whose database has more than ``daily_snapshot_limit`` snapshots on any one day.
        """
        daily_counts = self._reads.groupBy(
            self.database, local_date(self.read_at)
        ).count()
        max_daily_snapshots = daily_counts.agg(F.max("count")).first()[0] or 0
        lookup_events = events
        lookup_snapshots = self.calendar
        sort_results = []
        if max_daily_snapshots > daily_snapshot_limit:
            hot_databases = materialize(
                daily_counts.filter(F.col("count") > daily_snapshot_limit)
                .select(self.database)
                .distinct()
            )
            lookup_events = skew_aware_join(
                events, hot_databases, [self.database], "left_anti"
            )
            lookup_snapshots = skew_aware_join(
                lookup_snapshots, hot_databases, [self.database], "left_anti"
            )
            hot_events = skew_aware_join(
                events, hot_databases, [self.database], "left_semi"
            )
            sort_results = [self._current_read_by_sorting(hot_events, event_time)]
        lookup_result = self._current_read_by_day(
            lookup_events,
            lookup_snapshots,
            event_time,
            min(max_daily_snapshots, daily_snapshot_limit),
        )
        resolved_events = union_all([lookup_result, *sort_results])
        snapshot_rows = self.rows.withColumn("found", F.lit(True))
        return skew_aware_join(
            resolved_events, snapshot_rows, [*self._read, *self.keys], "left", events
        ).fillna({"found": False})

    def publication_decisions(self, max_shrink_factor: int = 2) -> DataFrame:
        """Mark each snapshot as published unless its row count shrank by more than ``max_shrink_factor``.

        The baseline is the last published snapshot, so one task scans each database's row counts in
        time order. It reads one row per snapshot and keeps only the last published one as state.
        """
        counts = self.rows.groupBy(self._read).agg(F.count(F.lit(1)).alias("row_count"))
        serving_col = f"serving_{self.read_at}"
        schema = StructType([*counts.schema, StructField("baseline_count", LongType())])
        schema.add(serving_col, counts.schema[self.read_at].dataType)

        def evaluate_snapshots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_database = serving_at = serving_count = None
            for batch in batches:
                baselines, serving_timestamps = [], []
                databases, timestamps, row_counts = batch.columns
                for database, read_at, row_count in zip(
                    databases.to_pylist(), timestamps, row_counts.to_pylist()
                ):
                    baselines.append(
                        serving_count if database == current_database else None
                    )
                    if (
                        baselines[-1] is None
                        or row_count * max_shrink_factor >= serving_count
                    ):
                        current_database = database
                        serving_at = read_at
                        serving_count = row_count
                    serving_timestamps.append(serving_at)
                with_baseline = batch.append_column(
                    "baseline_count", pa.array(baselines, pa.int64())
                )
                yield with_baseline.append_column(
                    serving_col, pa.array(serving_timestamps, timestamps.type)
                )

        decisions = (
            counts.repartition(self.database)
            .sortWithinPartitions(self._read)
            .mapInArrow(evaluate_snapshots, schema)
        )
        is_published = (F.col(serving_col) == F.col(self.read_at)).alias("published")
        return decisions.select(
            *counts.columns, "baseline_count", is_published, serving_col
        )

    @cached_property
    def _reads(self) -> DataFrame:
        return materialize(self.rows.select(self._read).distinct())

    @cached_property
    def _reads_in_time(self) -> OrderedGroups:
        return OrderedGroups.of(self._reads, [self.database], [self.read_at])

    @cached_property
    def _copies_in_time(self) -> OrderedGroups:
        """Each key's rows in time order. A key has at most one row per snapshot, so skew needs very many snapshots."""
        grouping = [*self.keys, self.database], [self.read_at]
        return (
            OrderedGroups.of(self.rows, *grouping)
            if self._reads_in_time.is_split
            else OrderedGroups(*grouping)
        )

    def _with_neighbours(self) -> DataFrame:
        """Return each row with its key's values in the previous and next snapshots, or null where absent."""
        key_cols = [*self._read, *map(column, self.keys)]
        # Spark evaluates window arguments before the shuffle, so keep values only in the struct to avoid shuffling them twice.
        rows = self.rows.select(
            *key_cols,
            F.struct(self.read_at, struct_of_columns(self.values).alias(AFTER)).alias(
                "_copy"
            ),
        )
        # Highly compressed data can be estimated as smaller than its calendar. Without a join hint, Spark would
        # broadcast the data and then sort all of it in the calendar's few partitions.
        calendar = self.calendar.hint(
            "broadcast" if fits_broadcast(self.calendar) else "merge"
        )
        with_calendar = skew_aware_join(rows, calendar, self._read)

        def get_values_at(timestamp_col: str, record: Column) -> Column:
            return F.when(record[self.read_at] == F.col(timestamp_col), record[AFTER])

        return self._copies_in_time.neighbours(
            with_calendar, "_copies", F.col("_copy")
        ).select(
            *key_cols,
            F.col("_copy")[AFTER].alias(AFTER),
            PREVIOUS,
            NEXT,
            get_values_at(PREVIOUS, F.col("_copies.previous")).alias(BEFORE),
            get_values_at(NEXT, F.col("_copies.next")).alias("_following"),
        )

    def _current_read_by_day(
        self,
        events: DataFrame,
        snapshots: DataFrame,
        event_time: str,
        max_daily_snapshots: int,
    ) -> DataFrame:
        """Find each event's as-of snapshot in a small per-day lookup table, which avoids shuffling the events."""
        day_keys = [self.database, "_day"]
        last_day = materialize_for_size_stats(
            self._reads.groupBy(self.database).agg(
                F.max(local_date(self.read_at)).alias("_day")
            )
        )
        events_with_day = skew_aware_join(events, last_day, [self.database], "left")
        # A database's last snapshot stays current, so clamp later events to that day.
        events_with_day = events_with_day.withColumn(
            "_day", F.least(local_date(event_time), F.col("_day"))
        )

        valid_days = F.sequence(
            local_date(self.read_at), local_date(F.coalesce(NEXT, self.read_at))
        )
        snapshots_by_day = (
            snapshots.select(*self._read, F.explode(valid_days).alias("_day"))
            .groupBy(day_keys)
            .agg(F.sort_array(F.collect_list(self.read_at), asc=False).alias("_reads"))
        )
        # Candidates are that day's snapshots plus the last one before it, newest first.
        candidates = [F.get("_reads", i) for i in range(max_daily_snapshots + 1)]
        read_at = F.coalesce(
            *(F.when(ts <= F.col(event_time), ts) for ts in candidates)
        )
        return skew_aware_join(
            events_with_day,
            materialize_for_size_stats(snapshots_by_day),
            day_keys,
            "left",
        ).select(*events.columns, read_at.alias(self.read_at))

    def _current_read_by_sorting(self, events: DataFrame, event_time: str) -> DataFrame:
        """Forward-fill snapshot timestamps over a sorted union of events and snapshots. Snapshots sort first on ties."""
        event_micros = F.coalesce(F.unix_micros(event_time), F.lit(_MIN_VERSION))
        snapshots = self._reads.select(
            self.database,
            F.unix_micros(self.read_at).alias("_at"),
            F.lit(0).alias("_is_event"),
        )
        timeline = union_all(
            [
                events.withColumns({"_at": event_micros, "_is_event": F.lit(1)}),
                snapshots,
            ]
        )
        read_at = F.timestamp_micros(F.when(F.col("_is_event") == 0, F.col("_at")))
        filled = OrderedGroups.of(
            timeline, [self.database], ["_at", "_is_event"]
        ).running_max(timeline, self.read_at, read_at)
        return filled.filter(F.col("_is_event") == 1).select(
            *events.columns, self.read_at
        )
