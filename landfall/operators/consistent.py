"""Point-in-time consistent snapshots of multiple tables, taken without blocking database writers.

Tables and their key ranges are read in separate sessions at different times, so together they
can show a state that never existed. The database's change journal is used to reconcile them: its
position is recorded before and after the reads, and every key that changed in between is replaced
by its latest journalled state. The result is the exact database state at the second position.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column, struct_of_columns
from landfall.functions.lineage import stamp
from landfall.operators.extract import TableOutcome
from landfall.operators.ordered import OrderedGroups
from landfall.operators.pooled import land_tables_together
from landfall.operators.skew import latest, skew_aware_join
from landfall.runtime import parallel_map
from landfall.scratch import materialize, scratch_scope
from landfall.settings import Source
from landfall.sinks.lake import Lake
from landfall.sources.jdbc import JdbcDatabase

CHANGE_ID = "change_id"
COPIES = "copies"

_KEY = "_key"


class Journal(Protocol):
    """A change log whose entries are numbered in commit order across all tables."""

    def position(self) -> int:
        """Return the ID of the latest committed change."""

    def changes(self, table: str, after: int, up_to: int) -> DataFrame:
        """Return the after-image of each change, with its ``change_id`` and ``copies``.

        ``copies`` is the row count for the key after the change: 0 after a delete, otherwise
        1, or possibly more in a keyless table, where the whole row acts as the key.
        """


@dataclass(frozen=True)
class JournalTables:
    """A trigger-based journal, stored in a ``<table><suffix>`` table for each source table."""

    database: JdbcDatabase
    tables: Sequence[str]
    suffix: str = "_journal"

    def position(self) -> int:
        # Use a single statement so that all journal tables are read at the same point in time.
        change_id = self.database.dialect.name(CHANGE_ID)
        union_sql = " UNION ALL ".join(
            f"SELECT MAX({change_id}) AS newest FROM {self.database.qualified(table + self.suffix)}"
            for table in self.tables
        )
        return int(
            self.database.query(
                f"SELECT MAX(newest) AS newest FROM ({union_sql}) journals"
            ).first()[0]
            or 0
        )

    def changes(self, table: str, after: int, up_to: int) -> DataFrame:
        change_id = F.col(CHANGE_ID)
        return self.database.read(table + self.suffix).filter(
            (change_id > after) & (change_id <= up_to)
        )


@dataclass(frozen=True)
class ConsistentSnapshot:
    """A snapshot of ``tables`` as of journal ``position``."""

    position: int
    tables: dict[str, DataFrame]


def read_consistent_snapshot(
    read_table: Callable[[str], DataFrame],
    journal: Journal,
    keys: Mapping[str, Sequence[str] | None],
) -> ConsistentSnapshot:
    """Read the tables in ``keys`` and roll them forward to the same journal position.

    ``keys`` maps each table name to its key columns, or to ``None`` for a keyless table.
    Each read is materialised immediately. If it stayed lazy, a retried task could see later changes.
    """
    start = journal.position()
    source_dfs = {table: read_table(table) for table in keys}
    spark = next(iter(source_dfs.values())).sparkSession
    materialized_dfs = dict(
        zip(source_dfs, parallel_map(spark, materialize, source_dfs.values()))
    )
    end = journal.position()

    def apply_changes(table: str) -> DataFrame:
        return roll_forward(
            materialized_dfs[table], journal.changes(table, start, end), keys[table]
        )

    return ConsistentSnapshot(
        end, dict(zip(keys, parallel_map(spark, apply_changes, keys)))
    )


def land_consistent_snapshot(
    lake: Lake,
    sources: Sequence[Source],
    read_table: Callable[[str], DataFrame],
    journal: Journal,
    keys: Mapping[str, Sequence[str] | None],
    at: datetime | None = None,
) -> list[TableOutcome]:
    """Land a consistent snapshot of one database for its ``sources``. Tables are published together."""
    source_name = F.explode(F.lit([source.name for source in sources]))
    with scratch_scope(lake.spark):
        tables = read_consistent_snapshot(read_table, journal, keys).tables
        return land_tables_together(
            lake,
            {table: stamp(df, source_name, table, at) for table, df in tables.items()},
            sources,
        )


def replay(
    df: DataFrame,
    log: DataFrame,
    keys: Sequence[str] | None,
    seq_col: str,
    op_col: str = "op",
) -> DataFrame:
    """Apply a row-level change ``log`` to ``df``. The log has the columns of ``df`` and may contain duplicates.

    ``seq_col`` orders the changes, and ``D`` in ``op_col`` marks a delete. With ``keys``, the log may start
    before ``df`` was read. Without keys, it must start exactly at the read: a delete removes one copy
    of its row if one exists, and any other operation inserts one.
    """
    is_delete = F.col(op_col) == "D"
    if keys:
        return roll_forward(
            df,
            log.withColumns(
                {CHANGE_ID: F.col(seq_col), COPIES: (~is_delete).cast("int")}
            ),
            keys,
        )

    row_key = struct_of_columns(df.columns).alias(_KEY)
    deltas = materialize(
        log.select(
            row_key, seq_col, F.when(is_delete, -1).otherwise(1).alias("step")
        ).distinct()
    )
    running_sums = OrderedGroups.of(deltas, [_KEY], [seq_col]).running_sum(
        deltas, "so_far", F.col("step")
    )
    stats = materialize(
        running_sums.groupBy(_KEY).agg(
            F.sum("step").alias("net"), F.min("so_far").alias("lowest")
        )
    )
    keyed_df = df.select(row_key, F.monotonically_increasing_id().alias("_row"))
    initial_counts = (
        skew_aware_join(keyed_df, stats.select(_KEY), [_KEY], "left_semi")
        .groupBy(_KEY)
        .count()
    )
    # Unmatched deletes are no-ops: raise the initial count just enough that the running count never goes negative.
    copies = F.greatest(F.coalesce("count", F.lit(0)), -F.col("lowest")) + F.col("net")
    changes = stats.join(initial_counts, _KEY, "left").select(
        f"{_KEY}.*", copies.alias(COPIES), F.lit(0).alias(CHANGE_ID)
    )
    return roll_forward(df, changes, None)


def roll_forward(
    df: DataFrame, changes: DataFrame, keys: Sequence[str] | None
) -> DataFrame:
    """Merge ``changes`` into ``df``, replacing all rows for each changed key with that key's latest state.

    The result is the same whether the read saw a change, missed it, or saw a row twice because it moved.
    """
    columns = [column(name) for name in df.columns]
    # Wrap the join key in a struct so that the comparison is null-safe.
    join_key = F.struct(*map(column, keys or df.columns))
    typed_changes = changes.select(
        *(column(f.name).cast(f.dataType) for f in df.schema), CHANGE_ID, COPIES
    )
    latest_changes = materialize(
        latest(typed_changes.withColumn(_KEY, join_key), [_KEY], [CHANGE_ID])
    )
    # The row ID distinguishes duplicates, so that a heavily duplicated row can be distributed across tasks.
    keyed_df = df.withColumns({_KEY: join_key, "_row": F.monotonically_increasing_id()})
    unchanged_df = skew_aware_join(
        keyed_df, latest_changes.select(_KEY), [_KEY], "left_anti"
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), F.col(COPIES).cast("int")))
    return unchanged_df.select(columns).unionByName(
        latest_changes.withColumn("_copy", exploded_copies).select(columns)
    )
