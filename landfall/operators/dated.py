"""Date-partitioned tables: daily snapshots, backfills, retention and schema evolution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import insort
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from landfall.functions.clock import LOCAL_ZONE, local_date
from landfall.functions.lineage import EXTRACTION_TS, stamp
from landfall.functions.widening import common_schema
from landfall.operators.extract import LANDED, Database, TableOutcome
from landfall.operators.layout import require_layout
from landfall.operators.pooled import DATABASE_FOLDER, database_folder, table_folder
from landfall.runtime import parallel_map, union_all
from landfall.settings import Source
from landfall.sinks.evolution import by_schema, widening
from landfall.sinks.lake import Lake

EXTRACTION_DATE = "_extraction_date"

# The placeholder that Spark and Hive use for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatePartitionedTables(ABC):
    """One logical table stored in a folder per source or database, each partitioned as ``<date_column>=<date>/``."""

    def __init__(self, lake: Lake, date_column: str):
        self.lake = lake
        self.date_column = date_column

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the root folder of each table."""

    @abstractmethod
    def folder_of_row(self) -> Column:
        """Return an expression for each row's target table folder."""

    @abstractmethod
    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions of all tables. Filtering on the date column enables partition pruning."""

    def dates(self, folder: str) -> dict[date, str]:
        """Return one table's partition folders keyed by date, excluding the null partition."""
        partitions = self.lake.partitions(folder, self.date_column)
        return {
            date.fromisoformat(day): part
            for day, part in partitions.items()
            if day != _NULL_PARTITION
        }

    def partition_of_row(self) -> Column:
        partition_value = F.coalesce(
            F.col(self.date_column).cast("string"), F.lit(_NULL_PARTITION)
        )
        return F.concat(
            self.folder_of_row(), F.lit(f"/{self.date_column}="), partition_value
        )

    def replace_dates(self, df: DataFrame, rebalance: bool = False) -> list[str]:
        """Overwrite only the date partitions present in ``df`` for each table, and return their folders.

        There is no shuffle unless ``rebalance`` is set. Set it when every task has rows for many dates.
        """
        require_layout(self.lake, self.folders(), self.date_column)
        with self.lake.staging() as stage:
            return stage.write_each(
                df,
                self.partition_of_row(),
                omit=[self.date_column],
                rebalance=rebalance,
            )

    def replay(self, df: DataFrame, run_time_col: str = EXTRACTION_TS) -> None:
        """Land snapshots from multiple runs. Each overwrites its own date partition, in ``run_time_col`` order.

        All runs are staged in one scan with no shuffle, however often a date was rerun. As with separate
        runs, overwritten snapshots are kept as retired versions, so a bad rerun can be rolled back.
        """
        require_layout(self.lake, self.folders(), self.date_column)
        run_folder_expr = F.format_string(
            "%s/%d", self.partition_of_row(), F.unix_micros(run_time_col)
        )
        with self.lake.staging() as stage:
            pending_runs = defaultdict(list)
            for run_folder in stage.write_each(
                df, run_folder_expr, omit=[self.date_column]
            ):
                partition, _, microseconds = run_folder.rpartition("/")
                insort(pending_runs[partition], int(microseconds))
            while pending_partitions := [
                partition for partition, run_times in pending_runs.items() if run_times
            ]:
                for partition in pending_partitions:
                    stage.retarget(
                        f"{partition}/{pending_runs[partition].pop(0)}", partition
                    )
                self.lake.publish(stage, pending_partitions)

    def backfill(self, df: DataFrame, start: date, end: date) -> None:
        """Reload the dates from ``start`` to ``end`` inclusive, retiring partitions that no longer have rows."""
        written = set(
            self.replace_dates(
                df.filter(F.col(self.date_column).between(start, end)), rebalance=True
            )
        )
        partitions = (
            item for folder in self.folders() for item in self.dates(folder).items()
        )
        self.lake.retire(
            [
                part
                for day, part in partitions
                if start <= day <= end and part not in written
            ]
        )

    def expire(self, keep_newest: int = 3) -> list[str]:
        """Retire each table's date partitions, except the latest ``keep_newest`` and the earliest in each month.

        Returns the retired folders, which can be passed to ``Lake.purge`` to free their storage.
        """
        require_layout(self.lake, self.folders(), self.date_column)
        tables = parallel_map(self.lake.spark, self.dates, self.folders())
        expired = [
            dates[day]
            for dates in tables
            for day in sorted(dates.keys() - dates_to_keep(dates, keep_newest))
        ]
        self.lake.retire(expired)
        return expired

    def read_evolved(self, min_schema: StructType | None = None) -> DataFrame:
        """Read all date partitions as one DataFrame, merging their schemas.

        Columns are matched by name and cast to their widest type; missing columns are filled with nulls.
        No data is rewritten, and a table's partitions that share a schema are read in one scan.
        Columns in ``min_schema`` are included even if no partition has them.
        """
        lake = self.lake
        date_field = StructField(self.date_column, DateType())
        scans = [
            (table, StructType([*schema, date_field]), parts)
            for table in self.folders()
            for schema, parts in by_schema(
                lake, lake.partitions(table, self.date_column).values()
            ).items()
        ]
        merged_schema = common_schema(
            [schema for _, schema, _ in scans] + [min_schema or StructType()]
        )

        def read_and_widen(scan: tuple[str, StructType, list[str]]) -> DataFrame:
            table, schema, parts = scan
            return lake.read(parts, schema, basePath=lake.path(table)).selectExpr(
                widening(schema, merged_schema)
            )

        return union_all(
            parallel_map(lake.spark, read_and_widen, scans)
            or [lake.read([], merged_schema)]
        )


class DatePartitionedBySource(DatePartitionedTables):
    """A date-partitioned ``table`` with one folder per source. Input rows must have lineage columns."""

    def __init__(
        self,
        lake: Lake,
        sources: Sequence[Source],
        table: str,
        date_column: str = EXTRACTION_DATE,
    ):
        super().__init__(lake, date_column)
        self._sources = sources
        self._table = table

    def folders(self) -> list[str]:
        return [source.folder(self._table) for source in self._sources]

    def folder_of_row(self) -> Column:
        return table_folder(self._sources, self._table)

    def read(self, schema: StructType) -> DataFrame:
        return self.lake.read_partitioned(self.folders(), schema)


class DatePartitionedByDatabase(DatePartitionedTables):
    """A pooled table with one folder per database under ``parent``. All folders are read in a single scan."""

    def __init__(self, lake: Lake, parent: str, date_column: str):
        super().__init__(lake, date_column)
        self._parent = parent

    def folders(self) -> list[str]:
        return list(self.lake.partitions(self._parent, DATABASE_FOLDER).values())

    def folder_of_row(self) -> Column:
        return database_folder(self._parent)

    def read(self, schema: StructType) -> DataFrame:
        stored_schema = StructType(
            [*schema, StructField(DATABASE_FOLDER, StringType())]
        )
        return self.lake.read_partitioned([self._parent], stored_schema).drop(
            DATABASE_FOLDER
        )


def dates_to_keep(dates: Collection[date], keep_newest: int) -> set[date]:
    newest_first = sorted(dates, reverse=True)
    earliest_by_month = {(day.year, day.month): day for day in newest_first}
    return {*newest_first[:keep_newest], *earliest_by_month.values()}


def with_extraction_date(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return df.withColumn(EXTRACTION_DATE, local_date(EXTRACTION_TS, zone))


def daily_snapshot(
    lake: Lake,
    database: Database,
    source: Source,
    table: str,
    at: datetime | None = None,
    *,
    zone: str = LOCAL_ZONE,
) -> TableOutcome:
    """Land a snapshot of a table in the partition for the run's local date.

    A rerun overwrites only its own date partition, and does so even if the source table is empty.
    """
    at = at or datetime.now(timezone.utc)
    lake = lake.in_place()
    folder = source.folder(table)
    require_layout(lake, [folder], EXTRACTION_DATE)
    df = stamp(database.read(table), source.name, table, at)
    snapshot_date = lake.spark.range(1).select(local_date(F.lit(at), zone)).first()[0]
    row_count = lake.replace(df, f"{folder}/{EXTRACTION_DATE}={snapshot_date}")
    return TableOutcome(
        source,
        table,
        LANDED,
        row_count,
        with_extraction_date(df).schema,
        (EXTRACTION_DATE,),
    )
