"""Read a live database over JDBC, using the schemas reported by the database."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import parse_qsl, quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from landfall.functions.cursors import TIME_TYPES, cursor_value
from landfall.functions.widening import is_integral_type
from landfall.runtime import collect_bounded
from landfall.settings import Credentials
from landfall.sources.dialects import MYSQL, Dialect, dialect_of
from landfall.sources.ranges import (
    BINS_PER_PASS,
    Cut,
    KeyBin,
    balanced_cuts,
    range_predicates,
)

FETCH_SIZE = 10_000
MAX_TABLES = 100_000

# Spark's metadata key for string columns with a declared length. Unbounded text cannot be sorted or compared.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_TLS_MODES = ("REQUIRED", "VERIFY_CA", "VERIFY_IDENTITY")


@dataclass(frozen=True)
class Connection:
    """Connection settings for one database. ``options`` are passed to Spark's JDBC reader."""

    url: str = field(repr=False)
    database: str
    credentials: Credentials | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def mysql(
        cls,
        host: str,
        port: int,
        database: str,
        credentials: Credentials,
        **options: str,
    ) -> Connection:
        return cls(
            f"jdbc:mysql://{host}:{port}/{quote(database, safe='')}",
            database,
            credentials,
            options,
        )

    @property
    def dialect(self) -> Dialect:
        return dialect_of(self.url)

    def properties(self) -> dict[str, str]:
        dialect = self.dialect
        properties = {
            "driver": dialect.jdbc_class,
            "fetchsize": str(FETCH_SIZE),
            "sessionInitStatement": dialect.select_database.format(
                database=dialect.name(self.database)
            ),
        }
        if dialect is MYSQL:
            # Without a cursor, MySQL ignores the fetch size and buffers the entire result set in memory.
            properties |= {"useCursorFetch": "true", "sslMode": self._tls_mode()}
        if self.credentials:
            properties |= {
                "user": self.credentials.username,
                "password": self.credentials.password,
            }
        return properties | dict(self.options)

    def _tls_mode(self) -> str:
        """Resolve ``sslMode``. TLS is always required; the URL or options may only select a stricter mode."""
        params = dict(parse_qsl(self.url.partition("?")[2])) | dict(self.options)
        mode = params.get("sslMode", "REQUIRED").upper()
        if mode not in _TLS_MODES:
            raise ValueError(
                f"MySQL connections need TLS: sslMode must be one of {_TLS_MODES}"
            )
        return mode


class JdbcDatabase:
    """JDBC reader for one source database.

    ``read`` range-partitions a table on its ``split_columns``, if configured. Other tables with more than
    ``rows_per_range`` rows are split on the primary key, falling back to integer, temporal or string columns.
    ``max_ranges`` limits the connections per table. Ranges are read in separate sessions and
    do not share a snapshot; see ``operators.consistent`` for a point-in-time copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        split_columns: Mapping[str, str | Sequence[str]] | None = None,
        max_ranges: int = 8,
        rows_per_range: int = 1_000_000,
    ):
        self._spark = spark
        self._connection = connection
        self._split_columns = split_columns or {}
        self._max_ranges = max_ranges
        self._rows_per_range = rows_per_range
        self.dialect = connection.dialect

    def qualified(self, table: str) -> str:
        return self.dialect.name(self._connection.database, table)

    def base_tables(self) -> list[str]:
        """Return this database's table names, excluding views, sorted by code point."""
        sql = self.dialect.base_tables.format(
            database=self.dialect.text(self._connection.database)
        )
        return sorted(
            row[0] for row in collect_bounded(self.query(sql), MAX_TABLES, "tables")
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows of ``table``, in parallel where possible and worthwhile."""
        if table in self._split_columns:
            return self.scan_ranges(table, self._split_columns[table], self._max_ranges)
        table_df = self.scan(table)
        key, estimated_rows = self._key_and_size(table)
        num_ranges = self._ranges_for(estimated_rows)
        if num_ranges > 1 and key and _is_splittable(table_df.schema[key]):
            return self.scan_ranges(
                table, key, num_ranges, distinct_values=estimated_rows
            )
        if num_ranges > 1 and (columns := _choose_split_columns(table_df.schema)):
            return self.scan_ranges(table, columns, num_ranges)
        return table_df

    def read_for_tail(self, table: str, cursor_column: str, bookmark: int) -> DataFrame:
        """Read all rows of ``table``, balancing ranges over rows whose ``cursor_column`` exceeds ``bookmark``.

        Ranges computed over the whole table would assign every new row to the last task.
        """
        table_df = self.scan(table)
        key = self.dialect.name(cursor_column)
        cursor_type = table_df.schema[cursor_column].dataType
        is_new = [f"{key} > {self._constant(bookmark, cursor_type)}"]
        sql = f"SELECT MAX({key}) AS high_key, COUNT(*) AS new_rows FROM {self._part(table, is_new)}"
        high, new_row_count = (
            self.query(sql)
            .toDF("high", "rows")
            .select(F.col("high").cast("string"), "rows")
            .first()
        )
        if (num_ranges := self._ranges_for(new_row_count)) <= 1:
            return table_df
        if isinstance(cursor_type, TIME_TYPES):
            return self._scan_quantiles(
                table, cursor_column, math.ceil(new_row_count / num_ranges), is_new
            )
        return self._scan_balanced(
            table,
            [cursor_column],
            num_ranges,
            [KeyBin((), bookmark + 1, int(high), new_row_count)],
        )

    def count_nulls(self, table: str, column: str) -> int:
        """Count the nulls in ``column``, pushing the aggregation down to the database."""
        return self._count(table, [f"{self.dialect.name(column)} IS NULL"])

    def scan(self, table: str) -> DataFrame:
        """Read all rows of ``table`` over a single connection."""
        return self._load(self.qualified(table))

    def query(self, sql: str) -> DataFrame:
        """Push a ``SELECT`` down to the database, so only its result is transferred."""
        return self._load(f"({sql}) pushed_query")

    def scan_ranges(
        self,
        table: str,
        columns: str | Sequence[str],
        num_ranges: int,
        distinct_values: int = 0,
    ) -> DataFrame:
        """Read each row of ``table`` exactly once, including null keys, in up to ``num_ranges`` parallel ranges.

        Integer ranges are balanced by row count using a histogram, regardless of skew, and additional
        integer ``columns`` split hot keys that are too large for one range. The histogram query is
        skipped if ``distinct_values`` indicates that the column is a sequence with few gaps.
        Date, timestamp and string columns are split at quantiles computed by the database.
        """
        if num_ranges < 1:
            raise ValueError("a scan needs at least one range")
        column, *tie_breakers = [columns] if isinstance(columns, str) else columns
        table_df = self.scan(table)
        all_integral = all(
            is_integral_type(table_df.schema[name].dataType)
            for name in (column, *tie_breakers)
        )
        if not all_integral and (
            tie_breakers or not _is_splittable(table_df.schema[column])
        ):
            raise ValueError(
                f"cannot split {table} on {columns}: ranges need integers, or one time or short text"
            )
        if num_ranges == 1:
            return table_df
        if not all_integral:
            is_not_null = [f"{self.dialect.name(column)} IS NOT NULL"]
            return self._scan_quantiles(
                table,
                column,
                self._count(table, is_not_null) // num_ranges + 1,
                is_not_null,
            )

        low, high = self._bounds(table, column)
        if distinct_values / 2 < _span(low, high) <= distinct_values * 2:
            partition_options = {
                "partitionColumn": column,
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": str(num_ranges),
            }
            return self._load(self.qualified(table), **partition_options)
        bins = self._histogram(table, column, _span(low, high))
        return self._scan_balanced(table, [column, *tie_breakers], num_ranges, bins)

    def scan_between(
        self, table: str, column: str, split_points: Iterable[int]
    ) -> DataFrame:
        """Read each row of ``table`` exactly once for any ``split_points``, starting a new range at each one.

        ``operators.splits`` derives balanced split points from a previous load without querying the database.
        """
        sorted_points = [(point,) for point in sorted(set(map(int, split_points)))]
        return self._load(
            self.qualified(table),
            range_predicates([self.dialect.name(column)], sorted_points),
        )

    def _ranges_for(self, row_count: int) -> int:
        return min(self._max_ranges, math.ceil(row_count / self._rows_per_range))

    def _scan_balanced(
        self,
        table: str,
        columns: Sequence[str],
        num_ranges: int,
        bins: Sequence[KeyBin],
    ) -> DataFrame:
        keys = [self.dialect.name(column) for column in columns]
        split_points = balanced_cuts(
            bins,
            num_ranges,
            lambda oversized_bins: self._finer_bins(table, keys, oversized_bins),
        )
        return self._load(self.qualified(table), range_predicates(keys, split_points))

    def _finer_bins(
        self, table: str, keys: Sequence[str], bins: Sequence[KeyBin]
    ) -> dict[KeyBin, list[KeyBin]]:
        """Refine all ``bins`` in one query. A single-value bin is replaced by the range of the next key column."""
        refinements = {}
        for key_bin in bins:
            prefix, low, high, _ = key_bin
            prefix = (*prefix, low) if low == high else prefix
            if len(prefix) < len(keys):
                key = keys[len(prefix)]
                slot = f"{keys[len(prefix)]} * 0"
                conditions = [
                    f"{k} IS NULL" if value is None else f"{k} = {value}"
                    for k, value in zip(keys, prefix)
                ]
                if low != high:
                    conditions = [*conditions, f"{key} BETWEEN {low} AND {high}"]
                    slot = self._slot(key, high - low)
                refinements[key_bin] = _BinRefinement(
                    len(refinements), prefix, " AND ".join(conditions), key, slot
                )
        if not refinements:
            return {}

        def build_case_expr(attr: str) -> str:
            return f"CASE {' '.join(f'WHEN {case.where} THEN {getattr(case, attr)}' for case in refinements.values())} END"

        histogram_df = self.query(
            "SELECT bin_no, MIN(k) AS low_key, MAX(k) AS high_key, COUNT(*) AS bin_rows FROM"
            f" (SELECT {build_case_expr('number')} AS bin_no, {build_case_expr('key')} AS k, {build_case_expr('slot')} AS slot"
            f" FROM {self._part(table, [' OR '.join(case.where for case in refinements.values())])}) binned"
            " GROUP BY bin_no, slot"
        )
        sub_bins: list[list[tuple]] = [[] for _ in refinements]
        for bin_index, *stats in collect_bounded(
            histogram_df, 100 * BINS_PER_PASS * len(refinements), "bins"
        ):
            sub_bins[bin_index].append(_to_ints(stats))
        return {
            key_bin: [KeyBin(case.prefix, *row) for row in sub_bins[case.number]]
            for key_bin, case in refinements.items()
        }

    def _scan_quantiles(
        self, table: str, column: str, rows_per_range: int, conditions: Sequence[str]
    ) -> DataFrame:
        """Read all rows, starting a new range after every ``rows_per_range`` rows that match ``conditions``.

        Split points keep the database's sort order, so ranges have no gaps or overlaps under any collation.
        """
        key = self.dialect.name(column)
        sql = self.dialect.quantiles.format(
            key=key, rows=self._part(table, conditions), step=rows_per_range
        )
        quantiles = sorted(
            collect_bounded(self.query(sql), 100 * BINS_PER_PASS, "cuts"),
            key=lambda row: row[1],
        )
        split_points = list(
            dict.fromkeys((self.dialect.text(point),) for point, _ in quantiles)
        )
        return self._load(
            self.qualified(table), range_predicates([key], split_points[1:])
        )

    def _constant(self, bookmark: int, cursor_type: DataType) -> str:
        """Render a bookmark as a SQL literal. JDBC expresses timestamps in the JVM's default time zone."""
        if not isinstance(cursor_type, TIME_TYPES):
            return str(bookmark)
        value = cursor_value(bookmark, cursor_type)
        if isinstance(cursor_type, TimestampType):
            jvm_timezone = self._spark._jvm.java.time.ZoneId.systemDefault().getId()
            value = F.convert_timezone(
                None, F.lit(jvm_timezone), value.cast("timestamp_ntz")
            )
        return self.dialect.text(
            self._spark.sql("VALUES 1").select(value.cast("string")).first()[0]
        )

    def _count(self, table: str, conditions: Sequence[str] = ()) -> int:
        return int(
            self.query(
                f"SELECT COUNT(*) AS row_total FROM {self._part(table, conditions)}"
            ).first()[0]
        )

    def _bounds(self, table: str, column: str) -> tuple[str | None, str | None]:
        """Return the minimum and maximum of ``column`` as strings, as Spark's JDBC reader expects."""
        key = self.dialect.name(column)
        bounds_df = self.query(
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {self.qualified(table)}"
        )
        return tuple(
            bounds_df.select(
                [F.col(bound).cast("string") for bound in bounds_df.columns]
            ).first()
        )

    def _histogram(self, table: str, column: str, span: int) -> list[KeyBin]:
        key = self.dialect.name(column)
        histogram_df = self.query(
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key, COUNT(*) AS bin_rows"
            f" FROM {self.qualified(table)} GROUP BY {self._slot(key, span)}"
        )
        # Allow for extra bins, since rows may have been inserted after the bounds were queried.
        return [
            KeyBin((), *_to_ints(row))
            for row in collect_bounded(histogram_df, 100 * BINS_PER_PASS, "bins")
        ]

    def _slot(self, key: str, span: int) -> str:
        return f"{key} {self.dialect.integer_division} {span // BINS_PER_PASS + 1}"

    def _part(self, table: str, conditions: Sequence[str]) -> str:
        return self.qualified(table) + (
            f" WHERE {' AND '.join(conditions)}" if conditions else ""
        )

    def _key_and_size(self, table: str) -> tuple[str | None, int]:
        """Return the leading primary key column and estimated row count, falling back to an exact count."""
        key = estimated_rows = None
        if self.dialect.primary_key:
            quote_literal = self.dialect.text
            sql = self.dialect.primary_key.format(
                database=quote_literal(self._connection.database),
                table=quote_literal(table),
            )
            key, estimated_rows = self.query(sql).first() or (None, None)
        return key, (
            self._count(table) if estimated_rows is None else int(estimated_rows)
        )

    def _load(
        self, relation: str, predicates: Sequence[str] | None = None, **options: str
    ) -> DataFrame:
        properties = self._connection.properties() | options
        return self._spark.read.jdbc(
            self._connection.url, relation, predicates=predicates, properties=properties
        )


class _BinRefinement(NamedTuple):
    """SQL fragments for subdividing one oversized histogram bin."""

    number: int
    prefix: Cut
    where: str
    key: str
    slot: str


def _to_ints(values: Iterable) -> tuple[int | None, ...]:
    return tuple(None if value is None else int(value) for value in values)


def _span(low: str | None, high: str | None) -> int:
    return 0 if low is None else int(high) - int(low)


def _is_splittable(key: StructField) -> bool:
    return (
        is_integral_type(key.dataType)
        or isinstance(key.dataType, TIME_TYPES)
        or _CHAR_VARCHAR_METADATA_KEY in key.metadata
    )


def _choose_split_columns(schema: StructType) -> list[str]:
    """Return all integer columns, falling back to one temporal or CHAR/VARCHAR column.

    Each integer column can split a hot key in the preceding one.
    """
    candidates = sorted(
        filter(_is_splittable, schema),
        key=lambda key: _CHAR_VARCHAR_METADATA_KEY in key.metadata,
    )
    return [key.name for key in schema if is_integral_type(key.dataType)] or [
        key.name for key in candidates[:1]
    ]
