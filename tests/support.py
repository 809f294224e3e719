"""Test helpers for comparing results against DuckDB and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.operators.skew import MIN_HOT_ROWS

# Use a time zone far from UTC. Disable auto-broadcast joins and the minimum row count for skew handling
# so that small test inputs exercise the same code paths as large ones.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS: "0",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, normalizing timestamps and NaNs for comparison across engines and time zones."""

    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        return ["NaN" if value != value else value for value in column.to_pylist()]

    return list(zip(*map(normalize_column, table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows (including duplicates) match, ignoring row order and small float errors."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = Counter(normalize_rows(actual))
    expected_counts = Counter(normalize_rows(expected))
    extra, missing = (
        sorted(diff.elements(), key=_non_float_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    matches = len(extra) == len(missing) and all(map(_rows_close, extra, missing))
    assert (
        matches
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plans(spark: SparkSession, description: str) -> list[str]:
    """Return the physical plans executed under a job description, including operators added by writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (
        java_executions.apply(index) for index in range(java_executions.size())
    )
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == description
    ]


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
