"""Metrics for landed tables, derived from extraction run logs.

Logs have ``run_id``, ``line_no``, ``logged_at`` and ``message`` columns and may contain duplicate
lines. Messages are parsed before deduplication, so only the compact parsed fields are shuffled.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.clock import DAY, RUN_LIMIT, elapsed_units, local_date
from landfall.functions.columns import optimizer_barrier
from landfall.functions.log_lines import (
    parse_table_list,
    is_write,
    parse_started_table,
    parse_write_message,
)
from landfall.operators.ordered import OrderedGroups
from landfall.operators.skew import latest, skew_aware_join
from landfall.scratch import materialize

LANDED_TABLE_KEYS = ["bucket_name", "source_schema", "source_table"]
LOG_ORDER = ["logged_at", "run_id", "line_no"]

# Slopes and forecasts below this threshold are treated as noise and reported as 0.
_EPSILON = 1e-6


def parse_write_events(logs: DataFrame) -> DataFrame:
    """Parse write messages into columns, without deduplicating."""
    message = F.col("message")
    return (
        logs.filter(is_write(message))
        .withColumns(parse_write_message(message))
        .drop("message")
    )


def run_manifest(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize writes per run and table: write count, latest row count and write time, job name and run state."""
    line_no = F.col("line_no")
    landed_df = (
        parse_write_events(logs)
        .distinct()
        .groupBy("run_id", *LANDED_TABLE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("write_count"),
            F.max_by("row_count", line_no).alias("row_count"),
            F.max_by("logged_at", line_no).alias("written_at"),
        )
    )
    return skew_aware_join(
        landed_df,
        runs.select("run_id", "job_name", "run_state"),
        ["run_id"],
        "left",
        skewed_like=logs,
    )


def unlanded_tables(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return tables that a run listed but never logged as written, and whether each was started."""
    message = F.col("message")
    started_table = parse_started_table(message)
    event_type = (
        F.when(is_write(message), "written")
        .when(started_table.isNotNull(), "started")
        .otherwise("announced")
    )
    table_names = (
        F.when(
            F.col("kind") == "written",
            F.array(parse_write_message(message)["source_table"]),
        )
        .when(F.col("kind") == "started", F.array(started_table))
        .otherwise(parse_table_list(message))
    )
    missing_df = (
        logs.withColumn("kind", event_type)
        .select("run_id", "kind", F.explode(table_names).alias("source_table"))
        .groupBy("run_id", "source_table")
        .agg(
            *(
                F.bool_or(F.col("kind") == name).alias(name)
                for name in ("announced", "started", "written")
            )
        )
        .filter(F.col("announced") & ~F.col("written"))
        .select("run_id", "source_table", "started")
    )
    return skew_aware_join(
        missing_df,
        runs.select("run_id", "run_state"),
        ["run_id"],
        "left",
        skewed_like=logs,
    )


def freshness(logs: DataFrame, stale_after: timedelta = DAY + RUN_LIMIT) -> DataFrame:
    """Return each table's latest write, its age as of the last log entry, and the longest gap between writes."""
    writes_df = _materialize_write_events(logs)
    table_groups = OrderedGroups.of(writes_df, LANDED_TABLE_KEYS, LOG_ORDER)
    lagged_df = table_groups.neighbours(writes_df, "_times", F.col("logged_at"))
    summary_df = lagged_df.groupBy(LANDED_TABLE_KEYS).agg(
        F.max("logged_at").alias("written_at"),
        F.max_by("row_count", F.struct(*LOG_ORDER)).alias("row_count"),
        F.max(elapsed_units("_times.previous", "logged_at")).alias(
            "longest_gap_seconds"
        ),
    )
    as_of_ts = logs.agg(F.max("logged_at")).scalar()
    return summary_df.withColumn("_now", as_of_ts).select(
        *LANDED_TABLE_KEYS,
        "written_at",
        "row_count",
        elapsed_units("written_at", "_now").alias("age_seconds"),
        "longest_gap_seconds",
        (elapsed_units("written_at", "_now") > int(stale_after.total_seconds())).alias(
            "stale"
        ),
    )


def row_count_anomalies(
    logs: DataFrame, lookback: int = 7, min_history: int = 3
) -> DataFrame:
    """Return writes whose row count is under half or over twice the median of the table's preceding writes."""
    writes_df = _materialize_write_events(logs)
    history_df = OrderedGroups.of(writes_df, LANDED_TABLE_KEYS, LOG_ORDER).preceding(
        writes_df, "_past", "row_count", lookback
    )
    history_size = F.size("_past")
    row_count = F.col("row_count")
    # Twice the median is an integer, so even 18-digit counts are compared exactly.
    twice_median = F.get("_past", F.shiftright(history_size - 1, 1)) + F.get(
        "_past", F.shiftright(history_size, 1)
    )
    direction = F.when(4 * row_count < twice_median, "drop").when(
        row_count > twice_median, "jump"
    )
    return (
        history_df.withColumn("_past", optimizer_barrier(F.sort_array("_past")))
        .filter((history_size >= min_history) & direction.isNotNull())
        .select(
            "run_id",
            "line_no",
            *LANDED_TABLE_KEYS,
            row_count,
            (twice_median / 2).alias("baseline"),
            direction.alias("direction"),
        )
    )


def growth_forecast(
    logs: DataFrame, today: date, days_ahead: int = 30, min_points: int = 3
) -> DataFrame:
    """Forecast each table's row count with a least-squares line fitted to the latest count per local date.

    Sums use exact decimals because floating-point cancellation would hide slow growth in a very large table.
    """
    writes_df = parse_write_events(logs).withColumn(
        "_day", F.datediff(local_date("logged_at"), F.lit(today)).cast("bigint")
    )
    x, y = F.col("_day"), F.col("row_count").cast("decimal(18,0)")
    sums_df = (
        latest(writes_df, [*LANDED_TABLE_KEYS, "_day"], LOG_ORDER)
        .groupBy(LANDED_TABLE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("point_count"),
            *(
                F.sum(term).alias(name)
                for name, term in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()
            ),
        )
        .filter(F.col("point_count") >= max(min_points, 2))
    )
    n, x, y, xx, xy = (
        F.col(name).cast("decimal(38,0)")
        for name in ("point_count", "x", "y", "xx", "xy")
    )

    def divide_by_determinant(numerator: Column) -> Column:
        return numerator.cast("double") / (n * xx - x * x).cast("double")

    slope = divide_by_determinant(n * xy - x * y)
    forecast = divide_by_determinant(y * xx - x * xy + days_ahead * (n * xy - x * y))
    return sums_df.select(
        *LANDED_TABLE_KEYS,
        "point_count",
        F.when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope).alias("rows_per_day"),
        F.when(forecast < _EPSILON, 0.0).otherwise(forecast).alias("forecast_rows"),
    )


def _materialize_write_events(logs: DataFrame) -> DataFrame:
    """Deduplicate and materialize write events so that later passes do not reparse the logs."""
    return materialize(parse_write_events(logs).distinct())
