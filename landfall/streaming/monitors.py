"""Streaming metrics for incoming rows and in-progress extraction runs.

These queries deliberately have no watermark, so late rows are always counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.clock import (
    HOUR,
    RUN_LIMIT,
    elapsed_units,
    hour_start,
    to_microseconds,
)
from landfall.functions.columns import floor_div, sum_amounts
from landfall.functions.log_lines import (
    is_done,
    is_error,
    is_write,
    parse_started_table,
    parse_write_message,
)
from landfall.operators.ordered import OrderedGroups
from landfall.operators.skew import latest, skew_aware_join, materialize_for_size_stats
from landfall.scratch import materialize
from landfall.sinks.lake import Lake
from landfall.streaming.copies import deduplicate_stream
from landfall.streaming.tables import StreamTable

_DURATIONS = "run_id long, line_no long, source_table string, start_line_no long, row_count long, duration_ms long"
_COPY = ["run_id", "source_table"]
# Run IDs increase over time, so each micro-batch touches only a few buckets.
_RUNS_PER_BUCKET, _BUCKETS = 4096, 65_536


def hourly_volume(
    df: DataFrame, database_col: str, late_after: timedelta = HOUR
) -> DataFrame:
    """Aggregate row count, amount and commit delay by database and UTC hour of ``created_at``."""
    delay = elapsed_units("created_at", "committed_at")
    return (
        df.filter(F.col("created_at").isNotNull())
        .groupBy(database_col, hour_start("created_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_amounts("amount").alias("amount_sum"),
            F.count_if(delay > int(late_after.total_seconds())).alias("late_count"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def run_progress(
    log_df: DataFrame, static_log_df: DataFrame | None = None
) -> DataFrame:
    """Return each run's line, write and row counts so far, and its status (complete, failed or open).

    ``rows_written`` is a decimal so that summing the logged counts cannot overflow.
    Passing ``static_log_df``, the table that ``log_df`` streams from, saves one shuffle for most
    lines; see ``deduplicate_stream``.
    """
    message = F.col("message")
    parsed_df = log_df.select(
        "run_id",
        "line_no",
        "logged_at",
        F.when(is_write(message), parse_write_message(message)["row_count"]).alias(
            "row_count"
        ),
        is_done(message).alias("done"),
        is_error(message).alias("error"),
    )
    progress = (
        F.when(F.bool_or("done"), "complete")
        .when(F.bool_or("error"), "failed")
        .otherwise("open")
    )
    rows_written = F.coalesce(F.sum(F.col("row_count").cast("decimal(28,0)")), F.lit(0))
    return (
        deduplicate_stream(parsed_df, ["run_id", "line_no"], static_log_df)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("row_count").alias("write_count"),
            rows_written.alias("rows_written"),
            F.max("logged_at").alias("last_logged_at"),
            progress.alias("progress"),
        )
    )


def track_table_durations(log_df: DataFrame, durations_table: StreamTable) -> DataFrame:
    """Process new log lines and return each table's extraction duration, as defined by ``pair_lines``.

    A late-arriving start line may be a better match for a write that has already been paired, so
    lines are persisted in buckets by run ID range. Each micro-batch reads and updates only the
    affected buckets, then recomputes the pairs for each (run, table) key in the batch.
    """
    lines_dir = f"{durations_table.folder}_lines"
    bucket_id = F.pmod(floor_div(F.col("run_id"), _RUNS_PER_BUCKET), F.lit(_BUCKETS))
    bucket_dir = F.concat(F.lit(f"{lines_dir}/_runs="), bucket_id.cast("string"))

    def recompute_pairs(lake: Lake, batch_df: DataFrame, _: int) -> DataFrame:
        lake.recover(lines_dir)
        new_df = materialize(batch_df)
        buckets = [
            folder for (folder,) in new_df.select(bucket_dir).distinct().collect()
        ]
        with lake.staging() as stage:
            existing_df = lake.read(filter(lake.exists, buckets), batch_df.schema)
            stage.write_each(
                existing_df.union(new_df).distinct(), bucket_dir, rebalance=True
            )
        lake.purge(buckets)
        keys_df = materialize_for_size_stats(new_df.select(_COPY).distinct())
        return pair_lines(
            materialize(
                skew_aware_join(
                    lake.read(buckets, batch_df.schema), keys_df, _COPY, "left_semi"
                )
            )
        )

    schema = StructType.fromDDL(_DURATIONS)
    return durations_table.upsert(
        parse_start_and_write_lines(log_df),
        schema,
        ["run_id", "line_no"],
        recompute_pairs,
    )


def parse_start_and_write_lines(log_df: DataFrame) -> DataFrame:
    """Return start and write lines with their ``source_table``. ``row_count`` is null for start lines."""
    message = F.col("message")
    parsed_write = parse_write_message(message)
    return log_df.select(
        "run_id",
        "line_no",
        "logged_at",
        F.when(is_write(message), parsed_write["source_table"])
        .otherwise(parse_started_table(message))
        .alias("source_table"),
        F.when(is_write(message), parsed_write["row_count"]).alias("row_count"),
    ).filter(F.col("source_table").isNotNull())


def pair_lines(lines_df: DataFrame, max_duration: timedelta = RUN_LIMIT) -> DataFrame:
    """Pair each write with its table's closest preceding start line logged at most ``max_duration`` earlier.

    Joining starts to writes would be quadratic for a table that appears many times in a run, and
    timestamps are not monotonic in line number. Two properties reduce the search to running maxima:

    * With time divided into slots of ``max_duration``, a start is in range if it has an earlier offset
      in the write's slot, or a later offset in the previous slot. Each case is searched separately.
    * A start precedes a write if and only if, at the highest bit where their ranks differ, the start has 0
      and the write has 1. Grouping by that bit position and the higher bits puts both in the same group.

    The cost is O(n log n) for a slot with n lines for one table. The typical two lines need only one bit.
    """
    is_start = F.col("row_count").isNull()
    logged_micros = F.unix_micros("logged_at")
    slot_micros = to_microseconds(max_duration)
    slot = floor_div(logged_micros, slot_micros)
    offset = F.pmod(logged_micros, F.lit(slot_micros))

    def build_case(name: str, write_slot: Column, sort_key: Column) -> Column:
        return F.struct(
            F.lit(name).alias("_case"),
            write_slot.alias("_slot"),
            sort_key.alias("_order"),
        )

    cases = F.array(
        build_case("same", slot, offset),
        build_case("before", slot + is_start.cast("int"), -offset),
    )
    slot_keys = [*_COPY, "_case", "_slot"]
    slotted_df = lines_df.select(
        "*", F.inline(cases), (~is_start).cast("int").alias("_is_write")
    )
    slot_groups = OrderedGroups.of(slotted_df, slot_keys, ["line_no"])
    ranked_df = slot_groups.row_number(
        slot_groups.group_size(slotted_df, "_size"), "_place"
    ).filter(F.col("_size") > 1)

    upper_bits = F.call_function("shiftright", F.col("_place") - 1, F.col("_bit"))
    candidates_df = (
        (materialize(ranked_df) if slot_groups.is_split else ranked_df)
        .withColumn(
            "_bit",
            F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("_size") - 1)) - 1)),
        )
        .filter(upper_bits.bitwiseAND(1) == F.col("_is_write"))
        .withColumn("_above", F.shiftright(upper_bits, 1))
    )
    group_spec = [*slot_keys, "_bit", "_above"], ["_order", "_is_write", "line_no"]
    bit_groups = (
        OrderedGroups.of(candidates_df, *group_spec)
        if slot_groups.is_split
        else OrderedGroups(*group_spec)
    )
    start = F.col("_start")
    return (
        bit_groups.running_max(
            candidates_df, "_start", F.when(is_start, F.struct("line_no", "logged_at"))
        )
        .filter(~is_start & start.isNotNull())
        .transform(latest, [*_COPY, "line_no"], ["_start"])
        .select(
            "run_id",
            "line_no",
            "source_table",
            start["line_no"].alias("start_line_no"),
            "row_count",
            elapsed_units(
                start["logged_at"], "logged_at", timedelta(milliseconds=1)
            ).alias("duration_ms"),
        )
    )
