"""Tests that streams neither lose nor duplicate rows, regardless of batching, arrival order or restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.clock import utc_datetime
from landfall.operators.merge import KeyedTable
from landfall.plans import get_equivalent_sql
from landfall.plans.landing.jobs import extract_table
from landfall.plans.streams.jobs import stream_land_table, stream_run_progress
from landfall.scratch import shared_folder
from landfall.streaming.feed import TableFeed
from landfall.streaming.monitors import pair_lines, run_progress, track_table_durations
from landfall.streaming.tables import StreamTable
from tests.support import assert_same_rows, run_sql, collect_sorted

AT = utc_datetime(2024, 1, 2, 10)
LOG_SCHEMA = "run_id bigint, line_no bigint, logged_at timestamp, message string"
# Synthetic log lines.
START = "  → Extracting table: t"
WRITE = "  Written to s3://b/s/t/  (5 rows)"


class LogInputDirectory:
    """A streaming source directory that receives log lines as Parquet files."""

    def __init__(self, frame, path):
        self._frame = frame
        self.path = str(path)

    def receive(self, *lines):
        df = self._frame(
            [
                (1, line_no, AT + timedelta(minutes=minutes), text)
                for line_no, minutes, text in lines
            ],
            LOG_SCHEMA,
        )
        df.coalesce(1).write.mode("append").parquet(self.path)
        return df.sparkSession.readStream.schema(LOG_SCHEMA).parquet(self.path)


@pytest.fixture
def inbox(frame, tmp_path):
    return LogInputDirectory(frame, tmp_path / "inbox")


@pytest.fixture
def copy_checks(monkeypatch):
    """Record how many rows each micro-batch shuffles into the per-reader and per-key deduplication stages."""
    batch_counts = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        for progress in query.recentProgress:
            dedup_ops = [
                op
                for op in reversed(progress.stateOperators)
                if op.operatorName == "dedupe"
            ]
            batch_counts.append(
                [
                    op.numRowsUpdated + op.customMetrics["numDroppedDuplicateRows"]
                    for op in dedup_ops
                ]
            )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    return batch_counts


def test_streamed_postings_match_full_extract_and_rerun_is_idempotent(
    spark, data_dir, lake
):
    expected = run_sql(data_dir, get_equivalent_sql(extract_table))
    for _ in range(2):
        landed_df = stream_land_table(spark, data_dir, lake.root)
        assert (
            landed_df.columns == expected.column_names
            and landed_df.filter("_extraction_ts IS NULL").isEmpty()
        )
        assert_same_rows(
            landed_df.drop("_extraction_ts"), expected.drop_columns("_extraction_ts")
        )
    assert landed_df.select("_extraction_ts").distinct().count() == 3


def test_directory_is_streamed_in_place_regardless_of_file_age(lake, inbox):
    for line_no in range(6):
        inbox.receive((line_no, 0, START))
    os.utime(max(Path(inbox.path).glob("part-*")), (10**9, 10**9))
    table, row_counts = StreamTable(lake, "t"), []
    for stream_df in TableFeed(lake, inbox.path).sittings():
        table.append(stream_df)
        row_counts.append(lake.read("t").count())
    assert row_counts == [2, 6] and not lake.exists("_feeds")


def test_single_file_directory_streams_in_multiple_batches_and_picks_up_new_files(
    lake, frame, tmp_path
):
    input_dir = LogInputDirectory(frame, tmp_path / "in box%20")
    table = StreamTable(lake, "t")
    row_counts = []
    input_dir.receive(*((line_no, 0, START) for line_no in range(9)))
    for stream_df in TableFeed(lake, input_dir.path).sittings():
        row_counts.append(table.append(stream_df).count())
    for line_no in range(9, 12):
        input_dir.receive((line_no, 0, START))
    assert [
        *row_counts,
        table.append(TableFeed(lake, input_dir.path).stream()).count(),
    ] == [3, 9, 12]


def test_total_exceeding_bigint_range_is_exact(lake, inbox):
    large_count_lines = [
        (line_no, 0, WRITE.replace("5", "9" * 18)) for line_no in range(10)
    ]
    progress_df = StreamTable(lake, "t").update(
        run_progress(inbox.receive(*large_count_lines)), ["run_id"]
    )
    assert progress_df.first().rows_written == 10 * (10**18 - 1)


def test_unskewed_lines_are_deduplicated_in_one_shuffle(
    spark, frame, tmp_path, copy_checks
):
    LogInputDirectory(frame, tmp_path / "run_log.parquet").receive(
        *((i % 20, 0, WRITE) for i in range(30))
    )
    assert collect_sorted(
        stream_run_progress(spark, str(tmp_path)).drop("last_logged_at")
    ) == [(1, 20, 20, 100, "open")]
    assert copy_checks == [[0, 10]] * 3


def test_new_hot_key_after_restart_does_not_cause_task_skew(
    spark, lake, inbox, hostile, copy_checks
):
    table = StreamTable(lake, "t")
    lines = [(line_no, 0, WRITE) for line_no in range(500)]
    for batch in (lines, [lines[7]] * 1000):
        progress_df = table.update(
            run_progress(inbox.receive(*batch), spark.read.parquet(inbox.path)),
            ["run_id"],
        )
        assert collect_sorted(progress_df.drop("last_logged_at")) == [
            (1, 500, 500, 2500, "open")
        ]
    assert copy_checks == [[0, 500], [1000, 1]]


def test_lines_with_null_keys_or_messages_are_deduplicated(spark, frame, tmp_path):
    lines = [
        (1, 1, AT, None),
        (1, None, AT, WRITE),
        (None, 1, AT, "ERROR made up"),
        (None,) * 4,
        (2, 1, None, ""),
    ]
    frame(lines * 3, LOG_SCHEMA).write.parquet(str(tmp_path / "run_log.parquet"))
    progress_df = stream_run_progress(spark, str(tmp_path)).drop("last_logged_at")
    assert collect_sorted(progress_df) == [
        (None, 2, 0, 0, "failed"),
        (1, 2, 1, 5, "open"),
        (2, 1, 0, 0, "open"),
    ]


def test_batch_prunes_unrelated_run_partitions(lake, inbox):
    corrupt_file = Path(lake.path("t_lines/_runs=7/part-0.parquet"))
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made unreadable for the test")
    durations_df = track_table_durations(
        inbox.receive((1, 0, START), (2, 1, WRITE)), StreamTable(lake, "t")
    )
    assert durations_df.count() == lake.read("t").count() == 1


def test_late_duplicates_are_dropped_after_restart(lake, inbox):
    table = StreamTable(lake, "t")
    table.append_once(
        inbox.receive((1, 0, "a"), (1, 0, "a"), (2, 10**6, "b")), ["line_no"]
    )
    table.append_once(inbox.receive((1, 0, "a"), (3, -(10**6), None)), ["line_no"])
    assert collect_sorted(lake.read("t").select("line_no")) == [(1,), (2,), (3,)]


def test_batch_failing_after_write_is_not_double_counted(lake, inbox, monkeypatch):
    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped before the commit")

    table = StreamTable(lake, "t")
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        table.update(
            run_progress(inbox.receive((1, 0, WRITE), (2, 1, "ERROR made up"))),
            ["run_id"],
        )
    lines_df = inbox.receive(
        (1, 0, WRITE), (3, 2, WRITE), (4, 3, "[s] Extraction complete.")
    )
    assert collect_sorted(
        table.update(run_progress(lines_df), ["run_id"]).drop("last_logged_at")
    ) == [(1, 4, 2, 10, "complete")]


def test_late_start_lines_create_then_update_table_duration(lake, inbox):
    table = StreamTable(lake, "t")
    assert (
        collect_sorted(track_table_durations(inbox.receive((9, 60, WRITE)), table))
        == []
    )
    assert collect_sorted(
        track_table_durations(inbox.receive((1, 0, START)), table)
    ) == [(1, 9, "t", 1, 5, 3_600_000)]
    late_starts_df = inbox.receive(
        (5, 59, START), (7, 61, START), (8, -1, START), (10, 60, START)
    )
    assert collect_sorted(track_table_durations(late_starts_df, table)) == [
        (1, 9, "t", 5, 5, 60_000)
    ]


def test_batches_clean_up_intermediate_tables(spark, lake, inbox):
    initial_entries = lake.storage.names(shared_folder(spark))
    assert (
        track_table_durations(
            inbox.receive((1, 0, START), (2, 1, WRITE)), StreamTable(lake, "t")
        ).count()
        == 1
    )
    assert lake.storage.names(shared_folder(spark)) == initial_entries


@pytest.mark.parametrize("hours", [1, 24], ids=["crowded", "spread out"])
def test_pair_lines_matches_brute_force(frame, hostile, hours):
    rng = random.Random(3)
    line_numbers = rng.sample([*range(-300, 300), -(2**63), 2**63 - 1], 602)
    timestamps = [
        AT + timedelta(minutes=minutes)
        for minutes in range(-60 * hours, 60 * hours, 10)
    ]
    lines = [
        (rng.randint(1, 2), n, rng.choice(timestamps), "t", rng.choice([None, 5]))
        for n in line_numbers
    ]
    starts = [line[:3] for line in lines if line[4] is None]
    expected = []
    for run_id, line_no, logged_at, table, row_count in (
        line for line in lines if line[4] is not None
    ):
        candidates = [
            (n, logged_at - started_at)
            for run, n, started_at in starts
            if run == run_id and n < line_no
        ]
        if in_window := [
            start
            for start in candidates
            if timedelta() <= start[1] <= timedelta(hours=1)
        ]:
            start_line_no, duration = max(in_window)
            expected.append(
                (
                    run_id,
                    line_no,
                    table,
                    start_line_no,
                    row_count,
                    duration // timedelta(milliseconds=1),
                )
            )
    schema = "run_id bigint, line_no bigint, logged_at timestamp, source_table string, row_count bigint"
    assert len(expected) > 200 and collect_sorted(
        pair_lines(frame(lines, schema))
    ) == sorted(expected)
