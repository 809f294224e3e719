"""Tests for the data that jobs write to the lake and how reruns affect it."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.functions.clock import utc_datetime
from landfall.operators.dated import DatePartitionedBySource, with_extraction_date
from landfall.plans import discover_jobs, get_equivalent_sql
from landfall.settings import Source
from landfall.sinks.storage import escape_glob
from landfall.sources.export import Export
from tests.support import assert_same_rows, run_sql, collect_sorted

JOBS = discover_jobs()


def list_data_files(lake):
    """List every data file in the lake, including those that readers skip."""
    return [escape_glob(str(path)) for path in Path(lake.root).rglob("part-*")]


@pytest.fixture
def run(spark, awkward_dir, lake):
    return lambda name: JOBS[name](spark, awkward_dir, lake.root)


@pytest.fixture
def export(spark, awkward_dir):
    return Export(spark, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "extract_incremental_lookback",
        "register_daily_partitions",
        "snapshot_retention",
        "stream_merge_changes",
    ],
)
def test_job_is_idempotent(run, name):
    first_result = run(name).toArrow()
    assert_same_rows(run(name), first_result)


def test_reruns_of_a_date_are_replayed_in_order(frame, lake):
    source = Source("shop", "shop_db")
    hours = [12, 4, 23, 5, 9]
    runs = [(hour, utc_datetime(2024, 1, 2, hour), source.name) for hour in hours]
    df = with_extraction_date(
        frame(runs, "hour int, _extraction_ts timestamp, _source_schema string")
    )
    tables = DatePartitionedBySource(lake, [source], "accounts")
    tables.replay(df)
    assert collect_sorted(tables.read(df.schema).select("hour")) == [(4,), (23,)]
    retired_folders = lake.retired_copies("shop/accounts/_extraction_date=2024-01-02")
    assert [lake.read(folder).first().hour for folder in retired_folders] == [5, 9, 12]


def test_daily_run_report_matches_written_data(run, lake, export):
    run("extract_sources")
    sources = {source.name: source for source in export.sources()}
    report = run("extract_sources").collect()
    assert {row.status for row in report} == {"landed", "failed", "skipped"}
    report_by_folder = {
        sources[row.source_schema].folder(row.source_table): row for row in report
    }
    landed_folders = [
        folder for folder in report_by_folder if lake.exists(f"{folder}/_SUCCESS")
    ]
    assert landed_folders == [
        folder for folder, row in report_by_folder.items() if row.status == "landed"
    ]
    actual_counts = Counter(
        collect_sorted(
            lake.read(landed_folders).select("_source_schema", "_source_table")
        )
    )
    assert actual_counts == Counter(
        {(row.source_schema, row.source_table): row.row_count or 0 for row in report}
    )


def test_every_posting_is_written_unchanged_to_table_or_quarantine(run, lake, export):
    run("extract_with_quarantine")
    valid_df = lake.read("main-books/postings")
    rejected_df = lake.read("_quarantine/main-books/postings")
    assert (
        "_rejected_for" not in valid_df.columns
        and rejected_df.filter("_rejected_for IS NULL").isEmpty()
    )
    postings = export.table("postings").filter("db_name = 'hot'").drop("db_name")
    assert_same_rows(
        valid_df.union(rejected_df.drop("_rejected_for")).select(postings.columns),
        postings,
    )


def test_guarded_overwrite_serves_last_valid_snapshot_and_quarantines_undersized_ones(
    run, lake, export
):
    decisions = run("guarded_overwrite")
    snapshots = export.table("account_reads")
    keys_by_folder = {
        "published/accounts": decisions.groupBy("db_name").agg(
            F.max("serving_read_at").alias("read_at")
        ),
        "_quarantine/published/accounts": decisions.filter("NOT published"),
    }
    for folder, keys_df in keys_by_folder.items():
        expected_df = snapshots.join(keys_df, ["db_name", "read_at"], "left_semi")
        assert_same_rows(lake.read(folder).select(expected_df.columns), expected_df)


def test_expired_snapshots_are_physically_deleted(spark, run, lake):
    report = run("snapshot_retention").collect()
    stored_count = spark.read.parquet(*list_data_files(lake)).count()
    assert (
        stored_count
        == sum(row.row_count for row in report if row.kept)
        < sum(row.row_count for row in report)
    )


def test_erased_rows_are_physically_deleted(spark, lake, awkward_dir):
    report = JOBS["erase_from_landing"](spark, awkward_dir, lake.root, status="frozen")
    sql = get_equivalent_sql(JOBS["erase_from_landing"]).replace("'closed'", "'frozen'")
    assert_same_rows(report, run_sql(awkward_dir, sql))
    erased, remaining = report.agg(F.sum("erased_rows"), F.sum("rows_left")).first()
    assert (
        erased > 0
        and spark.read.schema("account_id long").parquet(*list_data_files(lake)).count()
        == remaining
    )


def test_closed_subset_preserves_referential_integrity(run, lake, export):
    run("extract_closed_subset")
    accounts = lake.read("subset/accounts")
    postings = lake.read("subset/postings")
    subset_keys = set(collect_sorted(accounts.select("db_name", "account_id")))
    source_keys = set(
        collect_sorted(export.table("accounts").select("db_name", "account_id"))
    )
    assert (
        set(collect_sorted(accounts.select("db_name", "parent_id"))) & source_keys
        <= subset_keys
        < source_keys
    )
    assert (
        set()
        < set(collect_sorted(postings.select("db_name", "account_id")))
        <= subset_keys
    )
    assert postings.columns == export.table("postings").columns


def test_malformed_lines_are_quarantined_with_raw_text(run, lake, export):
    join_keys = ["file_path", "line_no"]
    rejected_df = (
        run("csv_to_parquet").filter("status <> 'ok'").select(*join_keys, "status")
    )
    expected_df = rejected_df.join(export.table("csv_lines"), join_keys)
    assert_same_rows(
        lake.read("_quarantine/typed/payouts").select(expected_df.columns), expected_df
    )
    assert lake.read("typed/payouts").columns == [
        *join_keys,
        "payout_id",
        "payee",
        "amount",
        "paid_on",
        "settled",
    ]


def test_stored_memos_are_deduplicated(run, lake, awkward_dir):
    run("duplicate_rows")
    assert_same_rows(
        lake.read("distinct/memos").drop("copies"),
        run_sql(awkward_dir, "SELECT DISTINCT * FROM memos"),
    )
