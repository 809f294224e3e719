"""Check physical plans for column pruning, predicate pushdown, and redundant scans or shuffles."""

import re

import pytest

from landfall.plans import discover_jobs
from landfall.plans.ledgers import account_reads
from landfall.runtime import session_settings
from landfall.sinks.formats import FileFormat
from landfall.sources.export import Export
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(discover_jobs()[name](spark, sample_dir))


@pytest.fixture
def scans_of(spark, awkward_dir, hostile, monkeypatch):
    """Return a function that runs a job on skewed data and lists a table's scans across all collects and writes."""
    plans, dataframe_cls = [], type(spark.range(0))
    collect = dataframe_cls.collect
    write = FileFormat.write

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(dataframe_cls, "collect", lambda df: collect(record_plan(df)))
    monkeypatch.setattr(
        FileFormat,
        "write",
        lambda file_format, df, *args: write(file_format, record_plan(df), *args),
    )

    def get_scans(name, table):
        plans.clear()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            discover_jobs()[name](spark, awkward_dir).collect()
        return re.findall(rf"/{table}\.parquet].*", "\n".join(plans))

    return get_scans


def get_scanned_columns(plan, table):
    """Return the set of columns read by each scan of ``table``."""
    schemas = re.findall(rf"/{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_hot_keys", {"db_name", "account_id"}),
        ("approx_split_points", {"db_name", "posting_id"}),
        ("orphan_rows", {"db_name", "account_id"}),
        ("snapshot_as_of_join", {"db_name", "posting_id", "account_id", "created_at"}),
    ],
)
def test_postings_are_scanned_once_with_column_pruning(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name), "postings") == [columns]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("column_profile", "postings"),
        ("approx_distinct_profile", "postings"),
        ("unlanded_tables", "run_log"),
    ],
)
def test_multiple_metrics_share_one_scan(plan_of, name, table):
    assert len(get_scanned_columns(plan_of(name), table)) == 1


def test_column_profile_uses_compact_shuffle_keys(plan_of):
    _, shuffle_keys = get_shuffle_keys(plan_of("column_profile"))
    # The keys are the database, the column index, and one value column each for strings, integers and doubles.
    assert shuffle_keys.count("#") == 5 and "column_name" not in shuffle_keys


@pytest.mark.parametrize("method", ["diff", "history"])
def test_snapshots_are_shuffled_once_by_account(spark, sample_dir, method):
    plan = get_physical_plan(
        getattr(account_reads(Export(spark, sample_dir)), method)()
    )
    # The second shuffle only orders the list of snapshots.
    assert ["account_id" in keys for keys in get_shuffle_keys(plan)] == [True, False]


def test_ordered_jobs_scan_skewed_table_only_twice(scans_of):
    keyset_scans = scans_of("keyset_chunks", "postings")
    assert len(keyset_scans) == len(scans_of("csv_rejoin_records", "csv_lines")) == 2
    assert all(
        scan.endswith("struct<posting_id:bigint,db_name:string>")
        for scan in keyset_scans
    )


def test_daily_snapshot_loads_all_runs_in_one_scan(scans_of):
    assert len(scans_of("daily_snapshot", "account_reads")) == 1


@pytest.mark.parametrize("name", ["overwrite_snapshot", "register_daily_partitions"])
def test_snapshot_times_are_scanned_once_and_pushed_down_per_run(scans_of, name):
    snapshot_times_scan, *run_scans = scans_of(name, "account_reads")
    assert snapshot_times_scan.endswith("struct<db_name:string,read_at:timestamp>")
    assert len(run_scans) == 2 and all(
        re.search(r"(EqualTo|In)\(read_at,", scan) for scan in run_scans
    )


def test_missed_rows_are_found_without_shuffling_postings(plan_of):
    assert not any(
        "posting_id" in keys
        for keys in get_shuffle_keys(plan_of("incremental_missed_rows"))
    )


def test_json_is_parsed_once_per_nesting_level(plan_of):
    assert plan_of("flatten_json_column").count("from_json(") == 2
