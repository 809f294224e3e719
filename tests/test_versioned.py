"""Tests that versioned publishing never moves data files and readers always see one complete snapshot."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.operators.layout import LayoutError, require_layout
from landfall.settings import Source
from landfall.sinks.catalog import SourceCatalog
from landfall.sinks.lake import Lake
from landfall.sinks.storage import Storage
from landfall.sinks.versioned import VersionedLake


@pytest.fixture
def lake(spark, tmp_path, monkeypatch):
    def fail_on_move_or_copy(*_):
        pytest.fail("data was moved or copied")

    monkeypatch.setattr(Storage, "move", fail_on_move_or_copy)
    monkeypatch.setattr(Storage, "copy", fail_on_move_or_copy)
    return VersionedLake(spark, (tmp_path / "lake").as_uri(), purgeable=True)


def data_files(tmp_path: Path):
    return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}


def test_versions_are_immutable_and_readers_have_snapshot_isolation(
    spark, lake, tmp_path
):
    snapshot_df = lake.store(spark.range(3), "s/t")
    initial_files = data_files(tmp_path)
    assert lake.replace(spark.range(5), "s/t") == 5
    assert (
        snapshot_df.count(),
        VersionedLake(spark, lake.root).read("s/t").count(),
    ) == (3, 5)
    assert initial_files.items() < data_files(tmp_path).items()


def test_uncommitted_load_is_invisible_and_can_be_purged(spark, lake):
    schema = lake.store(spark.range(3), "s/t").schema
    with pytest.raises(OSError), lake.staging() as stage:
        stage.write_each(spark.range(9), F.lit("s/t"), tables=["s/t"])
        raise OSError("stopped")
    assert (lake.read("s/t").count(), lake.read_all_versions(schema).count()) == (3, 12)
    assert lake.purge(["s/t"]) == [] and lake.read_all_versions(schema).count() == 3


def test_purge_retains_recent_versions_other_tables_and_other_runs(spark, lake):
    schema = VersionedLake(spark, lake.root).store(spark.range(1), "s/t").schema
    previous_run_location = lake.location("s/t")
    for row_count in (2, 4, 8):
        lake.replace(spark.range(row_count), "s/t")
        lake.replace(spark.range(100), "s/other")
    assert (
        lake.purge(["s/t"], keep=1)
        == lake.purge(["s/t"], keep=1)
        == [previous_run_location]
    )
    assert lake.read_all_versions(schema).count() == 1 + 4 + 8 + 300
    lake.roll_back("s/t")
    with pytest.raises(FileNotFoundError):
        lake.roll_back("s/t")
    assert lake.read("s/t").count() == 4


def test_catalog_table_tracks_latest_version_without_being_dropped(
    spark, lake, monkeypatch
):
    catalog = SourceCatalog(lake, Source("s", "db"), "versioned")
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for row_count in (2, 3):
        lake.replace(spark.range(row_count), "s/t")
        catalog.register("t")
        assert catalog.read("t").count() == row_count
    assert not any(statement.startswith("DROP") for statement in statements)


def test_rejects_mixed_publish_modes(spark, lake):
    lake.replace(spark.range(1), "s/t")
    with pytest.raises(LayoutError):
        require_layout(Lake(spark, lake.root), ["s/t"], partition_column=None)
