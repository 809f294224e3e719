"""Tests for publishing under write failures and crashes, and for file format guarantees."""

import csv
import itertools
import os
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from landfall import runtime
from landfall.operators.corrections import rollback_load
from landfall.runtime import session_settings
from landfall.scratch import CHANGED, shared_folder, iterate_until_converged
from landfall.settings import Source
from landfall.sinks.catalog import SourceCatalog
from landfall.sinks.formats import CSV, LOSSLESS_CSV, PARQUET, STANDARD_CSV
from landfall.sinks.lake import RETIRED_DIR, STAGING_DIR, Lake
from tests.support import assert_same_rows, collect_sorted


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing ``except Exception`` handlers."""


def read_ids(lake, folder):
    return sorted(row.id for row in lake.read(folder).collect())


def crash_at_move(lake, monkeypatch, move_number, error=SimulatedCrash):
    original_move = lake.storage.move
    call_counter = itertools.count(1)

    def failing_move(source, target):
        if next(call_counter) == move_number:
            raise error
        original_move(source, target)

    monkeypatch.setattr(lake.storage, "move", failing_move)


def generate_short_texts(alphabet):
    return [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]


def test_replace_overwrites_only_target_folder(spark, lake):
    lake.replace(spark.range(5), "s/a")
    lake.replace(spark.range(2), "s/b")
    assert lake.replace(spark.range(7, 9), "s/a") == 2
    assert (read_ids(lake, "s/a"), read_ids(lake, "s/b")) == ([7, 8], [0, 1])
    assert (
        lake.storage.names(lake.path("s")) == ["a", "b"]
        and lake.storage.names(lake.path(STAGING_DIR)) == []
    )


def test_table_can_be_overwritten_from_itself(spark, lake):
    lake.store(lake.store(spark.range(3), "t").filter("id > 0"), "t")
    assert read_ids(lake, "t") == [1, 2]


def test_failed_write_publishes_nothing(spark, lake):
    lake.replace(spark.range(3), "s/a")
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("broken")).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="broken"), lake.staging() as stage:
        stage.write(spark.range(1), "s/b")
        stage.write(failing_df.toDF("id"), "s/a")
    assert read_ids(lake, "s/a") == [0, 1, 2] and not lake.exists("s/b")


@pytest.mark.parametrize(("move", "survivor"), [(1, [1]), (2, [1]), (3, [2])])
def test_crash_during_swap_recovers_one_complete_copy(
    spark, lake, monkeypatch, move, survivor
):
    lake.replace(spark.range(1, 2), "s/t/day=1")
    crash_at_move(lake, monkeypatch, move)
    with pytest.raises(SimulatedCrash):
        lake.replace(spark.range(2, 3), "s/t/day=1")
    lake.recover("s/t")
    assert read_ids(lake, "s/t") == survivor and lake.storage.names(
        lake.path("s/t")
    ) == ["day=1"]


def test_failed_rename_immediately_restores_previous_copy(spark, lake, monkeypatch):
    lake.replace(spark.range(1), "t")
    crash_at_move(lake, monkeypatch, 2, OSError)
    with pytest.raises(OSError):
        lake.replace(spark.range(5), "t")
    assert read_ids(lake, "t") == [0]


def test_rollback_restores_previous_load_and_is_reversible(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.roll_back("s/t")
    for size in (1, 2, 3):
        lake.replace(spark.range(size), "s/t")
    lake.roll_back("s/t")
    assert read_ids(lake, "s/t") == [0, 1]
    lake.roll_back("s/t")
    assert read_ids(lake, "s/t") == [0, 1, 2]
    assert lake.read(RETIRED_DIR, recursiveFileLookup="true").count() == 3


def test_rollback_load_is_idempotent(spark, lake):
    first_ts, second_ts = (
        datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2)
    )
    lake.replace(spark.range(1).withColumn("_extraction_ts", F.lit(first_ts)), "s/t")
    assert rollback_load(lake, "s/t", first_ts) == "no_previous"
    lake.replace(spark.range(2).withColumn("_extraction_ts", F.lit(second_ts)), "s/t")
    assert [rollback_load(lake, "s/t", second_ts) for _ in range(2)] == [
        "restored",
        "untouched",
    ] and read_ids(lake, "s/t") == [0]


def test_purge_deletes_only_retired_copies_written_by_current_run(spark, lake):
    lake.replace(spark.range(1), "s/t")
    with pytest.raises(PermissionError):
        lake.purge(["s/t"])
    purgeable_lake = Lake(spark, lake.root, purgeable=True)
    for size, folder in itertools.product((2, 3, 4), ("s/t", "s/other")):
        purgeable_lake.replace(spark.range(size), folder)
    for keep, expected_sizes in ((1, [1, 3]), (0, [1])):
        assert purgeable_lake.purge(["s/t"], keep) == [
            lake.path(lake.retired_copies("s/t")[0])
        ]
        assert [
            len(read_ids(lake, retired)) for retired in lake.retired_copies("s/t")
        ] == expected_sizes
    assert len(read_ids(lake, "s/t")) == 4 and len(lake.retired_copies("s/other")) == 2


def test_rollback_does_not_treat_retired_partition_as_table_copy(spark, lake):
    for day in (1, 2):
        lake.replace(spark.range(day, day + 1), f"t/day={day}")
    lake.retire(["t/day=1"])
    with pytest.raises(FileNotFoundError):
        lake.roll_back("t")
    lake.roll_back("t/day=1")
    assert read_ids(lake, "t") == [1, 2]


@pytest.mark.parametrize(
    "folder", ["", "../outside", "/absolute", "a/./b", STAGING_DIR, f"{RETIRED_DIR}/x"]
)
def test_rejects_invalid_and_reserved_paths(spark, lake, folder):
    with pytest.raises(ValueError):
        lake.replace(spark.range(1), folder)


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_empty_tables_preserve_columns(spark, frame, tmp_path, file_format):
    lake = Lake(spark, str(tmp_path), file_format)
    with lake.staging() as stage:
        stage.write_each(
            frame([("s/a", 1)], "place string, n int"),
            F.col("place"),
            tables=["s/a", "s/b"],
        )
    for folder, row_count in {"s/a": 1, "s/b": 0}.items():
        assert (lake.read(folder).columns, lake.read(folder).count()) == (
            ["place", "n"],
            row_count,
        )
        assert lake.exists(f"{folder}/_SUCCESS")


def test_large_input_writes_fewer_files_per_table_than_input_partitions(
    spark, lake, monkeypatch
):
    num_partitions = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_partitions, numPartitions=num_partitions)
    monkeypatch.setattr(
        runtime, "BYTES_PER_TASK", runtime.input_bytes(df) // num_partitions
    )
    with lake.staging() as stage:
        stage.write_each(
            df,
            F.when(F.col("id") % 2 == 0, "even").otherwise("odd"),
            tables=["even", "odd"],
        )
    assert (
        len(lake.data_files("even")) == num_partitions // 2
        and lake.read(["even", "odd"]).count() == df.count()
    )


def test_default_csv_output_format(spark, frame, tmp_path):
    ts = datetime(2024, 1, 2, 10, 0, 0, 123999, timezone.utc)
    lake = Lake(spark, str(tmp_path), CSV)
    lake.replace(
        frame(
            [(None, "", " x ", 'a,"b"', ts)],
            "a string, b string, c string, d string, e timestamp",
        ),
        "t",
    )
    assert (
        Path(lake.data_files("t")[-1]).read_text()
        == 'a,b,c,d,e\n,"",x,"a,\\"b\\"",2024-01-02T10:00:00.123Z\n'
    )


def test_standard_csv_is_readable_by_python_csv_module(spark, frame, tmp_path):
    lake = Lake(spark, str(tmp_path), STANDARD_CSV)
    texts = ["5% off", ' a,"b" ', "two\nlines", "back\\slash", ""]
    df = frame(list(enumerate(texts)), "n int, text string").coalesce(1)
    assert_same_rows(lake.store(df, "t"), df)
    with open(lake.data_files("t")[0], newline="") as file:
        assert [record["text"] for record in csv.DictReader(file)] == texts


def test_format_options_apply_to_writing_and_reading(spark, frame, tmp_path):
    lake = Lake(spark, str(tmp_path), CSV.with_options(sep=";", compression="gzip"))
    df = frame([(1, "a;b")], "n int, text string")
    assert_same_rows(lake.store(df, "t"), df)
    assert all(name.endswith(".csv.gz") for name in lake.data_files("t"))


def test_default_csv_round_trips_strings_except_for_trimming(spark, frame, tmp_path):
    texts, schema = (
        generate_short_texts('a "\\,\n\r\0#é'),
        "first string, n int, last string",
    )
    trimmed = [text and text.strip("".join(map(chr, range(33)))) for text in texts]
    stored_df = Lake(spark, str(tmp_path), CSV).store(
        frame([(t, n, t) for n, t in enumerate(texts)], schema), "t"
    )
    assert_same_rows(
        stored_df, frame([(text, n, text) for n, text in enumerate(trimmed)], schema)
    )


@pytest.mark.parametrize("width", [1, 3])
def test_lossless_csv_round_trips_strings_across_file_splits(
    spark, frame, tmp_path, width
):
    schema = ", ".join(f"c{i} string" for i in range(width))
    df = frame(
        [
            (text,) * width
            for text in generate_short_texts('N "\\,\n\r\0#%0A\ufeff\u2028')
        ],
        schema,
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        stored_df = Lake(spark, str(tmp_path), LOSSLESS_CSV).store(df, "t")
        assert stored_df.select(F.spark_partition_id()).distinct().count() > 1
        assert_same_rows(stored_df, df)


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_catalog_table_reflects_reloads_without_copying_data(
    spark, frame, tmp_path, file_format
):
    lake = Lake(spark, os.path.relpath(tmp_path), file_format)
    source = Source("it's", "db")
    catalog = SourceCatalog(lake, source, "reloaded")
    folder = source.folder("Month End")
    for df in (
        frame([(1,)], "id int"),
        frame([(1, "a\nb"), (2, "")], "id int, `new.col` string"),
    ):
        lake.replace(df, folder)
        catalog.register("Month End", df.schema)
        assert_same_rows(spark.table("reloaded.month_end"), df)
    assert len(catalog.read("Month End").inputFiles()) == len(lake.data_files(folder))


def test_register_does_not_drop_managed_table(spark, lake):
    catalog = SourceCatalog(lake, Source("s", "db"), "guarded")
    lake.replace(spark.range(1), "s/t")
    spark.range(9).write.saveAsTable("guarded.t")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register("t")
    assert spark.table("guarded.t").count() == 9


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iterate_until_converged_keeps_only_final_state(spark):
    def halve(state_df, _):
        return state_df.select(
            F.shiftright("id", 1).alias("id"), (F.col("id") > 0).alias(CHANGED)
        )

    paths_before = set(Path(shared_folder(spark)).iterdir())
    assert collect_sorted(iterate_until_converged(spark.range(5, 7), halve)) == [
        (0,),
        (0,),
    ]
    assert len(set(Path(shared_folder(spark)).iterdir()) - paths_before) == 1
