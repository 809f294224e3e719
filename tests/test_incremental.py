"""Tests for bookmarks, compaction, merges and date-partitioned tables across reruns and failures."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from landfall.functions.clock import utc_datetime
from landfall.functions.widening import wider_type
from landfall.operators import incremental, merge
from landfall.operators.dated import DatePartitionedBySource, dates_to_keep
from landfall.operators.incremental import BatchedTable, Bookmark, extract_incremental
from landfall.operators.merge import KeyedTable, merge_full_read
from landfall.runtime import job_description
from landfall.settings import Source
from landfall.sinks.formats import CSV
from landfall.sinks.lake import Lake, StagingArea
from tests.support import (
    assert_same_rows,
    get_executed_plans,
    get_physical_plan,
    collect_sorted,
)

SHOP = Source("shop", "shop_db")
AT = utc_datetime(2024, 1, 2, 10)
JOURNAL_SCHEMA = "change_id bigint, op string, id int, value string"


def files(lake, folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.path(folder)).rglob("part-*")
    }


class TestBookmarks:
    @pytest.fixture
    def table(self, lake):
        return BatchedTable(lake, [SHOP], "t", cursor="id", pooled=False)

    @pytest.fixture
    def ids(self, frame):
        return lambda *values: frame([(value,) for value in values], "id bigint")

    @pytest.fixture
    def plans(self, monkeypatch):
        """Capture the physical plan of each batch that is written."""
        plans, write_each = [], StagingArea.write_each

        def write_each_spy(stage, df, folder, tables):
            plans.append(get_physical_plan(df))
            return write_each(stage, df, folder, tables)

        monkeypatch.setattr(StagingArea, "write_each", write_each_spy)
        return plans

    def test_bookmark_filter_is_pushed_to_parquet_when_a_source_has_no_bookmark(
        self, lake, frame, plans
    ):
        pooled_df = lake.store(
            frame([(5, "shop_db"), (9, "other_db")], "id bigint, db_name string"),
            "export",
        )
        table = BatchedTable(lake, [SHOP, Source("new", "empty_db")], "t", cursor="id")
        assert [table.append_new(pooled_df) for _ in range(2)] == [{"shop": 1}, {}]
        assert (
            "PushedFilters: [Or(And(EqualTo(db_name,shop_db),GreaterThan(id,5))"
            in plans[1]
        )

    def test_bookmark_filter_is_pushed_to_database(self, lake, derby, plans):
        derby.execute('CREATE TABLE "t" ("id" INT)')
        counts = []
        for values in ("1, 5", "3, 6", "4"):
            derby.execute(f'INSERT INTO "t" VALUES {values}')
            counts.append(
                extract_incremental(
                    lake, derby.open(), SHOP, "t", cursor="id"
                ).row_count
            )
        assert counts == [2, 1, 0] and "*GreaterThan(id,5)" in plans[1]
        assert collect_sorted(lake.read("shop/t").select("id", "_batch")) == [
            (1, 1),
            (5, 1),
            (6, 2),
        ]

    def test_failed_run_leaves_data_and_bookmark_unchanged(self, lake, table, ids):
        table.append_new(ids(1, 2))
        files_before = files(lake, "shop/t")
        with pytest.raises(Exception, match="stopped"):
            table.append_new(
                ids(3)
                .repartition(1)
                .withColumn("broken", F.raise_error("stopped").cast("string"))
            )
        assert table.bookmarks() == {SHOP: Bookmark(1, 2)}
        assert table.append_new(ids(1, 2, 3)) == {"shop": 1}
        assert files_before.items() < files(lake, "shop/t").items()

    def test_null_cursor_rows_are_loaded_once_and_logged_on_later_runs(
        self, lake, table, ids, caplog
    ):
        for source_ids in ([None], [None], [None, 1], [None, 1]):
            table.append_new(ids(*source_ids))
        assert collect_sorted(lake.read("shop/t").select("id", "_batch")) == [
            (None, 1),
            (1, 2),
        ]
        assert caplog.text.count("1 rows of 't' in 'shop' have no id") == 3

    @pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
    def test_supports_date_and_timestamp_cursors(
        self, lake, frame, hostile, plans, kind
    ):
        table = BatchedTable(lake, [SHOP], "t", cursor="at", pooled=False)
        timestamps = [
            "1969-12-30 23:59:59.999999",
            "2024-03-10 02:30:00.000001",
            "9999-12-31 00:00:00",
        ]
        for count in (1, 2, 2, 3):
            df = frame([(ts,) for ts in timestamps[:count]], "at string").select(
                F.col("at").cast(kind)
            )
            table.append_new(lake.store(df, "export"))
        assert collect_sorted(lake.read("shop/t").select("_batch")) == [
            (1,),
            (2,),
            (3,),
        ]
        assert "GreaterThan(at," in plans[-1]

    def test_bookmark_is_derived_from_data_when_batch_metadata_is_missing(
        self, lake, table, ids
    ):
        lake.replace(ids(9), "shop/t/_batch=2")
        lake.replace(ids(4), "shop/t/_batch=10")
        assert table.bookmarks() == {SHOP: Bookmark(10, 9)}

    def test_batch_of_only_late_rows_does_not_rewind_bookmark(self, lake, frame):
        table = BatchedTable(lake, [SHOP], "t", cursor="at", pooled=False)
        hours_ago = {1: 0, 2: 6, 3: None, 4: 7}
        rows = [
            (key, None if hours is None else AT - timedelta(hours=hours))
            for key, hours in hours_ago.items()
        ]
        for row_count in (1, 3, 4):
            table.append_with_lookback(
                frame(rows[:row_count], "id int, at timestamp"),
                ["id"],
                timedelta(hours=6),
            )
        assert collect_sorted(lake.read("shop/t").select("id", "_recovered")) == [
            (1, False),
            (2, True),
            (3, False),
        ]

    def test_compaction_preserves_rows_and_bookmark_and_splits_large_source(
        self, lake, table, ids
    ):
        for end in (100, 200, 300):
            table.append_new(ids(*range(end)))
        for expected_batches in (3, 1):
            (compaction,) = table.compact(rows_per_file=100)
            assert (
                compaction.batch_count,
                len(lake.data_files(compaction.folder)),
            ) == (expected_batches, 3)
        assert table.bookmarks() == {SHOP: Bookmark(3, 299)}
        table.append_new(ids(*range(301)))
        assert_same_rows(table.read(ids().schema).drop("_batch"), ids(*range(301)))

    def test_compaction_writes_without_sorting(self, spark, lake, table, ids):
        for end in (100, 300):
            table.append_new(ids(*range(end)))
        conf_before = spark.conf.getAll
        with job_description(spark, lake.root):
            table.compact(rows_per_file=100)
        (write_plan,) = (
            plan
            for plan in get_executed_plans(spark, lake.root)
            if "WriteFiles" in plan
        )
        assert write_plan.count("Sort") == 0 and spark.conf.getAll == conf_before
        assert_same_rows(lake.read("shop/t").select("id"), ids(*range(300)))

    def test_compaction_rewrites_only_new_batches(self, lake, table, ids):
        for end in (100, 200):
            table.append_new(ids(*range(end)))
        table.compact(rows_per_file=100)
        compacted_files = files(lake, "shop/t")
        table.compact(rows_per_file=100)
        assert files(lake, "shop/t") == compacted_files
        for end in (210, 220):
            table.append_new(ids(*range(end)))
            table.compact(rows_per_file=100)
        assert compacted_files.items() < files(lake, "shop/t").items()
        assert list(lake.partitions("shop/t", "_batch")) == ["2", "4"]
        assert (
            table.bookmarks() == {SHOP: Bookmark(4, 219)}
            and lake.read("shop/t").count() == 220
        )

    def test_compaction_handles_widened_and_added_columns(self, lake, table, frame):
        table.append_new(frame([(1,)], "id int"))
        table.append_new(frame([(2**40, "x")], "id bigint, added string"))
        table.compact()
        assert collect_sorted(lake.read("shop/t").select("id", "added")) == [
            (1, None),
            (2**40, "x"),
        ]

    def test_next_load_completes_interrupted_compaction(
        self, lake, table, ids, monkeypatch
    ):
        def failing_retire(folders):
            assert not folders, "stopped"

        table.append_new(ids(1))
        table.append_new(ids(2))
        with monkeypatch.context() as patch, pytest.raises(
            AssertionError, match="stopped"
        ):
            patch.setattr(lake, "retire", failing_retire)
            table.compact()
        table.append_new(ids(1, 2, 3))
        assert collect_sorted(lake.read("shop/t").select("id")) == [(1,), (2,), (3,)]

    def test_compaction_keeps_original_files_on_row_count_mismatch(
        self, lake, table, ids, monkeypatch
    ):
        table.append_new(ids(1))
        table.append_new(ids(2))
        files_before = files(lake, "shop/t")
        monkeypatch.setattr(incremental, "rows_per_source", lambda _: {"shop": 3})
        with pytest.raises(RuntimeError, match="instead of"):
            table.compact()
        assert files(lake, "shop/t") == files_before

    def test_rejects_unsupported_formats_and_cursor_types(
        self, spark, lake, table, frame
    ):
        with pytest.raises(ValueError, match="Parquet"):
            BatchedTable(Lake(spark, lake.root, CSV), [SHOP], "t", "id")
        with pytest.raises(TypeError, match="string"):
            table.append_new(frame([("1",)], "id string"))


class TestMerges:
    @pytest.fixture
    def table(self, lake, frame):
        df = frame([(key, "old") for key in range(40)], "id int, value string")
        return KeyedTable.create(lake, "t", df, ["id"])

    def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(
        self, lake, table, frame
    ):
        newer = frame(
            [(9, "D", 1, None), (8, "U", 2, None), (7, "D", 77, None)], JOURNAL_SCHEMA
        )
        older = frame(
            [
                (1, "I", 1, "late"),
                (2, "U", 2, "late"),
                (3, "I", 77, "late"),
                (-4, "U", 3, "new"),
            ],
            JOURNAL_SCHEMA,
        )
        for changes_df in (newer, older, newer):
            KeyedTable(lake, "t").merge(changes_df)
        affected_df = table.read().filter(F.col("id").isin(0, 1, 2, 3, 77))
        assert collect_sorted(affected_df) == [
            (0, "old", None),
            (2, None, 8),
            (3, "new", -4),
        ]

    def test_small_merge_is_visible_to_parquet_readers_and_rewrites_only_affected_buckets(
        self, spark, lake, frame
    ):
        df = spark.range(200_000).select(
            F.col("id").cast("int"), F.lit("old").alias("value")
        )
        table = KeyedTable.create(lake, "t", df, ["id"])
        files_before = files(lake, "t")
        table.merge(frame([(1, "U", 5, "new"), (2, "D", 6, None)], JOURNAL_SCHEMA))
        parquet_df = spark.read.parquet(lake.path("t"))
        assert parquet_df.count() == 199_999 and collect_sorted(
            parquet_df.filter("id IN (5, 6)")
        ) == [(5, "new", 1)]
        assert (
            1
            <= len(files_before.items() - files(lake, "t").items())
            <= 2
            < table.buckets
        )

    def test_successive_merges_purge_intermediate_versions(
        self, spark, lake, table, frame
    ):
        target = KeyedTable(Lake(spark, lake.root, purgeable=True), "t")
        for change_id in range(3):
            target.merge(frame([(change_id, "U", 5, "new")], JOURNAL_SCHEMA))
        assert len(files(lake, "_landfall/retired")) == 1 and collect_sorted(
            target.read().filter("id = 5")
        ) == [(5, "new", 2)]
        with pytest.raises(FileNotFoundError):
            lake.roll_back("t")

    def test_all_rows_can_be_deleted_and_reinserted(self, spark, lake, table, frame):
        table.merge(frame([(1, "D", key, None) for key in range(40)], JOURNAL_SCHEMA))
        assert spark.read.parquet(lake.path("t")).isEmpty()
        table.merge(frame([(2, "I", key, "back") for key in range(40)], JOURNAL_SCHEMA))
        assert table.read().count() == 40 and not lake.data_files("t/_tombstones")

    def test_oversized_table_is_rebucketed_and_keeps_tombstones(
        self, table, frame, monkeypatch
    ):
        table.merge(frame([(5, "D", 1, None)], JOURNAL_SCHEMA))
        monkeypatch.setattr(merge, "BYTES_PER_BUCKET", 200)
        table.merge(frame([(4, "U", 1, "late"), (6, "U", 2, "new")], JOURNAL_SCHEMA))
        assert KeyedTable(table.lake, "t").buckets > 4 * merge.MIN_BUCKETS
        assert table.read().count() == 39 and collect_sorted(
            table.read().filter("id IN (1, 2)")
        ) == [(2, "new", 6)]

    def test_failed_merge_leaves_table_readable(self, lake, table, frame):
        files_before = files(lake, "t")
        changes_df = frame([(1, "U", 5, "new")], JOURNAL_SCHEMA).repartition(1)
        with pytest.raises(Exception, match="stopped"):
            table.merge(changes_df.withColumn("value", F.raise_error("stopped")))
        assert files(lake, "t") == files_before and table.read().count() == 40

    def test_full_read_merge_updates_timestamp_only_when_row_changes(self, lake, frame):
        def merge_snapshot(target_df, rows, day):
            snapshot_df = frame(rows, "id int, value string")
            return lake.store(
                merge_full_read(
                    target_df, snapshot_df, ["id"], utc_datetime(2024, 1, day)
                ),
                "t",
            )

        def summarize(target_df):
            return collect_sorted(
                target_df.select(
                    "id", "value", F.dayofmonth("_extraction_ts"), "is_deleted"
                )
            )

        target_df = frame(
            [], "id int, value string, _extraction_ts timestamp, is_deleted boolean"
        )
        target_df = merge_snapshot(target_df, [(1, None), (2, "a"), (3, "gone")], day=1)
        for day in (2, 3):
            target_df = merge_snapshot(target_df, [(1, None), (2, None)], day)
            assert summarize(target_df) == [
                (1, None, 1, False),
                (2, None, 2, False),
                (3, "gone", 2, True),
            ]
        assert summarize(
            merge_snapshot(target_df, [(1, None), (2, None), (3, "gone")], day=4)
        )[2] == (3, "gone", 4, False)


class TestDatedTables:
    @pytest.fixture
    def tables(self, lake):
        return DatePartitionedBySource(lake, [SHOP], "t", "day")

    @pytest.fixture
    def frame(self, frame):
        return lambda rows, schema: frame(rows, schema).withColumn(
            "_source_schema", F.lit("shop")
        )

    def test_backfill_replaces_or_clears_only_partitions_in_range(
        self, lake, tables, frame
    ):
        days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
        tables.replace_dates(
            frame([("old", day) for day in [*days, None]], "run string, day date")
        )
        out_of_range_files = files(lake, "shop/t/day=2024-01-04")
        backfill_df = frame(
            [("new", day) for day in (days[1], days[3], None)], "run string, day date"
        )
        tables.backfill(backfill_df, days[1], days[2])
        result_df = lake.read("shop/t").select("run", "day")
        assert collect_sorted(result_df) == [
            ("new", days[1]),
            ("old", None),
            ("old", days[0]),
            ("old", days[3]),
        ]
        assert files(lake, "shop/t/day=2024-01-04") == out_of_range_files

    def test_retention_keeps_latest_date_and_earliest_of_each_month(self):
        days = [
            date(2022, 1, 9),
            date(2023, 1, 5),
            date(2023, 1, 6),
            *(date(2023, 2, day) for day in (1, 2, 7)),
        ]
        assert set(days) - dates_to_keep(days, keep_newest=1) == {
            date(2023, 1, 6),
            date(2023, 2, 2),
        }

    def test_expire_is_idempotent(self, tables, frame):
        tables.replace_dates(
            frame([(1, date(2024, 1, day)) for day in range(1, 6)], "n int, day date")
        )
        assert (tables.expire(), tables.expire()) == (["shop/t/day=2024-01-02"], [])

    def test_schema_evolution_handles_added_dropped_and_widened_columns(
        self, lake, tables, frame
    ):
        day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
        old_df = frame(
            [(1, Decimal("1.25"), 7, "x", day1)],
            "id int, sum decimal(5,2), code int, old string, day date",
        )
        new_df = frame(
            [("007", Decimal("0.0001"), 2**40, day2)],
            "code string, sum decimal(6,4), ID bigint, day date",
        )
        tables.replace_dates(old_df)
        old_files = files(lake, "shop/t")
        tables.replace_dates(new_df)
        history_df = tables.read_evolved().drop("_source_schema")
        assert [dtype for _, dtype in history_df.dtypes] == [
            "bigint",
            "decimal(7,4)",
            "string",
            "string",
            "date",
        ]
        assert collect_sorted(history_df) == [
            (1, Decimal("1.25"), "7", "x", day1),
            (2**40, Decimal("0.0001"), "007", None, day2),
        ]
        assert old_files and old_files.items() <= files(lake, "shop/t").items()

    @pytest.mark.parametrize(
        ("left", "right", "wider"),
        [
            ("bigint", "decimal(5,2)", "decimal(21,2)"),
            ("float", "int", "double"),
            ("decimal(38,0)", "decimal(3,2)", "string"),
            ("date", "int", "string"),
        ],
    )
    def test_type_widening(self, spark, left, right, wider):
        assert (
            wider_type(DataType.fromDDL(left), DataType.fromDDL(right)).simpleString()
            == wider
        )
