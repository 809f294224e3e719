"""End-to-end extraction tests against a live database: ordering, failures, retries, reports and the CLI."""

import json
import logging
import threading
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from landfall.cli import main
from landfall.deployment import Deployment, SourceSettings
from landfall.functions import log_lines
from landfall.functions.clock import utc_datetime
from landfall.functions.lineage import stamp
from landfall.operators.dated import daily_snapshot
from landfall.operators.extract import (
    ExtractionError,
    extract_schema,
    extract_selected_tables,
    extract_sources,
    extract_table,
    manifest,
)
from landfall.operators.layout import LayoutError
from landfall.operators.pooled import land_sequentially, fan_out_to_sources
from landfall.settings import Source
from landfall.sinks.formats import CSV, PARQUET
from landfall.sinks.lake import Lake
from landfall.sources.export import Export
from tests.support import get_physical_plan, collect_sorted

SHOP = Source("shop", "shop_db")
AT = utc_datetime(2024, 1, 2, 10)
# Fake credentials; the embedded database accepts any login.
SECRET = '{"username": "app", "password": "made-up-password", "port": 3306}'


@pytest.fixture
def shop(derby):
    derby.execute(
        'CREATE TABLE "a" ("id" INT)',
        'INSERT INTO "a" VALUES 1, 1, NULL',
        'CREATE TABLE "b" ("id" INT)',
        'CREATE VIEW "v" AS SELECT * FROM "a" WHERE "id" = 1',
    )
    return derby


def test_empty_table_list_extracts_all_base_tables_with_lineage(spark, lake, shop):
    assert collect_sorted(
        manifest(spark, extract_schema(lake, shop.open(), SHOP, AT))
    ) == [
        ("shop", "a", 1, "landed", "shop/a/", 4, 3),
        ("shop", "b", 2, "landed", "shop/b/", 4, 0),
    ]
    landed_df = lake.read("shop/a").withColumn(
        "_extraction_ts", F.col("_extraction_ts") == AT
    )
    assert collect_sorted(landed_df) == [
        (None, True, "shop", "a"),
        (1, True, "shop", "a"),
        (1, True, "shop", "a"),
    ]
    assert lake.read("shop/b").columns == [
        "id",
        "_extraction_ts",
        "_source_schema",
        "_source_table",
    ]


def test_table_list_supports_views_and_deduplicates_names(lake, shop):
    outcomes = extract_selected_tables(lake, shop.open(), SHOP, ["v", "b", "v"])
    assert [(outcome.table, outcome.row_count) for outcome in outcomes] == [
        ("v", 2),
        ("b", 0),
    ]
    assert (
        not lake.exists("shop/a")
        and lake.read("shop/v").select("_extraction_ts").distinct().count() == 1
    )


def test_first_failure_skips_remaining_tables_and_preserves_existing_output(lake, shop):
    extract_table(lake, shop.open(), SHOP, "a")
    shop.execute('INSERT INTO "a" VALUES 1')
    with pytest.raises(ExtractionError) as error:
        extract_selected_tables(lake, shop.open(), SHOP, ["v", "dropped", "a"])
    assert [outcome.status for outcome in error.value.outcomes] == [
        "landed",
        "failed",
        "skipped",
    ]
    assert (lake.read("shop/v").count(), lake.read("shop/a").count()) == (3, 3)


def test_tables_are_extracted_concurrently_but_not_committed_after_earlier_failure(
    spark, lake
):
    later_read_started = threading.Event()

    def read(table):
        if table == "later":
            later_read_started.set()
            return spark.range(3)
        raise LookupError(f"overlapped: {later_read_started.wait(60)}")

    with pytest.raises(ExtractionError) as error:
        extract_selected_tables(
            lake, SimpleNamespace(read=read), SHOP, ["first", "later"]
        )
    assert str(error.value.causes["shop"]) == "overlapped: True" and not lake.exists(
        "shop/later"
    )


def test_sources_fail_and_retry_independently(lake, shop):
    attempts = []

    def connect(source):
        attempts.append(source.name)
        if source.name == "down" or (
            source.name == "flaky" and attempts.count("flaky") == 1
        ):
            raise ConnectionError("no route")
        return shop.open()

    tables_by_source = {"down": (), "flaky": ("a",), "typo": ("b", "x")}
    sources = [
        Source(name, "shop_db", tables) for name, tables in tables_by_source.items()
    ]
    with pytest.raises(ExtractionError, match="down.*typo") as error:
        extract_sources(lake, [*sources, SHOP], connect)
    assert sorted(attempts) == [
        "down",
        "down",
        "flaky",
        "flaky",
        "shop",
        "typo",
        "typo",
    ]
    landed = [
        outcome.folder for outcome in error.value.outcomes if outcome.status == "landed"
    ]
    assert landed == ["flaky/a", "typo/b", "shop/a", "shop/b"] and all(
        map(lake.exists, landed)
    )


def test_existing_lineage_column_is_replaced_in_place(frame):
    lineage_df = stamp(
        frame([("old", 1)], "_SOURCE_TABLE string, a int"), "shop", "t", AT
    )
    assert lineage_df.columns == [
        "_source_table",
        "a",
        "_extraction_ts",
        "_source_schema",
    ]
    assert lineage_df.first()["_source_table"] == "t"
    with pytest.raises(ValueError, match="time zone"):
        stamp(lineage_df, "shop", "t", datetime(2024, 1, 2))


def test_fan_out_to_sources_uses_single_scan_without_shuffle(spark, sample_dir):
    export = Export(spark, sample_dir)
    plan = get_physical_plan(
        fan_out_to_sources(export.table("postings"), export.sources(), "postings")
    )
    assert plan.count("FileScan") == 1 and "PushedFilters: [In(db_name" in plan
    assert not any(operator in plan for operator in ("Exchange", "Join", "from_json"))


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
def test_task_retry_mid_write_does_not_duplicate_rows_or_inflate_counts(
    spark, tmp_path, file_format
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    lake = Lake(spark, str(tmp_path), file_format)
    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    (outcome,) = land_sequentially(
        lake, {"t": df.withColumn("db_name", F.lit("shop_db"))}, [SHOP]
    )
    assert outcome.row_count == lake.read("shop/t").count() == 60_000
    assert lake.replace(df, "plain") == lake.read("plain").count() == 60_000


def test_monitoring_functions_parse_extraction_logs(lake, shop, frame, caplog):
    with caplog.at_level(logging.INFO, "landfall"):
        extract_selected_tables(lake, shop.open(), SHOP, ["a"])
    list_msg, start_msg, write_msg, done_msg = (
        F.lit(line.replace(lake.root, "s3://bucket")) for line in caplog.messages
    )
    parsed_df = frame([(1,)], "n int").select(
        log_lines.parse_table_list(list_msg),
        log_lines.parse_started_table(start_msg),
        log_lines.is_write(write_msg),
        *log_lines.parse_write_message(write_msg).values(),
        log_lines.is_done(done_msg),
    )
    assert tuple(parsed_df.first()) == (
        ["a"],
        "a",
        True,
        "bucket",
        "shop",
        "a",
        3,
        True,
    )


def test_daily_rerun_overwrites_only_its_local_date_partition_even_when_empty(
    lake, shop, hostile
):
    daily_snapshot(lake, shop.open(), SHOP, "a", utc_datetime(2024, 1, 2, 4, 59))
    daily_snapshot(lake, shop.open(), SHOP, "a", utc_datetime(2024, 1, 2, 5))
    shop.execute('DELETE FROM "a"')
    daily_snapshot(
        lake, shop.open(), SHOP, "a", utc_datetime(2024, 1, 3, 4), zone="America/Bogota"
    )
    assert list(lake.partitions("shop/a", "_extraction_date")) == [
        "2024-01-01",
        "2024-01-02",
    ]
    assert collect_sorted(lake.read("shop/a").groupBy("_extraction_date").count()) == [
        (date(2024, 1, 1), 3)
    ]


def test_rejects_mixed_layouts(lake, shop):
    daily_snapshot(lake, shop.open(), SHOP, "a", AT)
    extract_table(lake, shop.open(), SHOP, "b", AT)
    with pytest.raises(LayoutError):
        extract_table(lake, shop.open(), SHOP, "a", AT)
    with pytest.raises(LayoutError):
        daily_snapshot(lake, shop.open(), SHOP, "b", AT)


def test_deployment_applies_per_table_load_mode_and_registers_tables(spark, lake, shop):
    settings = SourceSettings(
        "main-shop",
        "shop_db",
        "secret",
        url=shop.url,
        tables=["a", "b", "v"],
        cursors={"b": "id"},
        keep_daily=["a"],
    )
    deployment = Deployment("my-lake", [settings], landing_bucket=lake.root)
    for day in (1, 2):
        shop.execute(f'INSERT INTO "b" VALUES {day}')
        deployment.run(
            spark, lambda _spark, _name: SECRET, utc_datetime(2024, 1, day, 10)
        )
    assert collect_sorted(
        spark.sql("SELECT id, _batch FROM my_lake_dev_main_shop.b")
    ) == [(1, 1), (2, 2)]
    assert [
        spark.table(f"my_lake_dev_main_shop.{table}").count() for table in "av"
    ] == [6, 2]


class TestCommandLine:
    @pytest.fixture
    def secret_file(self, tmp_path):
        path = tmp_path / "secret.json"
        path.write_text(SECRET)
        return str(path)

    def test_extract(self, lake, shop, secret_file, caplog):
        arguments = [
            *(
                "extract",
                "--JOB_NAME",
                "job",
                "--SOURCE_SCHEMA",
                "shop",
                "--SOURCE_DB",
                "shop_db",
            ),
            *(
                "--SOURCE_URL",
                shop.url,
                "--SECRET_REF",
                secret_file,
                "--TARGET_BUCKET",
                lake.root,
            ),
            *(
                "--TARGET_PREFIX",
                "raw/shop",
                "--TARGET_FORMAT",
                "CSV",
                "--TABLES_TO_EXTRACT",
            ),
        ]
        assert (main([*arguments, ""]), main([*arguments, "dropped"])) == (0, 1)
        header = lake.storage.first_line(lake.data_files("raw/shop/b")[0])
        assert header == "id,_extraction_ts,_source_schema,_source_table"
        assert (
            "[shop] Extracting 2 table(s): ['a', 'b']" in caplog.text
            and "made-up" not in caplog.text
        )

    def test_daily_registers_landed_tables_when_another_source_fails(
        self, spark, lake, shop, secret_file, tmp_path
    ):
        source = {"db_name": "shop_db", "url": shop.url, "secret_ref": secret_file}
        sources = [
            {"name": "good", **source},
            {"name": "bad", "tables": ["dropped"], **source},
        ]
        path = tmp_path / "deployment.json"
        path.write_text(
            json.dumps(
                {"project": "cli", "landing_bucket": lake.root, "sources": sources}
            )
        )
        assert main(["daily", str(path)]) == 1
        assert spark.table("cli_dev_good.a").count() == 3

    def test_run_and_jobs(self, spark, lake, sample_dir, tmp_path, capsys):
        output = str(tmp_path / "report")
        assert (
            main(
                [
                    "run",
                    "landed_order_report",
                    sample_dir,
                    "--lake",
                    lake.root,
                    "--output",
                    output,
                ]
            )
            == 0
        )
        assert (
            spark.read.parquet(output).agg(F.sum("order_count")).first()[0]
            == lake.read("trade/orders").count()
        )
        assert main(["jobs"]) == 0 and "snapshot_diff" in capsys.readouterr().out

    @pytest.mark.parametrize(
        "arguments", ["extract", "daily absent.json", "run snapshot_diff x --lake y"]
    )
    def test_bad_arguments(self, arguments):
        with pytest.raises(SystemExit, match="2"):
            main(arguments.split())
