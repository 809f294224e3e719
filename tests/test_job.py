"""End-to-end tests that run from job arguments and deployment settings against an embedded database."""

import json

import pytest
from pyspark.sql import functions as F

from landfall.deployment import Deployment, SourceSettings
from landfall.functions.clock import utc_datetime
from landfall.operators.pooled import extract_pooled_sources
from landfall.plans.ledgers import LEDGER_TABLES
from landfall.sinks.formats import CSV, PARQUET
from landfall.sinks.lake import Lake
from landfall.sources.export import Export
from tests.support import collect_sorted


def made_up_secret(_spark, _name):
    return json.dumps({"username": "app", "password": "made-up"})


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_daily_catalog_table_stays_readable_after_schema_changes(
    spark, lake, derby, file_format
):
    settings = SourceSettings(
        "shop", derby.schema, "secret", url=derby.url, keep_daily=["t"]
    )
    deployment = Deployment(
        f"changing_{file_format}",
        [settings],
        landing_bucket=lake.root,
        output_format=file_format,
    )
    schema_versions = {
        '"id" INT, "code" INT, "old" INT': "1, 7, 5",
        '"id" BIGINT, "code" INT': f"{2**40}, 8",
        '"code" VARCHAR(9), "id" BIGINT': "'x9', 3",
    }
    for day, (columns, values) in enumerate(schema_versions.items(), 1):
        derby.execute(
            f'CREATE TABLE "t" ({columns})', f'INSERT INTO "t" VALUES ({values})'
        )
        deployment.run(spark, made_up_secret, utc_datetime(2024, 1, day, 10))
        derby.execute('DROP TABLE "t"')
    history_df = spark.table(f"changing_{file_format}_dev_shop.t")
    actual_df = history_df.select(
        F.dayofmonth("_extraction_date"),
        F.col("id").cast("long"),
        "code",
        F.col("old").cast("int"),
    )
    assert collect_sorted(actual_df) == [
        (1, 1, "7", 5),
        (2, 2**40, "8", None),
        (3, 3, "x9", None),
    ]


@pytest.mark.parametrize("file_format", [PARQUET, CSV], ids=["parquet", "csv"])
@pytest.mark.parametrize("fault", ["folder", "rows"])
def test_pooled_run_isolates_source_failures(
    spark, sample_dir, tmp_path, file_format, fault
):
    def run_and_get_statuses(export, lake):
        return {
            (o.source, o.table): o.status
            for o in extract_pooled_sources(lake, export, sources, LEDGER_TABLES)
        }

    class FailingExport(Export):
        def table(self, name):
            should_fail = F.col("db_name") == failing_source.database
            failing_col = F.when(should_fail, F.raise_error("unreadable")).otherwise(
                F.col("account_id")
            )
            return (
                super().table(name).withColumn("account_id", failing_col)
                if name == failing_table
                else super().table(name)
            )

    export = Export(spark, sample_dir)
    lake = Lake(spark, str(tmp_path / "lake"), file_format)
    sources = list({source.database: source for source in export.sources()}.values())
    baseline = run_and_get_statuses(export, Lake(spark, None, file_format))
    tables = {
        source: [table for table_source, table in baseline if table_source == source]
        for source in sources
    }
    failing_source = next(
        source
        for source in sources
        if [baseline[source, t] for t in tables[source]] == ["landed"] * 3
    )
    _, failing_table, skipped_table = tables[failing_source]
    if fault == "folder":
        lake.replace(spark.range(1), f"{failing_source.folder(failing_table)}/day=1")

    actual = run_and_get_statuses(
        FailingExport(spark, sample_dir) if fault == "rows" else export, lake
    )
    assert actual == baseline | {
        (failing_source, failing_table): "failed",
        (failing_source, skipped_table): "skipped",
    }
    assert all(
        lake.exists(f"{s.folder(table)}/_SUCCESS") == (actual[s, table] == "landed")
        for s, table in actual
    )
