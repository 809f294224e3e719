"""Tests that skew handling distributes hot keys across partitions and matches plain join and window results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall import runtime
from landfall.operators import skew
from landfall.operators.hierarchy import Hierarchy
from landfall.operators.ordered import OrderedGroups
from landfall.operators.schemas import detect_schema_drift
from landfall.operators.skew import HotKeys, latest, skew_aware_join
from landfall.operators.table_graph import TableGraph
from landfall.plans import discover_jobs, get_equivalent_sql
from landfall.runtime import session_settings, union_all
from landfall.scratch import materialize
from landfall.sources.export import Export
from tests.awkward import NOW
from tests.support import assert_same_rows, get_physical_plan, run_sql

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with two thirds of its rows in group 0 and non-contiguous positions."""
    row_id = F.col("id")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        yield spark.range(ROW_COUNT).select(
            F.when(row_id % 3 > 0, 0).otherwise(row_id % 500).alias("group"),
            (row_id * row_id * 1000 - 10**11).alias("position"),
            (row_id % 7).alias("value"),
        )


@pytest.fixture(scope="module")
def polled_dir(spark, awkward_dir, tmp_path_factory):
    """Return an export directory with the edge-case account reads plus a hot account polled every few seconds."""
    export = Export(spark, awkward_dir)
    output_dir = tmp_path_factory.mktemp("polled")
    row_id = F.col("id")
    polls_df = spark.range(12_000).select(
        F.when(row_id % 500 == 7, 2).otherwise(1).cast("bigint").alias("account_id"),
        F.lit("hot").alias("db_name"),
        F.timestamp_seconds(int(NOW.timestamp()) - 5 * row_id).alias("read_at"),
        F.floor(row_id / 40).cast("string").alias("status"),
    )
    reads_df = union_all([export.table("account_reads"), polls_df]).dropDuplicates(
        ["db_name", "read_at", "account_id"]
    )
    reads_df.write.parquet(str(output_dir / "account_reads.parquet"))
    export.table("postings").write.parquet(str(output_dir / "postings.parquet"))
    return str(output_dir)


def max_partition_fraction(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
        / ROW_COUNT
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, hostile, how):
    fact_df = skewed.withColumn("group", F.nullif("group", F.lit(3)))
    dim_df = spark.range(0, 600).select(
        (F.col("id") % 400).alias("group"), F.col("id").alias("label")
    )
    joined_df = skew_aware_join(fact_df, dim_df, ["group"], how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "group", how))
    assert (
        max_partition_fraction(
            skew_aware_join(fact_df, dim_df.where("label < 400"), ["group"], how)
        )
        < 0.4
    )


def test_duplicate_rows_are_salted_across_partitions(spark, skewed, hostile):
    fact_df = skewed.repartition(16).select("group", F.lit("own").alias("_salt"))
    dim_df = spark.range(400).toDF("group")
    joined_df = skew_aware_join(fact_df, dim_df, ["group"], has_copies=True)
    assert_same_rows(joined_df, fact_df.join(dim_df, "group"))
    assert max_partition_fraction(joined_df) < 0.4


def test_small_dimension_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_aware_join(skewed, spark.range(9).toDF("group"), ["group"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    "threshold_share", [100, 0.75], ids=["small calendar", "large calendar"]
)
def test_highly_compressible_schema_snapshots_are_not_broadcast(spark, threshold_share):
    snapshots_df = materialize(
        spark.range(500 * 2 * 20, numPartitions=1).selectExpr(
            "md5(string(id div 40)) AS table_schema",
            "date_add(DATE '2024-01-01', int(id div 20 % 2)) AS captured_on",
            "'loans' AS table_name",
            "string(id % 20) AS column_name",
            "if(id % 40 = 39, 'bigint', 'int') AS column_type",
            "'NO' AS is_nullable",
        )
    )
    threshold = int(threshold_share * runtime.input_bytes(snapshots_df))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        drift_df = detect_schema_drift(snapshots_df)
        assert [row[3:] for row in drift_df.collect()] == [
            ("19", "altered", "int", "bigint", "NO", "NO", False)
        ] * 500
        assert get_physical_plan(drift_df).count("Inner, BuildLeft") == 0


def test_uniformly_distributed_keys_are_not_hot(skewed):
    assert len(HotKeys.find(skewed, ["group"]).counts) == 1
    assert not HotKeys.find(skewed, ["position"]) and not HotKeys.find(
        skewed.limit(0), ["group"]
    )


def test_hot_group_is_detected_and_split_from_sample(skewed, monkeypatch):
    monkeypatch.setattr(runtime, "SAMPLE_BYTES", runtime.input_bytes(skewed) // 50)
    assert runtime.sample_for_planning(skewed).count() < ROW_COUNT / 20
    numbered_df = OrderedGroups.of(skewed, ["group"], ["position"]).row_number(
        skewed, "n"
    )
    assert max_partition_fraction(numbered_df) < 0.4
    assert numbered_df.select("group", "n").distinct().count() == ROW_COUNT


def test_row_number_scales_to_large_block_counts(skewed, monkeypatch):
    monkeypatch.setattr(skew, "task_count", lambda _: 1_000_000)
    groups = OrderedGroups.of(skewed, ["group"], ["position"])
    assert len(groups.cuts) > skew.MAX_SALT_BUCKETS / 2
    assert (
        groups.row_number(skewed, "n").select("group", "n").distinct().count()
        == ROW_COUNT
    )


def test_latest_partially_deduplicates_before_shuffle(skewed):
    plan = get_physical_plan(latest(skewed, ["group"], ["position"]))
    assert "Partial" in plan.partition("Exchange")[2]


def test_running_sum_matches_window(skewed):
    actual_df = OrderedGroups.of(skewed, ["group"], ["position"]).running_sum(
        skewed, "total", F.col("value")
    )
    window = Window.partitionBy("group").orderBy("position")
    assert_same_rows(actual_df, skewed.withColumn("total", F.sum("value").over(window)))
    assert max_partition_fraction(actual_df) < 0.4


def test_running_max_group_size_and_lag_lead_match_window(skewed):
    groups = OrderedGroups.of(skewed, ["group"], ["position"])
    window = Window.partitionBy("group").orderBy("position")
    sparse_value = F.when(F.xxhash64("position") % 3000 == 0, F.xxhash64("position"))
    actual_df = groups.group_size(
        groups.running_max(skewed, "max", sparse_value), "size"
    )
    actual_df = groups.neighbours(actual_df, "near", F.col("value"))
    expected_df = skewed.withColumns(
        {
            "max": F.max(sparse_value).over(window),
            "size": F.count("*").over(Window.partitionBy("group")),
            "previous": F.lag("value").over(window),
            "next": F.lead("value").over(window),
        }
    )
    assert groups.is_split
    assert_same_rows(actual_df.select("*", "near.*").drop("near"), expected_df)


@pytest.mark.parametrize(
    "name",
    ["snapshot_diff", "snapshot_history", "snapshot_as_of_join", "cursor_blind_spots"],
)
def test_job_matches_sql_with_hot_account(spark, polled_dir, name):
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, polled_dir), run_sql(polled_dir, get_equivalent_sql(job))
    )


def test_hot_group_is_split_despite_ties_in_first_sort_column(skewed):
    tied_df = skewed.withColumn("at", F.timestamp_seconds(F.lit(0)))
    numbered_df = OrderedGroups.of(tied_df, ["group"], ["at", "position"]).row_number(
        tied_df, "n"
    )
    window = Window.partitionBy("group").orderBy("position")
    assert_same_rows(numbered_df, tied_df.withColumn("n", F.row_number().over(window)))
    assert max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("rows", [12, 60, ROW_COUNT])
def test_preceding_values_match_window_across_small_blocks(skewed, hostile, rows):
    subset_df = skewed.where(F.col("position") < rows * rows * 1000 - 10**11)
    lookback_window = (
        Window.partitionBy("group").orderBy("position").rowsBetween(-7, -1)
    )
    actual_df = OrderedGroups.of(subset_df, ["group"], ["position"]).preceding(
        subset_df, "past", "value", 7
    )
    assert_same_rows(
        actual_df.withColumn("past", F.col("past").cast("string")),
        subset_df.withColumn(
            "past", F.collect_list("value").over(lookback_window).cast("string")
        ),
    )


def test_deep_hierarchy_resolves_roots_and_closure(spark):
    parent_id = F.when(F.col("id") > 0, F.col("id") - 1)
    chain = Hierarchy(
        spark.range(3000).select(F.lit("d").alias("db"), "id", parent_id.alias("up")),
        "db",
        "id",
        "up",
    )
    assert (
        chain.roots().where("state = 'rooted' AND root_id = 0 AND depth = id").count()
        == 3000
    )
    assert (
        chain.closure(F.col("id") == 2500).where("distance = 2500 - id").count() == 2501
    )


@pytest.mark.parametrize("seed", range(2))
def test_load_waves_match_topological_levels_in_schema_with_cycle(frame, hostile, seed):
    rng = random.Random(seed)
    names = [f"t{i}" for i in range(200)]
    parent_counts = [0, *rng.choices([1, 1, 1, 2], k=199)]
    parents = {
        name: set(rng.choices(names[:i], k=parent_counts[i]))
        for i, name in enumerate(names)
    }
    parents["t30"].add("t31")
    parents["t31"].add("t30")
    waves = {}
    while ready := [
        name for name in names if name not in waves and parents[name] <= waves.keys()
    ]:
        waves |= dict.fromkeys(ready, max(waves.values(), default=-1) + 1)
    rows = [
        ("d", NOW.date(), name, parent)
        for name in names
        for parent in [None, *parents[name]]
    ]
    graph = TableGraph(
        frame(
            rows,
            "table_schema string, captured_on date, table_name string, referenced_table string",
        )
    )
    assert dict(graph.load_waves().select("table_name", "wave").collect()) == {
        name: waves.get(name) for name in names
    }
