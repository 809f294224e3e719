"""Tests that duplicate rows are indexed and joined without partition skew."""

from collections import Counter

from pyspark.sql import functions as F

from landfall.llm import frames
from landfall.llm.frames import row_key, with_duplicate_index, join_findings
from landfall.runtime import session_settings
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import get_physical_plan, collect_sorted


def test_duplicate_index_spreads_hot_key_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(frames, "_LOT_ROWS", 10)
    monkeypatch.setattr(frames, "task_count", lambda _: 8)
    counts = Counter(
        {(None, "hot"): 1005, (None, None): 10, (1, "a"): 11, (1, "b"): 1, (2, "a"): 1}
    )
    indexed_df = with_duplicate_index(
        frame(list(counts.elements()), DOCS_SCHEMA), "doc_id"
    )
    rows = collect_sorted(indexed_df.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:3] for row in rows) == Counter(
        (*row, n) for row, count in counts.items() for n in range(count)
    )
    assert max(Counter(row[3] for row in rows).values()) < 300


def test_rows_with_distinct_keys_are_not_shuffled(docs):
    indexed_df = with_duplicate_index(docs(["same", "same"]), "doc_id")
    assert collect_sorted(indexed_df) == [
        (0, "same", 0),
        (1, "same", 0),
    ] and "Exchange" not in get_physical_plan(indexed_df)


def test_join_findings_spreads_hot_key_across_partitions(spark, hostile):
    is_rare = F.col("id") % 3 == 0
    docs_df = spark.range(3000, numPartitions=16).select(
        F.when(is_rare, F.col("id")).alias("doc_id"),
        F.when(is_rare, "rare").otherwise("hot").alias("text"),
        F.create_map(F.lit("kept"), F.lit(True)).alias("_salt"),
    )
    findings_df = docs_df.select(
        row_key("doc_id", "text").alias("document"), F.upper("text").alias("found")
    ).distinct()
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        joined_df, finding_col = join_findings(docs_df, findings_df, "doc_id", "text")
        rows = collect_sorted(
            joined_df.select("text", finding_col, "_salt.kept", F.spark_partition_id())
        )
    assert joined_df.columns == [*docs_df.columns, finding_col]
    assert Counter(row[:3] for row in rows) == {
        ("hot", "HOT", True): 2000,
        ("rare", "RARE", True): 1000,
    }
    assert max(Counter(row[3] for row in rows).values()) < 1000
