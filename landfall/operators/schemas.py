"""Detect schema drift over time and schema divergence across databases from column metadata.

A *capture* is a schema snapshot: all rows with the same ``table_schema`` and ``captured_on``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.skew import (
    filter_latest_version,
    skew_aware_join,
    materialize_for_size_stats,
)
from landfall.operators.versions import AFTER, BEFORE, TableSnapshots

ABSENT = "absent"

_COLUMN_KEYS = ["table_name", "column_name"]


def get_latest_captures(columns_df: DataFrame, *wanted: str) -> DataFrame:
    """Return ``table_schema``, ``table_name`` and the ``wanted`` columns from each database's latest capture."""
    projected = columns_df.select("table_schema", "captured_on", "table_name", *wanted)
    return filter_latest_version(projected, ["table_schema"], "captured_on").drop(
        "captured_on"
    )


def detect_schema_drift(columns_df: DataFrame) -> DataFrame:
    """Return the columns that were added, dropped or altered since their database's previous capture."""
    capture_keys = ["table_schema", "captured_on"]
    column_defs = columns_df.select(
        *capture_keys, *_COLUMN_KEYS, "column_type", "is_nullable"
    )
    column_changes = TableSnapshots(
        column_defs, *capture_keys, keys=_COLUMN_KEYS
    ).changes()
    tables = (
        columns_df.select(*capture_keys, "table_name")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    table_changes = TableSnapshots(tables, *capture_keys, keys=["table_name"]).changes()
    table_flags = table_changes.select(
        *capture_keys, "table_name", F.lit(True).alias("whole_table")
    )

    old, new = F.col(BEFORE), F.col(AFTER)
    return skew_aware_join(
        column_changes,
        table_flags,
        [*capture_keys, "table_name"],
        "left",
        skewed_like=columns_df,
    ).select(
        *capture_keys,
        *_COLUMN_KEYS,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .otherwise("altered")
        .alias("change"),
        old["column_type"].alias("old_type"),
        new["column_type"].alias("new_type"),
        old["is_nullable"].alias("old_nullable"),
        new["is_nullable"].alias("new_nullable"),
        F.col("whole_table").isNotNull().alias("whole_table"),
    )


def find_schema_divergence(columns_df: DataFrame) -> DataFrame:
    """Find columns whose type or presence differs from the most common one among databases with that table.

    Databases missing a column are counted by subtraction and only enumerated when they are the
    outliers, so the cost stays linear even if every database has unique columns.
    """
    latest_columns = materialize_for_size_stats(
        get_latest_captures(columns_df, "column_name", "column_type")
    )
    tables = latest_columns.select("table_schema", "table_name").distinct()
    database_counts = tables.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("database_count")
    )

    # Sort by count descending, breaking ties by type name in code point order.
    def build_sort_key(type_count: Column, column_type: Column) -> Column:
        return F.struct((-type_count).alias("against"), column_type.alias("type"))

    type_count = F.col("count")
    type_stats = (
        latest_columns.filter(F.col("column_type") != ABSENT)
        .groupBy(*_COLUMN_KEYS, "column_type")
        .count()
        .groupBy(_COLUMN_KEYS)
        .agg(
            F.min(build_sort_key(type_count, F.col("column_type"))).alias("_leader"),
            F.sum(type_count).alias("_present"),
        )
    )
    most_common = F.least(
        "_leader",
        build_sort_key(F.col("database_count") - F.col("_present"), F.lit(ABSENT)),
    )
    consensus_cols = ["usual_type", "usual_count", "database_count"]
    divergent = materialize_for_size_stats(
        skew_aware_join(type_stats, database_counts, ["table_name"])
        .withColumns(
            {"usual_type": most_common["type"], "usual_count": -most_common["against"]}
        )
        .filter(F.col("usual_count") < F.col("database_count"))
        .select(*_COLUMN_KEYS, *consensus_cols)
    )

    mismatched = skew_aware_join(latest_columns, divergent, _COLUMN_KEYS).filter(
        F.col("column_type") != F.col("usual_type")
    )
    expected = skew_aware_join(
        tables, divergent.filter(F.col("usual_type") != ABSENT), ["table_name"]
    )
    missing = expected.join(
        latest_columns, ["table_schema", *_COLUMN_KEYS], "left_anti"
    ).withColumn("column_type", F.lit(ABSENT))
    outliers = mismatched.unionByName(missing)
    return outliers.select(
        "table_schema",
        *_COLUMN_KEYS,
        F.col("column_type").alias("found_type"),
        *consensus_cols,
    )
