"""Data quality checks: quarantine rules, reconciliation, duplicates and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column, floor_div, sum_amounts, struct_of_columns
from landfall.operators.layout import require_layout
from landfall.operators.pooled import table_folder
from landfall.runtime import parallel_map, union_all
from landfall.settings import Source
from landfall.sinks.lake import QUARANTINE_DIR, Lake

REJECTED_FOR = "_rejected_for"


def land_with_quarantine(
    lake: Lake,
    df: DataFrame,
    sources: Sequence[Source],
    table: str,
    rules: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Land rows that pass ``rules``, quarantine the rest intact, and read back both outputs.

    ``df`` must have lineage columns. ``rules`` maps each rejection reason to a condition that valid
    rows satisfy; null counts as a failure. The quarantine is partitioned by ``_rejected_for``, the
    first failed rule. Both outputs share one read and one write, so each row ends up in exactly one
    of them even if the source is changing.
    """
    reason = F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
    checked_df = df.withColumn(REJECTED_FOR, reason)
    valid_folders = [source.folder(table) for source in sources]
    quarantine_folders = [f"{QUARANTINE_DIR}/{folder}" for folder in valid_folders]
    folder_col = table_folder(sources, table)
    quarantine_folder_col = F.concat(
        F.lit(f"{QUARANTINE_DIR}/"),
        folder_col,
        F.lit(f"/{REJECTED_FOR}="),
        REJECTED_FOR,
    )
    require_layout(lake, valid_folders, partition_column=None)
    with lake.staging() as stage:
        stage.write_each(
            checked_df,
            F.coalesce(quarantine_folder_col, folder_col),
            tables=valid_folders,
            omit=[REJECTED_FOR],
        )
        parallel_map(lake.spark, stage.replace_whole, quarantine_folders)
    return lake.read(valid_folders, df.schema), lake.read_partitioned(
        quarantine_folders, checked_df.schema
    )


def reconcile(
    source_df: DataFrame,
    landed_df: DataFrame,
    db_col: str,
    keys: Sequence[str],
    control_col: str,
) -> DataFrame:
    """Report matching, changed, missing and extra row counts, and the control total difference, per database."""
    join_keys = [*keys, db_col]
    values = struct_of_columns(
        [name for name in source_df.columns if name not in join_keys]
    )
    joined_df = source_df.select(*join_keys, values.alias("_source")).join(
        landed_df.select(*join_keys, values.alias("_landed")), join_keys, "full"
    )
    landed_row = F.col("_landed")
    source_row = F.col("_source")
    control_diff = F.coalesce(source_row[control_col], F.lit(0)) - F.coalesce(
        landed_row[control_col], F.lit(0)
    )
    return joined_df.groupBy(db_col).agg(
        F.count(source_row).alias("source_rows"),
        F.count(landed_row).alias("landed_rows"),
        F.count_if(landed_row == source_row).alias("same_rows"),
        F.count_if(landed_row != source_row).alias("changed_rows"),
        F.count_if(landed_row.isNull()).alias("missing_rows"),
        F.count_if(source_row.isNull()).alias("extra_rows"),
        sum_amounts(control_diff).alias(f"{control_col}_gap"),
    )


def find_mismatched_ranges(
    source_df: DataFrame, landed_df: DataFrame, db_col: str, key: str, range_width: int
) -> DataFrame:
    """Return the ranges of an integer ``key`` where source and landed rows differ, with both row counts.

    Unlike ``reconcile``, this needs no join: each side is reduced to one checksum per range before
    the shuffle. Each value is hashed with a null flag to detect values that shift between columns.
    """
    hash_inputs = [
        part
        for name in source_df.columns
        for part in (column(name).isNull(), column(name))
    ]
    row_hash = F.xxhash64(*hash_inputs).cast("decimal(19,0)")
    range_no = floor_div(column(key), range_width).alias("range_no")
    hashes_df = union_all(
        df.select(
            db_col, key, range_no, row_hash.alias("_hash"), F.lit(sign).alias("_sign")
        )
        for df, sign in ((source_df, 1), (landed_df, -1))
    )
    return (
        hashes_df.groupBy(db_col, "range_no")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count_if(F.col("_sign") > 0).alias("source_rows"),
            F.count_if(F.col("_sign") < 0).alias("landed_rows"),
            F.sum(F.col("_hash") * F.col("_sign")).alias("_difference"),
        )
        .filter(F.col("_difference") != 0)
        .drop("_difference")
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Compares full values, not hashes."""
    return df.groupBy(*map(column, df.columns)).agg(F.count(F.lit(1)).alias("copies"))


def find_orphan_keys(
    parent_df: DataFrame,
    db_col: str,
    key: str,
    children: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Return foreign key values with no parent row in the same database, and the row count for each.

    ``children`` maps each table name to its DataFrame and foreign key column. Rows are aggregated
    by key before the join, so a hot key contributes only one row.
    """
    foreign_keys_df = union_all(
        df.select(
            F.lit(table).alias("child_table"),
            db_col,
            F.col(foreign_key).alias("missing_id"),
        )
        for table, (df, foreign_key) in children.items()
    )
    counts_df = (
        foreign_keys_df.filter(F.col("missing_id").isNotNull())
        .groupBy("child_table", db_col, "missing_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parent_keys_df = parent_df.select(db_col, F.col(key).alias("missing_id"))
    return counts_df.join(parent_keys_df, ["missing_id", db_col], "left_anti").select(
        counts_df.columns
    )
