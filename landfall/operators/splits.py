"""Plan how to partition a table's next scan from its landed data, without querying the source database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div, quoted
from landfall.operators.ordered import OrderedGroups
from landfall.operators.profile import approx_quantiles
from landfall.operators.skew import skew_aware_join, materialize_for_size_stats


def compute_equal_width_skew(
    df: DataFrame, database: str, columns: Sequence[str], num_ranges: int = 8
) -> DataFrame:
    """Count the rows in ``num_ranges`` equal-width ranges of each integer column. Nulls go in the first range."""

    def compute_lower_bounds(name: str) -> Column:
        # Use decimals because max - min can overflow a bigint. Bounds outside the bigint range become null.
        low = F.min(name).cast("decimal(21,0)")
        high = F.max(name).cast("decimal(21,0)")
        width = F.floor((high - low) / num_ranges) + 1
        return F.array(
            *((low + width * i).try_cast("bigint") for i in range(1, num_ranges))
        )

    def count_rows_per_range(name: str) -> Column:
        bound_conditions = (
            F.col(name) >= F.col(f"_starts_{name}")[i] for i in range(num_ranges - 1)
        )
        tail_counts = [F.count(F.lit(1)), *map(F.count_if, bound_conditions), F.lit(0)]
        range_counts = F.array(
            *(tail_counts[i] - tail_counts[i + 1] for i in range(num_ranges))
        )
        return F.struct(
            F.lit(name).alias("split_column"), range_counts.alias("_counts")
        )

    keys_df = df.select(database, *columns)
    lower_bounds = materialize_for_size_stats(
        keys_df.groupBy(database).agg(
            *(compute_lower_bounds(name).alias(f"_starts_{name}") for name in columns)
        )
    )
    return (
        skew_aware_join(keys_df, lower_bounds, [database])
        .groupBy(database)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.array(*map(count_rows_per_range, columns)).alias("_columns"),
        )
        .select(database, "_rows", F.inline("_columns"))
        .select(
            database,
            "_rows",
            "split_column",
            F.posexplode("_counts").alias("range_no", "row_count"),
        )
        .withColumn("share", F.col("row_count") / F.col("_rows"))
        .drop("_rows")
    )


def keyset_chunks(
    df: DataFrame, database: str, key: str, chunk_size: int = 1000
) -> DataFrame:
    """Split a unique integer ``key`` into consecutive ranges of ``chunk_size`` rows. The last may be smaller."""
    keys_df = df.select(database, key)
    numbered = OrderedGroups.of(keys_df, [database], [key]).row_number(
        keys_df, "_number"
    )
    offset = F.col("_number") - 1
    current_chunk = floor_div(offset, chunk_size) + 1
    # Also emit each chunk's first row into the previous chunk to provide its next_id.
    previous_row_chunk = F.greatest(floor_div(offset - 1, chunk_size) + 1, F.lit(1))
    target_chunks = F.sequence(previous_row_chunk, current_chunk)
    key_in_chunk = F.when(F.col("chunk_no") == current_chunk, F.col(key))
    return (
        numbered.withColumn("chunk_no", F.explode(target_chunks))
        .groupBy(database, "chunk_no")
        .agg(
            F.min(key_in_chunk).alias("first_id"),
            F.max(key_in_chunk).alias("last_id"),
            F.count(key_in_chunk).alias("row_count"),
            F.max(F.when(key_in_chunk.isNull(), F.col(key))).alias("next_id"),
        )
    )


def compute_split_points(
    df: DataFrame, database: str, key: str, num_ranges: int = 8
) -> DataFrame:
    """Return approximate quantiles as inclusive upper bounds for all but the last of ``num_ranges`` balanced ranges."""
    bounds = approx_quantiles(
        F.col(key), [i / num_ranges for i in range(1, num_ranges)]
    )
    return (
        df.groupBy(database)
        .agg(F.count(F.lit(1)).alias("row_count"), bounds.alias("_bounds"))
        .select(
            database, "row_count", F.posexplode("_bounds").alias("_index", "upper_id")
        )
        .select(
            database, (F.col("_index") + 1).alias("split_no"), "row_count", "upper_id"
        )
    )


def find_frequent_keys(
    df: DataFrame, database: str, key: str, share: float = 0.015
) -> DataFrame:
    """Find ``key`` values estimated to account for at least ``share`` of their database's rows with a non-null key.

    Counts come from a top-k sketch sized to keep the error below a tenth of ``share``.
    The sketch returns twice as many candidates as could meet the threshold.
    """
    num_candidates = int(2 / share)
    top_keys = F.expr(
        f"approx_top_k({quoted(key)}, {num_candidates}, {20 * num_candidates})"
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(database)
        .agg(F.count(F.lit(1)).alias("keyed_rows"), top_keys.alias("_frequent"))
        .select(
            database, "keyed_rows", F.inline("_frequent").alias(key, "row_estimate")
        )
        .filter(F.col("row_estimate") >= share * F.col("keyed_rows"))
        .select(database, key, "keyed_rows", "row_estimate")
    )
