"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column
from landfall.operators.skew import HotKeys

_READER = "_reader"


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], source_df: DataFrame | None = None
) -> DataFrame:
    """Keep the first row for each key. No watermark is set, so duplicates are dropped however late they arrive.

    Streaming deduplication shuffles every row by key before dropping any. To stop a heavily
    redelivered message from overloading one task, rows are first deduplicated per input partition.

    This adds a shuffle. If ``source_df``, the stream's source table, is given, only its hot keys and null
    keys go through it. The step stays in the plan even with no hot keys, so the stream can resume after a
    key becomes hot. A stream cannot resume from its checkpoint if ``source_df`` is added or removed.
    """

    def deduplicate_per_partition(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_READER, F.spark_partition_id())
            .dropDuplicates([*keys, _READER])
            .drop(_READER)
        )

    if source_df is None:
        return deduplicate_per_partition(stream_df).dropDuplicates(list(keys))
    is_skewed = _is_hot_or_null_key(source_df, keys)
    return (
        stream_df.filter(~is_skewed)
        .union(deduplicate_per_partition(stream_df.filter(is_skewed)))
        .dropDuplicates(list(keys))
    )


def _is_hot_or_null_key(source_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching hot or null keys. If there are neither, Parquet statistics prune all rows."""
    hot_keys = HotKeys.find(source_df, keys)
    has_null_key = reduce(operator.or_, (column(key).isNull() for key in keys))
    return has_null_key | hot_keys.is_hot if hot_keys else has_null_key
