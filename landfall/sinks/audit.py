"""Row count metrics collected during writes, so that reporting never rescans the source."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from landfall.functions.lineage import SOURCE_SCHEMA


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count observation to ``df``. Read ``observation.get["row_count"]`` after the write."""
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("row_count")), observation


def observe_source_counts(
    df: DataFrame, source_names: Sequence[str]
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return ``df`` with per-source row count metrics attached, and a function to read them after the write."""
    observation = Observation()
    count_exprs = [
        F.count_if(F.col(SOURCE_SCHEMA) == name).alias(str(index))
        for index, name in enumerate(source_names)
    ]

    def get_counts() -> dict[str, int]:
        return {
            source_names[int(index)]: row_count
            for index, row_count in observation.get.items()
        }

    return df.observe(observation, *count_exprs), get_counts


def rows_per_source(df: DataFrame) -> dict[str, int]:
    """Count stored rows per source. For Parquet, this scans only one constant column in each file."""
    return dict(df.groupBy(SOURCE_SCHEMA).count().collect())
