"""Skew-aware joins and per-key deduplication for data where a few hot keys hold most of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import column, unique_column_name, quoted
from landfall.runtime import (
    fits_broadcast,
    input_bytes,
    sample_for_planning,
    get_planning_sample_fraction,
    task_count,
)
from landfall.scratch import materialize

# Upper bound on both the number of hot keys and the number of salt buckets per key.
MAX_SALT_BUCKETS = 10_000
# Session config: keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = "spark.landfall.minHotRows"

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task.

    ``counts`` maps each hot key's hash to its row count in the planning sample. ``piece_rows`` is the
    target number of sampled rows per bucket, and ``quantiles`` are range boundaries for buckets of that size.
    """

    keys: tuple[str, ...]
    counts: Mapping[int, int]
    piece_rows: float
    quantiles: Sequence[int] = ()

    def __bool__(self) -> bool:
        return bool(self.counts)

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], quantile_col: Column | None = None
    ) -> HotKeys:
        """Detect hot keys and optional integer quantiles in one pass over a sample, using bounded-size sketches."""
        min_hot_rows = int(rows.sparkSession.conf.get(MIN_HOT_ROWS, "5000"))
        # Skip sampling if the input files have fewer bytes than the minimum row count.
        if 0 < input_bytes(rows) < min_hot_rows:
            return cls(tuple(keys), {}, 1)
        # Use several buckets per task so that hash partitioning balances the load.
        num_buckets = min(4 * task_count(rows), MAX_SALT_BUCKETS)
        sketch = F.expr(
            f"approx_top_k({_key_hash(keys)}, {num_buckets}, {8 * num_buckets})"
        )
        boundaries = (
            F.array() if quantile_col is None else _quantiles(quantile_col, num_buckets)
        )
        top_keys, sample_size, quantiles = (
            sample_for_planning(rows).agg(sketch, F.count(F.lit(1)), boundaries).first()
        )
        rows_per_bucket = max(sample_size / num_buckets, 1)
        threshold = max(
            2 * rows_per_bucket, min_hot_rows * get_planning_sample_fraction(rows)
        )
        hot_key_counts = {key: count for key, count in top_keys if count > threshold}
        return cls(
            tuple(keys), hot_key_counts, rows_per_bucket, sorted(set(quantiles or ()))
        )

    @property
    def is_hot(self) -> Column:
        return F.expr(
            f"{_key_hash(self.keys)} IN ({', '.join(f'{key}L' for key in self.counts)})"
        )

    def salt(
        self, facts: DataFrame, dimension: DataFrame, has_copies: bool = False
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt hot keys to spread their fact rows across tasks, returning both sides and any extra join key.

        Only dimension rows with hot keys are replicated. The salt is a hash of the whole row, so it is
        deterministic across task retries. Exact duplicates hash to the same value, so ``has_copies``
        salts by partition ID instead, which preserves the input distribution of the fact rows.
        """
        if not self:
            return facts, dimension, []
        if any(
            dict(facts.dtypes)[key] != dict(dimension.dtypes)[key] for key in self.keys
        ):
            raise TypeError(
                f"both sides need the same types in {self.keys}, or equal keys would hash apart"
            )
        num_salts = math.ceil(max(self.counts.values()) / self.piece_rows)
        salt_source = (
            F.spark_partition_id()
            if has_copies
            else F.xxhash64(*map(column, facts.columns))
        )
        fact_salt = F.when(
            self.is_hot, F.pmod(salt_source, F.lit(num_salts)).cast("int")
        ).otherwise(0)
        dimension_salt = F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot, num_salts - 1).otherwise(0))
        )
        salt_col = unique_column_name(facts, _SALT)
        return (
            facts.withColumn(salt_col, fact_salt),
            dimension.withColumn(salt_col, dimension_salt),
            [salt_col],
        )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``dimension``; ``how`` is inner or any left join.

    If the dimension fits the session's broadcast threshold, Spark is left to broadcast it. Otherwise,
    hot keys are salted. If ``facts`` is expensive to compute, pass its upstream DataFrame as
    ``skewed_like`` to detect hot keys there instead, using whichever join keys it contains.
    Set ``has_copies`` if a hot key's fact rows may include exact duplicates.
    """
    salt_keys = []
    if not fits_broadcast(dimension):
        skew_source = facts if skewed_like is None else skewed_like
        hot_keys = HotKeys.find(
            skew_source, [key for key in keys if key in skew_source.columns]
        )
        facts, dimension, salt_keys = hot_keys.salt(facts, dimension, has_copies)
    joined = facts.join(
        dimension, [*order_keys_for_sort(facts, keys), *salt_keys], how
    ).drop(*salt_keys)
    return joined.select(*map(column, dict.fromkeys([*keys, *joined.columns])))


def order_keys_for_sort(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys`` with bigint columns first to speed up sorting.

    Spark only compares full rows when the leading key ties, which a database name nearly always does.
    """
    dtypes = dict(rows.dtypes)
    return sorted(keys, key=lambda key: dtypes[key] != "bigint")


def materialize_for_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` to get accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate to be about as large as its input, so it would shuffle a huge table to
    join it to a few rows. Materializing the aggregate lets the optimizer see whether it can be broadcast.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order``.

    Spark keeps only the top row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, order_keys_for_sort(rows, keys))).orderBy(
            *order
        )
    )
    rank_col = unique_column_name(rows, "_rank")
    return (
        rows.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key, sorting by ``order`` descending with nulls last."""
    return get_first_row_per_key(rows, keys, [column(name).desc() for name in order])


def filter_latest_version(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep all rows with the maximum ``version_col`` per key, such as each database's latest snapshot."""
    max_versions = materialize_for_size_stats(
        rows.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    )
    return skew_aware_join(
        rows, max_versions, [*keys, version_col], "left_semi"
    ).select(*map(column, rows.columns))


def _quantiles(value: Column, num_buckets: int) -> Column:
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(num_buckets))})"
    )
    return F.percentile_approx(value, probabilities, 10 * num_buckets)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"
