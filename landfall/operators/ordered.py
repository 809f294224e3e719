"""Skew-aware window functions (running totals, lag/lead) for groups too large for one task.

A window sends each group to a single task. This module first range-partitions hot groups into
blocks of roughly equal size. Each block is processed independently and gets its carry-over from
the other blocks through a small summary table with one row per block. Results match a plain
window, which is also the plan used when there are no hot keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from landfall.functions.columns import column, optimizer_barrier, struct_of_columns
from landfall.operators.skew import HotKeys
from landfall.runtime import sample_for_planning
from landfall.scratch import materialize

_SAMPLES_PER_BLOCK = 10

_BLOCK = "_block"
_SUMMARY = "_summary"
_CARRIED = "_carried"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by ``order`` (integer, date or timestamp columns).

    Key and order columns must be non-null. Construct with ``of`` unless the groups are known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None = None
    cuts: Sequence[Row] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Choose block boundaries from a sample of ``df``. They are valid for any DataFrame with these columns."""
        # Single-column boundaries come from the same pass as the hot keys. No sketch supports multiple columns.
        hot_keys = HotKeys.find(
            df, keys, *(_position(df, order) if len(order) == 1 else ())
        )
        if not hot_keys:
            return cls(keys, order)
        if hot_keys.quantiles:
            return cls(
                keys,
                order,
                hot_keys,
                [Row(*order)(bound) for bound in hot_keys.quantiles],
            )
        sort_keys_df = (
            sample_for_planning(df).filter(hot_keys.is_hot).select(_position(df, order))
        )
        # Collects about ``_SAMPLES_PER_BLOCK`` sort keys per block, regardless of the row count.
        samples = sort_keys_df.sample(
            min(1.0, _SAMPLES_PER_BLOCK / hot_keys.piece_rows), seed=1
        ).collect()
        return cls(
            keys,
            order,
            hot_keys,
            sorted(samples)[:: min(_SAMPLES_PER_BLOCK, int(hot_keys.piece_rows))],
        )

    @property
    def is_split(self) -> bool:
        return bool(self.cuts)

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the group's running sum through the current row. ``value`` must be non-null."""
        return self._add(
            df,
            name,
            in_block=F.sum(value).over(self._in_block.rowsBetween(_START, 0)),
            summary=F.sum(value),
            carried=F.sum(_SUMMARY).over(self._across_blocks.rowsBetween(_START, -1)),
            combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        )

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the group's running maximum of ``value`` through the current row."""
        return self._add(
            df,
            name,
            in_block=F.max(value).over(self._in_block.rowsBetween(_START, 0)),
            summary=F.max(value),
            carried=F.max(_SUMMARY).over(self._across_blocks.rowsBetween(_START, -1)),
            combine=F.greatest,
        )

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the 1-based row number within the group, as a bigint."""
        return self.running_sum(df, name, F.lit(1))

    def group_size(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the group's row count."""
        return self._add(
            df,
            name,
            in_block=F.count(F.lit(1)).over(self._in_block.rowsBetween(_START, _END)),
            summary=F.count(F.lit(1)),
            carried=F.sum(_SUMMARY).over(self._across_blocks.rowsBetween(_START, _END)),
            combine=F.greatest,
        )

    def neighbours(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add struct ``name`` with the lag (``previous``) and lead (``next``) of ``value``, which must be non-null."""

        def pair(previous: Column, following: Column) -> Column:
            return F.struct(previous.alias("previous"), following.alias("next"))

        def lag_lead(previous: Column, following: Column, window: WindowSpec) -> Column:
            return pair(F.lag(previous).over(window), F.lead(following).over(window))

        edge_values = F.col(_SUMMARY)
        sort_key = struct_of_columns(self.order)
        return self._add(
            df,
            name,
            in_block=lag_lead(value, value, self._in_block),
            summary=pair(F.max_by(value, sort_key), F.min_by(value, sort_key)),
            carried=lag_lead(
                edge_values["previous"], edge_values["next"], self._across_blocks
            ),
            combine=lambda local, carry: pair(
                *(F.coalesce(local[side], carry[side]) for side in ("previous", "next"))
            ),
        )

    def preceding(self, df: DataFrame, name: str, value: str, count: int) -> DataFrame:
        """Add array ``name`` with ``value`` from up to ``count`` preceding rows. ``value`` must be non-null."""
        lags = (
            F.lag(value, offset).over(self._in_block) for offset in range(count, 0, -1)
        )
        available = F.least(F.row_number().over(self._in_block) - 1, F.lit(count))
        reverse_rank = F.row_number().over(
            Window.partitionBy(*self._block).orderBy(*map(F.desc, self.order))
        )

        def concat_and_trim(local: Column, carry: Column) -> Column:
            merged = F.coalesce(F.concat(carry, local), local)
            return F.slice(
                merged, F.greatest(F.size(merged) - count + 1, F.lit(1)), count
            )

        return self._add(
            df,
            name,
            in_block=F.slice(F.array(*lags), count - available + 1, available),
            summarised=lambda block: block.withColumn("_from_end", reverse_rank).filter(
                F.col("_from_end") <= count
            ),
            summary=F.sort_array(
                F.collect_list(F.struct("_from_end", value)), asc=False
            )[value],
            # Blocks are never empty, so the previous ``count`` blocks contain enough rows.
            carried=F.flatten(
                F.collect_list(_SUMMARY).over(
                    self._across_blocks.rowsBetween(-count, -1)
                )
            ),
            combine=concat_and_trim,
        )

    def _add(
        self,
        df: DataFrame,
        name: str,
        in_block: Column,
        summary: Column,
        carried: Column,
        combine: Callable[[Column, Column], Column],
        summarised: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add column ``name`` by combining the ``in_block`` window result with the carry-over from other blocks.

        Each block is preprocessed by ``summarised`` and aggregated with ``summary``. ``carried`` is
        the window expression that computes the carry-over from those summaries.
        """
        if not self.is_split:
            return df.withColumn(name, in_block)
        # Materialize so that the summaries and the main query do not each recompute the input.
        blocks_df = materialize(self._with_blocks(df))
        summary_df = (
            summarised(blocks_df.filter(self.hot.is_hot))
            .groupBy(*self._block)
            .agg(summary.alias(_SUMMARY))
        )
        carry_df = summary_df.select(*self._block, carried.alias(_CARRIED))
        joined_df = blocks_df.withColumn(name, in_block).join(
            carry_df, [*self.keys, _BLOCK], "left"
        )
        return joined_df.select(
            *map(column, df.columns), combine(F.col(name), F.col(_CARRIED)).alias(name)
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Assign block IDs: the number of boundaries at or below the sort key for hot keys, and 0 otherwise.

        Uses a binary search unrolled into one projection per step so that Spark can compile it.
        """
        bound_type = StructType([StructField(name, LongType()) for name in self.order])
        bounds = F.from_json(
            F.lit(json.dumps([bound.asDict() for bound in self.cuts])),
            ArrayType(bound_type),
        )
        sort_key = F.col("_position")
        block_id = F.col(_BLOCK)
        df = df.withColumns(
            {
                "_position": F.when(
                    self.hot.is_hot, F.struct(*_position(df, self.order))
                ),
                _BLOCK: F.lit(0),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = block_id + 2**bit
            df = df.withColumn(
                _BLOCK,
                F.when(F.get(bounds, candidate - 1) <= sort_key, candidate).otherwise(
                    block_id
                ),
            )
        # Each step references the previous one three times, so inlining would grow the expression exponentially.
        return df.withColumn(_BLOCK, optimizer_barrier(block_id)).drop("_position")

    @property
    def _block(self) -> list[Column]:
        return [
            column(name) for name in (*self.keys, *([_BLOCK] if self.is_split else []))
        ]

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block).orderBy(*map(column, self.order))

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*map(column, self.keys)).orderBy(_BLOCK)


def _position(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Convert the ``order`` columns to bigint sort keys."""
    converters = {"timestamp": F.unix_micros, "date": F.unix_date}
    types = dict(df.dtypes)
    return [
        converters.get(types[name], F.lit)(column(name)).cast("bigint").alias(name)
        for name in order
    ]
