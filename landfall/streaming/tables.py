"""Streaming sinks for lake tables. Each call resumes from the checkpoint, processes available data and returns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from landfall.functions.lineage import SOURCE_SCHEMA
from landfall.operators.merge import LAST_CHANGE, KeyedTable
from landfall.scratch import scratch_scope
from landfall.sinks.lake import INTERNAL_DIR, Lake
from landfall.streaming.copies import deduplicate_stream
from landfall.streaming.feed import run_available_now

_SOURCE_FOLDER = "_source"


@dataclass(frozen=True)
class StreamTable:
    """A lake table and the checkpoint of the single streaming query that writes to it.

    Every write method returns the table's contents after the write.
    """

    lake: Lake
    folder: str
    state_partitions: int | None = None

    def append(self, stream_df: DataFrame, *partition_by: str) -> DataFrame:
        """Append every row exactly once. Readers see only the files of committed batches."""
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        self._catch_up(writer.option("path", self.lake.path(self.folder)))
        return self.lake.read(self.folder, stream_df.schema)

    def append_by_source(self, stream_df: DataFrame) -> DataFrame:
        """Append rows that have lineage columns, partitioned by source."""
        with_source_df = stream_df.withColumn(_SOURCE_FOLDER, F.col(SOURCE_SCHEMA))
        return self.append(with_source_df, _SOURCE_FOLDER).drop(_SOURCE_FOLDER)

    def append_once(self, stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate on ``keys`` and append the first row for each key."""
        return self.append(deduplicate_stream(stream_df, keys))

    def merge(
        self, changes_df: DataFrame, initial_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Merge each batch of changes into a ``KeyedTable``, initialized from ``initial_df`` on the first call."""
        return self._keyed(
            changes_df,
            "append",
            initial_df,
            keys,
            lambda table, batch_df, _: table.merge(batch_df),
        )

    def update(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the latest result for each group of a streaming aggregation."""
        return self.upsert(
            aggregated_df,
            aggregated_df.schema,
            keys,
            lambda _lake, batch_df, _batch_id: batch_df,
        )

    def upsert(
        self,
        stream_df: DataFrame,
        schema: StructType,
        keys: Sequence[str],
        compute_updates: Callable[[Lake, DataFrame, int], DataFrame],
    ) -> DataFrame:
        """For each micro-batch, upsert the result of ``compute_updates(lake, batch_df, batch_id)`` on ``keys``."""

        def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(
                compute_updates(table.lake, batch_df, batch_id), F.lit(batch_id)
            )

        return self._keyed(
            stream_df, "update", self.lake.read([], schema), keys, upsert_batch
        ).drop(LAST_CHANGE)

    def _keyed(
        self,
        stream_df: DataFrame,
        output_mode: str,
        initial_df: DataFrame,
        keys: Sequence[str],
        apply_batch: Callable[[KeyedTable, DataFrame, int], None],
    ) -> DataFrame:
        """Apply each micro-batch to a ``KeyedTable``, creating the table if needed.

        Retries are idempotent because a replayed batch has the same versions. Files superseded by a
        later batch are deleted; otherwise every batch would leave a stale copy.
        """
        lake = Lake(self.lake.spark, self.lake.root, purgeable=True)
        lake.recover(self.folder)
        if not lake.exists(self.folder):
            KeyedTable.create(lake, self.folder, initial_df, keys)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                apply_batch(
                    KeyedTable(lake.in_session(batch_df.sparkSession), self.folder),
                    batch_df,
                    batch_id,
                )

        self._catch_up(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
        return KeyedTable(self.lake, self.folder).read()

    def _catch_up(self, writer: DataStreamWriter) -> None:
        checkpoint = self.lake.path(f"{INTERNAL_DIR}/progress/{self.folder}")
        run_available_now(
            self.lake.spark,
            writer.option("checkpointLocation", checkpoint),
            self.state_partitions,
        )
