"""Helpers for streaming a stored table and running a query with the AvailableNow trigger."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landfall.runtime import input_bytes, session_settings, task_count
from landfall.sinks.formats import PARQUET
from landfall.sinks.lake import Lake
from landfall.sinks.storage import Storage, escape_glob

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MAX_FIRST_FILES = 64
_MIN_CHUNK_BYTES = 1024**2
_CHUNKS_DIR = "_feeds"
_QUERY_START_LOCK = threading.Lock()


class TableFeed:
    """Exposes a Parquet table as a file stream of at least ``min_batches`` micro-batches.

    A directory with enough files is streamed in place. Otherwise, each file is split once into
    chunks stored in ``lake``, so a resumed stream sees the same chunks. In both cases new files
    may be added to the directory, but changes to existing files are not picked up.
    """

    def __init__(self, lake: Lake, path: str, min_batches: int = 3):
        table_df = PARQUET.read(lake.spark, [path])
        self.state_partitions = task_count(table_df)
        self._spark = lake.spark
        self._path = path
        self._schema = table_df.schema
        self._options = {}
        files, chunks_dir = table_df.inputFiles(), f"{_CHUNKS_DIR}/{_digest(path)}"
        is_folder = Storage(lake.spark, path).is_folder(path)
        if len(files) < min_batches or not is_folder or lake.exists(chunks_dir):
            read_options = {"basePath": path} if is_folder else {}
            for file in (
                file
                for file in files
                if not lake.exists(f"{chunks_dir}/{_digest(file)}")
            ):
                file_df = PARQUET.read(
                    lake.spark, [unquote(file)], self._schema, **read_options
                )
                lake.store(
                    _partition_for_batches(file_df, min_batches),
                    f"{chunks_dir}/{_digest(file)}",
                )
            self._path = lake.path(chunks_dir)
            self._options = {"recursiveFileLookup": "true"}
            files = lake.read(chunks_dir, self._schema, **self._options).inputFiles()
        self._files_per_batch = max(1, len(files) // min_batches)
        self._first_files = sorted(files)[
            : min(self._files_per_batch, _MAX_FIRST_FILES)
        ]

    def stream(self, **options: str) -> DataFrame:
        """Return a streaming DataFrame over all rows of the table."""
        reader = self._spark.readStream.schema(self._schema).options(
            maxFilesPerTrigger=self._files_per_batch,
            # By default, Spark ignores files more than a week older than the newest file it has seen.
            maxFileAge="36500d",
            **self._options,
            **options,
        )
        return reader.parquet(escape_glob(self._path))

    def sittings(self) -> Iterator[DataFrame]:
        """Yield streams that simulate two successive runs: the first files only, then all files.

        When both use the same checkpoint, the second resumes where the first stopped.
        """
        patterns = (
            escape_glob(unquote(file.rpartition("/")[2])).replace(",", r"\,")
            for file in self._first_files
        )
        yield self.stream(pathGlobFilter="{" + ",".join(patterns) + "}")
        yield self.stream()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop the query.

    Uses the RocksDB state store, so state size is limited by executor disk rather than heap.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session config at startup, so start queries one at a time.
    with _QUERY_START_LOCK, session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _partition_for_batches(df: DataFrame, num_batches: int) -> DataFrame:
    """Repartition ``df`` into a multiple of ``num_batches`` partitions, scaled to its input size."""
    return df.repartition(
        num_batches
        * min(task_count(df), 1 + input_bytes(df) // num_batches // _MIN_CHUNK_BYTES)
    )


def _digest(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:16]
