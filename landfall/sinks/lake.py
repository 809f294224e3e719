"""Data lake storage with staged writes, so a failed write never loses the previous table version.

Data is written to a staging directory and then renamed into place. The replaced version is
archived under ``_landfall/retired/``, so a bad load can be rolled back. Each folder supports
one writer at a time; different folders may be written concurrently.
On object stores, where a rename copies the data, use ``versioned.VersionedLake``.
"""

from __future__ import annotations

import copy
import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.runtime import coalesce_for_write, parallel_map, union_all
from landfall.scratch import new_scratch_path
from landfall.sinks.audit import observe_row_count
from landfall.sinks.formats import PARQUET, FileFormat
from landfall.sinks.storage import RunOwnedPaths, Storage, TemporaryFolder, escape_glob

INTERNAL_DIR = "_landfall"
STAGING_DIR = f"{INTERNAL_DIR}/staging"
RETIRED_DIR = f"{INTERNAL_DIR}/retired"
QUARANTINE_DIR = "_quarantine"

# Prefix of the hidden sibling directory that backs up a folder during a swap.
_BACKUP_PREFIX = ".replaced-"
_FOLDER = "_landfall_folder"
_SPARK_SCHEMA = "org.apache.spark.sql.parquet.row.metadata"


class Lake:
    """Table folders addressed by path relative to ``root``, which defaults to a new scratch directory.

    Only a ``purgeable`` lake reclaims storage, and only for data it wrote itself. Folders are deleted
    by ``purge``; individual files are deleted as soon as they are replaced and cannot be rolled back.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: FileFormat = PARQUET,
        purgeable: bool = False,
    ):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")
        self.format = file_format
        self.storage = Storage(spark, f"{self.root}/")
        self._before_publishing: Callable[[], object] = lambda: None
        self._own = RunOwnedPaths(spark, f"{self.root}/") if purgeable else None

    def in_session(self, spark: SparkSession) -> Lake:
        """Return this lake bound to another session of the same run, such as a micro-batch session."""
        lake = copy.copy(self)
        lake.spark = spark
        return lake

    def in_place(self) -> Lake:
        """Return a lake that publishes in place, for incremental tables that rely on partition discovery."""
        return self

    def publishing_after(self, pre_publish_hook: Callable[[], object]) -> Lake:
        """Return a view of this lake that waits for ``pre_publish_hook`` before publishing staged writes."""
        lake = copy.copy(self)
        lake._before_publishing = pre_publish_hook
        return lake

    def path(self, folder: str) -> str:
        if any(segment in ("", ".", "..") for segment in folder.split("/")):
            raise ValueError(f"{folder!r} is not a folder inside the lake")
        return f"{self.root}/{folder}"

    def location(self, folder: str) -> str:
        """Return the path from which the data files of ``folder`` are read."""
        return self.path(folder)

    def exists(self, folder: str) -> bool:
        return self.storage.exists(self.path(folder))

    def partitions(self, folder: str, column: str) -> dict[str, str]:
        """Map each partition value, as a string, to its ``column=value`` folder directly under ``folder``."""
        names = self.storage.names(self.path(folder), f"{column}=*")
        return {name.removeprefix(f"{column}="): f"{folder}/{name}" for name in names}

    def data_files(self, folder: str) -> list[str]:
        path = self.location(folder)
        return [f"{path}/{name}" for name in self.storage.names(path, "part-*")]

    def schema(self, folder: str) -> StructType:
        """Return the schema of an unpartitioned folder. CSV columns are all strings."""
        files = self.data_files(folder) if self.format.is_parquet else []
        schema_json = (
            self.storage.footer_entry(files[0], _SPARK_SCHEMA) if files else None
        )
        return (
            StructType.fromJson(json.loads(schema_json)).toNullable()
            if schema_json
            else self.read(folder).schema
        )

    def note(self, folder: str, name: str) -> dict | None:
        """Return the metadata that ``StagingArea.annotate`` stored with ``folder``, if any."""
        path = f"{self.location(folder)}/_{name}.json"
        return (
            json.loads(self.storage.read_text(path))
            if self.storage.exists(path)
            else None
        )

    def read(
        self,
        folders: str | Iterable[str],
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Read one folder, or several unpartitioned folders, in a single scan."""
        folders = [folders] if isinstance(folders, str) else folders
        return self.format.read(
            self.spark, [self.location(folder) for folder in folders], schema, **options
        )

    def read_partitioned(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read and union several partitioned tables, treating missing tables as empty."""
        existing = [folder for folder in folders if self.exists(folder)]
        dfs = parallel_map(
            self.spark, lambda folder: self.read(folder, schema), existing
        )
        return union_all(dfs or [self.read([], schema)])

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Stage writes and publish them on exit. Nothing is published if the block raises."""
        temp_dir = TemporaryFolder(self.spark, self.path(STAGING_DIR))
        try:
            stage = StagingArea(self, temp_dir.path)
            yield stage
            self.publish(stage)
        finally:
            temp_dir.discard()

    def publish(self, stage: StagingArea, folders: Iterable[str] | None = None) -> None:
        """Publish the staged ``folders`` (all by default) and remove them from ``stage``."""
        self._before_publishing()
        archive_dir = self._new_archive()
        parallel_map(
            self.spark,
            lambda item: self._publish(*item, archive_dir),
            stage.take(folders).items(),
        )

    def claim(self, folders: Iterable[str] = (), files: Iterable[str] = ()) -> None:
        """Mark staged paths as owned by this run, so it can delete them once they are replaced."""
        if self._own:
            parallel_map(self.spark, self._own.mark_folder, folders)
            parallel_map(self.spark, self._own.mark_file, files)

    def replace(self, rows: DataFrame, folder: str) -> int:
        """Overwrite ``folder`` with ``rows`` and return the row count."""
        rows, observation = observe_row_count(rows)
        with self.staging() as stage:
            stage.write(rows, folder)
        return observation.get["row_count"]

    def store(self, rows: DataFrame, folder: str) -> DataFrame:
        """Overwrite ``folder`` with ``rows`` and return a DataFrame backed by the written files."""
        with self.staging() as stage:
            stage.write(rows, folder)
        return self.read(folder, rows.schema)

    def retire(self, folders: Iterable[str]) -> None:
        """Remove ``folders`` from their tables and archive them as retired copies."""
        archive_dir = self._new_archive()
        parallel_map(
            self.spark,
            lambda folder: self._put_away(self.path(folder), f"{archive_dir}/{folder}"),
            folders,
        )

    def retired_copies(self, folder: str) -> list[str]:
        """List the replaced or retired copies of ``folder``, oldest first."""
        candidates = (
            f"{RETIRED_DIR}/{name}"
            for name in self.storage.names(
                self.path(RETIRED_DIR), f"*/{escape_glob(folder)}"
            )
        )
        # A folder with no success marker or data files is only the parent of a retired partition or bucket.
        return [
            retired
            for retired in candidates
            if self.storage.count(self.path(retired), "{_SUCCESS,part-[0-9]*}")
        ]

    def purge(self, folders: Iterable[str], keep: int = 0) -> list[str]:
        """Delete the ``retired_copies`` of ``folders`` written by this instance, retaining the newest ``keep``.

        Copies written by other runs are never deleted. Their paths are returned for the lake's owner to clean up.
        """

        def list_expired_paths(folder: str) -> list[str]:
            return [
                self.path(retired)
                for retired in self.retired_copies(folder)[: -keep or None]
            ]

        return self._discard(
            [
                path
                for paths in parallel_map(self.spark, list_expired_paths, folders)
                for path in paths
            ]
        )

    def roll_back(self, folder: str) -> None:
        """Undo the last change to ``folder`` by swapping it with its newest retired copy."""
        if not (copies := self.retired_copies(folder)):
            raise FileNotFoundError(f"{folder} has no retired copy")
        self._publish(folder, self.path(copies[-1]), self._new_archive())

    def recover(self, folder: str) -> None:
        """Complete or roll back swaps of ``folder`` and its partitions that were interrupted by a crash.

        Writers should call this before relying on the folder's contents.
        """
        self._settle(folder)
        for name in self.storage.names(self.path(folder), f"{_BACKUP_PREFIX}*"):
            self._settle(f"{folder}/{name.removeprefix(_BACKUP_PREFIX)}")

    def _discard(self, paths: list[str]) -> list[str]:
        if self._own is None:
            raise PermissionError("this lake was not opened as purgeable")
        deleted = parallel_map(self.spark, self._own.discard_folder, paths)
        return [path for path, is_deleted in zip(paths, deleted) if not is_deleted]

    def _settle(self, folder: str) -> None:
        backup_path = self._aside(folder)
        if self.storage.exists(backup_path):
            swap_completed = self.exists(folder)
            self.storage.move(
                backup_path,
                (
                    f"{self._new_archive()}/{folder}"
                    if swap_completed
                    else self.path(folder)
                ),
            )

    def _publish(self, folder: str, staged_path: str, archive_dir: str) -> None:
        self._settle(folder)
        target_path = self.path(folder)
        backup_path = self._aside(folder)
        if not self.storage.exists(target_path):
            self.storage.move(staged_path, target_path)
            return
        self.storage.move(target_path, backup_path)
        try:
            self.storage.move(staged_path, target_path)
        except Exception:
            self._settle(folder)
            raise
        self._put_away(backup_path, f"{archive_dir}/{folder}")

    def _put_away(self, path: str, archive_path: str) -> None:
        if not (self._own and self._own.discard_file(path)):
            self.storage.move(path, archive_path)

    def _aside(self, folder: str) -> str:
        parent, name = posixpath.split(self.path(folder))
        return f"{parent}/{_BACKUP_PREFIX}{name}"

    def _new_archive(self) -> str:
        return self.path(
            f"{RETIRED_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )


class StagingArea:
    """Pending writes not yet visible to readers. ``staged`` maps each target folder to its staged path."""

    def __init__(self, lake: Lake, staging_dir: str):
        self._lake = lake
        self._area = staging_dir
        self.staged: dict[str, str] = {}

    def write(self, rows: DataFrame, folder: str) -> None:
        """Stage ``rows`` to overwrite ``folder``."""
        self._add(folder, self._written(rows))
        self._lake.claim([self.staged[folder]])

    def write_each(
        self,
        rows: DataFrame,
        folder_expr: Column,
        tables: Collection[str] = (),
        omit: Iterable[str] = (),
        rebalance: bool = False,
    ) -> list[str]:
        """Stage each row for the folder given by ``folder_expr`` and return the folders that received rows.

        Folders in ``tables`` are written as complete tables, with a success marker and, if they
        receive no rows, an empty file carrying the schema. ``omit`` lists routing-only columns to
        drop. The write is a single pass with no shuffle, unless ``rebalance`` is set to merge
        small partitions and split large ones first, which is worthwhile when every task would
        otherwise write to hundreds of folders.
        """
        storage = self._lake.storage
        rows = rows.withColumn(_FOLDER, folder_expr).drop(*omit)
        partition_paths = self._written_apart(
            rows.hint("rebalance", _FOLDER)
            if rebalance
            else coalesce_for_write(rows, len(tables))
        )
        for target, path in partition_paths.items():
            self._add(target, path)

        empty_table_path = (
            self._written(rows.drop(_FOLDER).limit(0))
            if set(tables) - set(partition_paths)
            else None
        )

        def finalize_table(table: str) -> None:
            if table in partition_paths:
                storage.write_text(f"{partition_paths[table]}/_SUCCESS", "")
            else:
                self._add(table, self._new_path())
                storage.copy(empty_table_path, self.staged[table])

        parallel_map(rows.sparkSession, finalize_table, tables)
        self._lake.claim(self.staged[target] for target in {*partition_paths, *tables})
        return list(partition_paths)

    def write_files(
        self, rows: DataFrame, file_expr: Column, omit: Iterable[str] = ()
    ) -> list[str]:
        """Like ``write_each``, but route rows to individual files. All rows for a file must be in one task."""
        partition_paths = self._written_apart(
            rows.withColumn(_FOLDER, file_expr).drop(*omit), maxRecordsPerFile="0"
        )
        for target, path in partition_paths.items():
            (name,) = self._lake.storage.names(path, "part-*")
            self._add(target, f"{path}/{name}")
        self._lake.claim(files=[self.staged[target] for target in partition_paths])
        return list(partition_paths)

    def take(self, folders: Iterable[str] | None = None) -> dict[str, str]:
        """Remove and return the entries for ``folders`` (all by default), so they are not published on exit."""
        return {
            folder: self.staged.pop(folder)
            for folder in list(self.staged if folders is None else folders)
        }

    def retarget(self, folder: str, target: str) -> None:
        """Redirect the data staged for ``folder`` to ``target``."""
        self._add(target, self.staged.pop(folder))

    def read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the data staged for ``folders``, to compute metrics or validate it before publishing."""
        return self._lake.format.read(
            self._lake.spark, [self.staged[folder] for folder in folders], schema
        )

    def annotate(self, folder: str, name: str, metadata: dict) -> None:
        """Write a JSON sidecar file in a staged folder, so the same rename publishes data and metadata."""
        self._lake.storage.write_text(
            f"{self.staged[folder]}/_{name}.json", json.dumps(metadata)
        )

    def replace_whole(self, folder: str) -> None:
        """Combine the writes staged for ``folder`` and its subfolders, so one swap replaces the entire folder."""
        storage = self._lake.storage
        if folder not in self.staged:
            self._add(folder, self._new_path())
            storage.write_text(f"{self.staged[folder]}/_SUCCESS", "")
        for subfolder, path in self.take(
            [name for name in list(self.staged) if name.startswith(f"{folder}/")]
        ).items():
            storage.move(path, self.staged[folder] + subfolder.removeprefix(folder))

    def _add(self, folder: str, path: str) -> None:
        if f"{self._lake.path(folder)}/".startswith(
            f"{self._lake.path(INTERNAL_DIR)}/"
        ):
            raise ValueError(f"{INTERNAL_DIR!r} is reserved for the lake's own use")
        self.staged[folder] = path

    def _written(self, rows: DataFrame, *partition_by: str, **options: str) -> str:
        path = self._new_path()
        self._lake.format.with_options(**options).write(rows, path, partition_by)
        return path

    def _written_apart(self, rows: DataFrame, **options: str) -> dict[str, str]:
        path = self._written(rows, _FOLDER, **options)
        names = self._lake.storage.names(path, f"{_FOLDER}=*")
        return {
            unquote(name.removeprefix(f"{_FOLDER}=")): f"{path}/{name}"
            for name in names
        }

    def _new_path(self) -> str:
        return f"{self._area}/{uuid.uuid4().hex}"
