"""Versioned publishing for object stores, where renaming a folder copies its data.

Each snapshot is written once under ``_landfall/versions/`` and never moved. The table folder holds
only small, immutable metadata files: ``_version-<n>`` points to the location of version n, and the
empty ``_published-<n>`` marker makes it visible to readers. Creating that marker commits the
version atomically, so readers see either the complete old snapshot or the complete new one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.runtime import parallel_map
from landfall.sinks.lake import INTERNAL_DIR, Lake, StagingArea
from landfall.sinks.storage import TemporaryFolder

VERSIONS = f"{INTERNAL_DIR}/versions"
WRITTEN = "_version-"
PUBLISHED = "_published-"
WITHDRAWN = "_withdrawn-"


class VersionedLake(Lake):
    """A lake that never moves data files. Access its tables through ``read``, ``location`` or the catalog."""

    def in_place(self) -> Lake:
        return Lake(self.spark, self.root, self.format).publishing_after(
            self._before_publishing
        )

    def location(self, folder: str) -> str:
        versions = self.published(folder)
        return (
            self._version_path(folder, versions[-1]) if versions else self.path(folder)
        )

    def published(self, folder: str) -> list[int]:
        """List published versions that have not been rolled back, oldest first. The last one is current."""
        return sorted(
            self._numbers(folder, PUBLISHED) - self._numbers(folder, WITHDRAWN)
        )

    def read_all_versions(self, schema: StructType) -> DataFrame:
        """Read all stored versions of all tables, published or not, to audit storage usage."""
        return self.in_place().read(
            [VERSIONS] if self.exists(VERSIONS) else [],
            schema,
            recursiveFileLookup="true",
        )

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Stage writes and publish them on exit. The written files are neither moved nor deleted."""
        stage = StagingArea(self, TemporaryFolder(self.spark, self.path(VERSIONS)).path)
        try:
            yield stage
            self.publish(stage)
        finally:
            self.hold_back(stage)

    def hold_back(
        self, stage: StagingArea, folders: Iterable[str] | None = None
    ) -> None:
        """Register staged ``folders`` as unpublished versions, so ``purge`` can find them."""
        parallel_map(
            self.spark, lambda item: self._record(*item), stage.take(folders).items()
        )

    def roll_back(self, folder: str) -> None:
        """Revert to the previous published version by marking the latest one as withdrawn."""
        versions = self.published(folder)
        if len(versions) < 2 or not self.storage.exists(
            self._version_path(folder, versions[-2])
        ):
            raise FileNotFoundError(f"{folder} has no earlier version")
        self.storage.write_text(f"{self.path(folder)}/{WITHDRAWN}{versions[-1]}", "")

    def purge(self, folders: Iterable[str], keep: int = 0) -> list[str]:
        """Delete all versions except the current one and the previous ``keep`` published ones; see ``Lake.purge``."""

        def list_expired_paths(folder: str) -> list[str]:
            expired = self._numbers(folder, WRITTEN) - set(
                self.published(folder)[-keep - 1 :]
            )
            return list(
                filter(
                    self.storage.exists,
                    (
                        self._version_path(folder, version)
                        for version in sorted(expired)
                    ),
                )
            )

        return self._discard(
            [
                path
                for paths in parallel_map(self.spark, list_expired_paths, folders)
                for path in paths
            ]
        )

    def _publish(self, folder: str, staged_path: str, archive_dir: str) -> None:
        self.storage.write_text(
            f"{self.path(folder)}/{PUBLISHED}{self._record(folder, staged_path)}", ""
        )

    def _record(self, folder: str, staged_path: str) -> int:
        version = max(self._numbers(folder, WRITTEN), default=0) + 1
        self.storage.write_text(
            f"{self.path(folder)}/{WRITTEN}{version}",
            staged_path.removeprefix(f"{self.root}/"),
        )
        return version

    def _numbers(self, folder: str, prefix: str) -> set[int]:
        return {
            int(name.removeprefix(prefix))
            for name in self.storage.names(self.path(folder), f"{prefix}*")
        }

    def _version_path(self, folder: str, version: int) -> str:
        return self.path(
            self.storage.read_text(f"{self.path(folder)}/{WRITTEN}{version}")
        )


def get_lake_class(publish_mode: str) -> type[Lake]:
    """Return the lake class for ``publish_mode``: ``rename`` or ``versions`` (case-insensitive)."""
    try:
        return {"rename": Lake, "versions": VersionedLake}[publish_mode.lower()]
    except KeyError:
        raise ValueError(
            f"the publish mode must be 'rename' or 'versions', not {publish_mode!r}"
        ) from None
