"""Check that a table folder has a single layout: unpartitioned files, partitions of one column, or version pointers."""

from __future__ import annotations

from collections.abc import Iterable

from landfall.runtime import parallel_map
from landfall.sinks.lake import Lake
from landfall.sinks.versioned import PUBLISHED, VersionedLake


class LayoutError(ValueError):
    """Raised when a job targets a folder whose layout belongs to a different type of job."""


def require_layout(
    lake: Lake, folders: Iterable[str], partition_column: str | None
) -> None:
    """Prepare table folders for writing, raising ``LayoutError`` if any has a different layout.

    Without this check, a full load could overwrite years of daily snapshots, or batches could be
    appended to a full copy and leave the folder unreadable.
    """

    def validate_folder(folder: str) -> None:
        lake.recover(folder)
        path = lake.path(folder)
        count = lake.storage.count
        if partition_column is None:
            # If a plain copy and a published version coexisted, the stale one would still look current to its readers.
            conflicting_prefix = (
                "part-" if isinstance(lake, VersionedLake) else PUBLISHED
            )
            if count(path, f"{{*=*,{conflicting_prefix}*}}"):
                raise LayoutError(
                    f"{folder} should hold a full copy, but is partitioned or published in another mode"
                )
        elif count(path, f"{{*=*,part-*,{PUBLISHED}*}}") != count(
            path, f"{partition_column}=*"
        ):
            raise LayoutError(
                f"{folder} should hold nothing but partitions of {partition_column}"
            )

    parallel_map(lake.spark, validate_folder, folders)
