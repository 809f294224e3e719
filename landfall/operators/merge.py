"""Merge a change log or a new full snapshot into a landed table by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import column, struct_of_columns
from landfall.functions.lineage import EXTRACTION_TS
from landfall.operators.layout import require_layout
from landfall.operators.skew import order_keys_for_sort, latest
from landfall.runtime import input_bytes
from landfall.scratch import materialize, scratch_scope
from landfall.sinks.lake import Lake, StagingArea

LAST_CHANGE = "last_change_id"
IS_DELETED = "is_deleted"

BYTES_PER_BUCKET = 64 * 1024**2
MIN_BUCKETS = 8

_TOMBSTONE = "_tombstone"
_BUCKET = "_bucket"
_METADATA_KEY = "keyed"
# A table is rebucketed once its buckets exceed this multiple of their target size.
_REBUCKET_FACTOR = 4


class KeyedTable:
    """A folder of plain Parquet with one row per key, up to date for any reader after each merge.

    Keys are hashed into buckets of one file each, and a merge rewrites only the affected buckets.
    Each row stores its last change id, and deleted keys are recorded in ``_tombstones/``, which
    readers skip, so duplicate, late and out-of-order changes are safe. Files are swapped in only
    after all are written; a merge interrupted during the swaps is completed by rerunning it.
    """

    def __init__(self, lake: Lake, folder: str):
        metadata = lake.note(folder, _METADATA_KEY)
        if metadata is None:
            raise FileNotFoundError(f"{folder} is not a keyed table")
        self.lake = lake
        self.folder = folder
        self.keys: list[str] = metadata["keys"]
        self.buckets: int = metadata["buckets"]
        self._schema = StructType.fromJson(metadata["schema"])

    @classmethod
    def create(
        cls, lake: Lake, folder: str, rows: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Create the table with ``rows`` as its initial state."""
        require_layout(lake, [folder], partition_column=None)
        initial = rows.withColumns(
            {LAST_CHANGE: F.lit(None).cast("bigint"), _TOMBSTONE: F.lit(False)}
        )
        _overwrite_table(
            lake, folder, initial, keys, _compute_bucket_count(input_bytes(rows))
        )
        return cls(lake, folder)

    def read(self) -> DataFrame:
        """Read the non-deleted rows. ``last_change_id`` is null for rows that have never changed."""
        return self.lake.read(self.folder, self._schema)

    def merge(
        self, change_log: DataFrame, change_id: str = "change_id", op: str = "op"
    ) -> None:
        """Apply the entry in ``change_log`` with the highest change id per key. Op ``D`` deletes; others upsert."""
        self.upsert(change_log, F.col(change_id), deleted=F.col(op).eqNullSafe("D"))

    def upsert(
        self, rows: DataFrame, version: Column, deleted: Column | bool = False
    ) -> None:
        """Upsert the row with the highest ``version`` for each key, unless the table already has a higher one."""
        lake = self.lake
        versioned = rows.withColumns({LAST_CHANGE: version, _TOMBSTONE: F.lit(deleted)})
        typed = versioned.select(
            *(column(field.name).cast(field.dataType) for field in self._schema),
            _TOMBSTONE,
        )
        with scratch_scope(lake.spark):
            # Deduplicate first, so that a hot key is reduced to one row before it reaches its bucket's task.
            changes = materialize(latest(typed, self.keys, [LAST_CHANGE]))
            files = self._files()
            required_buckets = _compute_bucket_count(
                input_bytes(self.read()) + input_bytes(changes)
            )
            if required_buckets > _REBUCKET_FACTOR * self.buckets:
                _overwrite_table(
                    lake,
                    self.folder,
                    self._rows_in(files).union(changes),
                    self.keys,
                    required_buckets,
                )
                self.buckets = required_buckets
                return

            affected_buckets = {
                bucket
                for (bucket,) in changes.select(_bucket(self.keys, self.buckets))
                .distinct()
                .collect()
            }
            affected_files = {
                file: file_info
                for file, file_info in files.items()
                if file_info[0] in affected_buckets
            }
            with lake.staging() as stage:
                written_files = _stage(
                    stage,
                    self.folder,
                    self._rows_in(affected_files).union(changes),
                    self.keys,
                    self.buckets,
                )
            lake.retire(affected_files.keys() - written_files)

    def _files(self) -> dict[str, tuple[int, bool]]:
        """Map each bucket file to its bucket id and whether it holds tombstones."""
        files = {}
        for is_tombstones, folder in enumerate(
            (self.folder, _tombstones_path(self.folder))
        ):
            self.lake.recover(folder)
            for name in self.lake.storage.names(
                self.lake.path(folder), "part-bucket-*"
            ):
                files[f"{folder}/{name}"] = int(
                    "".join(filter(str.isdigit, name))
                ), bool(is_tombstones)
        return files

    def _rows_in(self, files: dict[str, tuple[int, bool]]) -> DataFrame:
        def read_files(tombstones: bool) -> DataFrame:
            paths = [
                file
                for file, (_, is_tombstones) in files.items()
                if is_tombstones == tombstones
            ]
            return self.lake.read(paths, self._schema).withColumn(
                _TOMBSTONE, F.lit(tombstones)
            )

        return read_files(False).union(read_files(True))


def merge_full_read(
    existing: DataFrame, read: DataFrame, keys: Sequence[str], at: datetime
) -> DataFrame:
    """Return the result of merging the full snapshot ``read``, taken at ``at``, into ``existing``.

    ``existing`` has the snapshot's columns plus ``_extraction_ts`` and ``is_deleted``. Only inserted,
    updated, deleted or reinserted rows get the new timestamp. Soft-deleted rows keep their last values.
    """
    value_cols = [name for name in read.columns if name not in keys]
    before = existing.select(
        *keys, struct_of_columns(value_cols).alias("_before"), EXTRACTION_TS, IS_DELETED
    )
    after = read.select(*keys, struct_of_columns(value_cols).alias("_after"))
    is_deleted = F.col("_after").isNull()
    current = F.coalesce("_after", "_before")
    is_unchanged = F.col(IS_DELETED).eqNullSafe(is_deleted) & current.eqNullSafe(
        F.col("_before")
    )
    return before.join(after, order_keys_for_sort(read, keys), "full").select(
        *keys,
        *(current[name].alias(name) for name in value_cols),
        F.when(is_unchanged, F.col(EXTRACTION_TS))
        .otherwise(F.lit(at))
        .alias(EXTRACTION_TS),
        is_deleted.alias(IS_DELETED),
    )


def _compute_bucket_count(size: int) -> int:
    return max(MIN_BUCKETS, size // BYTES_PER_BUCKET)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*map(column, keys)), F.lit(buckets)).cast("int")


def _tombstones_path(folder: str) -> str:
    return f"{folder}/_tombstones"


def _stage(
    stage: StagingArea,
    folder: str,
    versions: DataFrame,
    keys: Sequence[str],
    buckets: int,
) -> list[str]:
    """Stage the latest version of each key in its bucket's files. Deduplication and bucketing share one shuffle."""
    bucketed = versions.withColumn(_BUCKET, _bucket(keys, buckets)).repartitionById(
        buckets, _BUCKET
    )
    parent_dir = F.when(F.col(_TOMBSTONE), _tombstones_path(folder)).otherwise(folder)
    file_path = F.concat(
        parent_dir,
        F.lit("/part-bucket-"),
        F.col(_BUCKET).cast("string"),
        F.lit(".parquet"),
    )
    return stage.write_files(
        latest(bucketed, [*keys, _BUCKET], [LAST_CHANGE]),
        file_path,
        omit=[_BUCKET, _TOMBSTONE],
    )


def _overwrite_table(
    lake: Lake, folder: str, versions: DataFrame, keys: Sequence[str], buckets: int
) -> None:
    table_df = versions.drop(_TOMBSTONE)
    with lake.staging() as stage:
        # Write an empty file so that readers can infer the schema even when no rows remain.
        stage.write(table_df.limit(0), folder)
        stage.annotate(
            folder,
            _METADATA_KEY,
            {
                "keys": list(keys),
                "buckets": buckets,
                "schema": table_df.schema.jsonValue(),
            },
        )
        _stage(stage, folder, versions, keys, buckets)
        stage.replace_whole(folder)
