"""Storage layout and readers for fixed-stride token shards, with random access by slot.

``shard-<n>.bin`` stores consecutive slots of exactly ``sequence_length`` little-endian token ids,
so a slot's file and offset can be computed directly. ``manifest.json`` is written last.
Files are opened through Arrow, so the folder must be a path or URI that Arrow can access.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.arrays import to_list_array
from landfall.llm.feistel import FeistelPermutation
from landfall.sinks.formats import PARQUET

_MANIFEST = "manifest.json"
_READ_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class TokenShards:
    folder: str
    dtype: str
    sequence_length: int
    slots_per_shard: int
    n_tokens: int
    end_id: int
    seed: int

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        """Open the shards in ``folder``. An incomplete write has no manifest and cannot be opened."""
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{_MANIFEST}") as stream:
            return cls(folder, **json.loads(stream.readall()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.slots_per_shard)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def slot_of(self) -> FeistelPermutation:
        """The permutation from sequence index (in packing order) to slot. Its ``inverse`` maps back."""
        return FeistelPermutation(self.n_sequences, self.seed)

    @property
    def index_path(self) -> str:
        return f"{self.folder}/index"

    def shard_name(self, shard: int) -> str:
        return f"shard-{shard:06d}.bin"

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[start, stop)`` as matrices of a few megabytes. Does not require Spark.

        To resume training, set ``start`` to the number of sequences already consumed.
        """
        filesystem, path = _resolve_filesystem(self.folder)
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, row_offset = divmod(start, self.slots_per_shard)
            end = min(stop, (shard + 1) * self.slots_per_shard)
            with filesystem.open_input_file(f"{path}/{self.shard_name(shard)}") as file:
                file.seek(row_offset * self.stride)
                while start < end:
                    n_rows = min(end - start, _READ_BYTES // self.stride + 1)
                    yield np.frombuffer(
                        file.read(n_rows * self.stride), self.dtype
                    ).reshape(n_rows, self.sequence_length)
                    start += n_rows

    @contextmanager
    def new_file(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success. A retried task overwrites it with identical bytes."""
        filesystem, path = _resolve_filesystem(self.folder)
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        stream = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        )
        try:
            with stream:
                yield stream
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{path}/{name}")

    def write_manifest(self) -> None:
        manifest = {
            name: value for name, value in asdict(self).items() if name != "folder"
        }
        with self.new_file(_MANIFEST) as stream:
            stream.write(json.dumps(manifest, indent=2).encode())


def read_sequences(spark: SparkSession, shards: TokenShards) -> DataFrame:
    """Read the shard files into a DataFrame with the ``token_ids`` of each ``slot``."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot in (
            shard * shards.slots_per_shard
            for batch in batches
            for shard in batch["id"].to_pylist()
        ):
            for rows in shards.read(slot, slot + shards.slots_per_shard):
                token_ids = to_list_array(
                    rows.ravel().astype(np.int32),
                    np.arange(0, rows.size + 1, shards.sequence_length),
                )
                yield pa.record_batch(
                    {"slot": np.arange(slot, slot + len(rows)), "token_ids": token_ids}
                )
                slot += len(rows)

    return spark.range(shards.n_shards).mapInArrow(
        read_shards, "slot long, token_ids array<int>"
    )


def read_index(spark: SparkSession, shards: TokenShards) -> DataFrame:
    """Read the shard index, which has one row per ``slot``.

    Each row has the slot's ``sequence`` number, its ``shard`` and ``byte_offset``, its ``n_tokens`` excluding
    padding, the ``crc32`` of its bytes, and the ``doc_ids`` of its source documents.
    """
    return PARQUET.read(spark, [shards.index_path], recursiveFileLookup="true")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", folder):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
