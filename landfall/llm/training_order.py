"""Materialise a corpus in training order, so that a trainer only has to read files sequentially.

Documents are sorted by a seeded hash, tokenised and packed into fixed-length sequences.
A keyed permutation, which every task can compute independently, assigns each sequence to a slot,
and each range of slots becomes one shard. The output bytes depend on the rows and the seed, and
are independent of the cluster and the input file layout.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column
from landfall.llm.arrays import (
    lengths_to_offsets,
    compress_integers,
    decompress_integers,
)
from landfall.llm.frames import (
    iter_batch_slices,
    valid_utf8_column,
    with_duplicate_index,
)
from landfall.llm.pieces import PieceModel
from landfall.llm.shards import TokenShards
from landfall.runtime import input_bytes, session_settings
from landfall.scratch import new_scratch_path, scratch_scope
from landfall.sinks.formats import PARQUET
from landfall.sinks.storage import Storage

# Caps the number of token stream partitions, as every task receives their offsets. Also the default cap on shards.
MAX_PARTS = 2**18
MIN_SHARD_BYTES = 16 * 1024**2
# Target input size for one task to sort and tokenise.
PART_BYTES = 16 * 1024**2

# Repeated words are segmented only once per slice of this many bytes.
_TOKENISED_BYTES = 8 * 1024**2
# Maximum tokens per stored row, to keep Spark's row batches small.
_STORED_TOKENS = 4096
_ZSTD_PARQUET = PARQUET.with_options(compression="zstd")
# Without this, Spark keeps a query's shuffle files until garbage collection happens to run.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_training_order(
    docs: DataFrame,
    folder: str,
    model: PieceModel,
    sequence_length: int = 2048,
    seed: int = 0,
    slots_per_shard: int | None = None,
    passes: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> TokenShards:
    """Write ``docs`` as token shards with a slot index to ``folder``, which must not exist yet.

    Every row produces its tokens plus one end token, so a null or empty text produces only the end token.
    Duplicate rows are kept and positioned independently. Long documents span multiple sequences.
    The last sequence is padded with end tokens. Empty input produces a manifest and no shards.

    The tokens are materialised once. Each of the ``passes`` reads them and shuffles only the tokens for
    its own shards, so more passes use less executor disk space. The resulting shards are identical.
    """
    if min(sequence_length, passes) < 1 or (
        slots_per_shard is not None and slots_per_shard < 1
    ):
        raise ValueError("sequence_length, slots_per_shard and passes must be positive")
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    storage.make_folder(folder)
    dtype = "<u2" if model.size <= 2**16 else "<u4"
    sorted_docs = _sort_by_seeded_hash(
        docs.select(column(key).alias("id"), valid_utf8_column(text).alias("text")),
        seed,
    )
    doc_ids_ddl = f"doc_ids array<{sorted_docs.schema['id'].dataType.simpleString()}>"

    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        stream = sorted_docs.mapInArrow(
            partial(_tokenise, model=model, dtype=dtype),
            f"part int, start long, end long, tokens binary, {doc_ids_ddl}, doc_ends array<long>",
        )
        _ZSTD_PARQUET.write(stream, path := new_scratch_path(spark, "tokens"))
        stream = _ZSTD_PARQUET.read(spark, [path], stream.schema)
        lengths = dict(stream.groupBy("part").agg(F.max("end")).collect())
        part_starts = lengths_to_offsets(
            np.array(
                [lengths.get(part, 0) for part in range(max(lengths, default=0) + 1)]
            )
        )

        n_tokens = int(part_starts[-1])
        shard_tokens = max(
            MIN_SHARD_BYTES / np.dtype(dtype).itemsize, n_tokens / MAX_PARTS
        )
        shard_slots = slots_per_shard or math.ceil(shard_tokens / sequence_length)
        shards = TokenShards(
            storage.qualified(folder),
            dtype,
            sequence_length,
            shard_slots,
            n_tokens,
            model.end_id,
            seed,
        )
        shard_ids = range(max(shards.n_shards, 1))
        shards_per_pass = math.ceil(len(shard_ids) / passes)
        for first_shard in shard_ids[::shards_per_pass]:
            _write_pass(
                stream,
                part_starts,
                shards,
                shard_ids[first_shard : first_shard + shards_per_pass],
            )
    shards.write_manifest()
    return shards


def _write_pass(
    stream: DataFrame, part_starts: np.ndarray, shards: TokenShards, wanted: range
) -> None:
    """Write the shards in ``wanted`` and their index entries."""
    doc_ids_ddl = f"doc_ids {stream.schema['doc_ids'].dataType.simpleString()}"
    fragments = stream.mapInArrow(
        partial(
            _split_into_slots, part_starts=part_starts, shards=shards, wanted=wanted
        ),
        f"shard int, slot long, start long, tokens binary, {doc_ids_ddl}",
    )
    # Slots are dense, so equal-width ranges give balanced partitions without sampling. Each is one whole shard.
    partitioned = fragments.repartitionById(len(wanted), "shard").sortWithinPartitions(
        "slot", "start"
    )
    index = partitioned.mapInArrow(
        partial(_write_shards, shards=shards),
        f"slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long, {doc_ids_ddl}",
    )
    PARQUET.write(index, f"{shards.index_path}/from-shard-{wanted.start}")


def _sort_by_seeded_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Sort by a seeded hash. Each ``part`` is a hash range, so the order is independent of the partition count."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_parts = min(
        max(math.ceil(input_bytes(docs) / PART_BYTES), parallelism), MAX_PARTS
    )
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), "id", "text", "copy"), 1
    )
    part_id = F.shiftright(F.shiftright("place", 31) * n_parts, 32).cast("int")
    hashed = (
        with_duplicate_index(docs, "id")
        .select("id", "text", sort_key.alias("place"))
        .withColumn("part", part_id)
    )
    return hashed.repartitionById(n_parts, "part").sortWithinPartitions(
        "place", "id", "text"
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], model: PieceModel, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Tokenise one partition and yield token chunks, with offsets relative to the start of the partition."""
    offset = 0
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], _TOKENISED_BYTES)
    ):
        encoded = model.encode(docs["text"])
        tokens = np.insert(
            encoded.values.to_numpy().astype(dtype),
            encoded.offsets.to_numpy()[1:],
            model.end_id,
        )
        doc_ends = offset + np.cumsum(encoded.value_lengths().to_numpy() + 1)
        bounds = np.append(np.arange(0, len(tokens), _STORED_TOKENS), len(tokens))
        doc_slices = _overlapping_doc_slices(doc_ends, offset + bounds)
        doc_ids = docs["id"].to_pylist()
        yield pa.record_batch(
            {
                "part": pa.repeat(docs["part"][0], len(doc_slices)),
                "start": offset + bounds[:-1],
                "end": offset + bounds[1:],
                "tokens": [chunk.tobytes() for chunk in np.split(tokens, bounds[1:-1])],
                "doc_ids": pa.array(
                    [doc_ids[rows] for rows in doc_slices], pa.list_(docs["id"].type)
                ),
                "doc_ends": [doc_ends[rows] for rows in doc_slices],
            }
        )
        offset += len(tokens)


def _split_into_slots(
    batches: Iterator[pa.RecordBatch],
    part_starts: np.ndarray,
    shards: TokenShards,
    wanted: range,
) -> Iterator[pa.RecordBatch]:
    """Split chunks at sequence boundaries into fragments for the ``wanted`` shards, to be reassembled by slot."""
    length = shards.sequence_length
    for chunks in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["tokens"])
    ):
        starts, fragments, doc_ids = [], [], []
        for chunk in chunks.to_pylist():
            base = part_starts[chunk["part"]]
            start = base + chunk["start"]
            end = base + chunk["end"]
            bounds = np.array(
                [start, *range(start - start % length + length, end, length), end]
            )
            starts.extend(bounds[:-1])
            fragments.extend(
                np.split(
                    np.frombuffer(chunk["tokens"], shards.dtype), bounds[1:-1] - start
                )
            )
            doc_ids.extend(
                chunk["doc_ids"][rows]
                for rows in _overlapping_doc_slices(chunk["doc_ends"], bounds - base)
            )
        slots = shards.slot_of(np.array(starts) // length)
        shard_ids = (slots // shards.slots_per_shard).astype(np.int32)
        selected = np.flatnonzero(
            (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[selected],
                "slot": slots[selected],
                "start": np.take(starts, selected),
                "tokens": pa.array(
                    [compress_integers(fragments[i]) for i in selected], pa.binary()
                ),
                "doc_ids": pa.array(doc_ids, chunks["doc_ids"].type).take(selected),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments to their shards, buffering one sequence at a time, and yield the index rows."""
    list_type = None

    def iter_fragments() -> Iterator[dict]:
        nonlocal list_type
        for batch in batches:
            list_type = batch["doc_ids"].type
            for rows in iter_batch_slices(batch["tokens"]):
                yield from batch[rows].to_pylist()

    for shard, shard_fragments in groupby(iter_fragments(), itemgetter("shard")):
        entries, doc_ids = [], []
        with shards.new_file(shards.shard_name(shard)) as file:
            for slot, group in groupby(shard_fragments, itemgetter("slot")):
                fragments = list(group)
                tokens = np.concatenate(
                    [
                        decompress_integers(frag["tokens"], shards.dtype)
                        for frag in fragments
                    ]
                )
                sequence = np.full(shards.sequence_length, shards.end_id, shards.dtype)
                sequence[: len(tokens)] = tokens
                entries.append(
                    {
                        "slot": slot,
                        "sequence": fragments[0]["start"] // shards.sequence_length,
                        "shard": shard,
                        "byte_offset": file.tell(),
                        "n_tokens": len(tokens),
                        "crc32": zlib.crc32(sequence),
                    }
                )
                doc_ids.append(
                    list(
                        dict.fromkeys(
                            doc_id for frag in fragments for doc_id in frag["doc_ids"]
                        )
                    )
                )
                file.write(sequence)
        yield pa.RecordBatch.from_pylist(entries).append_column(
            "doc_ids", pa.array(doc_ids, list_type)
        )


def _overlapping_doc_slices(
    doc_ends: np.ndarray | list[int], bounds: np.ndarray
) -> list[slice]:
    """Return the slice of documents that overlap each token range between consecutive ``bounds``."""
    first_docs = np.searchsorted(doc_ends, bounds[:-1], side="right")
    last_docs = np.searchsorted(doc_ends, bounds[1:])
    return [
        slice(first, last + 1)
        for first, last in zip(first_docs, last_docs, strict=True)
    ]
