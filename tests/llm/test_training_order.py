"""Tests that shards contain every token exactly once, in an order determined only by the input rows and the seed."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from landfall.llm import training_order
from landfall.llm.feistel import FeistelPermutation
from landfall.llm.shards import TokenShards, read_index, read_sequences
from landfall.llm.training_order import write_training_order
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import collect_sorted

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(30 * seed, seed) for seed in range(1, 20)),
    generate_prose(20_000, 0),
]


@pytest.fixture
def write(tmp_path, model):
    def _write(df, name="shards", **kwargs):
        return write_training_order(
            df, str(tmp_path / name), model, 100, slots_per_shard=150, **kwargs
        )

    return _write


def read_shard_files(shards):
    return {
        path.name: path.read_bytes()
        for path in Path(shards.folder.removeprefix("file:")).glob("*shard-*")
    }


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, key=-3)
    indices = np.arange(size)
    assert (
        sorted(permutation(indices))
        == list(indices)
        == list(permutation.inverse(permutation(indices)))
    )


def test_permutation_is_uncorrelated_on_large_domain_and_checks_bounds():
    indices = np.arange(20_000)
    first, second = (FeistelPermutation(10**15, key)(indices) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0)([5])


def test_shards_round_trip_all_documents(spark, frame, write, model):
    rows = [*enumerate(TEXTS), (None, "no id"), (5, TEXTS[5])]
    shards = TokenShards.open(write(frame(rows, DOCS_SCHEMA), "odd name%20").folder)
    sequences = np.concatenate(list(shards.read()))
    tokens = sequences[shards.slot_of(np.arange(len(sequences)))].ravel()
    assert set(tokens[shards.n_tokens - 1 :]) == {model.end_id}
    doc_ends = np.flatnonzero(tokens[: shards.n_tokens] == model.end_id) + 1
    texts = model.decode(
        pa.array(np.split(tokens, doc_ends)[:-1], pa.list_(pa.int32()))
    ).to_pylist()
    assert Counter(texts) == Counter(text or "" for _, text in rows)

    files = read_shard_files(shards)
    index = read_index(spark, shards).orderBy("slot").collect()
    assert [len(files[name]) for name in sorted(files)][:-1] == [150 * 200] * (
        shards.n_shards - 1
    )
    assert [entry.slot for entry in index] == list(
        shards.slot_of([entry.sequence for entry in index])
    )
    assert (len(index), sum(entry.n_tokens for entry in index)) == (
        len(sequences),
        shards.n_tokens,
    )
    for entry in index:
        assert (
            zlib.crc32(files[shards.shard_name(entry.shard)][entry.byte_offset :][:200])
            == entry.crc32
        )
        doc_indices = np.searchsorted(
            doc_ends, 100 * entry.sequence + np.arange(entry.n_tokens), side="right"
        )
        assert {dict(rows)[doc_id] or "" for doc_id in entry.doc_ids} == {
            texts[i] for i in doc_indices
        }

    assert collect_sorted(read_sequences(spark, shards)) == list(
        enumerate(sequences.tolist())
    )
    for start in (1, 149, 150, len(sequences) - 1):
        assert np.array_equal(
            np.concatenate(list(shards.read(start))), sequences[start:]
        )


def test_shard_bytes_depend_on_seed_but_not_passes_or_partitioning(
    docs, write, monkeypatch
):
    first = read_shard_files(write(docs(TEXTS), "first"))
    assert first != read_shard_files(write(docs(TEXTS), "reseeded", seed=1))
    assert (
        first
        == read_shard_files(write(docs(TEXTS), "at once", passes=1))
        == read_shard_files(write(docs(TEXTS), passes=99))
    )
    monkeypatch.setattr(
        training_order, "input_bytes", lambda _: 21 * training_order.PART_BYTES
    )
    assert first == read_shard_files(write(docs(TEXTS).repartition(3), "repartitioned"))


def test_duplicate_rows_are_evenly_distributed(frame, write, model):
    shards = write(
        frame(
            [(None, "again")] * 300 + [(doc_id, "once") for doc_id in range(600)],
            DOCS_SCHEMA,
        )
    )
    tokens = np.concatenate(list(shards.read()))[
        shards.slot_of(np.arange(shards.n_sequences))
    ].ravel()
    is_duplicate = tokens == model.encode(pa.array(["again"])).values[0].as_py()
    assert is_duplicate.sum() == 300 and all(
        60 < chunk.sum() < 140 for chunk in np.array_split(is_duplicate, 3)
    )


def test_task_retry_mid_shard_produces_identical_files(docs, write, monkeypatch):
    expected = read_shard_files(write(docs(TEXTS), "calm"))
    write_shards = training_order._write_shards

    def flaky_write_shards(batches, shards):
        def fail_on_first_attempt():
            for batch in batches:
                if TaskContext.get().attemptNumber() == 0:
                    yield batch[:9]
                    raise OSError("lost")
                yield batch

        return write_shards(fail_on_first_attempt(), shards)

    monkeypatch.setattr(training_order, "_write_shards", flaky_write_shards)
    assert read_shard_files(write(docs(TEXTS), "stormy")) == expected


def test_empty_input_writes_manifest_and_existing_output_is_rejected(
    spark, docs, write
):
    shards = TokenShards.open(write(docs([])).folder)
    assert list(shards.read()) == [] and read_index(spark, shards).isEmpty()
    with pytest.raises(FileExistsError):
        write(docs(["text"]))
