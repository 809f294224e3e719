"""SentencePiece encoding and decoding, with seeded BPE-dropout.

A BPE model starts from single characters and keeps a priority queue of the adjacent pairs that
form a piece, ordered by highest score and then by leftmost position. With dropout, a candidate
popped from the queue is skipped if a hash of the seed, the document key, its position and its
piece falls below the dropout rate (Provilkov et al., 2020, "BPE-Dropout"). The segmentation
therefore varies with the seed, but is deterministic across repartitioning and task retries.
"""

from __future__ import annotations

import heapq
import os
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column
from landfall.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    mix64,
)
from landfall.llm.frames import (
    iter_batch_slices,
    text_column,
    valid_utf8_column,
    vectorised_udf,
    with_struct_fields,
)
from landfall.llm.texts import TextBatch

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
_CODE_POINTS = 0x110000
# A queue entry packs the score rank, position and piece id into one integer, so the best merge sorts first.
_PIECE_BITS, _POSITION_BITS = 20, 22
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_RANK_SHIFT = _PIECE_BITS + _POSITION_BITS
_NO_MERGE = 1 << 62
_MERGED_AWAY = -1
# Upper bounds of the run-length buckets for vectorised merging. Longer runs each use a heap.
_LANE_WIDTHS = (1, 3, 5, 8, 12, 20, 64)


def encode(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the exact input text).

    Without dropout the ids match the SentencePiece library, except that a literal U+2581 uses byte
    fallback because it would otherwise decode to a space. Null text gives null ids and empty text
    gives an empty array. Null keys are hashed like any other key. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> dict:
        ids = model.encode(texts, keys.to_numpy().view(np.uint64), dropout)
        return {
            "token_ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            ),
            "n_tokens": ids.value_lengths(),
            "lossless": pc.equal(
                model.decode(ids), texts.cast(pa.string()).fill_null("")
            ),
        }

    encode_udf = vectorised_udf(
        encode_batch, "token_ids array<int>, n_tokens long, lossless boolean"
    )
    return with_struct_fields(
        docs,
        encode_udf(
            valid_utf8_column(text),
            F.xxhash64(F.lit(seed).cast("long"), text_column(key)),
        ),
    )


def decode(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode the token ids into the ``text`` column. A null array gives null text.

    Control pieces are omitted. Unknown or null ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    return df.withColumn(
        text, vectorised_udf(model.decode, "string")(column(ids).cast("array<int>"))
    )


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalisation.

    The tables are serialised with the tasks. They take a few megabytes, as a vocabulary has under 2**20 pieces.
    """

    def __init__(self, path: str | None = None):
        """Load a model file, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        self.end_id = processor.eos_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        if self.size > _PIECE_MASK or not all(
            map(processor.is_byte, self.byte_ids.tolist())
        ):
            raise ValueError(
                f"{path} needs byte fallback and under 2**{_PIECE_BITS} pieces"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        self._spellings = self._spell(vocab, processor.unk_id())
        # Out-of-vocabulary characters get symbol ids past the vocabulary, and later fall back to bytes.
        self._symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        for character in (piece for piece in vocab if len(piece) == 1):
            self._symbols[ord(character)] = vocab[character]

        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        self.merges = self._list_merges(vocab, ranks.tolist())
        self._pairs = pd.Index(list(self.merges), dtype=np.int64)
        self._entries = np.array([*self.merges.values(), _NO_MERGE])

        sample_text = (
            "  The \ufb01ne  print:\tunbelievably 1234 cafés,\ninterchangeabilities. "
        )
        if self.encode(pa.array([sample_text])).to_pylist() != [
            processor.encode(sample_text)
        ]:
            raise ValueError(
                f"{path} is not a merge-type model that leaves its input as it is"
            )

    def encode(
        self, texts: pa.Array, keys: np.ndarray | None = None, dropout: float = 0.0
    ) -> pa.ListArray:
        """Return the token ids for each text. ``keys`` holds one dropout seed per text."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        return (
            self._segment(prefixed, keys, dropout)
            if dropout
            else self._segment_distinct_words(prefixed)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = from_binary_array(
            self._spellings.take(np.minimum(flat_ids.view(np.uint32), self.size))
        )
        text_bytes = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Return the ``merges`` lookup key for two adjacent symbols."""
        return left * ((self.size + _CODE_POINTS) | 1) + right

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the queue entries for merging adjacent symbols, with the position bits unset."""
        return self._entries[self._pairs.get_indexer(self.pair(left, right))]

    def _spell(self, vocab: dict[str, int], unk_id: int) -> pa.Array:
        """Build the id-to-bytes lookup table, with a final entry for out-of-vocabulary ids."""
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        bytes_by_id |= {
            piece_id: bytes([value])
            for value, piece_id in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id |= dict.fromkeys([unk_id, self.size], "\ufffd".encode())
        return pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size + 1)],
            pa.large_binary(),
        )

    def _list_merges(self, vocab: dict[str, int], ranks: list[int]) -> dict[int, int]:
        """Map pair keys to queue entries. Includes characters adjacent in any piece, even if they cannot merge."""

        def get_symbol(piece: str) -> int | None:
            return (
                int(self._symbols[ord(piece)]) if len(piece) == 1 else vocab.get(piece)
            )

        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("the model's pieces must not span words")
        bigrams = sorted({pair for piece in vocab for pair in pairwise(piece)})
        merges = {
            self.pair(get_symbol(left), get_symbol(right)): _NO_MERGE
            for left, right in bigrams
        }
        for piece, piece_id in vocab.items():
            for split_at in range(1, len(piece)):
                left, right = get_symbol(piece[:split_at]), get_symbol(piece[split_at:])
                if left is not None and right is not None:
                    merges[self.pair(left, right)] = (
                        ranks[piece_id] << _RANK_SHIFT | piece_id
                    )
        return merges

    def _segment_distinct_words(self, texts: pa.Array) -> pa.ListArray:
        """Segment each distinct word once, since identical words get identical pieces without dropout."""
        data, offsets = from_binary_array(texts)
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, np.bool_)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        keys = np.zeros(len(distinct_words), np.uint64)
        segmented = [
            self._segment(distinct_words[rows], keys[rows], 0.0)
            for rows in iter_batch_slices(distinct_words)
        ]
        ids = (
            pa.chunked_array(segmented, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _segment(
        self, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        batch = TextBatch(texts)
        offsets = batch.characters_before(batch.bounds)
        symbols = self._symbols[
            np.frombuffer(batch.data.decode().encode("utf-32-le"), "<u4")
        ].astype(np.int64)
        # Replace the separator after each text with a symbol that never merges.
        symbols[offsets[1:] - 1] = self.byte_ids[0]

        # Merges cannot span two characters that are never adjacent in a piece, so split there into independent runs.
        pair_indices = self._pairs.get_indexer(self.pair(symbols, np.roll(symbols, -1)))
        run_offsets = np.append(0, np.flatnonzero(pair_indices < 0) + 1)
        text_keys = keys - (offsets[:-1] << _PIECE_BITS).view(np.uint64)
        run_keys = np.repeat(text_keys, np.diff(np.searchsorted(run_offsets, offsets)))
        _BatchMerger(self, symbols, self._entries[pair_indices], dropout).work_off(
            run_offsets[:-1], np.diff(run_offsets), run_keys
        )

        symbols[offsets[1:] - 1] = _MERGED_AWAY
        piece_starts = np.flatnonzero(symbols != _MERGED_AWAY)
        return self._fall_back_to_bytes(
            symbols[piece_starts].astype(np.int32),
            np.searchsorted(piece_starts, offsets),
        )

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        oov_indices = np.flatnonzero(symbols >= self.size)
        code_points = (symbols[oov_indices] - self.size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        utf8 = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])


class _BatchMerger:
    """Merges a batch's ``symbols`` in place, storing each piece at its first index and ``_MERGED_AWAY`` at the rest."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        initial_entries: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._first_entries = initial_entries
        self._following = np.arange(1, len(symbols) + 1)
        self._preceding = self._following - 2
        self._skip_below = int(dropout * 2**32)

    def work_off(
        self, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
    ) -> None:
        for prev_width, width in pairwise(_LANE_WIDTHS):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(runs):
                self._side_by_side(starts[runs], lengths[runs], keys[runs])
        for run in np.flatnonzero(lengths > _LANE_WIDTHS[-1]):
            with np.errstate(over="ignore"):
                self._with_heap(int(starts[run]), int(lengths[run]), keys[run])

    def _side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
    ) -> None:
        """Vectorise merging across runs. Each matrix column is one run's queue; each step pops its best entry."""
        positions = np.arange(lengths.max())[:, None]
        queues = (
            self._first_entries[starts + np.minimum(positions, lengths - 1)]
            | positions << _PIECE_BITS
        )
        cells, n_lanes = queues.reshape(-1), len(starts)
        while len(
            active_lanes := np.flatnonzero((top := queues.min(axis=0)) < _NO_MERGE)
        ):
            top = top[active_lanes]
            position = top >> _PIECE_BITS & _POSITION_MASK
            piece_id = top & _PIECE_MASK
            index = starts[active_lanes] + position
            cell = position * n_lanes + active_lanes
            cells[cell] = _NO_MERGE
            accepted = np.flatnonzero(
                self._survives(keys[active_lanes], index, piece_id)
            )
            index = index[accepted]
            cell = cell[accepted]
            position = position[accepted]
            piece_id = piece_id[accepted]

            prev_index, removed_index, next_index = self._merge(index, piece_id)
            cells[cell + (removed_index - index) * n_lanes] = _NO_MERGE
            cells[cell] = (
                self._model.entries(piece_id, self._symbols[next_index])
                | position << _PIECE_BITS
            )
            with_prev = np.flatnonzero(position > 0)
            prev_index = prev_index[with_prev]
            prev_length = index[with_prev] - prev_index
            entries = self._model.entries(
                self._symbols[prev_index], piece_id[with_prev]
            )
            cells[cell[with_prev] - prev_length * n_lanes] = (
                entries | (position[with_prev] - prev_length) << _PIECE_BITS
            )

    def _with_heap(self, start: int, length: int, key: np.uint64) -> None:
        symbols, model = self._symbols, self._model

        def get_candidate(index: int) -> tuple[int, int, int]:
            entry = model.merges.get(
                model.pair(symbols.item(index), symbols.item(self._following[index])),
                _NO_MERGE,
            )
            return entry >> _RANK_SHIFT, index, entry & _PIECE_MASK

        heap = sorted(map(get_candidate, range(start, start + length)))
        while heap and heap[0][0] < _NO_MERGE >> _RANK_SHIFT:
            _, index, piece_id = top = heapq.heappop(heap)
            is_current = symbols[index] != _MERGED_AWAY and get_candidate(index) == top
            if is_current and self._survives(key, np.int64(index), piece_id):
                prev_index, _, _ = self._merge(index, piece_id)
                heapq.heappush(heap, get_candidate(index))
                if index > start:
                    heapq.heappush(heap, get_candidate(int(prev_index)))

    def _survives(
        self, keys: np.ndarray, index: np.ndarray, piece_id: np.ndarray | int
    ) -> np.ndarray:
        return (
            mix64(keys + (index << _PIECE_BITS | piece_id).view(np.uint64)) >> 32
            >= self._skip_below
        )

    def _merge(self, index: np.ndarray | int, piece_id: np.ndarray | int) -> tuple:
        """Merge symbols with their successors and return the indices of the previous, removed and next symbols."""
        removed_index = self._following[index]
        next_index = self._following[removed_index]
        self._symbols[index], self._symbols[removed_index] = piece_id, _MERGED_AWAY
        self._following[index], self._preceding[next_index] = next_index, index
        return self._preceding[index], removed_index, next_index
