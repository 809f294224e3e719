"""Store a batch of texts in one UTF-8 buffer for vectorised splitting and hashing of words and lines."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    owners,
    concat_ranges,
)

# Mask n keeps the first n bytes of a little-endian 64-bit value.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the bytes that match the character class ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


class Spans(NamedTuple):
    """Ordered byte ranges in a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return owners(self.bounds)


class TextBatch:
    """Concatenated texts, each terminated by a newline. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.bounds = from_binary_array(terminated)
        self.data = data.lower() if lower else data

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def among(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), np.bool_)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``, which must exclude newlines."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_table)), self.bounds)
        )

    def words(self, byte_table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes in a ``byte_class``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(self.among(byte_table), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets."""
        return offsets - np.searchsorted(
            np.flatnonzero(self.among(_CONTINUATION)), offsets
        )

    def characters(self, spans: Spans) -> np.ndarray:
        """Return the length of each span in code points."""
        starts, ends = self.characters_before(np.stack([spans.starts, spans.ends]))
        return ends - starts

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span by summing the position-salted hashes of its 8-byte chunks."""
        chunk_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        chunk_counts = (spans.ends - spans.starts + 7) >> 3
        offsets = concat_ranges(spans.starts, chunk_counts, step=8)
        remaining = np.repeat(spans.ends, chunk_counts) - offsets
        chunks = chunk_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
        np.cumsum(
            mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            out=prefix_sums[1:],
        )
        return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)])

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def duplicate_mask(
    hashes: np.ndarray, text_ids: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Return a mask of duplicate hashes within each text. With ``first_too``, also mark their first occurrences."""
    salted_hashes = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    return pd.Index(salted_hashes, copy=False).duplicated(
        keep=False if first_too else "first"
    )
