"""Compute corpus-wide key counts and return to each block the totals for its own keys.

This is equivalent to a sum by key and a join back, for cardinalities too high for one row per key:
a shuffled row takes about 20 bytes per key, while a packet of sorted keys takes 6. Keys are range-partitioned
across blocks and are evenly distributed because they are hashes. Each block sends a key once,
regardless of its local count, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from landfall.llm.arrays import (
    unique_with_inverse,
    compress_integers,
    decompress_integers,
)

PACKET_SCHEMA = "block int, sender int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block int, sender int, counts binary, odd_keys long"
_MAX_TASKS = 2**18


@dataclass(frozen=True)
class DistributedCounter:
    """Counts keys across ``fan_out ** hops`` blocks, each of which sends ``fan_out`` packets per hop.

    In an all-to-all exchange, packets would shrink to single keys as the corpus grows. Above the
    maximum fan-out, tree aggregation is used instead: each hop sums the packets from a group of blocks and
    narrows the key range. The totals do not depend on the number of blocks or hops.
    """

    fan_out: int
    hops: int

    @classmethod
    def among(cls, min_blocks: int, max_fan_out: int) -> DistributedCounter:
        hops = max(1, math.ceil(math.log(min_blocks, max_fan_out)))
        return cls(math.ceil(min_blocks ** (1 / hops)), hops)

    @property
    def blocks(self) -> int:
        return self.fan_out**self.hops

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group by block, assigning blocks to partitions round-robin. Hash partitioning so few keys would cause skew."""
        return df.repartitionById(min(self.blocks, _MAX_TASKS), "block").groupBy(
            "block"
        )

    def packets(
        self, block: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Encode a block's sorted, distinct 64-bit keys as ``PACKET_SCHEMA`` rows. A zero count is a lookup only."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        packet_indices = ((keys >> 32) * self.blocks >> 32) // stride % self.fan_out
        split_points = np.searchsorted(
            packet_indices, np.arange(1, self.fan_out, dtype=np.uint64)
        )
        return pa.table(
            {
                "block": block
                + (
                    np.arange(self.fan_out, dtype=np.int32)
                    - block // stride % self.fan_out
                )
                * stride,
                "sender": np.full(self.fan_out, block, np.int32),
                "keys": [
                    compress_integers(np.diff(part, prepend=np.uint64(0)))
                    for part in np.split(keys, split_points)
                ],
                "counts": [
                    compress_integers(part) for part in np.split(counts, split_points)
                ],
            }
        )

    def answer(self, packets: DataFrame, hop: int = 1) -> DataFrame:
        """Aggregate the packets and return a response to each. Pass the responses for one ``block`` to ``totals``."""
        packets_by_block = self.by_block(packets)

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            merged = _MergedCounts(requests)
            return merged.replies(
                merged.counts, np.count_nonzero(merged.keys[merged.counts > 0] & 1)
            )

        def forward_partial_counts(requests: pa.Table) -> pa.Table:
            merged = _MergedCounts(requests)
            return self.packets(
                requests["block"][0].as_py(), merged.keys, merged.counts, hop
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedCounts(requests).replies(*self.totals(responses))

        if hop == self.hops:
            return packets_by_block.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
        responses = self.answer(
            packets_by_block.applyInArrow(forward_partial_counts, PACKET_SCHEMA),
            hop + 1,
        )
        return packets_by_block.cogroup(self.by_block(responses)).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    @staticmethod
    def totals(responses: pa.Table) -> tuple[np.ndarray, int]:
        """Return a block's totals in key order, and the number of distinct odd keys counted across all blocks."""
        parts = responses.sort_by("sender")["counts"].to_pylist()
        return np.concatenate(
            [decompress_integers(part, np.int64) for part in parts]
        ), int(responses["odd_keys"].to_numpy().sum())


class _MergedCounts:
    """The distinct ``keys`` in a set of packets, with their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        self._inbox = requests
        packet_keys = [
            decompress_integers(part, np.uint64).cumsum()
            for part in requests["keys"].to_pylist()
        ]
        split_points = np.cumsum(
            [len(part) for part in packet_keys[:-1]], dtype=np.int64
        )
        self.keys, inverse_indices = unique_with_inverse(np.concatenate(packet_keys))
        self._places = np.split(inverse_indices, split_points)
        self.counts = np.zeros(len(self.keys), np.int64)
        for indices, counts in zip(
            self._places, requests["counts"].to_pylist(), strict=True
        ):
            self.counts[indices] += decompress_integers(counts, np.int64)

    def replies(self, totals: np.ndarray, n_odd_keys: int) -> pa.Table:
        return pa.table(
            {
                "block": self._inbox["sender"],
                "sender": self._inbox["block"],
                "counts": [
                    compress_integers(totals[indices]) for indices in self._places
                ],
                "odd_keys": np.full(len(self._places), n_odd_keys),
            }
        )
