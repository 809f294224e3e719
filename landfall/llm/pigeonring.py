"""Hamming-distance self-join of 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments on a ring. If two fingerprints differ in at most d bits, there is a
start segment from which every chain of l consecutive segments has at most l * d / m differing bits.
For d = 2 and m = 5 the distance budgets are 0, 0, 1, 1, 2: two segments match, as does one of the next two.
Those 38 bits form the join key, and the rest of the chain prunes most candidates before the full distance check.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import map_lookup
from landfall.operators.skew import skew_aware_join
from landfall.runtime import union_all
from landfall.scratch import materialize

MAX_DISTANCE = 4

_ALL_BITS = -1
_BUCKET_COLUMNS = ["shared", "free", "start"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs (``low`` < ``high``) that differ in at most ``max_distance`` bits.

    Fingerprints are bucketed by their bits outside a ``free`` mask. Buckets larger than ``max_bucket_size``
    are split recursively before the join, using a ring over their free bits. Splitting preserves
    every pair, and it terminates because the number of free bits bounds the size of a bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_size < 2 ** (
        max_distance + 3
    ):
        raise ValueError(
            f"the distance is at most {MAX_DISTANCE}, and a bucket at least 2 ** (distance + 3)"
        )
    bucket_keys = [
        F.struct(F.lit(start).alias("start"), F.lit(free).cast("long").alias("free"))
        for start, free in free_masks(_ALL_BITS, max_distance)
    ]
    bucketed = fingerprints.select("fingerprint", F.inline(F.array(*bucket_keys)))
    small_buckets = []
    while True:
        bucketed = bucketed.withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        oversized = materialize(
            bucketed.groupBy(_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > max_bucket_size)
            .drop("count")
        )
        masks = [free for (free,) in oversized.select("free").distinct().collect()]
        if not masks:
            return _verify_candidate_pairs(
                union_all([*small_buckets, bucketed]), max_distance
            )
        bucketed = materialize(
            skew_aware_join(
                bucketed,
                oversized.withColumn("crowded", F.lit(True)),
                _BUCKET_COLUMNS,
                "left",
            )
        )
        small_buckets.append(bucketed.filter(F.col("crowded").isNull()).drop("crowded"))
        submasks = {
            str(mask): sorted({free for _, free in free_masks(mask, max_distance)})
            for mask in masks
        }
        exploded_submasks = F.explode(
            map_lookup(F.col("free").cast("string"), submasks, "array<long>")
        ).alias("free")
        bucketed = (
            bucketed.filter("crowded")
            .select("fingerprint", "start", exploded_submasks)
            .distinct()
        )


def ring_segments(mask: int, max_distance: int, start: int = 0) -> list[int]:
    """Split the set bits of ``mask`` into ``max_distance + 3`` signed 64-bit masks, rotated to begin at ``start``."""
    bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if mask & bit
    ]
    n_segments = max_distance + 3
    segments = [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]
    return segments[start:] + segments[:start]


def free_masks(mask: int, max_distance: int) -> list[tuple[int, int]]:
    """Return (chain start, free mask) for each combination of segments that may differ within the distance budgets."""
    n_segments = max_distance + 3
    valid_combos = [
        indices
        for indices in combinations(range(n_segments), max_distance)
        if all(
            distance <= _distance_budget(i + 1, max_distance)
            for distance, i in enumerate(indices, start=1)
        )
    ]
    rings = [ring_segments(mask, max_distance, start) for start in range(n_segments)]
    return [
        (start, sum(rings[start][i] for i in indices))
        for start in range(n_segments)
        for indices in valid_combos
    ]


def chain_is_viable(diff_bits: Column, start: Column, max_distance: int) -> Column:
    """Check that every chain from ``start`` that is shorter than the full ring is within its distance budget."""
    n_segments = max_distance + 3
    chains = [
        list(accumulate(ring_segments(_ALL_BITS, max_distance, offset)))
        for offset in range(n_segments)
    ]

    def is_within_budget(length: int) -> Column:
        chain_mask = F.array(
            *(F.lit(masks[length - 1]).cast("long") for masks in chains)
        )[start]
        return F.bit_count(diff_bits.bitwiseAND(chain_mask)) <= _distance_budget(
            length, max_distance
        )

    return reduce(operator.and_, map(is_within_budget, range(n_segments - 1, 0, -1)))


def _distance_budget(length: int, max_distance: int) -> int:
    return length * max_distance // (max_distance + 3)


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        bucketed.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    return (
        left.join(right, _BUCKET_COLUMNS)
        .filter(F.col("low") < F.col("high"))
        .filter(chain_is_viable(diff_bits, F.col("start"), max_distance))
        .filter(F.bit_count(diff_bits) <= max_distance)
        .select("low", "high")
        .distinct()
    )
