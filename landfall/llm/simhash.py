"""Near-duplicate detection using SimHash (Charikar, 2002).

Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
consecutive words joined by spaces, or all words of a shorter text. A fingerprint is the bitwise strict
majority of the shingles' XXH64 hashes, or zero for a text with no words. Documents are linked if their
fingerprints are within a maximum Hamming distance, and each connected component forms a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.functions.columns import column, unique_column_name
from landfall.llm.arrays import lengths_to_offsets, owners, concat_ranges
from landfall.llm.components import connected_components
from landfall.llm.frames import has_duplicate_keys, row_key, text_column, vectorised_udf
from landfall.llm.pigeonring import find_hamming_pairs
from landfall.llm.texts import NOT_SPACE, TextBatch
from landfall.operators.skew import get_first_row_per_key, skew_aware_join
from landfall.scratch import materialize, new_scratch_path, scratch_scope

# Matches the seed of Spark's built-in ``xxhash64``.
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return vectorised_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the minimum key in its group).

    Texts with no words are grouped like any other. Null keys sort last, so the ID is null only if all keys are.
    """
    fingerprints, representatives = _group_near_duplicates(
        docs, shingle_words, max_distance, key_col, text_col
    )
    joined = skew_aware_join(
        fingerprints, representatives, ["fingerprint"], has_copies=True
    )
    return joined.select(
        F.col("document.id").alias(key_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum key. Ties and duplicate rows are resolved by hash."""
    fingerprints, representatives = _group_near_duplicates(
        docs, shingle_words, max_distance, key_col, text_col
    )
    join_key = unique_column_name(docs, "document")
    keys_to_keep = representatives.filter("is_root").select(
        F.struct("first.digest", "first.id").alias(join_key)
    )
    # Cast the key to its stored type up front. Otherwise the ranking and the join would each shuffle the texts.
    keyed_docs = docs.withColumn(
        join_key,
        row_key(key_col, text_col).cast(keys_to_keep.schema[join_key].dataType),
    )
    if has_duplicate_keys(fingerprints, "document"):
        tiebreaker = F.struct(
            F.lit(0), *(column(name) for name in docs.columns if name != text_col)
        )
        keyed_docs = get_first_row_per_key(
            keyed_docs, [join_key], [F.xxhash64(tiebreaker.cast("string"))]
        )
    # Use an inner join: Spark would push a semi-join below the ranking and shuffle all duplicates of a row to one task.
    return keyed_docs.join(keys_to_keep, join_key).drop(join_key)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, key_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each distinct fingerprint's group representative (``first``)."""
    fingerprint_expr = fingerprint(text_column(text_col), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(row_key(key_col, text_col).alias("document"), fingerprint_expr)
    )
    path = new_scratch_path(docs.sparkSession, "groups")
    with scratch_scope(docs.sparkSession):
        # Collapse identical fingerprints into one node so that exact duplicates generate no pairs.
        sort_key = F.struct(
            F.isnull("document.id").alias("has_no_id"), "document.id", "document.digest"
        )
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = connected_components(
            materialize(find_hamming_pairs(nodes, max_distance))
        )

        labelled_nodes = nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labelled_nodes = materialize(
            labelled_nodes.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = skew_aware_join(
            labelled_nodes.drop("first"),
            labelled_nodes.groupBy("root").agg(F.min("first").alias("first")),
            ["root"],
        )
        is_root = (F.col("root") == F.col("fingerprint")).alias("is_root")
        return fingerprints, materialize(
            representatives.select("fingerprint", "first", is_root), path
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    batch = TextBatch(texts, lower=True)
    words = batch.words()
    # Normalise whitespace to one space after each word so that every shingle is a contiguous slice.
    normalised = batch.bytes.copy()
    keep_mask = batch.among(NOT_SPACE).copy()
    normalised[words.ends], keep_mask[words.ends] = ord(" "), True
    data = normalised[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    byte_ranges = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + np.repeat(shingle_sizes, shingle_counts)] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )

    # Deriving bit counts from per-byte histograms takes 8 passes instead of 64.
    bin_offsets = owners(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    packed_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(packed_bits.view("<i8").ravel())
