"""Find and remove the passages that training documents share with a benchmark's test items.

Both sides use the same normalisation: A-Z is lower-cased, and a word is a run of digits, letters and
non-ASCII characters. Documents stream through a suffix automaton of the items, which gives the
length of the longest match ending at each word. With a single automaton, no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import unique_column_name, optimizer_barrier
from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from landfall.llm.frames import (
    row_key,
    text_column,
    vectorised_udf,
    with_struct_fields,
    join_findings,
)
from landfall.llm.spans import between
from landfall.llm.suffix_automaton import SuffixAutomaton
from landfall.llm.texts import Spans, TextBatch, byte_class
from landfall.runtime import union_all
from landfall.scratch import materialize, new_scratch_path, scratch_scope

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCHES_SCHEMA = """struct<
    n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,
    spans: array<struct<start: long, end: long, first_word: long, end_word: long>>>"""
# Coverage is computed in batches of whole texts, each matching about this many positions in the items.
_POSITIONS_PER_BATCH = 500_000


@dataclass(frozen=True)
class Benchmark:
    """Test items (columns ``item_id`` and ``text``) and their contamination thresholds.

    A match qualifies if it has at least ``max_words`` words or covers ``max_coverage`` of its item's
    words. Items without words match nothing, and a null ``item_id`` is omitted from results.

    An edited copy can evade both thresholds. If ``max_total_coverage`` is set, all matches of at least
    ``piece_words`` words between an item and a document qualify when together they cover that fraction of the item.

    Each automaton indexes about ``block_bytes`` of items and is serialized with the tasks, at ten times
    that size. A larger benchmark is matched block by block, with the same result. Each block scans the
    corpus once and materializes only its hits, which are joined back to the documents on key and text.
    """

    items: DataFrame
    max_words: int = 10
    max_coverage: float = 1.0
    block_bytes: int = 4 * 1024**2
    max_total_coverage: float | None = None
    piece_words: int = 3

    def __post_init__(self):
        if self.max_words < 1 or not 0 < self.max_coverage <= 1:
            raise ValueError(
                "max_words must be positive, and max_coverage above 0 and at most 1"
            )
        if self.piece_words < 1 or not (
            self.max_total_coverage is None or 0 < self.max_total_coverage <= 1
        ):
            raise ValueError(
                "piece_words must be positive, and max_total_coverage above 0 and at most 1"
            )

    def blocks(self) -> list[DataFrame]:
        """Deduplicate the non-empty items and hash-partition them into one or more blocks."""
        items = (
            self.items.select(text_column("item_id"), text_column("text"))
            .where(F.col("text") != "")
            .distinct()
        )
        n_blocks = math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / self.block_bytes
        )
        return [
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            )
            for block_id in range(n_blocks)
        ]

    def matches(self, block: DataFrame, text: Column, *prior_matches: Column) -> Column:
        """Match ``text`` against one of the ``blocks``, merging in an optional array of ``prior_matches``."""
        automaton = _BenchmarkBlock(
            block.toArrow(),
            self.max_words,
            self.max_coverage,
            self.max_total_coverage,
            self.piece_words,
        )
        return vectorised_udf(automaton.match, _MATCHES_SCHEMA)(text, *prior_matches)


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    - ``n_words`` and ``n_hit``: the total word count and the number of words in qualifying matches
    - ``longest_match``: word count of the longest item match that ends where a qualifying match ends, or 0
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings
    - ``spans``: the runs of matched words, as code point offsets and word indices, end-exclusive
    """
    matched, matches_col = _with_matches(docs, benchmark, key, text)
    return with_struct_fields(matched, F.col(matches_col)).drop(matches_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    marker: str = "…",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace every span reported by ``find_contamination`` with ``marker``.

    Fully contaminated documents are dropped. Clean ones, including null and empty texts, are unchanged.
    The default marker counts as a word, so the text around a removed span cannot form a new match.
    """
    matched, matches_col = _with_matches(docs, benchmark, key, text)
    matches = F.col(matches_col)
    is_clean = matches["n_hit"] == 0
    cleaned = F.when(is_clean, text_column(text)).otherwise(
        F.array_join(between(text_column(text), matches["spans"]), marker)
    )
    return (
        matched.where(is_clean | (matches["n_hit"] < matches["n_words"]))
        .withColumn(text, cleaned)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, benchmark: Benchmark, key: str, text: str
) -> tuple[DataFrame, str]:
    *prior_blocks, last_block = benchmark.blocks()
    matches_col = unique_column_name(docs, "matches")
    prior_cols = []
    if prior_blocks:
        docs, *prior_cols = join_findings(
            docs, _materialize_hits(docs, benchmark, prior_blocks, key, text), key, text
        )
    matches = benchmark.matches(last_block, text_column(text), *map(F.col, prior_cols))
    return (
        with_struct_fields(docs, F.struct(matches.alias(matches_col))).drop(
            *prior_cols
        ),
        matches_col,
    )


def _materialize_hits(
    docs: DataFrame,
    benchmark: Benchmark,
    blocks: Sequence[DataFrame],
    key: str,
    text: str,
) -> DataFrame:
    """Collect each matched document's per-block results into ``found``. A task holds at most one automaton."""

    def find_block_hits(block: DataFrame) -> DataFrame:
        matches = optimizer_barrier(benchmark.matches(block, text_column(text))).alias(
            "found"
        )
        return materialize(
            docs.select(row_key(key, text).alias("document"), matches).where(
                "found.n_hit > 0"
            )
        )

    path = new_scratch_path(docs.sparkSession, "hits")
    with scratch_scope(docs.sparkSession):
        by_document = union_all(map(find_block_hits, blocks)).groupBy("document")
        return materialize(by_document.agg(F.collect_set("found").alias("found")), path)


@dataclass
class _MatchState:
    """Accumulated matches for one text."""

    windows: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest: int = 0

    def include(self, block_result: dict) -> None:
        """Merge in another block's result for this text."""
        self.windows.extend(
            (span["first_word"], span["end_word"]) for span in block_result["spans"]
        )
        self.item_ids.update(block_result["item_ids"])
        self.longest = max(self.longest, block_result["longest_match"])

    def runs(self) -> list[list[int]]:
        """Return the windows with overlapping or adjacent intervals merged."""
        merged: list[list[int]] = []
        for start, end in sorted(self.windows):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged


class _CoverageIndex:
    """Positional index of the items' ``size``-word n-grams, used to measure how much of an item a text covers."""

    def __init__(self, hashes: np.ndarray, words: Spans, threshold: float, size: int):
        self._size, self._item_of = size, words.owners
        self._needed = np.ceil(np.round(threshold * words.counts, 9))
        starts, ngram_hashes = self._pieces(hashes, words)
        ngram_ids, unique_hashes = pd.factorize(ngram_hashes)
        self._keys = pd.Index(unique_hashes)
        self._places = starts[np.argsort(ngram_ids)]
        self._n_places = np.bincount(ngram_ids)
        self._first_place = lengths_to_offsets(self._n_places)

    def exceeded(
        self, hashes: np.ndarray, words: Spans
    ) -> Iterator[tuple[int, set[int], list[tuple[int, int]]]]:
        """Yield the row, covered items and matching n-gram windows of each text that reaches the coverage threshold."""
        starts, ngram_hashes = self._pieces(hashes, words)
        ngram_ids = self._keys.get_indexer(ngram_hashes)
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        bounds = np.searchsorted(starts, words.bounds)
        rows, row_ngram_ids = np.divmod(
            np.unique(words.owners[starts] * len(self._keys) + ngram_ids),
            len(self._keys),
        )
        batch_ids = (
            lengths_to_offsets(self._n_places[row_ngram_ids])[
                np.searchsorted(rows, rows)
            ]
            // _POSITIONS_PER_BATCH
        )
        split_points = np.flatnonzero(np.diff(batch_ids)) + 1
        for batch in map(
            self._over_limit,
            np.split(rows, split_points),
            np.split(row_ngram_ids, split_points),
        ):
            for row, matches in batch.groupby("row"):
                row_slice = slice(bounds[row], bounds[row + 1])
                window_starts = (
                    starts[row_slice][np.isin(ngram_ids[row_slice], matches["piece"])]
                    - words.bounds[row]
                )
                yield row, set(matches["item"]), [
                    (start, start + self._size) for start in window_starts.tolist()
                ]

    def _over_limit(self, rows: np.ndarray, ngram_ids: np.ndarray) -> pd.DataFrame:
        """Return the n-gram matches of text-item pairs that reach the threshold. Each item word counts once."""
        n_words = len(self._item_of)
        n_items = len(self._needed)
        n_positions = self._n_places[ngram_ids]
        positions = self._places[
            concat_ranges(self._first_place[ngram_ids], n_positions)
        ]
        rows = np.repeat(rows, n_positions)
        ngram_ids = np.repeat(ngram_ids, n_positions)
        items = self._item_of[positions]
        covered = np.unique(
            (rows * n_words + positions)[:, None] + np.arange(self._size)
        )
        pair_keys, n_covered = np.unique(
            covered // n_words * n_items + self._item_of[covered % n_words],
            return_counts=True,
        )
        meets_threshold = np.isin(
            rows * n_items + items,
            pair_keys[n_covered >= self._needed[pair_keys % n_items]],
        )
        return pd.DataFrame(
            {
                "row": rows[meets_threshold],
                "piece": ngram_ids[meets_threshold],
                "item": items[meets_threshold],
            }
        )

    def _pieces(
        self, hashes: np.ndarray, words: Spans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram that lies within a single text."""
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self._size + 1, 0)
        )
        ngram_hashes = hashes[starts]
        for offset in range(1, self._size):
            ngram_hashes = mix64(
                ngram_hashes * GOLDEN_RATIO_64 + hashes[starts + offset]
            )
        return starts, ngram_hashes


class _BenchmarkBlock:
    """Suffix automaton matcher for one block of items. Words are compared by 64-bit hash."""

    def __init__(
        self,
        items: pa.Table,
        max_words: int,
        max_coverage: float,
        max_total_coverage: float | None,
        ngram_size: int,
    ):
        batch = TextBatch(items["text"].combine_chunks(), lower=True)
        words = batch.words(_WORD_BYTES)
        hashes = batch.hashes(words)
        word_ids, vocabulary = pd.factorize(hashes)
        window_sizes = np.clip(
            np.ceil(np.round(max_coverage * words.counts, 9)), 1, max_words
        ).astype(int)
        sequences = [
            sequence.tolist() for sequence in np.split(word_ids, words.bounds[1:])[:-1]
        ]

        self._item_ids = items["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._vocabulary = pd.Index(vocabulary)
        self._pairs = pd.Index(mix64(hashes[:-1]) + hashes[1:]).unique()
        self._shortest = window_sizes[words.counts > 0].min(initial=max_words)
        self._coverage = (
            _CoverageIndex(hashes, words, max_total_coverage, ngram_size)
            if max_total_coverage
            else None
        )

    def match(self, texts: pa.Array, prior_matches: pa.ListArray | None = None) -> dict:
        batch = TextBatch(texts, lower=True)
        words = batch.words(_WORD_BYTES)
        hits: dict[int, _MatchState] = defaultdict(_MatchState)
        for row, block_results in enumerate(
            prior_matches.to_pylist() if prior_matches else ()
        ):
            for block_result in block_results or ():
                hits[row].include(block_result)

        hashes = batch.hashes(words)
        for row, offset, segment in self._stretches(hashes, words):
            matched_windows = set()
            for end, (state, length) in enumerate(
                self._automaton.match(segment), start=offset + 1
            ):
                for size, window in self._automaton.windows_met(state, length):
                    hits[row].windows.append((end - size, end))
                    hits[row].longest = max(hits[row].longest, length)
                    matched_windows.add(window)
            for window in matched_windows:
                hits[row].item_ids.update(
                    self._item_ids[item] for item in self._automaton.items_of(window)
                )
        if self._coverage:
            self._add_scattered(hashes, words, hits)
        return _summarize_matches(batch, words, hits)

    def _add_scattered(
        self, hashes: np.ndarray, words: Spans, hits: dict[int, _MatchState]
    ) -> None:
        for row, items, windows in self._coverage.exceeded(hashes, words):
            word_ids = self._vocabulary.get_indexer(
                hashes[words.bounds[row] : words.bounds[row + 1]]
            )
            lengths = [length for _, length in self._automaton.match(word_ids.tolist())]
            hits[row].windows.extend(windows)
            hits[row].item_ids.update(self._item_ids[item] for item in items)
            hits[row].longest = max(
                hits[row].longest, *(lengths[end - 1] for _, end in windows)
            )

    def _stretches(
        self, hashes: np.ndarray, words: Spans
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, word offset and word IDs of each segment that could contain a qualifying match.

        A match cannot span a bigram that appears in no item, so this NumPy prefilter rules out most text.
        """
        word_ids = self._vocabulary.get_indexer(hashes)
        rows = words.owners
        is_known_bigram = np.zeros(len(hashes) + 1, np.bool_)
        is_known_bigram[1:-1] = (
            self._pairs.get_indexer(mix64(hashes[:-1]) + hashes[1:]) >= 0
        ) & (rows[1:] == rows[:-1])
        split_points = np.flatnonzero(~is_known_bigram)
        candidates = np.flatnonzero(
            (np.diff(split_points) >= self._shortest)
            & (word_ids[split_points[:-1]] >= 0)
        )
        starts = split_points[candidates]
        ends = split_points[candidates + 1]
        segments = np.column_stack(
            [rows[starts], starts - words.bounds[rows[starts]], starts, ends]
        )
        return (
            (row, offset, word_ids[start:end].tolist())
            for row, offset, start, end in segments.tolist()
        )


def _summarize_matches(
    batch: TextBatch, words: Spans, hits: dict[int, _MatchState]
) -> dict:
    n_hit, longest_match = np.zeros((2, len(batch)), np.int64)
    item_ids = [[]] * len(batch)
    spans = [[]] * len(batch)
    if hits:
        text_starts = batch.characters_before(batch.bounds)
        runs = {row: np.array(match_state.runs()) for row, match_state in hits.items()}
        starts, ends = np.concatenate(
            [words.bounds[row] + run for row, run in runs.items()]
        ).T
        char_offsets = iter(
            batch.characters_before(
                np.column_stack([words.starts[starts], words.ends[ends - 1]])
            )
        )
        for row, match_state in hits.items():
            n_hit[row], longest_match[row] = (
                np.diff(runs[row]).sum(),
                match_state.longest,
            )
            item_ids[row] = sorted(match_state.item_ids - {None})
            spans[row] = [
                (*(next(char_offsets) - text_starts[row]), *run) for run in runs[row]
            ]
    span_type = pa.struct(
        {name: pa.int64() for name in ("start", "end", "first_word", "end_word")}
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "longest_match": longest_match,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(span_type)),
    }
