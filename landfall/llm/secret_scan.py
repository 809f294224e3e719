"""Detect secrets by pattern matching and by randomness relative to the corpus's ordinary text.

A *candidate* is a run of 12 or more letters, digits and ``+/-_``, scored by the ``randomness`` tests.
Passing the tests is weak evidence for a short string, and a large corpus has millions of long
words, so the score threshold is calibrated per encoding and length. Decoys sampled from a character-level
Markov model of the corpus's ordinary tokens estimate how many candidates would reach a score by chance.
The threshold is the lowest score whose estimated false discovery rate is at most ``false_discovery_rate``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.arrays import concat_ranges, share
from landfall.llm.frames import (
    sum_vectors,
    valid_utf8_column,
    vectorised_udf,
    with_struct_fields,
)
from landfall.llm.randomness import (
    ENCODINGS,
    SYMBOLS,
    combine_p_values,
    run_randomness_tests,
)
from landfall.llm.texts import TextBatch, byte_class

# Maps each kind to (regex, minimum capture group length). Matches with a shorter group are dropped.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.01
# Lower bounds of the candidate length buckets.
LENGTHS = (12, 16, 20, 24, 32, 48, 64, 128)
# Lower bounds of the combined p-value for each score. A candidate below the first is never accepted.
P_VALUE_THRESHOLDS = (1e-5, 1e-4, 1e-3, 1e-2, 0.05, 0.2, 0.5)

_HISTOGRAM_SHAPE = (len(LENGTHS), len(ENCODINGS), len(P_VALUE_THRESHOLDS) + 1)
_NUM_DECOYS = 10_000
# Length buckets where ordinary text also contains many numbers and words in any letter case.
_WORD_LENGTHS = LENGTHS[:2]
_IS_SYMBOL = byte_class(b"[%s]" % re.escape(SYMBOLS).encode())
# Number of Markov model states: state 0 for token boundaries, plus one per symbol.
_STATES = len(SYMBOLS) + 1
_BYTE_TO_STATE = bytes(SYMBOLS.find(chr(byte)) + 1 for byte in range(256))
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "q_value": pa.float64(),
    }
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``spans`` of secrets in each full text, ordered by start and then kind. Null texts have no spans.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. The kinds are the keys of
    ``PATTERNS``, followed by ``random`` for an accepted candidate not contained in another span.
    A span containing candidates also has the ``encoding`` and ``q_value`` of the most random one. The q-value is
    the lowest false discovery rate that would accept it, if any, and distinguishes real keys from placeholders.
    The corpus is scanned twice, and only fixed-size tables are shuffled.
    """
    counts = sum_vectors(
        docs.select(valid_utf8_column(text_col)),
        _count_transitions_and_candidates,
        _STATES**2 + np.prod(_HISTOGRAM_SHAPE),
    )
    transitions, candidate_counts = np.split(counts, [_STATES**2])
    q_value_table = compute_q_values(
        candidate_counts.reshape(_HISTOGRAM_SHAPE),
        _estimate_decoy_distribution(transitions.reshape(_STATES, _STATES), seed),
    )

    def scan_batch(texts: pa.Array) -> dict:
        return {
            "spans": pa.array(
                _spans(texts, q_value_table, false_discovery_rate), pa.list_(_SPAN_TYPE)
            )
        }

    schema = "spans array<struct<kind: string, start: long, end: long, encoding: string, q_value: double>>"
    return with_struct_fields(
        docs, vectorised_udf(scan_batch, schema)(valid_utf8_column(text_col))
    )


def compute_q_values(
    candidate_counts: np.ndarray, decoy_distribution: np.ndarray
) -> np.ndarray:
    """Return the lowest false discovery rate that accepts a candidate, per length bucket, encoding and score.

    Applies the Benjamini-Hochberg step-up procedure within each length bucket and encoding. The estimate
    is conservative because it assumes that every candidate in a length bucket is ordinary text.
    """

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return values[..., ::-1].cumsum(axis=-1)[..., ::-1]

    expected_false_positives = candidate_counts.sum(
        axis=(1, 2), keepdims=True
    ) * reverse_cumsum(decoy_distribution)
    rates = np.minimum(
        share(expected_false_positives, reverse_cumsum(candidate_counts)), 1
    )
    rates[..., 0] = np.inf
    return np.minimum.accumulate(rates, axis=-1)


@dataclass(frozen=True)
class _Candidates:
    starts: np.ndarray
    lengths: np.ndarray
    cells: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def graded(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _Candidates:
        encodings, p_values = run_randomness_tests(data, starts, lengths)
        scores = np.digitize(combine_p_values(p_values), P_VALUE_THRESHOLDS)
        return cls(
            starts, lengths, (np.digitize(lengths, LENGTHS) - 1, encodings, scores)
        )

    @classmethod
    def of(cls, batch: TextBatch) -> _Candidates:
        starts, ends, _ = batch.words(_IS_SYMBOL)
        is_candidate = ends - starts >= LENGTHS[0]
        return cls.graded(
            batch.bytes, starts[is_candidate], (ends - starts)[is_candidate]
        )

    def histogram(self) -> np.ndarray:
        return np.bincount(
            np.ravel_multi_index(self.cells, _HISTOGRAM_SHAPE),
            minlength=np.prod(_HISTOGRAM_SHAPE),
        )


def _count_transitions_and_candidates(texts: pa.RecordBatch) -> np.ndarray:
    """Return the state transition counts outside candidates, concatenated with the candidate histogram."""
    batch = TextBatch(texts.column(0))
    candidates = _Candidates.of(batch)
    states = np.frombuffer(
        b"\0" + batch.data.translate(_BYTE_TO_STATE), np.uint8
    ).astype(np.uint16)
    states[concat_ranges(candidates.starts + 1, candidates.lengths)] = 0
    return np.append(
        np.bincount(states[:-1] * _STATES + states[1:], minlength=_STATES**2),
        candidates.histogram(),
    )


def _estimate_decoy_distribution(transitions: np.ndarray, seed: int) -> np.ndarray:
    """Estimate the normalised histogram of ordinary tokens extended to each bucket's minimum length.

    The Markov model rarely generates all-uppercase or all-digit tokens, so uppercase words and account
    numbers would be mistaken for short keys. They get separate decoys, and each bin takes the maximum frequency.
    """
    symbol_weights = transitions[:, 1:].copy()
    if not symbol_weights.any():
        symbol_weights[0] = [symbol.islower() for symbol in SYMBOLS]
    # Restart from the initial state after a symbol that only occurs at the end of tokens.
    symbol_weights[~symbol_weights.any(axis=1)] = symbol_weights[0]
    rng = np.random.default_rng(seed)

    def generate_restricted_decoys(predicate: Callable[[str], bool]) -> bytes:
        mask = np.array([predicate(symbol) for symbol in SYMBOLS])
        return _generate_decoys(
            np.where(
                symbol_weights[:, mask].any(axis=1, keepdims=True),
                symbol_weights * mask,
                mask,
            ),
            rng,
        )

    tokens = _generate_decoys(symbol_weights, rng)
    words = generate_restricted_decoys(str.islower)
    numbers = generate_restricted_decoys(str.isdigit)
    restricted_histograms = (
        _normalised_histogram(decoys, _WORD_LENGTHS)
        for decoys in (words, words.upper(), words.title(), numbers)
    )
    return np.maximum.reduce(
        [_normalised_histogram(tokens, LENGTHS), *restricted_histograms]
    )


def _generate_decoys(symbol_weights: np.ndarray, rng: np.random.Generator) -> bytes:
    """Sample space-separated tokens of length ``LENGTHS[-1]`` from each state's next-symbol weights."""
    # Row n's CDF is offset to run from n to n + 1, so one binary search samples a symbol for any state.
    offset_cdf = (
        symbol_weights.cumsum(axis=1) / symbol_weights.sum(axis=1, keepdims=True)
        + np.arange(_STATES)[:, None]
    ).ravel()
    symbols = np.empty((_NUM_DECOYS, LENGTHS[-1]), np.int64)
    for position in range(LENGTHS[-1]):
        states = symbols[:, position - 1] + 1 if position else 0
        symbols[:, position] = np.searchsorted(
            offset_cdf, states + rng.random(_NUM_DECOYS), side="right"
        ) % len(SYMBOLS)
    return b" ".join(map(bytes, np.frombuffer(SYMBOLS.encode(), np.uint8)[symbols]))


def _normalised_histogram(decoys: bytes, lengths: Sequence[int]) -> np.ndarray:
    data = np.frombuffer(decoys, np.uint8)
    starts = np.arange(_NUM_DECOYS) * (LENGTHS[-1] + 1)
    scored = (
        _Candidates.graded(data, starts, np.full(_NUM_DECOYS, length))
        for length in lengths
    )
    return (
        sum(candidates.histogram() for candidates in scored).reshape(_HISTOGRAM_SHAPE)
        / _NUM_DECOYS
    )


def _pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, tuple[int, int]]]:
    """Yield (row, kind, span) for every match of ``PATTERNS``, using Arrow to prefilter to the few matching rows."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            yield from (
                (row, kind, match.span())
                for match in matches
                if len(match[1]) >= min_length
            )


def _spans(
    texts: pa.Array, q_value_table: np.ndarray, false_discovery_rate: float
) -> list[list[dict]]:
    batch = TextBatch(texts)
    candidates = _Candidates.of(batch)
    text_starts = batch.characters_before(batch.bounds)
    starts = batch.characters_before(candidates.starts)
    ends = starts + candidates.lengths
    q_values = q_value_table[candidates.cells]
    encoding_names = list(ENCODINGS)
    needs_span = q_values <= false_discovery_rate
    spans: list[list[dict]] = [[] for _ in range(len(texts))]

    def add_span(row: int, kind: str, start: int, end: int) -> None:
        span = {
            "kind": kind,
            "start": start - text_starts[row],
            "end": end - text_starts[row],
        }
        contained = slice(
            np.searchsorted(starts, start), np.searchsorted(ends, end, side="right")
        )
        if contained.start < contained.stop:
            best = contained.start + q_values[contained].argmin()
            span |= {
                "encoding": encoding_names[candidates.cells[1][best]],
                "q_value": q_values[best] if q_values[best] <= 1 else None,
            }
            needs_span[contained] = False
        spans[row].append(span)

    for row, kind, match_span in _pattern_matches(texts):
        add_span(row, kind, *(text_starts[row] + match_span))
    for index in np.flatnonzero(needs_span):
        add_span(
            np.searchsorted(text_starts, starts[index], side="right") - 1,
            RANDOM,
            starts[index],
            ends[index],
        )
    return [sorted(row_spans, key=lambda span: span["start"]) for row_spans in spans]
