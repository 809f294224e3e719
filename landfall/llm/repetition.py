"""Repetition quality rules, based on the fraction of a text covered by duplicate word n-grams and lines.

Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import GOLDEN_RATIO_64, share, totals
from landfall.llm.frames import text_column, vectorised_udf, with_struct_fields
from landfall.llm.texts import TextBatch, byte_class, duplicate_mask

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules. The defaults allow a short page to repeat its header as a footer."""

    min_words: int = 50
    repeated_words_percent: int = 50
    # Maps n to the maximum fraction of word characters in n-grams that occur more than once.
    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.4, 7: 0.35, 10: 0.3}
    )
    # Maximum fraction of word characters in lines that occur more than once.
    line_coverage: float = 0.4


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits | None = None, text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags, computed over each full text without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in repeated 3-grams, including the first occurrence
    - ``base_failed``: the text has too few words or too many repeated words
    - ``kept``: the base check passed and every coverage is less than or equal to its limit
    - ``line_coverage`` and one ``ngram_coverage_<n>`` per limit; overlaps count once

    A text with no words has zero for every metric and fails unless ``min_words`` is zero.
    """
    limits = limits or RepetitionLimits()
    if min(limits.ngram_coverage, default=1) < 1:
        raise ValueError("an n-gram has at least one word")
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    coverage_fields = "".join(
        f", ngram_coverage_{size} double" for size in sorted(limits.ngram_coverage)
    )
    schema = f"{count_fields}, base_failed boolean, kept boolean, line_coverage double{coverage_fields}"
    return with_struct_fields(
        docs,
        vectorised_udf(
            lambda texts: _compute_repetition_metrics(texts, limits), schema
        )(text_column(text_col)),
    )


def _compute_repetition_metrics(texts: pa.Array, limits: RepetitionLimits) -> dict:
    batch = TextBatch(texts)
    words, lines = batch.words(), batch.lines()
    word_lengths = batch.characters(words)
    word_chars = totals(word_lengths, words.bounds)
    line_chars = totals(
        word_lengths,
        np.searchsorted(words.starts, np.append(lines.starts, len(batch.data))),
    )
    line_hashes = batch.hashes(lines)
    repeated_line_chars = totals(
        line_chars * duplicate_mask(line_hashes, lines.owners, first_too=True),
        lines.bounds,
    )

    sizes = sorted({_BASE_WINDOW, *limits.ngram_coverage})
    repeat_masks = dict(
        zip(
            sizes,
            _words_in_repeated_ngrams(batch.hashes(words), words.owners, sizes),
            strict=True,
        )
    )
    n_repeat_words = totals(repeat_masks[_BASE_WINDOW], words.bounds)
    too_repetitive = 100 * n_repeat_words > limits.repeated_words_percent * words.counts
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": batch.count(_SYMBOLS),
        "n_dup_lines": totals(
            duplicate_mask(line_hashes, lines.owners) & (line_chars > 0), lines.bounds
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.counts < limits.min_words) | too_repetitive,
        "line_coverage": share(repeated_line_chars, word_chars),
    }
    keep_mask = ~metrics["base_failed"] & (
        metrics["line_coverage"] <= limits.line_coverage
    )
    for size, limit in limits.ngram_coverage.items():
        coverage = share(
            totals(word_lengths * repeat_masks[size], words.bounds), word_chars
        )
        metrics[f"ngram_coverage_{size}"] = coverage
        keep_mask &= coverage <= limit
    return metrics | {"kept": keep_mask}


def _words_in_repeated_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, sizes: list[int]
) -> Iterator[np.ndarray]:
    """Yield a mask of the words in n-grams repeated within their text, for each n in ``sizes`` (ascending).

    Uses a polynomial rolling hash over the word hashes, modulo 2**64. With prefix sums, hashing a
    window of any size costs one subtraction and one multiplication.
    """
    powers = np.full(len(hashes), GOLDEN_RATIO_64).cumprod()
    inverse_powers = np.full(
        len(hashes), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
    starts = np.arange(len(hashes))
    for size in sizes:
        starts = starts[starts + size <= len(hashes)]
        starts = starts[text_ids[starts] == text_ids[starts + size - 1]]
        ngram_hashes = (
            prefix_sums[starts + size] - prefix_sums[starts]
        ) * inverse_powers[starts]
        # Prune candidates for the next size: a longer n-gram can only repeat if its prefix does.
        starts = starts[duplicate_mask(ngram_hashes, text_ids[starts], first_too=True)]
        coverage_deltas = np.zeros(len(hashes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + size] -= 1
        yield coverage_deltas[:-1].cumsum(dtype=np.int32) > 0
