"""Statistical tests for whether the symbols of a string are uniformly and independently distributed."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, owners, concat_ranges

# Symbol groups for each encoding, ordered by ascending alphabet size.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "lower_letters": (ascii_lowercase,),
    "upper_letters": (ascii_uppercase,),
    "base32": (ascii_uppercase, "234567"),
    "lower_base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64_url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
    "mixed_base64": (ascii_uppercase, ascii_lowercase, digits + "+/-_"),
}
SYMBOLS = "".join(ENCODINGS["mixed_base64"])
TESTS = ("symbol_uniformity", "group_uniformity", "runs", "serial_correlation")

_ALPHABETS = ["".join(groups) for groups in ENCODINGS.values()]
# Maps (encoding, byte) to the byte's index in the alphabet, or -1 if absent.
_VALUES = np.array(
    [[alphabet.find(chr(byte)) for byte in range(256)] for alphabet in _ALPHABETS]
)
# Maps each byte to a bitmask of the encodings that contain it.
_MEMBERSHIP = (_VALUES >= 0).T @ (1 << np.arange(len(_ALPHABETS)))


def run_randomness_tests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``TESTS`` on substrings of the byte array ``data``, each made up of two or more ``SYMBOLS``.

    Returns each string's encoding (the index of the first ``ENCODINGS`` entry that contains all its
    symbols) and its row of p-values, one per test. A small p-value is evidence against randomness.
    """
    encoding_masks = np.bitwise_and.reduceat(
        _MEMBERSHIP[data[concat_ranges(starts, lengths)]],
        lengths_to_offsets(lengths)[:-1],
    )
    encodings = np.log2(encoding_masks & -encoding_masks).astype(int)
    p_values = np.empty((len(starts), len(TESTS)))
    for encoding, groups in enumerate(ENCODINGS.values()):
        if len(rows := np.flatnonzero(encodings == encoding)):
            values = _VALUES[encoding, data[concat_ranges(starts[rows], lengths[rows])]]
            p_values[rows] = _compute_p_values(
                values, lengths[rows], np.array([len(group) for group in groups])
            )
    return encodings, p_values


def combine_p_values(p_values: np.ndarray) -> np.ndarray:
    """Combine the p-values in each row using Fisher's method."""
    neg_log_sum = -np.log(np.maximum(p_values, 1e-300)).sum(axis=1)
    return np.exp(-neg_log_sum) * sum(
        neg_log_sum**power / math.factorial(power) for power in range(p_values.shape[1])
    )


def _compute_p_values(
    values: np.ndarray, lengths: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    alphabet_size = group_sizes.sum()
    string_ids = owners(lengths_to_offsets(lengths))
    symbol_groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    is_same_string = string_ids[1:] == string_ids[:-1]

    def compute_uniformity_p_values(
        categories: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            string_ids * len(probs) + categories, minlength=len(lengths) * len(probs)
        )
        expected = np.outer(lengths, probs)
        statistic = ((counts.reshape(expected.shape) - expected) ** 2 / expected).sum(
            axis=1
        )
        return _chi_squared_tail(statistic, len(probs) - 1)

    def compute_independence_p_values(scores: np.ndarray) -> np.ndarray:
        """Test lag-1 correlation. Products of independent standardised scores also have mean 0 and variance 1."""
        product_sums = np.bincount(
            string_ids[1:], scores[1:] * scores[:-1] * is_same_string, len(lengths)
        )
        return 2 * _normal_tail(np.abs(product_sums) / np.sqrt(lengths - 1))

    return np.column_stack(
        [
            compute_uniformity_p_values(
                values, np.full(alphabet_size, 1 / alphabet_size)
            ),
            compute_uniformity_p_values(
                symbol_groups[values], group_sizes / alphabet_size
            ),
            # Runs test: a negative product of adjacent signs ends a run within one half of the alphabet.
            compute_independence_p_values(
                np.where(values >= alphabet_size / 2, 1.0, -1.0)
            ),
            compute_independence_p_values(
                (values - (alphabet_size - 1) / 2)
                / math.sqrt((alphabet_size**2 - 1) / 12)
            ),
        ]
    )


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.array([math.erfc(value) for value in (z_scores / math.sqrt(2)).tolist()]) / 2
    )


def _chi_squared_tail(statistic: np.ndarray, degrees_of_freedom: int) -> np.ndarray:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    if not degrees_of_freedom:
        return np.ones(len(statistic))
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (np.cbrt(statistic / degrees_of_freedom) - 1 + variance) / math.sqrt(variance)
    )
