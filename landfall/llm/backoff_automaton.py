"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. Its arcs are the words observed after that history, weighted
by their smoothed log-probabilities. Any other word follows the failure arc to the history that is one
word shorter and incurs the backoff weight. Only the part reachable from a block of texts is built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    unique_with_inverse,
    stable_argsort,
)

# Hash of the end-of-text token. As a history, it marks the start of the next text.
END = np.uint64(0)

_ROOT = 0
# Word ID of END in a block's vocabulary. It is 0 because END is always the first token.
_END_WORD = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. Each order is interpolated with the next lower one; unigrams use additive smoothing.

        P(w | h) = trust(h) * c(h w) / c(h) + (1 - trust(h)) * P(w | h without its first word)
        trust(h) = max_trust * c(h) / (c(h) + half_trust_count)
        P(w)     = (c(w) + added_count) / (N + added_count * (V + 1))

    ``trust(h)`` is the interpolation weight. The probabilities depend only on counts and sum to 1
    over the V training words plus one unknown word.
    """

    order: int = 3
    max_trust: float = 0.6
    half_trust_count: float = 50.0
    added_count: float = 0.1

    def __post_init__(self):
        if (
            self.order < 1
            or not 0 <= self.max_trust < 1
            or min(self.half_trust_count, self.added_count) <= 0
        ):
            raise ValueError(
                "the order and both counts must be positive, and max_trust from 0 to below 1"
            )


class Ngrams:
    """The distinct n-grams of a token stream, with IDs assigned by order, then history, then last word.

    ID 0 is the empty n-gram. Each n-gram has a ``history`` (all but its last word), a last ``word``,
    a ``suffix`` (all but its first word), a ``count`` over the training tokens, and a ``key``:
    a hash that is stable across blocks and odd only for unigrams.
    """

    def __init__(self, tokens: np.ndarray, is_training: np.ndarray, order: int):
        """``tokens`` holds token hashes: a leading ``END``, then each text's words followed by ``END``."""
        self.stream, vocabulary = pd.factorize(tokens)
        self.n_words = len(vocabulary)
        root_ids = np.zeros(self.n_words + 1, np.int32)
        self.history, self.suffix, self.word = (
            root_ids,
            root_ids,
            np.arange(-1, self.n_words, dtype=np.int32),
        )
        self.key = np.append(np.uint64(0), vocabulary | 1)
        self.count = np.bincount(
            self.stream[is_training] + 1, minlength=self.n_words + 1
        )
        self.count[_ROOT] = np.count_nonzero(is_training)
        self.orders = [slice(1, self.n_words + 1)]

        positions = np.arange(len(tokens))
        ngram_ids = self.stream.astype(np.int32) + 1
        for n in range(2, order + 1):
            # A history must not cross a text boundary.
            positions = (
                positions[:-1] + 1
                if n == 2
                else positions[self.stream[positions] != _END_WORD] + 1
            )
            ngram_ids[positions] = self._add_order(positions, ngram_ids, is_training)

    def _add_order(
        self,
        positions: np.ndarray,
        lower_order_ids: np.ndarray,
        is_training: np.ndarray,
    ) -> np.ndarray:
        """Assign IDs to the n-grams ending at ``positions``, given the (n-1)-gram ending at each position."""
        codes = (
            lower_order_ids[positions - 1].astype(np.int64) * self.n_words
            + self.stream[positions]
        )
        codes, inverse = unique_with_inverse(codes)
        history, word = (
            part.astype(np.int32) for part in np.divmod(codes, self.n_words)
        )
        suffix = np.empty(len(codes), np.int32)
        suffix[inverse] = lower_order_ids[positions]
        first_id = len(self.key)
        self.orders.append(slice(first_id, first_id + len(codes)))
        self.key = np.append(
            self.key,
            mix64(self.key[history] * GOLDEN_RATIO_64 + self.key[word + 1]) << 1,
        )
        self.count = np.append(
            self.count,
            np.bincount(inverse[is_training[positions]], minlength=len(codes)),
        )
        self.history, self.word = np.append(self.history, history), np.append(
            self.word, word
        )
        self.suffix = np.append(self.suffix, suffix)
        return inverse + first_id


class BackoffAutomaton:
    def __init__(
        self, ngrams: Ngrams, counts: np.ndarray, vocab_size: int, smoothing: Smoothing
    ):
        """Build the automaton for ``ngrams``. ``counts`` and ``vocab_size`` cover the full training corpus."""
        self._n_words = ngrams.n_words
        self._order = smoothing.order
        interp_weight = (
            smoothing.max_trust * counts / (counts + smoothing.half_trust_count)
        )
        normalizer = counts[_ROOT] + smoothing.added_count * (vocab_size + 1)
        probs = (counts + smoothing.added_count) / normalizer
        for order in ngrams.orders[1:]:
            history = ngrams.history[order]
            p_lower = probs[ngrams.suffix[order]]
            probs[order] = p_lower + interp_weight[history] * (
                counts[order] / np.maximum(counts[history], 1) - p_lower
            )

        self._failure_target = ngrams.suffix
        self._failure_weight = np.log10(1 - interp_weight)
        # A word with no arc from the root is scored as out-of-vocabulary.
        self._failure_weight[_ROOT] = np.log10(smoothing.added_count / normalizer)
        self.unigram_weight = np.log10(probs[ngrams.orders[0]])

        seen = np.flatnonzero(counts[1:]) + 1
        target = np.where(
            seen >= ngrams.orders[-1].start, ngrams.suffix[seen], seen
        ).astype(np.int32)
        target[ngrams.word[seen] == _END_WORD] = (
            _END_WORD + 1 if smoothing.order > 1 else _ROOT
        )
        self._arc_target = target
        self._arc_weight = np.log10(probs[seen])
        # Already sorted, since n-gram IDs follow label order. The sentinel keeps binary searches in bounds.
        self._arc_label = np.append(
            self._label(ngrams.history[seen], ngrams.word[seen]), np.iinfo(np.int64).max
        )

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in ``stream`` in a single left-to-right pass.

        The stream is split into fixed-size lanes that advance in lockstep. A state depends only on the
        last ``order - 1`` words, so each lane starts that many words early to reach the correct state.
        """
        warmup = self._order - 1
        n_lanes = -(-len(stream) // _LANE_TOKENS)
        padded = np.pad(
            stream,
            (warmup, n_lanes * _LANE_TOKENS - len(stream)),
            constant_values=_END_WORD,
        )
        states = np.full(n_lanes, _ROOT)
        weights = [
            self._advance(states, padded[step::_LANE_TOKENS][:n_lanes])
            for step in range(warmup + _LANE_TOKENS)
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(stream)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each lane by one word, updating ``states`` in place, and return each lane's total arc weight."""
        weights = np.zeros(len(states))
        pending_lanes = np.arange(len(states))
        while len(pending_lanes):
            labels = self._label(states[pending_lanes], words[pending_lanes])
            # Sort the lookups for better CPU cache locality.
            sort_order = stable_argsort(labels)
            pending_lanes = pending_lanes[sort_order]
            labels = labels[sort_order]
            arcs = np.searchsorted(self._arc_label, labels)
            has_arc = self._arc_label[arcs] == labels
            matched_lanes = pending_lanes[has_arc]
            arcs = arcs[has_arc]
            weights[matched_lanes] += self._arc_weight[arcs]
            states[matched_lanes] = self._arc_target[arcs]

            backoff_lanes = pending_lanes[~has_arc]
            previous_states = states[backoff_lanes]
            weights[backoff_lanes] += self._failure_weight[previous_states]
            states[backoff_lanes] = self._failure_target[previous_states]
            pending_lanes = backoff_lanes[previous_states != _ROOT]
        return weights

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_words + words
