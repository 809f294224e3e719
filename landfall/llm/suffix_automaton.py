"""A generalised suffix automaton that accepts every substring of a set of word sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985) and stored in flat arrays, at about 60 bytes per word.

    Words are integer IDs. Item ``i`` is matched by any ``window_sizes[i]`` consecutive words from it.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self._link = array("i", [-1])
        self._longest = array("i", [0])
        arcs: list[dict[int, int]] = [{}]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(arcs, state, word)
        self._first_arc = array("i", accumulate(map(len, arcs), initial=0))
        self._arc_words = array(
            "i", (word for outgoing in arcs for word in sorted(outgoing))
        )
        self._arc_targets = array(
            "i", (outgoing[word] for outgoing in arcs for word in sorted(outgoing))
        )
        self._mark_windows(items, window_sizes)

    def match(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest substring that ends there and occurs in an item."""
        first_arc = self._first_arc
        arc_words = self._arc_words
        state = length = _ROOT
        for word in words:
            while True:
                end = first_arc[state + 1]
                arc = bisect_left(arc_words, word, first_arc[state], end)
                if arc < end and arc_words[arc] == word:
                    state, length = self._arc_targets[arc], length + 1
                    break
                if state == _ROOT:
                    break
                state = self._link[state]
                length = self._longest[state]
            yield state, length

    def windows_met(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the size and ID of each window that is a suffix of the match. Look up IDs with ``items_of``."""
        window_id = self._first_window[state]
        while window_id >= 0:
            if self._window_size[window_id] <= length:
                yield self._window_size[window_id], window_id
            window_id = self._next_window[window_id]

    def items_of(self, window_id: int) -> Sequence[int]:
        return self._items[
            self._first_item[window_id] : self._first_item[window_id + 1]
        ]

    def _extend(self, arcs: list[dict[int, int]], last_state: int, word: int) -> int:
        if word in arcs[last_state]:
            return self._exact_target(arcs, last_state, word)
        new_state = self._add_state(arcs, {}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in arcs[state]:
            arcs[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(arcs, state, word)
        return new_state

    def _exact_target(self, arcs: list[dict[int, int]], state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = arcs[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            arcs, dict(arcs[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and arcs[state].get(word) == target:
            arcs[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self,
        arcs: list[dict[int, int]],
        outgoing: dict[int, int],
        suffix_link: int,
        max_length: int,
    ) -> int:
        arcs.append(outgoing)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(arcs) - 1

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        """Build a linked list of each state's windows, with its suffix link's list as the tail."""
        items_by_state: dict[int, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, (item, size) in enumerate(zip(items, window_sizes, strict=True)):
            state = _ROOT
            for prefix_length, word in enumerate(item, start=1):
                arc = bisect_left(
                    self._arc_words,
                    word,
                    self._first_arc[state],
                    self._first_arc[state + 1],
                )
                state = self._arc_targets[arc]
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if prefix_length >= size:
                    items_by_state[state][size].add(item_id)

        self._first_window = array("i", [-1]) * len(self._link)
        self._window_size, self._next_window, self._items = (
            array("i"),
            array("i"),
            array("i"),
        )
        self._first_item = array("i", [0])
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            head = self._first_window[self._link[state]]
            for size, item_ids in items_by_state.pop(state, {}).items():
                self._window_size.append(size)
                self._next_window.append(head)
                self._items.extend(item_ids)
                self._first_item.append(len(self._items))
                head = len(self._window_size) - 1
            self._first_window[state] = head
