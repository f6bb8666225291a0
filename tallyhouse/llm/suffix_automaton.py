"""A generalised suffix automaton over the words of benchmark items, stored in flat arrays.

The automaton accepts every contiguous word sequence of every item. While scanning a text, it
tracks the longest match ending at each word, at constant cost per word for any number of items.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.words import counts_to_offsets

ROOT, NONE = 0, -1
NO_MATCH = np.iinfo(np.int32).max


class SuffixAutomaton:
    """Finds the windows of ``items`` in a stream of word ids less than ``vocabulary``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Out-of-vocabulary words in a text must be mapped to the id ``vocabulary``.
    """

    def __init__(self, items: Sequence[Sequence[int]], vocabulary: int, window: int):
        arcs, links, lengths = _build_automaton(items)
        self._window = window
        self._link = np.array(links, np.int32)
        self._length = np.array(lengths, np.int32)
        self._first_arc = counts_to_offsets([len(state_arcs) for state_arcs in arcs])
        sorted_arcs = (arc for state_arcs in arcs for arc in sorted(state_arcs.items()))
        self._arc_word, self._arc_target = np.fromiter(
            sorted_arcs, (np.int32, 2)
        ).T.copy()

        self._radix = vocabulary + 1
        bigrams = [self._pairs(np.array(item, np.int64)) for item in items]
        self._known_pairs = np.unique(np.concatenate([*bigrams, [self._radix**2]]))
        self._shortest_from = np.full(self._radix, NO_MATCH, np.int32)
        window_ends = []
        for item_id, item in enumerate(items):
            size = min(window, len(item))
            for pos, (state, _) in enumerate(self._walk(item)):
                if pos + 1 >= size:
                    while lengths[links[state]] >= size:
                        state = links[state]
                    window_ends.append((state, size, item_id))
            np.minimum.at(self._shortest_from, list(item[: len(item) - size + 1]), size)

        # Index the windows by state, and find each state's nearest suffix state with a window.
        entries = np.unique(np.array(window_ends, np.int32).reshape(-1, 3), axis=0)
        starts = np.flatnonzero(
            np.diff(entries[:, :2], axis=0, prepend=NONE).any(axis=1)
        )
        states, self._window_size = entries[starts, :2].T.copy()
        self._first_item = np.append(starts, len(entries))
        self._item = entries[:, 2].copy()
        self._first_window = np.searchsorted(states, np.arange(len(links) + 1))
        self._nearest = np.full(len(links), NONE, np.int32)
        self._nearest[states] = states
        for state in np.argsort(self._length)[1:].tolist():
            if self._nearest[state] == NONE:
                self._nearest[state] = self._nearest[links[state]]

    def candidate_runs(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the ranges of ``words`` that may contain a match. Texts start at ``offsets``.

        A match cannot span a bigram that occurs in no item. The texts are split at those bigrams,
        and most of the resulting runs are too short to contain a window.
        """
        in_vocab = words < self._radix - 1
        bigram_starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        bigrams = self._pairs(words.astype(np.int64))[bigram_starts]
        is_break = np.ones(len(words) + 1, bool)
        is_break[bigram_starts + 1] = (
            self._known_pairs[np.searchsorted(self._known_pairs, bigrams)] != bigrams
        )
        is_break[offsets] = True
        breaks = np.flatnonzero(is_break)
        run_ends = np.repeat(breaks[1:], np.diff(breaks))
        candidates = np.flatnonzero(
            run_ends - np.arange(len(words)) >= self._shortest_from[words]
        )
        stops, first_indices = np.unique(run_ends[candidates], return_index=True)
        return zip(candidates[first_indices].tolist(), stops.tolist(), strict=True)

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, stop, window id and overlap length of every window occurrence.

        The length is that of the longest overlap ending with the window. An overlap is a word
        sequence from a single item that is at least one window long, or an entire shorter item.
        """
        link, nearest, offsets, sizes = map(
            memoryview,
            (self._link, self._nearest, self._first_window, self._window_size),
        )
        for stop, (state, match_length) in enumerate(self._walk(words), start=1):
            while (state := nearest[state]) != NONE:
                for window in range(offsets[state], offsets[state + 1]):
                    if (size := sizes[window]) <= match_length:
                        overlap_length = (
                            match_length if match_length >= self._window else size
                        )
                        yield stop - size, stop, window, overlap_length
                state = link[state]

    def items_with(self, window: int) -> list[int]:
        """Return the indices of the items that contain the window with the given id."""
        return self._item[
            self._first_item[window] : self._first_item[window + 1]
        ].tolist()

    def _walk(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest match after each word."""
        link, length, offsets, labels, targets = map(
            memoryview,
            (
                self._link,
                self._length,
                self._first_arc,
                self._arc_word,
                self._arc_target,
            ),
        )
        state, match_length = ROOT, 0
        for word in words:
            while True:
                arc = bisect_left(labels, word, offsets[state], offsets[state + 1])
                if arc < offsets[state + 1] and labels[arc] == word:
                    state = targets[arc]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            yield state, match_length

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * self._radix + words[1:]


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Run the online construction and return each state's arcs, suffix link and maximum length."""
    arcs, links, lengths = [{}], [NONE], [0]

    def add_state(state_arcs: dict[int, int], link: int, length: int) -> int:
        arcs.append(state_arcs)
        links.append(link)
        lengths.append(length)
        return len(arcs) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return an arc's target, cloning it first if it also represents longer sequences."""
        target = arcs[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(arcs[target]), links[target], lengths[state] + 1
        )
        while state != NONE and arcs[state][word] == target:
            arcs[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = ROOT
        for word in item:
            if word in arcs[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, ROOT, lengths[last] + 1)
            while state != NONE and word not in arcs[state]:
                arcs[state][word] = last
                state = links[state]
            if state != NONE:
                links[last] = get_or_clone_target(state, word)
    return arcs, links, lengths
