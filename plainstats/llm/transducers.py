"""Deterministic acyclic automata over word sequences whose states carry counts.

A state stands for the words on the path to it and carries how often a sequence
began with them: its weight is the sum over the range of sequences with that
prefix. States lie in levels by path length, each level sorted by the state
above and the word, so that two automata unite in one merge a level.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np

#: Per state: the state above it in the previous level, the word that leads here, and the count.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


class CountTransducer:
    """Counts of word sequences; words are non-zero 64-bit numbers."""

    def __init__(self, levels: list[Level]) -> None:
        self.levels = levels

    @classmethod
    def of_sequences(cls, words: np.ndarray) -> CountTransducer:
        """From one sequence a row, padded with zeros."""
        levels, above = [], np.zeros(len(words), np.int32)
        for column in words.T:
            rows = np.flatnonzero(column)
            levels.append((above[rows], column[rows], np.ones(len(rows), np.int64)))
            above = np.zeros(len(words), np.int32)
            above[rows] = np.arange(len(rows))
        return cls.union([cls(levels)])

    @classmethod
    def union(cls, parts: Sequence[CountTransducer]) -> CountTransducer:
        """One automaton with the counts of all parts added up."""
        levels: list[Level] = []
        moved = [np.zeros(len(part.levels[0][0]) or 1, np.int32) for part in parts]
        for level in zip(*(part.levels for part in parts)):
            above = np.concatenate([to[states] for to, (states, _, _) in zip(moved, level)])
            words, counts = (np.concatenate([part[k] for part in level]) for k in (1, 2))
            order = np.lexsort((words, above))
            above, words = above[order], words[order]
            is_new = np.ones(len(order), bool)
            is_new[1:] = (above[1:] != above[:-1]) | (words[1:] != words[:-1])
            first = np.flatnonzero(is_new)
            sums = np.add.reduceat(counts[order], first) if len(first) else counts
            levels.append((above[first], words[first], sums))
            states = np.empty(len(order), np.int32)
            states[order] = np.cumsum(is_new, dtype=np.int32) - 1
            moved = np.split(states, np.cumsum([len(part[0]) for part in level])[:-1])
        return cls(levels)

    def frequent(self, length: int, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of ``length`` words counted ``min_count`` times or more, and their counts."""
        above, words, counts = self.levels[length - 1]
        states = np.flatnonzero(counts >= min_count)
        columns, counts = [words[states]], counts[states]
        states = above[states]
        for above, words, _ in reversed(self.levels[: length - 1]):
            columns.append(words[states])
            states = above[states]
        return np.stack(columns[::-1], axis=1), counts

    def packed(self) -> bytes:
        return pickle.dumps(self.levels, protocol=pickle.HIGHEST_PROTOCOL)

    @classmethod
    def unpacked(cls, data: bytes) -> CountTransducer:
        return cls(pickle.loads(data))
