"""An FM-index over integer symbols, for finding many phrases in a text at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; each 0 ends a suffix and sorts by its position."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), np.int64(ends.sum()) + text)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:]
        after[ends] = 0
        key = rank * np.int64(n + int(text.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.r_[True, np.diff(key[order]) != 0]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        if fresh.all():
            return order
        width *= 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit vector a level, high bits first, zeros sorted before ones."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, ones, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the matching end."""
        begins, ends = np.zeros_like(ends), ends
        for bit, _, before, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            begins = np.where(one, zeros + before[begins], begins - before[begins])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - begins

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        out = np.zeros(len(at), np.int64)
        for bit, ones, before, zeros in self.levels:
            one = ones[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return out


class FMIndex:
    """Index of a text of symbols in which each 0 ends a passage; phrases never span a 0."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        order = suffix_order(text)
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        self.ranks = WaveletMatrix(text[order - 1], max(1, int(text.max(initial=0)).bit_length()))
        # Passage starts are sampled too, so that no walk crosses a 0.
        known = (order % sample == 0) | (text[order - 1] == 0)
        self.known, self.places, self.nth = known, order[known], np.cumsum(known) - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and text position of every occurrence of equally long phrases, one a row, by backward search."""
        rows = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.known), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[rows, column]
            low, high = self.first[symbol] + self.ranks.rank(symbol, low), self.first[symbol] + self.ranks.rank(symbol, high)
            rows, low, high = rows[high > low], low[high > low], high[high > low]
        found = high - low
        rows, low = np.repeat(rows, found), np.repeat(low, found)
        return rows, self.locate(low + np.arange(len(low)) - np.repeat(np.cumsum(found) - found, found))

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of places in suffix order, by walking back to the nearest sampled position."""
        out, open_, steps = np.zeros(len(at), np.int64), np.arange(len(at)), 0
        while len(open_):
            done = self.known[at]
            out[open_[done]] = self.places[self.nth[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbol = self.ranks.access(at)
            at = self.first[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return out
