"""Words and word windows of whole Arrow batches as NumPy arrays.

Texts are handled as UTF-8 bytes. A batch is cut into slices of bounded size, so
that a task's memory depends on its longest text and not on its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240229)
#: A fixed random odd number for each byte value.
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)

#: Byte is part of a word when words are separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Byte is part of a word when words are ASCII letters, digits and all other scripts.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, np.uint64)
        first = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        values = _BYTE_VALUES[self.data[within + np.repeat(self.starts, lengths)]]
        return mix(np.add.reduceat(values * powers(_BYTE_BASE, int(lengths.max()))[within], first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """The batches' rows in order, in tables whose texts have at most ``max_bytes`` bytes; a longer text stands alone."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        ends = np.cumsum(pc.fill_null(pc.binary_length(table[text]), 0).to_numpy())
        begin = 0
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield table.slice(begin, end - begin)
            begin = end


def split_words(texts: pa.ChunkedArray, is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of each text; a null text has none."""
    joined = pc.fill_null(texts, "").cast(pa.large_string()).combine_chunks()
    if isinstance(joined, pa.ChunkedArray):
        joined = pa.concat_arrays(joined.chunks) if joined.num_chunks else pa.array([], pa.large_string())
    _, bounds, body = joined.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(joined) + 1, joined.offset * 8) if len(joined) else np.zeros(1, np.int64)
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    for marks, edges in ((opens, bounds[:-1][bounds[:-1] < len(data)]), (closes, bounds[1:][bounds[1:] > 0] - 1)):
        marks[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of the ``width`` values from each position on, built by doubling; the last ``width - 1`` positions have none."""
    total, covered, block, size = None, 0, words, 1
    while True:
        if width & size:
            if total is None:
                total, covered = block, size
            else:
                n = len(words) - covered - size + 1
                total = total[: max(0, n)] * _power(size) + block[covered:][: max(0, n)]
                covered += size
        if covered == width:
            return mix(total)
        block = block[: max(0, len(block) - size)] * _power(size) + block[size:]
        size *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_WORD_BASE), n, 1 << 64))


def window_starts(words: Words, width: int) -> np.ndarray:
    """Positions of the words from which ``width`` words of the same text follow, themselves included."""
    ends = np.repeat(words.offsets[1:], words.counts)
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[: max(0, len(out) - step)], out[step:])
        size += step
    return out
