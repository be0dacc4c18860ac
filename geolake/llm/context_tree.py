"""A context tree over bytes: how likely each byte is after the bytes before it.

For the nearest ``NEAR`` bytes, a byte is predicted as eight binary decisions. Each has a
Krichevsky-Trofimov estimate in every context, and context-tree weighting mixes the estimates of all
lengths by how well each context explained the counts. A byte not held in a context gets that context's
remaining probability, shared out as in the next shorter context. There are at most 256**3 runs of
three bytes, so this part fits in every task.

Longer contexts, up to ``DEPTH`` bytes, refine that prediction one byte at a time (``refine``). What a context
needs for it are the runs that end in its nearest bytes, so the tree can be split by those.
"""

from __future__ import annotations

import numpy as np

from geolake.llm.words import mix

DEPTH = 6
NEAR = 2
#: Bits for the length of a run, above its bytes.
_TAG = 56
#: What a longer context takes away from the count of each byte seen in it.
_TAKEN = 0.75
#: Occurrences that the next shorter context's prediction is worth in a longer one.
_PRIOR = 10


class Lookup:
    """An open-addressing hash table from 64-bit keys, none of them 0, to numbers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        self.keys = np.zeros(1 << int(64 - self.bits), np.uint64)
        self.values = np.zeros(len(self.keys), np.float32)
        at = (mix(keys) >> self.bits).astype(np.int64)
        todo = np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[at[todo]] == 0]
            self.keys[at[free]] = keys[free]
            placed = self.keys[at[todo]] == keys[todo]
            self.values[at[todo[placed]]] = values[todo[placed]]
            todo = todo[~placed]
            at[todo] = (at[todo] + 1) % len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; NaN for a key that isn't in the table."""
        out = np.full(len(keys), np.nan, np.float32)
        at = (mix(keys) >> self.bits).astype(np.int64)
        todo = np.arange(len(keys))
        while len(todo):
            there = self.keys[at]
            hit = there == keys[todo]
            out[todo[hit]] = self.values[at[hit]]
            go_on = ~hit & (there != 0)
            todo, at = todo[go_on], (at[go_on] + 1) % len(self.keys)
        return out


def run_keys(runs: np.ndarray, length: int) -> np.ndarray:
    """Keys of the last ``length`` bytes of each packed run, told apart by length."""
    return runs & np.uint64((1 << 8 * length) - 1) | np.uint64((length + 1) << _TAG)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    x = x + 4
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _mixed_decisions(runs: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Log probability of each run's last byte in its context, as the product of its eight mixed decisions."""
    total = [np.zeros(len(r)) for r in runs]
    for level in range(8):
        nodes, of_run, zeros, ones = [], [], [], []
        for run, count in zip(runs, counts):
            symbol = run & np.uint64(255)
            node, own = np.unique((run >> np.uint64(8)) << np.uint64(8) | symbol >> np.uint64(8 - level), return_inverse=True)
            bit = (symbol >> np.uint64(7 - level) & np.uint64(1)).astype(bool)
            nodes.append(node)
            of_run.append((own, bit))
            zeros.append(np.bincount(own, np.where(bit, 0, count), len(node)))
            ones.append(np.bincount(own, np.where(bit, count, 0), len(node)))
        # A node's parent is the same decision after one byte less of context.
        parents = [None] + [np.searchsorted(nodes[d - 1], nodes[d] & np.uint64((1 << 8 * d) - 1)) for d in range(1, len(nodes))]
        stop = [np.ones(len(n)) for n in nodes]
        weighted = None
        for d in range(len(nodes) - 1, -1, -1):
            own = _log_kt(zeros[d], ones[d])
            if weighted is not None and len(weighted):
                below = parents[d + 1]
                sums = [np.bincount(below, x, len(own)) for x in (weighted, zeros[d + 1], ones[d + 1])]
                split = sums[0] + _log_kt(np.maximum(zeros[d] - sums[1], 0), np.maximum(ones[d] - sums[2], 0))
                both = np.logaddexp(own, split)
                stop[d] = np.exp(own - both)
                own = both - np.log(2)
            weighted = own
        done, left = np.zeros(1), np.ones(1)
        for d in range(len(nodes)):
            above = parents[d] if d else np.zeros(len(nodes[0]), np.int64)
            estimate = (ones[d] + 0.5) / (zeros[d] + ones[d] + 1)
            one = done[above] + left[above] * estimate
            own, bit = of_run[d]
            total[d] += np.log(np.where(bit, one[own], 1 - one[own]))
            done, left = done[above] + left[above] * stop[d] * estimate, left[above] * (1 - stop[d])
    return total


class ContextTree:
    """Log10 probabilities of bytes after their contexts."""

    def __init__(self, runs: list[np.ndarray], counts: list[np.ndarray], positions: int):
        """``runs[d]``: sorted packed runs of ``d + 1`` bytes, the last one predicted; a shorter end of a run is a run too."""
        mixed = _mixed_decisions(runs, counts)
        keys, values = [], []
        shorter, self.unseen = None, -float(np.log10(256))
        for d, (run, count, log_p) in enumerate(zip(runs, counts, mixed)):
            context, own = np.unique(run >> np.uint64(8), return_inverse=True)
            held, kinds = np.bincount(own, count, len(context)), np.bincount(own, minlength=len(context))
            if d == 0:
                seen = np.full(len(context), float(positions))
            else:
                at = np.minimum(np.searchsorted(runs[d - 1], context), len(runs[d - 1]) - 1)
                seen = np.where(runs[d - 1][at] == context, counts[d - 1][at], held)
            others = np.where(kinds == 256, 0, (np.maximum(seen - held, 0) + 0.5) / (np.maximum(seen, held) + 1))
            p = np.exp(log_p)
            p *= ((1 - others) / np.bincount(own, p, len(context)))[own]
            if d == 0:
                left = np.maximum(256.0 - kinds, 1)
                if len(others) and others[0]:
                    self.unseen = float(np.log10(others[0] / left[0]))
            else:
                known = np.bincount(own, shorter[np.searchsorted(runs[d - 1], run & np.uint64((1 << 8 * d) - 1))], len(context))
                left = np.maximum(1 - known, 1e-12)
                keys.append(run_keys(context, d) | np.uint64(1 << 63))
                values.append(np.log10(np.maximum(others, 1e-300) / left))
            keys.append(run_keys(run, d + 1))
            values.append(np.log10(p))
            shorter = p
        self.table = Lookup(np.concatenate(keys), np.concatenate(values)) if keys else Lookup(np.zeros(0, np.uint64), np.zeros(0))
        self.depth = len(runs) - 1

    def score(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each packed run of ``depth + 1`` bytes, given those before it."""
        out, todo = np.zeros(len(runs)), np.arange(len(runs))
        for d in range(self.depth, -1, -1):
            found = self.table.find(run_keys(runs[todo], d + 1))
            hit = ~np.isnan(found)
            out[todo[hit]] += found[hit]
            todo = todo[~hit]
            if d:
                out[todo] += np.nan_to_num(self.table.find(run_keys(runs[todo] >> np.uint64(8), d) | np.uint64(1 << 63)))
        out[todo] += self.unseen
        return out


def refine(runs: np.ndarray, counts: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """Log10 probability of each run's last byte in its context of ``DEPTH`` bytes, from ``log_p`` in that of ``NEAR`` bytes.

    ``runs`` are different packed runs of ``DEPTH + 1`` bytes, among them all counted ones whose last
    ``NEAR + 1`` context bytes occur here; a run may have no count. Each context takes a part of every count away and shares
    it out, with ``_PRIOR`` more, as the next shorter context predicts. So contexts seen often decide by themselves.
    """
    p = 10.0**log_p
    for length in range(NEAR + 1, DEPTH + 1):
        run, own = np.unique(runs & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
        n = np.bincount(own, counts, len(run))
        context, of = np.unique(run >> np.uint64(8), return_inverse=True)
        seen, kinds = np.bincount(of, n, len(context))[of], np.bincount(of, n > 0, len(context))[of]
        kept = np.maximum(n - _TAKEN, 0) / (seen + _PRIOR)
        shared = (_TAKEN * kinds + _PRIOR) / (seen + _PRIOR)
        p = kept[own] + shared[own] * p
    return np.log10(p)
