"""How far two places of a word sequence agree, answered for many pairs at once.

Only the suffixes at sampled places are sorted.  The samples repeat every
``PERIOD`` words and form a difference cover: from any two places, both reach a
sample after the same few steps.  Those few words are compared one by one; the
rest is the least of the common prefixes between the two samples in sorted order.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo PERIOD occurs between two of these.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
_shared = lambda a, b: next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
#: Steps after which two places, by their remainders, are both sampled.
STEPS = np.array([[_shared(a, b) for b in range(PERIOD)] for a in range(PERIOD)])
SLOT = np.searchsorted(COVER, np.arange(PERIOD))


def ranked(order: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """The rank of each row in ``order``, equal rows having equal ranks."""
    new = np.zeros(len(order), bool)
    for column in columns:
        own = column[order]
        new[1:] |= own[1:] != own[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


class CommonPrefixes:
    """Index over ``words`` (integers); ``longest`` bounds the answers that matter."""

    def __init__(self, words: np.ndarray, longest: int):
        blocks = len(words) // PERIOD + 1
        self.text = np.zeros((blocks + 2) * PERIOD, np.int64)
        self.text[:len(words)] = np.unique(words, return_inverse=True)[1] + 1
        samples = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        columns = [self.text[samples + k] for k in range(PERIOD)]
        order = np.lexsort(columns[::-1])
        ranks, width = [ranked(order, columns)], 1
        while width * PERIOD < longest and ranks[-1][order[-1]] < len(samples) - 1:
            after = np.zeros(len(samples), np.int64)
            after[:-width * len(COVER)] = ranks[-1][width * len(COVER):] + 1
            both = ranks[-1] * (len(samples) + 1) + after
            order = np.argsort(both, kind="stable")
            ranks.append(ranked(order, [both]))
            width *= 2
        self.place = np.empty(len(samples), np.int64)
        self.place[order] = np.arange(len(samples))
        self.least = [self.neighbours(order, ranks, samples)]
        while 2 << len(self.least) - 1 < len(order):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def neighbours(self, order: np.ndarray, ranks: list[np.ndarray], samples: np.ndarray) -> np.ndarray:
        """Common prefix of each sampled suffix and the next in ``order``."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(ranks) - 1, -1, -1):
            rank, step = ranks[level], len(COVER) << level
            at = np.flatnonzero(np.maximum(a, b) < len(rank) - step)
            at = at[rank[a[at]] == rank[b[at]]]
            a[at] += step
            b[at] += step
        length = samples[a] - samples[order[:-1]]
        live = np.arange(len(a))
        for k in range(PERIOD):
            live = live[self.text[samples[a[live]] + k] == self.text[samples[b[live]] + k]]
            length[live] += 1
        return length.astype(np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from places ``a`` and ``b`` on (a != b); past the end it may count on."""
        steps, length, live = STEPS[a % PERIOD, b % PERIOD], np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(PERIOD):
            ready = steps[live] == k
            if ready.any():
                i = live[ready]
                x, y = (self.place[(p + k) // PERIOD * len(COVER) + SLOT[(p + k) % PERIOD]] for p in (a[i], b[i]))
                low, high = np.minimum(x, y), np.maximum(x, y)
                level = np.frexp((high - low).astype(np.float64))[1] - 1
                for n in np.unique(level).tolist():
                    own = level == n
                    length[i[own]] = k + np.minimum(self.least[n][low[own]], self.least[n][high[own] - (1 << n)])
                live = live[~ready]
            same = self.text[a[live] + k] == self.text[b[live] + k]
            length[live[~same]] = k
            live = live[same]
        return length
