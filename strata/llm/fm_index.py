"""A compressed full-text index over sequences of words, in NumPy.

The Burrows-Wheeler transform of all sequences is kept as a wavelet tree of
packed bits, from which occurrences are counted word by word, backwards.
Queries run side by side: one step serves every sequence that is still matched.
"""

from __future__ import annotations

import numpy as np

ONE, LOW6 = np.uint64(1), np.uint64(63)


class PackedBits:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        rest = self.words[block] & ((ONE << (at.astype(np.uint64) & LOW6)) - ONE)
        return self.before[block] + np.bitwise_count(rest)


class WaveletTree:
    """How often a symbol occurs before a position, one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels, self.shifts = [], range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        for shift in self.shifts:
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((PackedBits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, (bits, zeros) in zip(self.shifts, self.levels, strict=True):
            up = (symbol >> shift) & 1 == 1
            both = bits.ones(np.concatenate([start, at]))
            a, b = both[:len(at)], both[len(at):]
            start, at = np.where(up, zeros + a, start - a), np.where(up, zeros + b, at - b)
        return at - start


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Positions by the order of the suffixes there, which differ within ``longest``."""
    rank, width = symbols, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-width or None] = rank[width:] + 1 if width < len(rank) else 0
        both = rank * (len(rank) + int(symbols.max()) + 3) + after
        order = np.argsort(both, kind="stable")
        width *= 2
        if width > longest:
            return order
        ranked = np.cumsum(np.concatenate([[0], both[order][1:] != both[order][:-1]]))
        rank = np.empty(len(rank), np.int64)
        rank[order] = ranked


class WordIndex:
    """Index over sequences of words, each of which stands for some copies.

    ``words`` holds 64-bit word hashes, sequence after sequence; ``starts``
    where each sequence starts, and the end of the last.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, copies: np.ndarray):
        n, lengths = len(starts) - 1, np.diff(starts)
        self.starts, self.lengths = starts, lengths
        vocabulary, self.words = np.unique(words, return_inverse=True)
        self.words = self.words.astype(np.int64) + 1
        places = np.arange(len(words)) + np.repeat(np.arange(n), lengths)  # each sequence is closed by an end of its own
        text, ends = np.zeros(len(words) + n, np.int64), starts[1:] + np.arange(n)
        text[places], text[ends] = self.words + n - 1, np.arange(n)
        order = suffix_order(text, int(lengths.max()) + 1)
        text[ends], text[places] = 0, self.words
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(vocabulary) + 1))])
        self.tree = WaveletTree(text[order - 1], len(vocabulary) + 1)
        owner = np.repeat(np.arange(n), lengths + 1)
        self.weight = np.concatenate([[0], np.cumsum(copies[owner][order])])
        self.size = len(text)

    def repeated_windows(self, window: int) -> np.ndarray:
        """For each word, whether the ``window`` words from it on, all of one
        sequence, occur more than once, copies included.

        Each sequence is matched from its end.  While the match occurs again it
        grows by the word before it; when that fails at a word, the next
        window that could still occur again ends ``window`` words after it.
        """
        found = np.zeros(len(self.words), bool)
        live = np.flatnonzero(self.lengths >= window)
        base, end = self.starts[live], self.lengths[live].copy()
        at, low, high = end - 1, np.zeros(len(live), np.int64), np.full(len(live), self.size)
        while len(base):
            word = self.words[base + at]
            both = self.tree.count(np.concatenate([word, word]), np.concatenate([low, high]))
            low, high = self.first[word] + both[:len(word)], self.first[word] + both[len(word):]
            again = self.weight[high] - self.weight[low] > 1
            found[(base + at)[again & (end - at >= window)]] = True
            end = np.where(again, end, np.minimum(at + window, end - 1))
            at = np.where(again, at, end) - 1
            low, high = np.where(again, low, 0), np.where(again, high, self.size)
            more = (at >= 0) & (end >= window)
            if not more.all():
                base, end, at, low, high = base[more], end[more], at[more], low[more], high[more]
        return found
