"""Re-Pair grammar compression of token ids, with random access to any range of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendlake.llm.words import ranges

BUCKET_BITS = 20


@dataclass
class Grammar:
    """Token ids as symbols.

    Symbol ``terminals + i`` stands for the pair ``rules[i]``; ``lengths[i]`` is
    the number of ids it expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (inner := symbols >= self.terminals).any():
            at = np.flatnonzero(inner) + np.arange(inner.sum())
            pairs = self.rules[symbols[inner] - self.terminals]
            symbols = np.repeat(symbols, 1 + inner)
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only symbols that reach into them are expanded."""
        inner = self.symbols >= self.terminals
        sizes = np.ones(len(self.symbols), np.int64)
        sizes[inner] = self.lengths[self.symbols[inner] - self.terminals]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        before = int(ends[first] - sizes[first])
        symbols, sizes = self.symbols[first:last + 1], sizes[first:last + 1]
        used, at = np.unique(symbols, return_inverse=True) if len(symbols) < 1000 else self._all_symbols(symbols)
        flat = self._expand(used)
        lengths = np.ones(len(used), np.int64)
        lengths[used >= self.terminals] = self.lengths[used[used >= self.terminals] - self.terminals]
        begins = np.cumsum(lengths) - lengths
        return flat[ranges(begins[at], sizes)][start - before:stop - before]

    def _all_symbols(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(self.terminals + len(self.rules), dtype=np.uint32), symbols


def compress(ids: np.ndarray, terminals: int, min_count: int = 24, least_gain: float = 0.01) -> Grammar:
    """Replace every pair of neighbours found ``min_count`` times or more by a new symbol, again and again.

    It ends with the first round that removes a smaller share of the symbols than ``least_gain``.

    Pairs are counted over all ids.  Of pairs that share a counter only one is
    replaced in a round; the others get their turn in a later one.  Overlapping
    finds, as in a run of one id, are replaced from the left.
    """
    symbols = ids.astype(np.uint32)
    rules, lengths = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.uint32)]
    sizes = np.ones(terminals, np.uint32)
    gain = 1.0
    while gain > least_gain and len(symbols) > 1:
        buckets = symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)
        buckets ^= buckets >> np.uint32(15)
        buckets = ((buckets * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        at = np.flatnonzero((np.bincount(buckets, minlength=1 << BUCKET_BITS) >= min_count)[buckets])
        buckets = buckets[at]
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        chosen = np.zeros(1 << BUCKET_BITS, np.uint64)
        chosen[buckets] = pairs
        same = chosen[buckets] == pairs
        same &= (np.bincount(buckets[same], minlength=1 << BUCKET_BITS) >= min_count)[buckets]
        at, buckets = at[same], buckets[same]
        if not len(at):
            break
        place = np.arange(len(at))
        starts = np.concatenate([[True], np.diff(at) != 1])
        left = (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
        at, buckets = at[left], buckets[left]
        used = np.flatnonzero(np.bincount(buckets, minlength=1 << BUCKET_BITS))
        name = np.zeros(1 << BUCKET_BITS, np.uint32)
        name[used] = len(sizes) + np.arange(len(used))
        found = np.stack([chosen[used] >> np.uint64(32), chosen[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        rules.append(found)
        lengths.append(sizes[found[:, 0]] + sizes[found[:, 1]])
        sizes = np.concatenate([sizes, lengths[-1]])
        symbols[at] = name[buckets]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        gain = len(at) / len(symbols)
        symbols = symbols[keep]
    return Grammar(terminals, np.concatenate(rules), np.concatenate(lengths), symbols)
