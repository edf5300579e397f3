"""Words of texts and 64-bit hashes of words and word runs, computed for many texts at once.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z in lower case. A run of words is hashed as its words joined by single spaces: each
byte is replaced by a random 64-bit value and weighted by a power of an odd base, so the hash of any
run is a difference of two prefix sums. Equal runs have equal hashes in any task on any machine.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _prefix_sums(buffer: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[buffer] * _power_table(_BASE, len(buffer))[: len(buffer)], out=sums[1:])
    return sums


def hash_spans(buffer: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings from ``begin`` up to ``end`` in ``buffer``."""
    sums = _prefix_sums(buffer)
    return mix((sums[end] - sums[begin]) * _power_table(_INVERSE, len(sums))[begin])


class Words:
    """The words of several texts: ``counts`` per text, and hashes of runs of them.

    ``plain`` has each text's words joined by single spaces; without ``fold_case`` they stay as they are.
    """

    def __init__(self, texts: list[str | None], fold_case: bool = True):
        raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
        self.plain = plain = [b" ".join((t.lower() if fold_case else t).split()) for t in raw]
        self.counts = np.array([p.count(b" ") + 1 if p else 0 for p in plain], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.counts)))
        buffer = np.frombuffer(b" " + b" ".join(plain) + b" ", np.uint8)
        space = buffer == 32
        self._starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self._ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        self._prefix = _prefix_sums(buffer)

    def hash_runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the runs from word ``first`` to word ``last`` inclusive, counted over all texts."""
        s, e = self._starts[first], self._ends[last]
        return mix((self._prefix[e] - self._prefix[s]) * _power_table(_INVERSE, len(self._prefix))[s])

    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        every = np.arange(len(self._starts))
        return self.hash_runs(every, every)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, text by text, and how many each text has.

        A text with fewer words has its whole word sequence as its one run; one without words has none.
        """
        n = np.where(self.counts >= size, self.counts - size + 1, np.minimum(self.counts, 1))
        before = np.cumsum(n) - n
        first = np.arange(n.sum()) + np.repeat(self.offsets[:-1] - before, n)
        return self.hash_runs(first, first + np.repeat(np.minimum(self.counts, size) - 1, n)), n


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    hashes, n = Words(texts).shingles(size)
    ends = np.cumsum(n)
    return [np.unique(hashes[e - k : e]) for e, k in zip(ends, n)]
