"""Passages of evaluation benchmarks inside documents, also when lightly edited."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import table_batch, text_slices
from meshlake.llm.shingles import Words, mix

# A passage leaks when a stretch of the document differs from it by at most a tenth of its words.
WORDS_PER_EDIT = 10
SEED_WORDS = 5
RECALL = 0.9999
SAMPLED = 3  # coordinates compared in one repetition
# Benchmark text held by each task at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32_000_000

_STRETCH = 3  # the embedding has three times the length of its input
_PAD = np.uint64(0)


def embed(words: np.ndarray, lengths: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Random-walk embeddings of word sequences (rows of hashes, padded with 0), one for each seed.

    The walk writes the word it stands on and then moves to the next with a probability of one half,
    decided by the word, the step and the seed. After an insertion, deletion or replacement two walks
    soon fall into step again, so an edit distance becomes a small number of differing coordinates.
    Result: rows x seeds x three times the longest length.
    """
    width = _STRETCH * int(lengths.max())
    padded = np.concatenate([words, np.full((len(words), width), _PAD)], axis=1)
    at = np.zeros((len(words), len(seeds)), np.int64)
    row = np.arange(len(words))[:, None]
    out = np.empty((len(words), len(seeds), width), np.uint64)
    for step in range(width):
        out[:, :, step] = now = padded[row, at]
        at += (mix(now ^ (seeds + np.uint64(step))) & np.uint64(1)).astype(np.int64)
    return out


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest number of word edits between ``item`` and any stretch of ``text``, and that stretch's
    first word: (edits, start)."""
    cost, start = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new_cost, new_start = np.empty_like(cost), np.empty_like(start)
        new_cost[0], new_start[0] = i, 0
        for j in range(1, len(text) + 1):
            new_cost[j], new_start[j] = min(
                (cost[j - 1] + (text[j - 1] != word), start[j - 1]), (cost[j] + 1, start[j]), (new_cost[j - 1] + 1, new_start[j - 1])
            )
        cost, start = new_cost, new_start
    best = int(np.lexsort((start, cost))[0])
    return int(cost[best]), int(start[best])


class PassageIndex:
    """Benchmark items prepared for the search: word hashes, seeds, embeddings and sampled coordinates."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = Words([t for _, t in items])
        hashes = words.hashes()
        held = [(i, hashes[a:b]) for (i, _), a, b in zip(items, words.offsets[:-1], words.offsets[1:]) if b > a]
        self.ids = [i for i, _ in held]
        self.words = [w for _, w in held]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.edits = self.lengths // WORDS_PER_EDIT
        if not held:
            return
        # With e edits some run of (n - e) / (e + 1) words stays whole, so looking only at windows
        # that share a run of that length, or of five words, with the item loses none.
        whole = -(-(self.lengths - self.edits) // (self.edits + 1))
        self.seed_sizes = np.minimum(whole, SEED_WORDS)
        self.seeds: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.marks: dict[int, np.ndarray] = {}
        for size in np.unique(self.seed_sizes):
            seeds = defaultdict(list)
            mine = np.flatnonzero(self.seed_sizes == size)
            of = Words([items_text for (_, items_text), n in zip(items, words.counts) if n])
            for k in mine:
                first = of.offsets[k] + np.arange(self.lengths[k] - size + 1)
                for at, h in enumerate(of.hash_runs(first, first + size - 1)):
                    seeds[int(h)].append((int(k), at))
            self.seeds[int(size)] = dict(seeds)
            self.marks[int(size)] = np.zeros(1 << 22, bool)
            self.marks[int(size)][np.fromiter(seeds, np.uint64) >> np.uint64(42)] = True
        self._calibrate()

    def _pad(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.full((len(rows), max(map(len, rows))), _PAD)
        for r, w in enumerate(rows):
            out[r, : len(w)] = w
        return out

    def _calibrate(self) -> None:
        """Choose the number of repetitions that reaches the recall on edited copies of the items."""
        rng = np.random.default_rng(11)
        trial = rng.integers(1, 1 << 62, 64).astype(np.uint64)
        picks = rng.random((len(trial), SAMPLED))
        some = rng.choice(len(self.words), min(64, len(self.words)), replace=False)
        edited = []
        for k in some:
            w = self.words[k].tolist()
            for _ in range(int(self.edits[k])):
                at, kind = int(rng.integers(len(w))), int(rng.integers(3))
                w[at : at + (kind > 0)] = [int(rng.integers(1 << 62))] * (kind < 2)
            edited.append(np.array(w[: self.lengths[k]], np.uint64))
        same = self._agree(embed(self._pad([self.words[k] for k in some]), self.lengths[some], trial),
                           embed(self._pad(edited), self.lengths[some], trial), self.lengths[some], picks)
        # The least similar of the trial copies decide, not the average.
        p = max(float(np.quantile(same.mean(axis=1), 0.05)), 1 / len(trial))
        repeats = min(math.ceil(math.log(1 - RECALL) / math.log(1 - min(p, 0.999))), 1_000)
        self.walks = rng.integers(1, 1 << 62, repeats).astype(np.uint64)
        self.picks = rng.random((repeats, SAMPLED))

    @staticmethod
    def _agree(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
        """Whether two embeddings agree in all sampled coordinates: rows x repetitions."""
        at = (picks[None] * _STRETCH * lengths[:, None, None]).astype(np.int64)
        return (np.take_along_axis(a, at, 2) == np.take_along_axis(b[:, :, : a.shape[2]], at, 2)).all(axis=2)

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """Leaks in ``texts``: (text number, item number, first word, edits), best first per pair."""
        if not self.ids:
            return []
        words = Words(texts)
        windows = set()
        for size, seeds in self.seeds.items():
            hashes, n = words.shingles(size)
            hits = np.flatnonzero(self.marks[size][hashes >> np.uint64(42)])
            text = np.searchsorted(np.cumsum(n), hits, side="right")
            within = hits - (np.cumsum(n) - n)[text]
            for t, at, h in zip(text.tolist(), within.tolist(), hashes[hits].tolist()):
                for item, offset in seeds.get(h, ()):
                    windows.add((t, item, max(0, at - offset)))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        ordered = sorted(windows)
        for some in (ordered[i : i + 64] for i in range(0, len(ordered), 64)):
            items = np.array([i for _, i, _ in some])
            lengths = self.lengths[items]
            begins = [int(words.offsets[t]) + at for t, _, at in some]
            ends = [int(words.offsets[t + 1]) for t, _, _ in some]
            rows = [self._hashes(words, b, min(b + n, e)) for b, e, n in zip(begins, ends, lengths)]
            a = embed(self._pad([self.words[i] for i in items]), lengths, self.walks)
            b = embed(self._pad(rows), lengths, self.walks)
            for k in np.flatnonzero(self._agree(a, b, lengths, self.picks).any(axis=1)):
                t, item, at = some[k]
                slack = int(self.edits[item])
                if np.array_equal(rows[k], self.words[item]):
                    edits, start = 0, at
                else:
                    low = max(int(words.offsets[t]), begins[k] - slack)
                    edits, start = edit_distance_within(self.words[item], self._hashes(words, low, min(begins[k] + int(lengths[k]) + slack, ends[k])))
                    start += low - int(words.offsets[t])
                if edits <= slack:
                    found[t, item] = min(found.get((t, item), (edits, start)), (edits, start))
        return [(t, item, start, edits) for (t, item), (edits, start) in sorted(found.items())]

    @staticmethod
    def _hashes(words: Words, first: int, stop: int) -> np.ndarray:
        every = np.arange(first, stop)
        return words.hash_runs(every, every)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[PassageIndex]:
    """The benchmark as indexes of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield PassageIndex([tuple(r) for r in rows])


_MATCH = pa.schema([(c, pa.int64()) for c in ("doc_id", "item_id", "first_word", "n_words", "edits")])


def _finder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches):
        index = shared.value
        for part, texts in text_slices(batches):
            if rows := index.search(texts):
                text, item, first, edits = zip(*rows)
                yield table_batch({
                    "doc_id": part.column("doc_id").take(pa.array(text)), "item_id": [index.ids[i] for i in item],
                    "first_word": list(first), "n_words": index.lengths[list(item)], "edits": list(edits),
                }, _MATCH)

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Takes doc_id and text of ``docs`` and item_id and text of ``benchmark`` and returns doc_id,
    item_id, first_word (where the passage begins, in words from 0), n_words (the item's) and edits
    (words inserted, deleted or replaced, at most one in ten). Words are compared without the case of
    A-Z. An item of fewer than ten words must occur as it is.

    Windows of an item's size that share a word run with it are embedded by random walks, compared in
    sampled coordinates over repeated walks, and what agrees in any repetition is confirmed by exact
    edit distance. Documents are never shuffled. Null and empty texts and items match nothing; a
    repeated row gives repeated matches.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [
        docs.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(index)), "doc_id long, item_id long, first_word long, n_words long, edits long")
        for index in _blocks(benchmark, block_bytes)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` (any columns, with a string column text) that contain no benchmark item."""

    def keeper(shared):
        def keep(batches):
            for part, texts in text_slices(batches):
                leaking = np.zeros(len(texts), bool)
                leaking[[t for t, *_ in shared.value.search(texts)]] = True
                yield part.filter(pa.array(~leaking))

        return keep

    for index in _blocks(benchmark, block_bytes):
        docs = docs.mapInArrow(keeper(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs
