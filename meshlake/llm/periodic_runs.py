"""Stretches of words that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words with a smallest period q (words q apart are equal) that its neighbours do not
extend. Runs are found among suffixes: suffixes that share a long beginning are united first, so classes of
word positions grow as the shared length falls. When two positions become neighbours in a class and lie no
further apart than the length they share, the words between them repeat, and their distance is a run's period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import table_batch, text_slices
from meshlake.llm.encoder import ragged_places
from meshlake.llm.shingles import Words

# A run has at least so many words and periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4


def shared_beginnings(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order (by their first places), and the length that each shares with the next.

    The last symbols of two suffixes that reach the end must not make one the beginning of the other.
    """
    size = len(symbols)
    levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max(initial=-1) < size - 1:
        rank, step = levels[-1].astype(np.int64), 1 << (len(levels) - 1)
        after = np.concatenate((rank[step:] + 1, np.zeros(min(step, size), np.int64)))
        levels.append(np.unique(rank * (size + 1) + after, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(levels[-1])
    left, right, shared = order[:-1], order[1:], np.zeros(max(size - 1, 0), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = left + shared, right + shared
        inside = np.maximum(i, j) < size
        same = inside & (levels[k][np.where(inside, i, 0)] == levels[k][np.where(inside, j, 0)])
        shared += same << k
    return order, shared


def _may_repeat(words: np.ndarray, owner: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint stretches of ``words`` (begins, ends) that hold every run whole, with the word after it.

    All but the last period of a run are words that come again within a period, so only stretches of such
    words matter, with distances that are small against the stretch.
    """
    key = owner * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    distance = np.zeros(len(words), np.int64)
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    distance[order[again]] = order[again + 1] - order[again]
    alive, times = distance > 0, least_periods - 1
    least = min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1))
    for _ in range(8):  # more turns would only narrow the stretches further
        edges = np.flatnonzero(np.diff(np.concatenate(([False], alive, [False])).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        size = ends - begins
        at = ragged_places(begins, size)
        keep = (times * distance[at] <= np.repeat(size, size)) & np.repeat(size >= least, size)
        if keep.all():
            break
        alive[at[~keep]] = False
    last = np.searchsorted(owner, owner[begins], side="right")
    ends = np.minimum(ends + (ends - begins) // times + 1, last)
    # Join stretches that touch or overlap within a text.
    if len(begins):
        reach = np.maximum.accumulate(ends)
        fresh = np.concatenate(([True], (begins[1:] > reach[:-1]) | (owner[begins[1:]] != owner[begins[:-1]])))
        begins, ends = begins[fresh], np.maximum.reduceat(ends, np.flatnonzero(fresh))
    return begins, ends


def find_runs(words: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of at least ``least_words`` words and ``least_periods`` periods.

    ``words`` are numbers of words, text after text, and ``owner`` their texts in ascending order. Returns rows
    of (first place in ``words``, length, period), ordered by place and period.
    """
    begins, ends = _may_repeat(words, owner, least_words, least_periods)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    # The stretches one after the other, each with a symbol of its own behind it.
    size = ends - begins + 1
    place = ragged_places(begins, size)
    closing = np.cumsum(size) - 1
    symbols = words[np.minimum(place, len(words) - 1)].astype(np.int64)
    symbols[closing] = int(words.max()) + 1 + np.arange(len(closing))
    order, shared = shared_beginnings(symbols)
    least = min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1))
    wanted = np.flatnonzero(shared >= least)
    wanted = wanted[np.argsort(-shared[wanted], kind="stable")]

    head: dict[int, int] = {}  # towards the position that stands for a class
    members: dict[int, list[int]] = {}  # its positions in ascending order

    def stands_for(x: int) -> int:
        top = x
        while head.get(top, top) != top:
            top = head[top]
        while head.get(x, x) != top:
            head[x], x = top, head.get(x, x)
        return top

    runs: dict[tuple[int, int], int] = {}  # (period, end): first position
    for x, y, common in zip(order[wanted].tolist(), order[wanted + 1].tolist(), shared[wanted].tolist()):
        x, y = stands_for(x), stands_for(y)
        few, many = members.pop(x, None) or [x], members.pop(y, None) or [y]
        if len(few) > len(many):
            x, y, few, many = y, x, many, few
        head[x] = y
        members[y] = many
        within = common // (least_periods - 1)
        for at in few:
            insort(many, at)
        joined = set(few)
        for at in few:
            k = bisect_left(many, at)
            for neighbour in (*many[max(k - 1, 0) : k], *many[k + 1 : k + 2]):
                period = abs(at - neighbour)
                # Positions that were in one class before share more, and met then.
                if period <= within and common + period >= least_words and neighbour not in joined:
                    low = min(at, neighbour)
                    run = period, low + period + common
                    runs[run] = min(runs.get(run, low), low)
    if not runs:
        return np.zeros((0, 3), np.int64)
    found = np.array([(place[first], end - first, period) for (period, end), first in runs.items()], np.int64)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _find(batches: Iterator[pa.RecordBatch], least_words: int, least_periods: int) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        words = Words(texts, fold_case=False)
        numbers = np.unique(words.hashes(), return_inverse=True)[1]
        runs = find_runs(numbers, np.repeat(np.arange(len(texts)), words.counts), least_words, least_periods)
        text = np.searchsorted(words.offsets, runs[:, 0], side="right") - 1
        edges = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges)[:-1] == 0
        collapsed = list(words.plain)
        for t in np.unique(text).tolist():
            mine = kept[words.offsets[t] : words.offsets[t + 1]].tolist()
            collapsed[t] = b" ".join(compress(collapsed[t].split(b" "), mine))
        columns = [pa.array(c) for c in (runs[:, 0] - words.offsets[text], runs[:, 1], runs[:, 2])]
        ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts))))).astype(np.int32)
        yield table_batch({
            "doc_id": part.column("doc_id"), "runs": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(_RUN))),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
        }, _FOUND)


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The periodic runs of every whole text of ``docs`` (doc_id, text), and the text with each run cut to one period.

    Words are runs of characters other than white space of ASCII, and case matters. Returns one row per input
    row: doc_id, runs (start in words from 0, length and period, in order of start and period) and collapsed (the
    words that are left, joined by single spaces). A word goes if any run holds it behind the run's first period.
    Null, empty and blank texts have no runs and an empty collapsed text. Repeated rows are treated alike.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(
        lambda batches: _find(batches, least_words, least_periods),
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_report(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, the longest one (of several, the first and then that of the
    smallest period), its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"), F.expr("longest.n * 1000 div -longest.p").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
