"""Scores of texts under word statistics of a corpus.

Two models are learned from the training documents. The base is a one-word model on exact counts. The
other is a two-word model whose quantised counts lie in a Bloom filter: an n-gram that occurs c times is
entered once for each level from 0 to log2(c), so its count is read back by probing one level after the
other until one is missing. The filter holds every n-gram and grows with their number. It is cut into
segments by key: every worker holds a small filter whole, and n-grams are sent to the segments of a large one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import merge_counts, ragged, table_batch, text_slices
from meshlake.llm.shingles import Words, mix
from meshlake.plans.storage import scratch_path

# Up to this size every worker holds the whole filter, handed out in blocks of at most BLOCK_BYTES (or one
# segment). Texts get the same scores either way.
FILTER_BYTES = 256 << 20
BLOCK_BYTES = 32 << 20
BITS_PER_ENTRY = 8
PROBES = 4
# Words whose exact counts every worker holds; counts of the others are joined.
FREQUENT_WORDS = 1 << 19
# Share of the two-word estimate in a probability; the one-word estimate has the rest.
PAIR_SHARE = 0.15

END = np.uint64(0x5EED0E2D)
_PAIR = np.uint64(0xA24BAED4963EE407)
# Distinct n-grams that a task gathers before it hands them on.
_HELD = 1_500_000


def _token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (the words of each text and an end), and the number of each text's tokens."""
    words = Words(texts)
    n = words.counts + 1
    tokens = np.full(n.sum(), END)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(n) - 1] = False
    tokens[inside] = words.hashes()
    return tokens, n


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; the first token of a text follows an end."""
    before = np.concatenate(([END], tokens[:-1]))
    return mix(before * _PAIR ^ tokens)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1] - 1


def _places(keys: np.ndarray, level: int, probe: int, segment_bits: np.ndarray | int) -> np.ndarray:
    """Bit numbers inside a key's segment for one probe of one level."""
    h = mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF))
    step = (h >> np.uint64(33)) | np.uint64(1)
    return ((h + np.uint64(probe) * step) & (np.asarray(segment_bits, np.uint64) - np.uint64(1))).astype(np.int64)


def _segment_bytes(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """The filled filter segment of n-gram keys with their highest levels."""
    wanted = BITS_PER_ENTRY * int((levels + 1).sum())
    bits = np.zeros(1 << max(math.ceil(math.log2(max(wanted, 1))), 6), bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        there = keys[levels >= level]
        for probe in range(PROBES):
            bits[_places(there, level, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


class CountFilter:
    """Some filled segments of the Bloom filter."""

    def __init__(self, segments: list[bytes]):
        sizes = np.array([len(s) for s in segments], np.int64)
        self._bits = np.frombuffer(b"".join(segments), np.uint8)
        self._begins, self._sizes = 8 * (np.cumsum(sizes) - sizes), 8 * sizes

    def found(self, keys: np.ndarray, segment: np.ndarray | int) -> np.ndarray:
        """How many levels of each n-gram key were entered in its segment; 0 for an unseen one."""
        segment = np.broadcast_to(segment, len(keys))
        begin, size = self._begins[segment], self._sizes[segment]
        found, at, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
        while len(at):
            for probe in range(PROBES):
                bit = begin[at] + _places(keys[at], level, probe, size[at])
                at = at[(self._bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
            level += 1
            found[at] = level
        return found


# The count that each number of levels stands for: 0, 1, or the middle of the highest level.
_COUNTS = np.concatenate(([0.0, 1.0], 1.5 * np.exp2(np.arange(1, 255))))


@dataclass
class WordModel:
    """What scoring needs: totals, frequent words with counts, the filter, and the table of all words.

    ``filter_segments`` has the columns segment and bits; ``filter_bytes`` is the size of all.
    """

    train_tokens: int
    distinct_words: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    segments: int
    filter_segments: DataFrame
    filter_bytes: int
    word_counts: DataFrame


def learn_words(docs: DataFrame) -> WordModel:
    """Count the words and word pairs of all whole texts of ``docs`` (text; null is empty)."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"))
    segments = 1 << max(4, (4 * texts.rdd.getNumPartitions()).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partial counts: for each segment, its word keys, pair keys and their counts."""
        held = {kind: (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for kind in ("word", "pair")}
        fresh = {"word": [], "pair": []}

        def settle() -> None:
            for kind, parts in fresh.items():
                keys, counts = held[kind]
                new = np.concatenate([np.zeros(0, np.uint64), *parts])
                held[kind] = merge_counts(np.concatenate((keys, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
                parts.clear()

        def hand_on() -> pa.RecordBatch:
            settle()
            rows = []
            for kind in held:
                keys, counts = held[kind]
                order = np.argsort(keys % np.uint64(segments), kind="stable")
                keys, counts = keys[order], counts[order]
                ends = np.searchsorted(keys % np.uint64(segments), np.arange(segments + 1, dtype=np.uint64))
                for s, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    if a < b:
                        often = np.flatnonzero(counts[a:b] > 1)
                        rows.append({"segment": s, "pairs": kind == "pair", "keys": keys[a:b].tobytes(),
                                     "often": often.astype("<u4").tobytes(), "counts": counts[a:b][often].astype("<i8").tobytes()})
                held[kind] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            return pa.RecordBatch.from_pylist(rows, schema=_PARTIAL)

        waiting = 0
        for _, some in text_slices(batches):
            tokens, _ = _token_stream(some)
            fresh["word"].append(tokens)
            fresh["pair"].append(_pair_keys(tokens))
            waiting += len(tokens)
            if waiting > _HELD // 2:
                settle()
                waiting = 0
                if len(held["pair"][0]) > _HELD:
                    yield hand_on()
        yield hand_on()

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        """Total counts of one segment: words exactly, all n-grams by level."""
        out = {"segment": int(group["segment"].iloc[0])}
        levels = []
        for kind, rows in (("word", group[~group["pairs"]]), ("pair", group[group["pairs"]])):
            keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for r in rows.itertuples():
                keys.append(np.frombuffer(r.keys, "<u8"))
                counts.append(np.ones(len(keys[-1]), np.int64))
                counts[-1][np.frombuffer(r.often, "<u4")] = np.frombuffer(r.counts, "<i8")
            merged, total = merge_counts(np.concatenate(keys), np.concatenate(counts))
            if kind == "word":
                out |= {"words": merged.view(np.int64), "word_counts": total}
            levels.append((merged, _levels(total)))
        out["bits"] = _segment_bytes(*(np.concatenate(x) for x in zip(*levels)))
        return pd.DataFrame([out])

    total_path = scratch_path(spark, "word-totals")
    partial = texts.mapInArrow(count, "segment int, pairs boolean, keys binary, often binary, counts binary")
    partial.groupBy("segment").applyInPandas(
        add_up, "segment int, words array<long>, word_counts array<long>, bits binary"
    ).write.parquet(total_path)
    totals = spark.read.parquet(total_path)

    words = totals.select(F.explode(F.arrays_zip("words", "word_counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.word_counts").alias("n"))
    size = F.floor(F.log2("n") * 4)
    sizes = words.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("size")).collect()
    room, least = FREQUENT_WORDS, None
    for r in sizes:
        room -= r["words"]
        if room < 0:
            break
        least = r["size"]
    frequent = words.where(size >= least).toPandas() if least is not None else pd.DataFrame({"word": [], "n": []})
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)

    parts = totals.select("segment", "bits")
    return WordModel(
        sum(r["tokens"] for r in sizes), sum(r["words"] for r in sizes), keys[order], frequent["n"].to_numpy(np.int64)[order],
        segments, parts, parts.agg(F.sum(F.length("bits"))).first()[0] or 0, words,
    )


_PARTIAL = pa.schema([("segment", pa.int32()), ("pairs", pa.bool_()), ("keys", pa.binary()), ("often", pa.binary()), ("counts", pa.binary())])
_SCORED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("known_sum", pa.float64()),
    ("score", pa.float64()), ("rare", pa.list_(pa.int64())),
])
_SCORED_COLUMNS = "row long, doc_id long, n_tokens long, n_known long, known_sum double, score double, rare array<long>"
_SLICE = pa.schema([("first", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("text", pa.list_(pa.string()))])
_ASKED = pa.schema([("first", pa.int64()), ("segment", pa.int32()), ("data", pa.binary())])


def _distinct_keys(texts: list[str | None], segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-gram keys of some texts in ascending order, the order that sorts them by segment, and the
    end of each segment in that order."""
    tokens, _ = _token_stream(texts)
    keys = np.unique(np.concatenate((tokens, _pair_keys(tokens))))
    segment = (keys % np.uint64(segments)).astype(np.int64)
    return keys, np.argsort(segment, kind="stable"), np.cumsum(np.bincount(segment, minlength=segments))


def _share_filter(model: WordModel) -> Callable[[np.ndarray], np.ndarray]:
    """Hand the whole filter to all workers; returns a function that gives the levels found of n-gram keys.

    The driver holds one block at a time.
    """
    context, segments = model.filter_segments.sparkSession.sparkContext, model.segments
    step = max(1, segments * BLOCK_BYTES // max(2 * model.filter_bytes, 1))  # segment sizes differ by a factor of up to two
    blocks = []
    for low in range(0, segments, step):
        parts = {r["segment"]: bytes(r["bits"]) for r in model.filter_segments.where(F.col("segment").between(low, low + step - 1)).collect()}
        blocks.append(context.broadcast(CountFilter([parts.get(s, bytes(8)) for s in range(low, min(low + step, segments))])))

    def found(keys: np.ndarray) -> np.ndarray:
        segment = (keys % np.uint64(segments)).astype(np.int64)
        out = np.zeros(len(keys), np.uint8)
        for k, block in enumerate(blocks):
            here = np.flatnonzero(segment // step == k)
            out[here] = block.value.found(keys[here], segment[here] - k * step)
        return out

    return found


def _score_by_segment(docs: DataFrame, model: WordModel, rate: Callable[..., pa.RecordBatch]) -> DataFrame:
    """Score texts without holding the filter: their n-grams go to its segments, and the levels found return.

    Texts are written in slices first, so that both readings of them see the same ones.
    """
    spark, segments = docs.sparkSession, model.segments

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for part, texts in text_slices(batches):
            yield table_batch({"first": [first], "doc_id": [part.column("doc_id").to_pylist()], "text": [texts]}, _SLICE)
            first += len(texts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in zip(batch.column("first").to_pylist(), batch.column("text")):
                keys, order, ends = _distinct_keys(texts.as_py(), segments)
                parts = np.split(keys[order], ends[:-1])
                asked = [s for s, part in enumerate(parts) if len(part)]
                yield table_batch({"first": [first] * len(asked), "segment": asked, "data": [parts[s].tobytes() for s in asked]}, _ASKED)

    def answer(group: pa.Table) -> pa.Table:
        held = [d for f, d in zip(group["first"].to_pylist(), group["data"].to_pylist()) if f is None]
        asked = group.filter(pc.is_valid(group["first"]))
        part = CountFilter(held) if held else None
        found = [part.found(np.frombuffer(k, np.uint64), 0).tobytes() if part else bytes(len(k) // 8) for k in asked["data"].to_pylist()]
        return asked.set_column(2, "data", pa.array(found, pa.binary()))

    def settle(texts: pa.Table, answers: pa.Table) -> pa.Table:
        first, doc_id, some = texts["first"][0].as_py(), texts["doc_id"][0].values, texts["text"][0].as_py()
        keys, order, _ = _distinct_keys(some, segments)
        found = np.empty(len(keys), np.uint8)
        found[order] = np.frombuffer(b"".join(answers.sort_by("segment")["data"].to_pylist()), np.uint8)
        return pa.Table.from_batches([rate(first, doc_id, some, lambda wanted: found[np.searchsorted(keys, wanted)])])

    path = scratch_path(spark, "word-slices")
    docs.mapInArrow(cut, "first long, doc_id array<long>, text array<string>").write.option("compression", "zstd").parquet(path)
    slices = spark.read.parquet(path)
    columns = "first long, segment int, data binary"
    held = model.filter_segments.select(F.lit(None).cast("long").alias("first"), "segment", F.col("bits").alias("data"))
    answers = slices.select("first", "text").mapInArrow(ask, columns).union(held).groupBy("segment").applyInArrow(answer, columns)
    return slices.groupBy("first").cogroup(answers.groupBy("first")).applyInArrow(settle, _SCORED_COLUMNS)


def score_words(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (sum of log10((c + 1) / (N + V + 1)) with exact counts c, N
    training tokens and V distinct ones) and score (log10 probability under the two-word model).
    A null or empty text has its end alone. Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    total = math.log10(model.train_tokens + model.distinct_words + 1)
    shared = spark.sparkContext.broadcast((model.frequent, model.frequent_counts, model.train_tokens + model.distinct_words + 1))

    def rate(row: int, doc_id: pa.Array, texts: list[str | None], found: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        """Scores of some texts; ``found`` gives the filter's levels of n-gram keys."""
        frequent, exact, denominator = shared.value
        tokens, n = _token_stream(texts)
        begins = np.cumsum(n) - n
        distinct, which = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(frequent, distinct), max(len(frequent) - 1, 0))
        known = frequent[at] == distinct if len(frequent) else np.zeros(len(distinct), bool)
        c = np.where(known, exact[at], 0) if len(frequent) else np.zeros(len(distinct))
        rare = ~known[which]
        sums = np.add.reduceat(np.log10(c + 1.0)[which], begins)

        one = _COUNTS[found(distinct)][which]
        before_count = one[np.concatenate(([np.flatnonzero(tokens == END)[0]], np.arange(len(tokens) - 1)))]
        two = _COUNTS[found(_pair_keys(tokens))]
        share = (one + 1) / denominator
        p = PAIR_SHARE * two / np.maximum(np.maximum(before_count, two), 1) + (1 - PAIR_SHARE) * share
        return table_batch({
            "row": row + np.arange(len(texts)), "doc_id": doc_id, "n_tokens": n,
            "n_known": n - np.add.reduceat(rare.astype(np.int64), begins), "known_sum": sums,
            "score": np.add.reduceat(np.log10(p), begins), "rare": ragged(tokens[rare].view(np.int64), np.cumsum(np.add.reduceat(rare.astype(np.int64), begins))),
        }, _SCORED)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model.filter_bytes > FILTER_BYTES:
        scores = _score_by_segment(plain, model, rate)
    else:
        found = _share_filter(model)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row = TaskContext.get().partitionId() << 36
            for part, texts in text_slices(batches):
                yield rate(row, part.column("doc_id"), texts, found)
                row += len(texts)

        scores = plain.mapInArrow(score, _SCORED_COLUMNS)
    path = scratch_path(spark, "word-scores")
    scores.write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = rare.join(model.word_counts, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_sum")
    )
    zero = F.lit(0)
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("known_sum") + F.coalesce("more_sum", zero) - F.col("n_tokens") * F.lit(total)).alias("base_score"), "score",
    )
