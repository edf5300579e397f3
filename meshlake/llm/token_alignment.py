"""How the tokens of two tokenizers correspond over a corpus.

The first tokenizer is a byte-level one (A), the second a sentence-piece model (B). Both read a text with
one space before it. Places where a token of each ends cut the tokens into groups, and every A token of a
group is linked with every B token of it. Both begin a token at a space between visible characters, so no
group reaches over one: each distinct piece between such spaces is aligned once for many texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import distinct, merge_counts, table_batch, text_slices
from meshlake.llm.encoder import KnownPieces, ragged_places, share_tokenizer, token_bytes, word_starts
from meshlake.llm.shingles import hash_spans
from meshlake.llm.stores import open_store
from meshlake.plans.storage import scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# A part of the texts ends when it holds so many distinct pairs or bytes of text.
PART_PAIRS = 1_000_000
PART_BYTES = 64_000_000
_ROW_PAIRS = 50_000
# Text aligned at once: its working arrays stay in the processor's cache.
_SLICE_BYTES = 500_000
_SPACE = "▁"
# How a byte-level tokenizer splits texts into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Alignment:
    """Some texts as sequences of distinct aligned pieces."""

    pieces: np.ndarray  # the piece at each place of the texts, one text after the other
    begins: np.ndarray  # the first place of each text
    aligned: np.ndarray  # whether the tokens of each text spell it
    n_a: np.ndarray  # for each piece
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray  # distinct linked pairs (A id << 32 | B id), piece after piece
    links: np.ndarray  # how many links of the piece join each pair
    pair_begins: np.ndarray  # for each piece
    pair_counts: np.ndarray
    written: list[bytes]  # the groups of each piece as text, each with a semicolon after it

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value for each piece; 0 for a text that isn't aligned."""
        return np.where(self.aligned, np.add.reduceat(values[self.pieces], self.begins), 0)

    def per_piece(self, values: np.ndarray) -> np.ndarray:
        """The sum over each piece of a value for each pair."""
        return np.diff(np.concatenate(([0], np.cumsum(values)))[np.append(self.pair_begins, len(values))])


class Aligner:
    """Aligns the tokens of both tokenizers; it keeps the ids of frequent pieces."""

    _kept: dict[int, Aligner] = {}

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        described = json.loads(definition)
        # In this vocabulary tokens are numbered in the order of their merges. Special tokens are no part of it here.
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {token_bytes(t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self._a = Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=model)
        self._known_a, self._known_b = KnownPieces(np.dtype("<u4")), KnownPieces(np.dtype("<u4"))
        self._size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._size_a[i] = len(token)
        self._size_b = np.array([
            1 if self._b.is_byte(i) else len(self._b.id_to_piece(i).replace(_SPACE, " ").encode()) for i in range(self._b.vocab_size())
        ])
        numbers = range(max(len(self._size_a), len(self._size_b)))
        width = len(str(len(numbers)))
        digits = np.frombuffer("".join(str(i).rjust(width) + " " for i in numbers).encode(), np.uint8)
        self._digits = digits.reshape(len(numbers), width + 1)

    @classmethod
    def of(cls, definition: str, model: bytes) -> Aligner:
        """The worker's aligner for these tokenizers."""
        key = hash((definition, model))
        if key not in cls._kept:
            cls._kept[key] = cls(definition, model)
        return cls._kept[key]

    def align(self, texts: list[str], written: bool = True) -> Alignment:
        """Align some texts, none of them empty; ``written``: also write out the groups."""
        raw = [b" " + t.encode("utf-8", "replace") for t in texts]
        ends = np.cumsum([len(r) for r in raw])
        text = b"".join(raw)
        buffer = np.frombuffer(text, np.uint8)
        starts = np.zeros(len(buffer), bool)
        starts[word_starts(buffer)] = True
        starts[np.concatenate(([0], ends[:-1]))] = True
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(buffer))
        keys, first, pieces = np.unique(hash_spans(buffer, begin, end), return_index=True, return_inverse=True)
        low, high = begin[first], end[first]

        # The ends of texts can be white space, which joins what follows; other pieces keep their tokens side by side.
        edge = np.isin(low, np.concatenate(([0], ends[:-1]))) | np.isin(high, ends)

        def encode_a(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            alone = edge[new]
            new = np.concatenate((new[~alone], new[alone]))
            spans = list(zip(low[new].tolist(), high[new].tolist()))
            inner = len(new) - int(alone.sum())
            parts = [b"".join([text[b:e] for b, e in spans[:inner]]), *[text[b:e] for b, e in spans[inner:]]]
            ids = np.concatenate([self._a.encode_to_numpy(part.decode(), disallowed_special=()) for part in parts])
            reach = np.searchsorted(np.cumsum(self._size_a[ids]), np.cumsum(high[new] - low[new])) + 1
            counts = np.diff(reach, prepend=0)
            back = np.argsort(np.concatenate((np.flatnonzero(~alone), np.flatnonzero(alone))))
            return ids[ragged_places((reach - counts)[back], counts[back])], counts[back]

        def encode_b(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # The model puts the first space itself.
            some = self._b.encode([text[b + 1 : e].decode() for b, e in zip(low[new].tolist(), high[new].tolist())], num_threads=1)
            counts = np.fromiter(map(len, some), np.int64, len(some))
            return np.fromiter(chain.from_iterable(some), np.int64, counts.sum()), counts

        a_at, n_a = self._known_a.find(keys, encode_a)
        b_at, n_b = self._known_b.find(keys, encode_b)
        # A text that holds the model's own sign for a space comes back shorter.
        b_sizes = np.concatenate(([0], np.cumsum(self._size_b[self._known_b.ids[ragged_places(b_at, n_b)]])))
        spelled = np.diff(b_sizes[np.concatenate(([0], np.cumsum(n_b)))]) == high - low
        n_a, n_b = n_a * spelled, n_b * spelled
        a, b = self._known_a.ids[ragged_places(a_at, n_a)].astype(np.int64), self._known_b.ids[ragged_places(b_at, n_b)].astype(np.int64)
        end_a, end_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        piece_of = np.searchsorted(np.cumsum((high - low) * spelled), common)
        n_groups = np.bincount(piece_of, minlength=len(keys))

        # Distinct ids on both sides of a group, so that a long group of few ids stays small.
        cells_a, times_a = np.unique(group_a << 32 | a, return_counts=True)
        cells_b, times_b = np.unique(group_b << 32 | b, return_counts=True)
        ids_b = np.bincount(cells_b >> 32, minlength=len(common))
        with_b = ids_b[cells_a >> 32]
        from_b = ragged_places((np.cumsum(ids_b) - ids_b)[cells_a >> 32], with_b)
        group = np.repeat(cells_a >> 32, with_b)
        pairs = np.repeat((cells_a & 0xFFFFFFFF) << 32, with_b) | (cells_b[from_b] & 0xFFFFFFFF)
        links = np.repeat(times_a, with_b) * times_b[from_b]
        pair_counts = np.bincount(piece_of[group], minlength=len(keys))
        text_begins = np.searchsorted(begin, np.concatenate(([0], ends[:-1])))
        return Alignment(
            pieces, text_begins, np.logical_and.reduceat(spelled[pieces], text_begins), n_a, n_b, n_groups, pairs, links,
            np.cumsum(pair_counts) - pair_counts, pair_counts, self._write(a, b, group_a, group_b, n_a + n_b) if written else [],
        )

    def _write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Ids in decimal, group after group, those of A before those of B; ``counts``: ids of each piece."""
        if not len(a):
            return [b""] * len(counts)
        side = np.concatenate((group_a * 2, group_b * 2 + 1))
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate((a, b))[order]
        last = np.append(side[1:] != side[:-1], True)
        signs = self._digits[ids]
        signs[:, -1] = np.where(last, np.where(side & 1, ord(";"), ord("|")), ord(","))
        there = signs != ord(" ")
        ends = np.concatenate(([0], np.cumsum(there.sum(axis=1))))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        flat = signs[there].tobytes()
        return [flat[x:y] for x, y in zip(ends[:-1], ends[1:])]


_PREPARED = pa.schema([
    ("part", pa.int64()), ("digest", pa.string()), ("text", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64())),
])
_MEASURES = pa.schema([*[f for f in _PREPARED if f.name in ("digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")],
                       ("n_best", pa.int64()), ("count_sum", pa.int64())])


def _prepare(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Texts with their own measures, and after the texts of a part its pairs with the documents that hold them."""
    aligner, part = Aligner.of(*shared.value), TaskContext.get().partitionId() << 24
    held, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), 0

    def pair_rows() -> Iterator[pa.RecordBatch]:
        for k in range(0, len(held[0]), _ROW_PAIRS):
            row = {"part": part, "pairs": held[0][k : k + _ROW_PAIRS], "documents": held[1][k : k + _ROW_PAIRS]}
            yield pa.RecordBatch.from_pylist([row], schema=_PREPARED)

    for batch, texts in text_slices(batches, max_bytes=_SLICE_BYTES):
        found = aligner.align(texts)
        whole = np.flatnonzero(found.aligned)
        # Each piece once for each text, then each pair once for each text.
        owner = np.repeat(np.arange(len(texts)), np.diff(np.append(found.begins, len(found.pieces))))
        cells = distinct((owner * len(found.n_a) + found.pieces)[found.aligned[owner]])
        owner, piece = np.divmod(cells, len(found.n_a))
        n = found.pair_counts[piece]
        pairs, pair = np.unique(found.pairs, return_inverse=True)
        cells = distinct(np.repeat(owner, n) * max(len(pairs), 1) + pair[ragged_places(found.pair_begins[piece], n)])
        owner, pair = np.divmod(cells, max(len(pairs), 1))
        copies = batch.column("copies").to_numpy()
        documents = np.bincount(pair, copies[owner], len(pairs)).astype(np.int64)
        met = documents > 0
        held = merge_counts(np.concatenate((held[0], pairs[met])), np.concatenate((held[1], documents[met])))

        bounds, written = np.append(found.begins, len(found.pieces)).tolist(), found.written.__getitem__
        digests = [""] * len(texts)
        for t in whole.tolist():
            groups = b"".join(map(written, found.pieces[bounds[t] : bounds[t + 1]].tolist()))
            digests[t] = sha256(groups[:-1]).hexdigest()
        nothing = pa.nulls(len(texts), pa.list_(pa.int64()))
        yield table_batch({
            "part": np.full(len(texts), part), "digest": batch.column("digest"), "text": batch.column("text"), "n_a": found.add_up(found.n_a), "n_b": found.add_up(found.n_b),
            "n_groups": found.add_up(found.n_groups), "n_links": found.add_up(found.per_piece(found.links)), "groups_sha256": digests,
            "pairs": nothing, "documents": nothing,
        }, _PREPARED)
        size += sum(map(len, texts))
        if len(held[0]) > PART_PAIRS or size > PART_BYTES:
            yield from pair_rows()
            held, size, part = (held[0][:0], held[1][:0]), 0, part + 1
    yield from pair_rows()


def _counts_of_part(store: fs.FileSystem, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a part in ascending order, their counts, and whether each is the most frequent of its A id."""
    if store.get_file_info(path).type == fs.FileType.NotFound:  # no text of the part has a pair
        return np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, bool)
    table = pq.read_table(path, filesystem=store, columns=["pair", "count", "best"], partitioning=None)
    order = np.argsort(table["pair"].to_numpy())
    return tuple(table[c].to_numpy()[order] for c in ("pair", "count", "best"))


def _measure(batches: Iterator[pa.RecordBatch], shared, folder: str) -> Iterator[pa.RecordBatch]:
    """Add to each text what its links count in the whole corpus, by the stored counts of its part."""
    aligner, (store, path), at = Aligner.of(*shared.value), open_store(folder), None
    for batch in batches:
        parts = batch.column("part").to_numpy()
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for begin, stop in zip([0, *cuts], [*cuts, len(parts)]):
            if begin == stop:
                continue
            if parts[begin] != at:
                at = parts[begin]
                pairs, counts, best = _counts_of_part(store, f"{path}/part={at}")
            for rows, texts in text_slices([batch.slice(begin, stop - begin)], max_bytes=_SLICE_BYTES):
                found = aligner.align(texts, written=False)
                # Pieces of texts that aren't aligned can hold pairs that the part lacks; they count nowhere.
                place = np.minimum(np.searchsorted(pairs, found.pairs), len(pairs) - 1)
                yield table_batch({
                    **{c: rows.column(c) for c in ("digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")},
                    "n_best": found.add_up(found.per_piece(found.links * best[place])),
                    "count_sum": found.add_up(found.per_piece(found.links * counts[place])),
                }, _MEASURES)


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of both tokenizers over all whole texts of ``docs`` (doc_id, text).

    Returns two tables. One has a row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair is the most frequent of its A id), count_sum (sum over links of the pair's
    count) and groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2,b3``). The other has a row per
    linked pair: a_id, b_id, count (documents that hold it) and best.

    Equal texts are brought together and aligned once; their number weighs the counts. A null or empty
    text, and one that the tokens don't spell, has zeros and an empty groups_sha256. Rows that repeat a
    doc_id are documents of their own.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir, PIECE_MODEL_FILE), "rb") as f:
        shared = spark.sparkContext.broadcast((share_tokenizer(spark, tokenizer_dir).value, f.read()))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", digest)
    path = scratch_path(spark, "aligned-texts")
    distinct.mapInArrow(
        lambda batches: _prepare(batches, shared),
        "part long, digest string, text string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, documents array<long>",
    ).write.option("compression", "zstd").parquet(path)
    prepared = spark.read.parquet(path)

    held = prepared.where("pairs is not null").select("part", F.inline(F.arrays_zip("pairs", "documents"))).withColumnsRenamed({"pairs": "pair"})
    counts_path = scratch_path(spark, "pair-counts")
    held.groupBy("pair").agg(F.sum("documents").alias("count")).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path).withColumn("a_id", F.shiftright("pair", 32))
    # As many rows as the vocabulary has ids.
    highest = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a_id").select("pair", "a_id", "count", (F.col("count") == F.col("highest")).alias("best"))
    parts_path = scratch_path(spark, "pair-counts-by-part")
    held.select("part", "pair").join(rated.drop("a_id"), "pair").repartition("part").write.partitionBy("part").parquet(parts_path)

    measured = prepared.where("pairs is null").drop("pairs", "documents").mapInArrow(
        lambda batches: _measure(batches, shared, parts_path),
        "digest string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long",
    )
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = docs.select("doc_id", digest).join(measured, "digest", "left")
    documents = found.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return documents, rated.select("a_id", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "count", "best")
