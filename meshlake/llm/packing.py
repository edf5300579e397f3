"""Training sequences filled with lexically related documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import table_batch, text_slices
from meshlake.llm.encoder import Encoder, ids_crc32, share_tokenizer

WINDOW = 1024
# Remainders of documents that one index shard holds and packs.
SHARD_DOCUMENTS = 4096
# Pieces returned at once.
OUT_PIECES = 500
K1, B = 1.2, 0.75
# Ids that more than this share of a shard's documents hold have a row of weights for all documents, which is
# faster to add than a long list.
COMMON = 0.125


class Bm25Index:
    """An inverted index of token-id sequences with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents], np.int64)
        owner = np.repeat(np.arange(len(documents)), sizes)
        cells, counts = np.unique(np.concatenate(documents).astype(np.int64) << 32 | owner, return_counts=True)
        n = len(documents)
        self._documents = cells & 0xFFFFFFFF
        self._terms, self._begins, held_by = np.unique(cells >> 32, return_index=True, return_counts=True)
        self._sizes = held_by
        idf = np.log1p((n - held_by + 0.5) / (held_by + 0.5))
        length = K1 * (1 - B + B * sizes / max(sizes.mean(), 1))
        self._weights = np.repeat(idf, held_by) * counts * (K1 + 1) / (counts + length[self._documents])
        self._n = n
        common = held_by > COMMON * n
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        self._rows = np.zeros((common.sum(), n), np.float32)
        row = np.repeat(self._row, held_by)
        self._rows[row[row >= 0], self._documents[row >= 0]] = self._weights[row >= 0]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the distinct ids of ``query``."""
        term = np.flatnonzero(np.isin(self._terms, query, assume_unique=False, kind="table"))
        rows = self._row[term]
        term, rows = term[rows < 0], rows[rows >= 0]
        size = self._sizes[term]
        postings = np.arange(size.sum()) + np.repeat(self._begins[term] - (np.cumsum(size) - size), size)
        return np.bincount(self._documents[postings], self._weights[postings], self._n) + self._rows[rows].sum(axis=0)


def pack_shard(remainders: list[np.ndarray], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Pack sequences shorter than ``window``: for each window the pieces (document, start, length).

    The first unused document seeds a window, and its best unused neighbours follow until the window
    is full; the last is cut to fit, and its rest seeds the next window. What is left at the end is
    cut into windows whose lengths are powers of two, so nothing needs padding.
    """
    if not remainders:
        return []
    index, unused = Bm25Index(remainders), np.ones(len(remainders), bool)
    packed, current, room, rest = [], [], window, None
    for seed in range(len(remainders)):
        if not unused[seed]:
            continue
        unused[seed] = False
        queue, ranked = [(seed, 0)], None
        while queue:
            document, start = queue.pop()
            length = min(len(remainders[document]) - start, room)
            current.append((document, start, length))
            room -= length
            if not room:
                packed.append(current)
                current, room = [], window
                if start + length < len(remainders[document]):
                    # The cut document leads the next window, and its own neighbours join it.
                    queue, ranked = [(document, start + length)], None
                    continue
                break
            if ranked is None:
                scores = index.scores(remainders[document]) * unused
                best = np.flatnonzero(scores)
                ranked = iter(best[np.argsort(-scores[best], kind="stable")].tolist())
            following = next((d for d in ranked if unused[d]), None)
            if following is not None:
                unused[following] = False
                queue.append((following, 0))
    while current:
        size = 1 << ((window - room).bit_length() - 1)
        piece, left = [], size
        while left:
            document, start, length = current.pop(0)
            piece.append((document, start, min(length, left)))
            if length > left:
                current.insert(0, (document, start + left, length - left))
            left -= min(length, left)
        packed.append(piece)
        room += size
    return packed


_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32())),
])


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``window`` ids, related documents together.

    Takes doc_id and text and returns one row per piece: doc_id, start and length (in the document's
    ids), ids_crc32 (CRC-32 of the piece's ids as little-endian unsigned 32-bit integers), doc_tokens
    (ids of the document with its end id), sequence_id, offset (in the sequence) and ids (null unless
    ``with_ids``). Each id lies in one piece.

    A document's full windows are sequences of their own. The remainders of up to SHARD_DOCUMENTS
    documents of a partition form a shard with its own BM25 index, which fills windows around seed
    documents. Tasks need no shuffle, hold one shard at a time, and repeat alike after a failure.
    A null text is empty and has its end id alone; repeated rows are packed as often as they occur.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_dir)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(definition.value)
        sequence = TaskContext.get().partitionId() << 36
        shard: list[tuple[int | None, int, np.ndarray]] = []  # document, its ids before the remainder, remainder

        def rows(pieces) -> pa.RecordBatch:
            """pieces: (doc_id, start, ids, doc_tokens, sequence, offset)"""
            doc_id, start, ids, total, number, offset = zip(*pieces)
            return table_batch({
                "doc_id": list(doc_id), "start": list(start), "length": [len(i) for i in ids], "ids_crc32": [ids_crc32(i) for i in ids],
                "doc_tokens": list(total), "sequence_id": list(number), "offset": list(offset),
                "ids": [i.astype(np.int32) for i in ids] if with_ids else [None] * len(ids),
            }, _PIECES)

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for pieces in pack_shard([r for _, _, r in shard], window):
                offset = 0
                for document, start, length in pieces:
                    doc_id, before, ids = shard[document]
                    out.append((doc_id, before + start, ids[start : start + length], before + len(ids), sequence, offset))
                    offset += length
                sequence += 1
            shard.clear()
            for k in range(0, len(out), OUT_PIECES):
                yield rows(out[k : k + OUT_PIECES])

        for part, texts in text_slices(batches):
            whole = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                full = len(ids) - len(ids) % window
                for start in range(0, full, window):
                    whole.append((doc_id, start, ids[start : start + window], len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    shard.append((doc_id, full, ids[full:].copy()))
            for k in range(0, len(whole), OUT_PIECES):
                yield rows(whole[k : k + OUT_PIECES])
            if len(shard) >= SHARD_DOCUMENTS:
                yield from packed()
        if shard:
            yield from packed()

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    )
