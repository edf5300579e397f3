"""Token-id files with keyed access to each document.

A file holds, in this order:

- the ids of its documents one after the other, as unsigned integers of 2 or 4 bytes;
- one record boundary per document and one more, as 64-bit token offsets;
- the key index: a minimal perfect hash of the distinct keys, and in each of its slots a 32-bit
  fingerprint of the key, the number of its first record and how many records it has;
- the index description as JSON, and in the last 16 bytes its position and length.

All numbers are little-endian. A look-up hashes the key to its slot, compares the fingerprint and
reads the ids at the recorded place, without searching.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshlake.llm.batches import table_batch, text_slices
from meshlake.llm.encoder import Encoder, ids_crc32, share_tokenizer
from meshlake.llm.shingles import mix
from meshlake.llm.stores import open_store
from meshlake.plans.storage import scratch_path

FILE_BYTES = 256 << 20
FILE_RECORDS = 2_000_000
# Tokens that a task reads back.
TASK_TOKENS = 16_000_000
# The key of documents without one; such a document shares the entry of a document with this id.
NO_KEY = -(1 << 63)

_SLOT = np.dtype([("fingerprint", "<u4"), ("first", "<u4"), ("count", "<u4")])


def _level_seed(level: int) -> np.uint64:
    return np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ _level_seed(-2)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 ... n - 1 without storing them, in some 3 bits a key.

    Each level is a bit array of twice as many bits as keys are left. A key that no other key meets
    there sets its bit and is placed; the others go on to the next level. A key's number is the rank
    of its bit over all levels.
    """

    def __init__(self, levels: list[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        flags = np.unpackbits(bits, bitorder="little")
        self._set = flags
        self._rank = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, levels, parts = keys.view(np.uint64), [], []
        while len(left):
            size = -(-2 * len(left) // 8) * 8
            at = mix(left ^ _level_seed(len(levels))) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little"))
            levels.append(size)
            left = left[~alone[at.astype(np.int64)]]
        return cls(levels, np.concatenate(parts) if parts else np.zeros(0, np.uint8))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of a key that was not there at the start, any number or -1."""
        out, open_keys, begin = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            at = begin + (mix(keys.view(np.uint64)[open_keys] ^ _level_seed(level)) % np.uint64(size)).astype(np.int64)
            hit = self._set[at] == 1
            out[open_keys[hit]] = self._rank[at[hit]]
            open_keys, begin = open_keys[~hit], begin + size
        return out


class TokenFile:
    """Reads one token-id file."""

    def __init__(self, folder: str, name: str):
        store, path = open_store(folder)
        self._source = store.open_input_file(f"{path}/{name}")
        size = self._source.size()
        at, length = struct.unpack("<QQ", self._source.read_at(16, size - 16))
        about = json.loads(self._source.read_at(length, at))
        self._dtype = np.dtype(about["ids"])
        sections = [np.frombuffer(self._source.read_at(n, begin), kind) for begin, n, kind in zip(about["at"], about["bytes"], ("<u8", np.uint8, _SLOT))]
        self.bounds, self._slots = sections[0].astype(np.int64), sections[2]
        self._hash = PerfectHash(about["levels"], sections[1])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The records of the keys that the file holds: (position in ``keys``, record number)."""
        if not len(self._slots) or not len(keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = self._hash.slots(keys)
        entry = self._slots[slot]
        count = np.where((slot >= 0) & (entry["fingerprint"] == _fingerprints(keys)), entry["count"], 0).astype(np.int64)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(np.arange(len(keys)), count), np.repeat(entry["first"].astype(np.int64), count) + within

    def ids(self, record: int) -> np.ndarray:
        """The ids of one record."""
        begin, end = (int(b) * self._dtype.itemsize for b in self.bounds[record : record + 2])
        return np.frombuffer(self._source.read_at(end - begin, begin), self._dtype)


class _Writer:
    """Writes one file; its name is new for each attempt of a task, so attempts never mix."""

    def __init__(self, folder: str, dtype: np.dtype):
        store, path = open_store(folder)
        self.name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        self._sink, self._dtype = store.open_output_stream(f"{path}/{self.name}"), dtype
        self.keys: list[int] = []
        self._sizes: list[int] = []
        self.size = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self._sink.write(ids.tobytes())
        self.keys.append(key)
        self._sizes.append(len(ids))
        self.size += ids.nbytes

    def close(self) -> dict:
        keys = np.array(self.keys, np.int64)
        distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
        index = PerfectHash.build(distinct)
        slots = np.zeros(len(distinct), _SLOT)
        at = index.slots(distinct)
        slots["fingerprint"][at], slots["first"][at], slots["count"][at] = _fingerprints(distinct), first, count
        sections = [np.concatenate(([0], np.cumsum(self._sizes))).astype("<u8").tobytes(), index.bits.tobytes(), slots.tobytes()]
        begins, at = [], self.size
        for s in sections:
            self._sink.write(s)
            begins.append(at)
            at += len(s)
        about = json.dumps({"ids": self._dtype.str, "at": begins, "bytes": [len(s) for s in sections], "levels": index.levels}).encode()
        self._sink.write(about + struct.pack("<QQ", at, len(about)))
        self._sink.close()
        return {"file": self.name, "first_key": int(keys[0]), "last_key": int(keys[-1]), "n_tokens": sum(self._sizes)}


_FILES = pa.schema([("file", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_dir: str, file_bytes: int = FILE_BYTES, file_records: int = FILE_RECORDS
) -> DataFrame:
    """Encode all documents and write their ids to files in ``folder``, in ascending order of doc_id.

    Takes doc_id and text. Returns the list of files, one row each: file, first_key, last_key,
    n_tokens and start (tokens in the files before it). A file holds at most ``file_bytes`` of ids or
    ``file_records`` documents, and one document more. Documents without an id come first, under the key NO_KEY; a null text is
    empty, so it has the end id alone. Rows that repeat a doc_id are separate records of that key.
    """
    spark = docs.sparkSession
    store, path = open_store(folder)
    store.create_dir(path)
    definition = share_tokenizer(spark, tokenizer_dir)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, done = Encoder.of(definition.value), None, []
        for part, texts in text_slices(batches):
            for key, ids in zip(part.column("key").to_pylist(), encoder.encode(texts)):
                # All records of one key lie in one file.
                if writer and (writer.size >= file_bytes or len(writer.keys) >= file_records) and key != writer.keys[-1]:
                    done.append(writer.close())
                    writer = None
                writer = writer or _Writer(folder, encoder.dtype)
                writer.add(key, ids)
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(done, schema=_FILES)

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"), F.col("text").cast("string").alias("text"))
    list_path = scratch_path(spark, "token-file-list")
    keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, "file string, first_key long, last_key long, n_tokens long"
    ).write.parquet(list_path)
    # One row per file of some hundred megabytes, so that one task can add up the offsets.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(list_path).withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


def read_token_files(files: DataFrame, folder: str, keys: DataFrame, with_ids: bool = True) -> DataFrame:
    """The records of ``keys`` (doc_id), read through the key indexes of the files that can hold them.

    Returns one row per record: doc_id, start (tokens of all records before it), n_tokens, ids_crc32
    (CRC-32 of its ids as little-endian unsigned 32-bit integers) and ids (null unless ``with_ids``).
    Keys that no file holds give no row; asking for a key twice gives its records once.
    """
    spark = keys.sparkSession
    # The list has a row per file: small next to the data, and sorted by its first keys.
    shelf = [tuple(r) for r in files.select("first_key", "file", "start", "n_tokens").orderBy("first_key").collect()]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    if not shelf:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(shelf)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.array([s[0] for s in shared.value], np.int64)
        for batch in batches:
            key = batch.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.maximum(np.searchsorted(firsts, key, side="right") - 1, 0))], ["key", "file"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, book = None, None
        for batch in batches:
            files, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "key"))
            cuts = np.flatnonzero(np.diff(files)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(files)]):
                if begin == end:
                    continue
                if files[begin] != at:
                    if book:
                        book.__exit__()
                    at = files[begin]
                    book = TokenFile(folder, shared.value[at][1])
                asked, record = book.records(keys[begin:end])
                for some in (slice(i, i + 1000) for i in range(0, len(record), 1000)):
                    ids = [book.ids(r) for r in record[some]]
                    doc_id = keys[begin:end][asked[some]]
                    yield table_batch({
                        "doc_id": pa.array(doc_id, mask=doc_id == NO_KEY), "start": book.bounds[record[some]] + shared.value[at][2],
                        "n_tokens": [len(i) for i in ids], "ids_crc32": [ids_crc32(i) for i in ids],
                        "ids": [i.astype(np.int32) for i in ids] if with_ids else [None] * len(ids),
                    }, _FOUND)
        if book:
            book.__exit__()

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key")
    placed = keys.select(key).distinct().mapInArrow(place, "key long, file long")
    # A task for so many tokens; without a number, Spark would join tasks, as keys are small.
    tasks = sum(s[3] for s in shelf) // TASK_TOKENS + 1
    return placed.repartitionByRange(tasks, "file", "key").sortWithinPartitions("file", "key").mapInArrow(read, schema)
