"""Token ids of whole texts from a tokenizer file, fast for long corpora."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from meshlake.llm.shingles import hash_spans

END_ID = 0
VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes of pieces and their ids that a Python worker keeps from one task to the next.
_CACHE_BYTES = 40_000_000


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members.encode("latin-1"), np.uint8)] = True
    return table


_LETTER = _byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STOP = _byte_class(".,")
_VISIBLE = _byte_class("".join(map(chr, range(33, 127))) + "".join(map(chr, range(128, 256))))
# First bytes of the non-ASCII white-space characters (and of many others, which does no harm).
_MAYBE_SPACE = _byte_class("\xc2\xe1\xe2\xe3")


def share_tokenizer(spark: SparkSession, folder: str, name: str = VOCABULARY_FILE) -> Broadcast:
    """The tokenizer file (some MB, whatever the corpus) for all executors, which need no such folder."""
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


# The tokenizer writes each byte as one character: visible Latin-1 ones stay, others follow from 256.
_STAYS = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in set(_STAYS))}
_BYTES = {chr(_CHARACTERS.get(b, b)): b for b in range(256)}
_SPACE = chr(_CHARACTERS[32])


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(map(_BYTES.__getitem__, token))


def word_starts(buffer: np.ndarray) -> np.ndarray:
    """The single spaces between two visible characters of UTF-8 text. A tokenizer whose tokens hold a space
    at their beginning alone begins a token at each."""
    here, before = buffer[1:], buffer[:-1]
    at = np.flatnonzero((here == 32) & _VISIBLE[before]) + 1
    at = at[at + 1 < len(buffer)]
    following = buffer[at + 1]
    maybe_space_before = (buffer[at - 1] >= 128) & (_MAYBE_SPACE[buffer[np.maximum(at - 2, 0)]] | _MAYBE_SPACE[buffer[np.maximum(at - 3, 0)]])
    return at[_VISIBLE[following] & ~_MAYBE_SPACE[following] & ~maybe_space_before]


def piece_starts(buffer: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text but the first, whether a byte-level tokenizer surely begins a token there.

    It does at ``word_starts``, at a full stop or comma after an ASCII letter, at a line feed after
    either, and at an ASCII letter after a single line feed.
    """
    feed = buffer == 10
    letter = _LETTER[buffer]
    stop = _STOP[buffer]
    broken = feed[1:] & (letter | stop)[:-1]
    starts = (stop[1:] & letter[:-1]) | broken
    starts[1:] |= letter[2:] & broken[:-1]
    starts[word_starts(buffer) - 1] = True
    return starts


class KnownPieces:
    """The ids of pieces met so far, by the pieces' hashes, in flat arrays of some 16 bytes a piece."""

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._clear()

    def _clear(self) -> None:
        self._keys, self._begin, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self._dtype)

    def find(self, keys: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each piece begin, and how many they are.

        ``keys`` are distinct and ascend; ``encode`` gives the ids of the pieces at some places of ``keys``,
        and how many each has.
        """
        if self._keys.nbytes + self._begin.nbytes + self._count.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        new = np.flatnonzero(self._keys[np.minimum(at, len(self._keys) - 1)] != keys) if len(self._keys) else np.arange(len(keys))
        if len(new):
            ids, count = encode(new)
            begin = len(self.ids) + np.cumsum(count) - count
            self._keys, self._begin, self._count = (
                np.insert(old, at[new], more) for old, more in ((self._keys, keys[new]), (self._begin, begin), (self._count, count))
            )
            self.ids = np.concatenate((self.ids, ids.astype(self._dtype)))
            at = np.searchsorted(self._keys, keys)
        return self._begin[at].astype(np.int64), self._count[at].astype(np.int64)


def ragged_places(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places begin[0] ... begin[0] + count[0] - 1, then those of begin[1], and so on."""
    return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)


class Encoder:
    """Encodes texts and ends each with ``END_ID``.

    The names of special tokens in a text give those tokens.

    Texts are cut where the tokenizer begins a new token anyway. Most pieces are frequent words, so
    each distinct piece is looked up once for all texts of a call, and the tokenizer encodes only
    pieces that this worker has not met.
    """

    _kept: dict[int, Encoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # No name holds a place where texts are cut, so each lies within a piece.
        self._names = tuple(t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values())
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._tokens = self._tokenizer.model.tokenize
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self.known = KnownPieces(self.dtype)

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder for this tokenizer; its known pieces stay from one task to the next."""
        key = hash(definition)
        if key not in cls._kept:
            cls._kept[key] = cls(definition)
        return cls._kept[key]

    def _encode(self, piece: bytes, names: list[bytes]) -> bytes:
        """The ids of one piece; ``names`` are those of special tokens that it may hold."""
        text = piece.decode()
        if names and any(name in piece for name in names):
            return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text.removeprefix(" ").isalpha():
            words = [text.replace(" ", _SPACE) if text.isascii() else piece.decode("latin-1").translate(_CHARACTERS)]
        else:
            words = [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return array(self._code, [t.id for word in words for t in self._tokens(word)]).tobytes()

    def find_pieces(self, text: bytes, keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``known.ids`` the ids of some distinct pieces of ``text`` begin, and how many they are."""

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            names = [name for name in self._names if name in text]
            ids = [self._encode(text[b:e], names) for b, e in zip(begin[new].tolist(), end[new].tolist())]
            return np.frombuffer(b"".join(ids), self.dtype), np.array([len(i) for i in ids]) // self.dtype.itemsize

        return self.known.find(keys, encode)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text and the end id; a null text is an empty one."""
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        text = b"".join(raw)
        buffer = np.frombuffer(text, np.uint8)
        ends = np.cumsum(sizes)
        starts = np.zeros(len(buffer), bool)
        starts[1:] = piece_starts(buffer)
        starts[(ends - sizes)[sizes > 0]] = True
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(buffer))[: len(begin)]
        distinct, first, which = np.unique(hash_spans(buffer, begin, end), return_index=True, return_inverse=True)
        starts_at, lengths = self.find_pieces(text, distinct, begin[first], end[first])
        n = lengths[which]
        every = self.known.ids[ragged_places(starts_at[which], n)]
        # Where each text ends among the ids of all.
        stops = np.concatenate(([0], np.cumsum(n)))[np.searchsorted(begin, ends)]
        tail = np.array([END_ID], self.dtype)
        return [np.concatenate((every[a:b], tail)) for a, b in zip(np.concatenate(([0], stops[:-1])), stops)]


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
