"""Byte-level byte-pair encoding of texts, and decoding of token ids.

A text is first split into pieces by a pattern; each piece is encoded on its
own.  Pieces that are vocabulary entries become one id.  The others are merged
together: pieces of similar length form a padded matrix of ids, and in each
round every row merges its leftmost pair of lowest rank, looked up in a hashed
pair table, and closes the gap.  Rows without a further merge leave the matrix.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orderlake.llm.piece_cache import PieceCache
from orderlake.llm.text_slices import add_from_text

#: Splits text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int32(np.iinfo(np.int32).max)
EMPTY = np.uint64(np.iinfo(np.uint64).max)
#: Longer pieces are merged one by one with a heap, as a row of n ids takes up to n rounds.
LONGEST_ROW = 2048
MATRIX_CELLS = 1 << 21
#: Decoded texts that a worker holds at a time.
DECODED_ROWS = 250
#: White space that is not a lone sign between two words.
GLUED = re.compile(r"\s\s|^\s|\s\Z")


class PairTable:
    """Ranks of mergeable id pairs in an open-addressing hash table held by numpy arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, int(np.ceil(np.log2(4 * max(1, len(pairs))))))
        self.keys = np.full(1 << self.bits, EMPTY, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.fromiter((a << 32 | b for a, b in pairs), np.uint64, len(pairs))
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]  # of several keys for one slot, one stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` where it doesn't merge; ids below 0 are padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        keys = keys.ravel()
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != EMPTY)]
        return out.reshape(left.shape)


@functools.lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    """The bytes of every token, by its rank."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


def decode_ids(ids: bytes, vocabulary: bytes) -> bytes:
    return b"".join(map(token_bytes(vocabulary).__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PairMerger:
    """Encodes single pieces with the ranks of a vocabulary file."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {token: rank for rank, token in token_bytes(vocabulary).items()}
        self.pairs = {
            (self.ranks[token[:i]], self.ranks[token[i:]]): rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.table = PairTable(self.pairs)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [piece.encode() for piece in pieces]
        out = [b""] * len(raw)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            elif piece:
                by_length.setdefault(-(-len(piece) // 4) if len(piece) <= 32 else 8 + len(piece).bit_length(), []).append(i)
        for rows in by_length.values():
            step = max(1, MATRIX_CELLS // max(len(raw[i]) for i in rows))
            for k in range(0, len(rows), step):
                part = rows[k : k + step]
                for i, ids in zip(part, self._merge_matrix([raw[i] for i in part])):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            going = best != NO_RANK
            if not going.all():
                for row, line in zip(rows[~going].tolist(), ids[~going].astype("<i4")):
                    out[row] = line[line >= 0].tobytes()
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
            if not len(rows):
                return out
            every = np.arange(len(rows))
            ids[every, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._pair_ranks(ids[before, at[before] - 1], ids[before, at[before]])
            after = np.flatnonzero(at < ids.shape[1] - 1)
            ranks[after, at[after]] = self._pair_ranks(ids[after, at[after]], ids[after, at[after] + 1])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(right >= 0, self.table.lookup(left, right), NO_RANK)

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap of pairs over a linked list of ids."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(self.pairs[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (ids[k], ids[after[k]])) in self.pairs:
                    heapq.heappush(heap, (self.pairs[p], k, *p))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def _merger(vocabulary: bytes) -> PairMerger:
    return PairMerger(vocabulary)


class BytePairCoder:
    """Encodes texts with the ranks of a vocabulary file.

    Coders of one process share the vocabulary's tables.  The words that a
    coder has seen are its own, and nothing refers back to it, so that their
    memory is free as soon as the coder is.
    """

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        merger, find = _merger(vocabulary), regex.compile(pattern).findall
        self.ranks = merger.ranks
        pieces = PieceCache(merger.encode_pieces, 100_000)
        self.words = PieceCache(lambda words: pieces.encode_many([find(word) for word in words]), 200_000)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.words.encode_many([self._split(text) for text in texts])

    def _split(self, text: str) -> list[str]:
        """Cut before single spaces between words, where no match of the pattern can reach across."""
        first, *rest = re.split(r"(?<=\S) (?=\S)", text) if GLUED.search(text) else text.split(" ")
        return [first, *[" " + word for word in rest]]


def read_vocabulary(path: str) -> bytes:
    """The bytes of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(
    df: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids_col``, the token ids of ``text_col`` as binary; a null text has no ids.

    Every row is kept, repeated ones too, and a column already called
    ``ids_col`` is replaced.  The vocabulary file is read once on Spark's
    driver and broadcast; its size doesn't depend on the data.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encoder() -> Callable[[list[bytes]], pa.Array]:
        coder = BytePairCoder(shared.value, pattern)  # for one task: a worker that goes on to decode keeps no words
        return lambda texts: pa.array(coder.encode([text.decode() for text in texts]), pa.binary())

    return add_from_text(df, text_col, ids_col, "binary", encoder)


def decode_column(df: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids in ``ids_col`` stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), DECODED_ROWS):
                part = ids.slice(start, DECODED_ROWS)
                yield pa.array([decode_ids(x.as_py() or b"", shared.value) for x in part], pa.binary())

    return df.withColumn(bytes_col, decode(F.col(ids_col)))
