"""Tokenised corpora as files of word-packed ids, and reading them back.

Ids are packed into 64-bit words: four bits select how many equally wide ids
share the other sixty (:data:`LAYOUTS`), so small ids take little room.  An id
too wide for sixty bits can't occur; a word holding a single id is the escape
for ids too wide to share one.  Every block of :data:`BLOCK_IDS` ids starts on
a word of its own, and the offsets of the blocks are stored, so blocks are
decoded independently and by whole-array steps.

A token table is a folder of Parquet files.  One row is a segment: some
consecutive documents, their lengths, their packed ids and the block offsets.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.piece_cache import PieceCache
from orderlake.llm.text_slices import text_slices
from orderlake.session import run_dir

#: (ids in a word, bits of each), by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 16
#: ASCII marks, but for the apostrophe, which begins contractions.
CLOSING = string.punctuation.replace("'", "")
#: Without scripts, and the letter İ, of which a model may split a letter into a letter and an accent.
LETTERS_AND_MARKS = rf"^(?P<letters>[^\PL\x{{130}}\x{{900}}-\x{{FFF}}\x{{FB1D}}-\x{{FB4F}}]+)(?P<marks>[{re.escape(CLOSING)}]*)$"
NOTHING = pa.scalar(b"", pa.large_binary())


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Pack ids below 2**60 into 64-bit words, the last word possibly part full."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    width = np.zeros(n, np.uint8)
    for _, bits in LAYOUTS:
        width += ids >= np.uint64(1 << bits)  # the index of the narrowest fitting layout, in order of width
    selector = np.full(n, len(LAYOUTS) - 1, np.uint8)
    widest, reach = width.copy(), 1
    for s in range(len(LAYOUTS) - 1, -1, -1):
        count = LAYOUTS[s][0]
        while reach < min(count, n):  # widest[i] covers ids[i : i + reach]
            step = min(reach, count - reach, n - reach)
            widest[: n - step] = np.maximum(widest[: n - step], widest[step:])
            reach += step
        selector[widest <= s] = s
    take = np.array([count for count, _ in LAYOUTS], np.uint8)[selector].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += take[at]
    begin = np.array(starts, np.int64)
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for s, (count, bits) in enumerate(LAYOUTS):
        rows = np.flatnonzero(chosen == s)
        for k in range(count if len(rows) else 0):
            words[rows] |= padded[begin[rows] + k] << np.uint64(k * bits)
    return words


def unpack_ids(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in LAYOUTS])[selector]
    begin = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, bits) in enumerate(LAYOUTS):
        rows = np.flatnonzero(selector == s)
        if len(rows):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
            out[begin[rows][:, None] + np.arange(count)] = (words[rows][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    return out[:n]


def pack_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Packed little-endian words of all blocks, and the word at which each block starts."""
    blocks = [pack_ids(ids[k : k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
    return b"".join(block.astype("<u8").tobytes() for block in blocks), offsets


def unpack_blocks(packed: bytes, offsets: list[int], n: int) -> np.ndarray:
    words = np.frombuffer(packed, "<u8")
    ends = [*offsets[1:], len(words)]
    blocks = [
        unpack_ids(words[begin:end], min(BLOCK_IDS, n - k * BLOCK_IDS))
        for k, (begin, end) in enumerate(zip(offsets, ends))
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)


class WordEncoder:
    """Encodes texts with a lower-case ``tokenizers`` model whose words never reach across white space.

    The library sees each distinct word about once.  Words of letters go to it
    many at a time, if the model marks the last id of a word.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.closes_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.pieces = PieceCache(self._encode_pieces, 900_000)

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers.

        Texts are cut at ASCII white space only, which every model takes as such,
        and closing marks are cut off letters, so that more words share an entry.
        """
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        coded = self._each_distinct(words.values, self._encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, coded), NOTHING).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, marks = pc.extract_regex(words, LETTERS_AND_MARKS).flatten()  # both null for other words
        # Accents that could join a capital are no letters, so lower-casing first changes no id.
        first = pc.coalesce(pc.ascii_lower(letters), words)
        parts = [self._each_distinct(part, self._known) for part in (first, pc.fill_null(marks, ""))]
        return pc.binary_join_element_wise(*parts, NOTHING)

    def _known(self, pieces: pa.Array) -> pa.Array:
        return pa.array(self.pieces.encode_each(pieces.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())

    @staticmethod
    def _each_distinct(values: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        found = values.dictionary_encode()
        return encode(found.dictionary).take(found.indices)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        out: dict[str, bytes] = {}
        plain = [piece for piece in pieces if piece.isalpha()] if self.closes_word.any() else []
        groups = [plain[k : k + 200] for k in range(0, len(plain), 200)]
        for group, ids in zip(groups, self._ids([" ".join(group) for group in groups])):
            ends = 4 * np.flatnonzero(self.closes_word[np.frombuffer(ids, "<u4")]) + 4
            if len(ends) == len(group):  # else the model splits a word that looks whole
                out |= {piece: ids[a:b] for piece, a, b in zip(group, [0, *ends.tolist()], ends.tolist())}
        rest = [piece for piece in pieces if piece not in out]
        out |= zip(rest, self._ids(rest))
        return [out[piece] for piece in pieces]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(x.ids, "<u4").tobytes() for x in found]


@functools.lru_cache(maxsize=2)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


SEGMENT_SCHEMA = "shard int, shard_offset long, n_ids long, doc_ids array<{id_type}>, doc_lengths array<long>, block_offsets array<long>, packed binary"


def write_token_table(
    docs: DataFrame, model_path: str, end_id: int, path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Encode every text and write the ids in ascending ``id_col`` order; returns the folder.

    ``end_id`` closes each document.  Null and empty texts hold it alone; null
    ids come first, and rows that repeat an id stay separate documents, next to
    each other.  Other columns are ignored.  Without ``path``, a new folder in the
    shared checkpoint folder is used.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "token-table")
    with open(model_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(model.value), TaskContext.get().partitionId()
        end, written = int(end_id).to_bytes(4, "little"), 0
        for part, texts in text_slices(batches, max_bytes=2 << 20):
            coded = [ids + end for ids in encoder.encode(texts)]
            packed, offsets = pack_blocks(np.frombuffer(b"".join(coded), "<u4"))
            lengths = [len(ids) // 4 for ids in coded]
            names = ["shard", "shard_offset", "n_ids", "doc_ids", "doc_lengths", "block_offsets", "packed"]
            ids = part.column("id")
            values = [
                pa.array([shard], pa.int32()), pa.array([written], pa.int64()), pa.array([sum(lengths)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int64())), pa.array([packed], pa.binary()),
            ]
            written += sum(lengths)
            yield pa.RecordBatch.from_arrays(values, names)

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA.format(id_type=id_type)).write.parquet(path)
    return path


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: doc_id, start, n_tokens and token_ids.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds
    little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # one row for each writing task
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                ids = unpack_blocks(value("packed").as_py(), value("block_offsets").as_py(), value("n_ids").as_py())
                raw, lengths = ids.astype("<u4").tobytes(), np.array(value("doc_lengths").as_py(), np.int64)
                ends = np.cumsum(lengths)
                columns = [
                    value("doc_ids").values, pa.array(ends - lengths + value("start").as_py()), pa.array(lengths),
                    pa.array([raw[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    segments = table.join(F.broadcast(shards), "shard").select("*", start)
    return segments.mapInArrow(documents, f"doc_id {id_type}, start long, n_tokens long, token_ids binary")
