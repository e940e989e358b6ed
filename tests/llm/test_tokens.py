import os
import random
import weakref

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import byte_bpe, token_files
from orderlake.llm.piece_cache import PieceCache
from tests.llm.corpus import documents, sentence

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = " \t\n\r\x0b\x1c\x85  　ab'stdREéΣİ漢1²½́🙂.,!-_※|<>\x00"


def odd_texts():
    rng = random.Random(2)
    made = ["".join(rng.choices(SIGNS, k=rng.choice([1, 3, 9, 40]))) for _ in range(1500)]
    made += ["", "ΟΔΟΣ οδος", "<|endoftext|> x", "it's I'LL", "word " * 50, "a" * 5000, "ab." * 1500, " " * 3000, "é" * 2500]
    return made + [sentence(rng, 200).title() for _ in range(20)]


def test_byte_pairs_match_the_library():
    vocabulary = byte_bpe.read_vocabulary(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    coder = byte_bpe.BytePairCoder(vocabulary)
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    texts = odd_texts()
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert byte_bpe.decode_ids(ids, vocabulary) == text.encode()


def test_a_coder_leaves_no_words_behind():
    coder = byte_bpe.BytePairCoder(byte_bpe.read_vocabulary(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    coder.encode(["some words"])
    words = weakref.ref(coder.words)
    del coder
    assert words() is None


def test_decoding_keeps_the_order_of_many_rows(spark):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    docs = spark.range(2 * byte_bpe.DECODED_ROWS + 1).coalesce(1).selectExpr("id", "concat('row ', id) AS text")
    rows = byte_bpe.decode_column(byte_bpe.encode_column(docs, path), path).collect()
    assert len(rows) == 2 * byte_bpe.DECODED_ROWS + 1
    assert all(bytes(r.decoded).decode() == r.text == f"row {r.id}" for r in rows)


def test_byte_pair_columns_keep_rows(spark):
    docs = documents(spark, ["two words", None, ""]).withColumn("token_ids", F.lit("replaced"))
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    rows = byte_bpe.decode_column(byte_bpe.encode_column(docs.union(docs), path), path).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == [(0, b"two words")] * 2 + [(1, b"")] * 2 + [(2, b"")] * 2
    assert byte_bpe.encode_column(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("high", [2, 1000, 49_408, 1 << 31, 1 << 59])
def test_packed_ids_round_trip(high):
    rng = np.random.default_rng(high % 97)
    for n in (0, 1, 59, 61, 5000, token_files.BLOCK_IDS + 3):
        ids = rng.integers(0, high, n).astype(np.uint64) >> rng.integers(0, 20, n).astype(np.uint64)
        packed, offsets = token_files.pack_blocks(ids)
        assert (token_files.unpack_blocks(packed, offsets, n) == ids).all()


def test_token_table_matches_the_library(spark, scratch):
    texts = [None, *odd_texts()]
    model = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(model)
    library.encode_special_tokens = True
    expected = [[*library.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    docs = documents(spark, texts).repartition(4)
    path = token_files.write_token_table(docs, model, 2, f"{scratch}/tokens")
    rows = token_files.read_token_table(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, texts[row.doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    empty = token_files.write_token_table(docs.limit(0), model, 2, f"{scratch}/none")
    assert token_files.read_token_table(spark, empty).count() == 0


def test_the_library_sees_each_word_once_and_nothing_else(monkeypatch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    seen, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: seen.extend(" ".join(texts).split()) or ids(texts))
    for _ in range(2):
        encoder.encode([b"Some words, SOME (more) words.", b"words"])
    assert sorted(seen) == ["(more)", ",", ".", "some", "words"]


def test_letters_before_marks_match_the_library():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    letters = [chr(code) for code in range(1, 0x20000) if chr(code).isalpha()]
    texts = [f"T{letter}. {letter}J, {letter}" for letter in letters]
    expected = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for letter, ids, whole in zip(letters, encoder.encode([text.encode() for text in texts]), expected, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.ids, hex(ord(letter))


def test_a_full_cache_gives_the_same_encodings():
    calls = []
    cache = PieceCache(lambda pieces: calls.extend(pieces) or [p.encode() for p in pieces], max_entries=3)
    for _ in range(6):
        assert cache.encode_many([["a", "b"], ["c", "d", "a"], []]) == [b"ab", b"cda", b""]
        assert cache.encode_each(["d", "a", "d"]) == [b"d", b"a", b"d"]
