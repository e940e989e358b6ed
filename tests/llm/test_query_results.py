"""What the corpus queries return, against plain searches over a small made-up corpus."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from orderlake.llm import byte_bpe, queries
from tests.llm.corpus import documents, sentence
from tests.llm.test_repeated_text import plain_removal

FOLDER = os.environ["TOKENIZER_DIR"]
VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def made_texts():
    """Passages that recur, benchmark passages and credentials; all of them are made up for the tests."""
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (12, 40, 70)]
    word = lambda signs, n: "".join(rng.choices(signs, k=n))
    made = [None, "", " \n ", "a b", "🙂 é token", "TOKEN : '" + word("abz", 11), "token==" + word("xyZ9", 12), "secret=" * 4 + "abcdefghijkl"]
    for i in range(60):
        name = rng.choice(["password", "PassWd", "secret", "token", "api_key", "APIKEY", "apiXkey"])
        value = word("abcXYZ019+/_.=-", rng.choice([5, 11, 12, 30]))
        key = rng.choice([f"{name}{rng.choice(['', chr(34), ' '])}{rng.choice(':=')} {value}", "AKIA" + word("AB12", rng.choice([13, 14, 20])), word("09af", rng.choice([15, 16, 40]))])
        made.append(" ".join([sentence(rng, rng.choice([0, 6, 30])), rng.choice(passages), f"né{rng.choice([' ', '(', '🙂'])}{key},", sentence(rng, 4), rng.choice(passages)]))
    return made


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("corpus")), made_texts()
    documents(spark, texts).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [("b2", " ".join(texts[10].split()[-14:]).upper()), ("b10", "a b"), ("a", "never said anywhere at all in these made up texts of ours"), ("none", None), (None, "🙂 é")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def run_of(text, at, signs):
    end = at
    while end < len(text) and text[end] in signs:
        end += 1
    return end


def plain_secrets(text):
    """Known credentials by a scan sign by sign: (begin, order of the kind, kind, end)."""
    found, at = [], 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "apikey", "api_key") if text[at : at + len(n)].lower() == n), None)
        end = at
        if name:
            sign = at + len(name)
            sign += text[sign : sign + 1] in ("'", '"')
            sign = run_of(text, sign, " ")
            if text[sign : sign + 1] in (":", "="):
                begin = run_of(text, sign + 1, " ")
                begin += text[begin : begin + 1] in ("'", '"')
                end = run_of(text, begin, VALUE)
                if end - begin >= 12:
                    found.append((at, 0, "assign", end))
                end = end if end > begin else at
        at = max(end, at + 1)
    for order, kind, start, signs, least in ((1, "access", "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 18), (2, "hex", "", set("0123456789abcdef"), 16)):
        at = 0
        while at < len(text):
            end = run_of(text, at + len(start), signs) if text.startswith(start, at) else at
            if end > at + len(start) and end - at >= least:
                found.append((at, order, kind, end))
            at = end if end > at + len(start) else at + 1
    return sorted(found)


def test_secret_findings(spark, corpus):
    folder, texts, _ = corpus
    rows = {r.doc_id: r for r in queries.secret_findings(spark, folder).collect()}
    kinds = []
    for i, text in enumerate(texts):
        found = plain_secrets(text or "")
        places = [f"{kind}:{begin}:{end}" for begin, _, kind, end in found]
        own = [kind for _, _, kind, _ in found]
        kinds += own
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(own.count(k) for k in ("assign", "access", "hex")), text
        assert rows[i].base_sha256 == digest(",".join(places)), text
        assert set(places) <= set(rows[i].spans.split(","))
    assert len(rows) == len(texts) and min(kinds.count(k) for k in ("assign", "access", "hex")) >= 5


def test_repeated_passages_and_strings(spark, corpus):
    folder, texts, _ = corpus
    words, raw = [(t or "").encode().split() for t in texts], [(t or "").encode() for t in texts]
    rows = {r.doc_id: r for r in queries.repeated_passage_removal(spark, folder).collect()}
    for i, gone in enumerate(plain_removal(words, 20)):
        kept = b" ".join(w for k, w in enumerate(words[i]) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (len(words[i]), len(gone), digest(kept))
    rows = {r.doc_id: r for r in queries.repeated_string_removal(spark, folder).collect()}
    for i, gone in enumerate(plain_removal(raw, 100)):
        kept = bytes(b for k, b in enumerate(raw[i]) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == (len(raw[i]), len(gone), spans, digest(kept))


def test_token_ids(spark, corpus):
    folder, texts, _ = corpus
    ranks = byte_bpe.BytePairCoder(byte_bpe.read_vocabulary(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")).ranks
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in queries.byte_pair_round_trip(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text or ""))
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    rows, start = {r.doc_id: r for r in queries.token_table(spark, folder).collect()}, 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_benchmark_contamination(spark, corpus):
    folder, texts, items = corpus

    def words(text):
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        return "".join(c if not c.isascii() or c.isalnum() else " " for c in plain).split(" ")

    windows = {}
    for item, text in items:
        own = [w for w in words(text) if w]
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    rows, contaminated = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}, 0
    for i, text in enumerate(texts):
        own, hit, found = [w for w in words(text) if w], set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= items_here - {None}
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].contaminated) == (len(own), len(hit), len(found), bool(hit)), text
        assert rows[i].items_sha256 == digest(",".join(sorted(found)))
        contaminated += bool(hit)
    assert contaminated >= 3
