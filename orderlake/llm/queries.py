"""The operators applied to the corpus tables with production parameters.

Every function takes a session and the folder of the tables, reads whole
tables and returns one row per document or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import byte_bpe, decontaminate, embedding_dedup, language_id, quality_ranker, secret_scan
from orderlake.llm import simhash_dedup, substring_dedup, suffix_dedup, token_files
from orderlake.sources.tables import read_table

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")
#: Closes each document in the token table.
END_OF_DOCUMENT = 2


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids and list, from the files, where each document lies in the id stream."""
    docs = read_table(spark, folder, "documents")
    path = token_files.write_token_table(docs, os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"), END_OF_DOCUMENT)
    read = token_files.read_token_table(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with the multilingual byte-level vocabulary, decode it again and give digests of both."""
    vocabulary = os.path.join(TOKENIZER_DIR, "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    # In the texts' place, as a column that stays would go to Python and back beside the texts to encode.
    coded = byte_bpe.encode_column(docs, vocabulary, ids_col="text").withColumnRenamed("text", "token_ids")
    decoded = byte_bpe.decode_column(coded, vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in at most four bits."""
    docs = read_table(spark, folder, "documents")
    found = simhash_dedup.near_duplicates(docs, shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words inside ten-word passages of benchmark items, and name the items by digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contaminated_words(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets of every document by kind and place, those of known patterns and those of learned formats."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.add_secrets(docs, secret_scan.learn_formats(docs)).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure the result on: a fifth of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by preferences learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_ranker.learn_quality(docs, read_table(spark, folder, "labels"), learn_from=~held_out())
    scored = quality_ranker.add_quality(docs, model, score_col="score")
    good = (F.col("score") >= quality_ranker.GOOD_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors with a cosine of at least 0.95 and keep one of each group."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), least_cosine=0.95)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of twenty words that appeared before, and give a digest of what is left."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of a hundred bytes that appeared before, and give a digest of what is left."""
    found = suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"), window=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Tell every document's language by n-grams learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn_languages(docs, learn_from=~held_out)
    told = language_id.add_language(docs.select("doc_id", "text"), model, out_col="language")
    return told.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
