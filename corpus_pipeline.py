"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes a session, the documents its predecessor kept and the folder
of the tables.  :func:`run` writes every stage's result and reads it again, so
a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import byte_bpe, decontaminate, quality_ranker, secret_scan, simhash_dedup
from orderlake.llm.stored import stored
from orderlake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, scores as poor."""
    model = quality_ranker.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_ranker.add_quality(docs, model, score_col="quality_score")
    return scored.where(F.col("quality_score") >= quality_ranker.GOOD_FROM).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))  # tells rows apart that share an id
    keyed = docs.withColumn("row_id", row)
    groups = simhash_dedup.near_duplicates(keyed, id_col="row_id", shingle_words=4, max_distance=4)
    kept = groups.where("row_id = component_id").select("row_id").distinct()
    return keyed.join(kept.hint("merge"), "row_id").dropDuplicates(["row_id"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contaminated_words(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, with their number."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_column(docs.select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
