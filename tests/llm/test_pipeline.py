import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import byte_bpe
from tests.llm.corpus import documents, sentence

KEY = "AKIA" + "MADEUPFORTEST2"  # made up for the tests


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, sf_small).cache()
        assert kept.columns == docs.columns
        assert 0.5 * left.count() < kept.count() <= left.count()
        left = kept
    assert left.where(F.col("text").rlike("AKIA[A-Z0-9]{14}")).count() == 0
    last = corpus_pipeline.run(spark, sf_small)
    assert last.count() == left.count() and last.where("n_tokens < 1").count() == 0


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Clean documents with ids below 120, poor ones up to 179, then near copies, a benchmark passage and a credential."""
    rng = random.Random(3)
    clean = [sentence(rng, rng.randint(40, 90)) for _ in range(120)]
    poor = ["spam " * rng.randint(20, 60) for _ in range(60)]
    question = sentence(rng, 12)
    shouted = clean[8].encode().upper().decode().replace(" ", "\n")  # only ASCII letters lose their case in comparisons
    extra = [clean[7], shouted, f"{clean[9][:90]} {question} {clean[10][:90]}", f"{clean[11][:200]} {KEY} {clean[12][:200]}", None, ""]
    folder, docs = str(tmp_path_factory.mktemp("planted")), documents(spark, clean + poor + extra)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_quality_stage_drops_poor_documents_only(spark, planted):
    folder, docs = planted
    kept = set(ids(corpus_pipeline.keep_good_quality(spark, docs, folder)))
    assert set(range(120)) <= kept and not kept & set(range(120, 180)) and {180, 182, 183} <= kept


@pytest.mark.parametrize(
    "stage, key", [(corpus_pipeline.keep_one_of_near_copies, ""), (corpus_pipeline.drop_contaminated, "text_hash")], ids=["copies", "passages"]
)
def test_joins_that_grow_with_the_documents_are_never_broadcast(spark, planted, stage, key):
    folder, docs = planted
    left = stage(spark, docs, folder)
    left.collect()
    joins = [line for line in left._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and key in line]
    assert joins and not [line for line in joins if "BroadcastHashJoin" in line]


def test_near_copy_stage_keeps_the_first_of_each_group(spark, planted):
    folder, docs = planted
    docs = docs.where("doc_id < 120 or doc_id >= 180")
    # the null and the empty text are copies of each other; a repeated row counts once
    for given in (docs, docs.union(docs.where("doc_id = 3"))):
        assert ids(corpus_pipeline.keep_one_of_near_copies(spark, given, folder)) == [*range(120), 182, 183, 184]


def test_benchmark_stage_drops_documents_with_a_passage(spark, planted):
    folder, docs = planted
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == [i for i in range(186) if i != 182]


def test_secret_stage_changes_credentials_only(spark, planted):
    folder, docs = planted
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert {i: r.text for i, r in after.items()} == before | {183: before[183].replace(KEY, "[secret]")}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after.values())


def test_last_stage_gives_ids_that_decode_to_the_texts(spark, planted):
    folder, docs = planted
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    for row in docs.collect():
        assert byte_bpe.decode_ids(bytes(coded[row.doc_id].token_ids), vocabulary) == (row.text or "").encode()
        assert coded[row.doc_id].n_tokens == len(np.frombuffer(coded[row.doc_id].token_ids, "<u4"))


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, planted, number):
    folder, docs = planted
    assert corpus_pipeline.STAGES[number][1](spark, docs.limit(0), folder).count() == 0
