"""All stages of the corpus pipeline, one after the other."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from indexguard.llm import exact_copies, near_copies

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def stages(spark, docs, folder):
    """The result of each stage, written and read again as in a run."""
    found = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        found.append(docs)
    return found


def test_sample_through_all_stages(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known, exact, near, mixed, packed = stages(spark, docs, scratch)
    assert all(step.columns == docs.columns for step in (known, exact, near, mixed))
    assert known.count() >= 0.99 * docs.where(F.col("text").rlike("[a-z]")).count()
    assert exact_copies.copy_groups(exact).where("not kept").isEmpty()
    assert near_copies.near_copy_groups(near).where("not kept").isEmpty()
    ids = {r.doc_id for r in mixed.select("doc_id").collect()}
    assert ids <= {r.doc_id for r in near.select("doc_id").collect()}
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("own")).collect()
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert {r.doc_id for r in pieces} == ids and all(r.ids == r.own * copies[r.doc_id] for r in pieces)


def test_odd_and_empty_tables(spark, scratch):
    """Made-up rows with nulls, repeats and random letters, without labels, and no rows at all."""
    rng = random.Random(4)
    babel = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(200))
    text = "the cat sat on the mat and looked at the dog that barked at the cat"
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, None, None, None, None), (None, text + " again", None, None, None),
            (3, "", "en", "b", 0), (4, babel, None, "b", 5), (5, "12 34", None, "b", 5)]
    packed = stages(spark, spark.createDataFrame(rows, DOCUMENTS), f"{scratch}/odd")[-1]
    assert {r.doc_id for r in packed.collect()} <= {1, None} and not packed.isEmpty()
    unlabelled = spark.createDataFrame([(1, text, None, None, 1)], DOCUMENTS)
    assert {r.doc_id for r in stages(spark, unlabelled, f"{scratch}/unlabelled")[-1].collect()} == {1}
    assert stages(spark, unlabelled.limit(0), f"{scratch}/empty")[-1].isEmpty()
