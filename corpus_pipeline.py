"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next stage's ``docs``. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.llm import exact_copies, jobs, languages, mixing, near_copies, packing
from indexguard.session import checkpoint_root


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in the languages that the labelled ones have, mixed ones too; texts without
    letters and babel go. Without any labelled document all stay.

    The decision is joined by document id; rows that share an id stay if any of them does.
    """
    model = languages.fit(docs)
    if not model.languages:
        return docs
    good = languages.language_shares(docs, model).where(F.col("fit") > languages.LEAST_FIT)
    chosen = good.select(F.col("doc_id").alias("__good")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("__good")), "left_semi").select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_copies.without_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def packed_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.packed_pieces(docs, jobs.word_tokenizer())


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mixture", mixed_by_source),
    ("sequences", packed_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written below ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_root(spark)}/indexguard/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
