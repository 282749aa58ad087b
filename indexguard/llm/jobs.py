"""Named corpus jobs: each takes ``(spark, data_dir)``, reads ``{data_dir}/{table}.parquet``
and returns its result with the columns that downstream checks and reports use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.llm import (
    centroids, exact_copies, fingerprint_trie, languages, licences, mixing, near_copies, packing, secrets, toxicity, url_templates,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies (five-word shingles, similarity 0.8) and which one stays."""
    return near_copies.near_copy_groups(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document; a quarter of the ids is held out of learning."""
    docs = table(spark, data_dir, "documents")
    held_out = languages.in_sample(F.col("doc_id"), 4, 2)
    model = languages.fit(docs.where(~held_out))
    return languages.language_shares(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mixture of sources."""
    return mixing.mixture(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of their ids."""
    docs = table(spark, data_dir, "documents")
    return packing.packed_pieces(docs, word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts; the one with the largest id stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_copies.copy_groups(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known forms of secrets and random strings in each document, as places in its text."""
    base, every = F.col("base"), F.array_sort(F.concat("base", "added"))

    def count(kind: int) -> F.Column:
        return F.size(F.filter("base", lambda s: s.getField("kind") == kind)).cast("long")

    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return secrets.secret_spans(docs).select(
        "row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.written(base), 256).alias("base_sha256"), secrets.written(every).alias("spans"),
    )


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences that each document is or holds."""
    return licences.licence_finds(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the ids is held out of learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = languages.in_sample(F.col("doc_id"), 3, 1)
    labelled = toxicity.labelled_sample(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    words = toxicity.learn_words(labelled)
    weights = toxicity.learn_weights(labelled, words)
    return toxicity.toxicity(docs, weights, words=words).select("doc_id", held_out.alias("held_out"), "score", "predicted", "clauses")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by the address rules and the path templates learnt from them."""
    return url_templates.judged_pages(table(spark, data_dir, "pages"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding and how tight the clusters are."""
    return centroids.clustered(table(spark, data_dir, "embeddings"))


def fingerprint_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the component of those within two bits."""
    return fingerprint_trie.fingerprint_components(table(spark, data_dir, "documents"))
