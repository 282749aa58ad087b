"""SimHash fingerprints of texts, and the search for close ones.

The terms of a text are its pairs of neighbouring words. Each votes with its weight on every
bit of the fingerprint, for the bit that its hash has there. A term weighs as many votes as
it has characters, so that rare long words count for more than common short ones.

The search splits a fingerprint into blocks. Two fingerprints within the radius differ in few
blocks, so they agree on all others: each table of permuted blocks is keyed by one choice of
blocks that agree.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Two counters share a long: bit k of a hash is counted in its lower half, bit k + 32 in its upper half.
LANES = 32
LANE_BITS = (1 << 32) + 1


def simhash(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with the ``fingerprint`` (long) of its text.

    Terms are counted where they are read, and only the counts of each text are shuffled.
    White space only separates words. A text without words has fingerprint 0.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text_column, F.lit("")), r"\s+", " ")), " ")
    worded = texts.select(*keys, words.alias("words"))
    second = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    terms = worded.select(*keys, F.inline(F.arrays_zip(F.col("words").alias("first"), second.alias("second"))))
    size = F.length("first") + F.coalesce(F.length("second"), F.lit(0))
    votes = terms.select(*keys, F.xxhash64("first", "second").alias("hash"), size.cast("long").alias("weight"))
    lanes = [
        F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(LANE_BITS)) * F.col("weight")).alias(f"lane{k}")
        for k in range(LANES)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("votes"), *lanes)
    fingerprint = F.lit(0).cast("long")
    for k in range(LANES):
        lower = F.col(f"lane{k}").bitwiseAND(F.lit((1 << 32) - 1))
        upper = F.shiftrightunsigned(f"lane{k}", 32)
        for count, bit in ((lower, k), (upper, k + LANES)):
            value = (1 << bit) - (1 << BITS if bit == BITS - 1 else 0)
            fingerprint = fingerprint.bitwiseOR(F.when(count * 2 > F.col("votes"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, fingerprint.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bits in which two fingerprints agree, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a query's and a stored ``fingerprint`` that differ in at most ``radius`` bits,
    as ``query``, ``fingerprint`` and ``distance``.

    Equal fingerprints are one row on either side, so that copies make no pairs. There is a
    table for each choice of ``blocks - radius`` blocks; more blocks make more tables with
    longer keys. Nulls match nothing.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [k * BITS // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(1 << bit for k in chosen for bit in range(edges[k], edges[k + 1]))
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        tables = F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("table", "mask")
        distinct = rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return distinct.select(name, tables).select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    pairs = keyed(queries, "query").join(keyed(fingerprints, "fingerprint"), ["table", "key"])
    apart = distance(F.col("query"), F.col("fingerprint"))
    return pairs.where(apart <= radius).select("query", "fingerprint", apart.alias("distance")).distinct()


def counts_within_radius(queries: DataFrame, fingerprints: DataFrame, **options) -> DataFrame:
    """For each distinct ``fingerprint`` of the queries (as ``query``), how many stored rows lie within the
    radius (``near``), equal ones included. Copies are counted before the search."""
    stored = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    pairs = within_radius(queries, stored, **options)
    return pairs.join(stored, "fingerprint").groupBy("query").agg(F.sum("rows").alias("near"))


def compared_versions(rows: DataFrame, searched: Column) -> DataFrame:
    """Fingerprints of each row's ``text`` and of its ``edited`` version, and how alike they are.

    ``row`` numbers the rows; ``next_row`` names the one that each is also compared with, so repeated
    ``doc_id`` do no harm. Where ``searched`` (a condition on ``doc_id``) holds, ``near_documents`` counts the rows whose
    fingerprints differ in at most three bits, the row itself included; elsewhere it is null. Null texts count as empty. An
    empty table gives no rows. A very long text is counted in one task, but only its counts are shuffled.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited"))
    versions = rows.select(
        "row", "next_row", "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.inline(F.array(*[F.struct(F.lit(k).alias("is_edited"), t.alias("text")) for k, t in ((False, text), (True, edited))])),
    )
    keys = ["row", "next_row", "doc_id", "n_chars", "edited_sha256"]
    pairs = simhash(versions, [*keys, "is_edited"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
    ).checkpoint()
    following = pairs.select(F.col("row").alias("following"), F.col("fingerprint").alias("next_fingerprint"))
    compared = pairs.join(following, F.col("next_row") == F.col("following"), "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
    searched = F.coalesce(searched, F.lit(False))
    near = counts_within_radius(pairs.where(searched), pairs)
    asked = compared.where(searched).join(near, F.col("fingerprint") == F.col("query"))
    others = compared.where(~searched).withColumn("near_documents", F.lit(None).cast("long"))
    return others.unionByName(asked.withColumnRenamed("near", "near_documents").drop("query"))
