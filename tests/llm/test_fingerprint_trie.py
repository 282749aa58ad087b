"""Fingerprints and their links against plain versions."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from indexguard.llm import fingerprint_trie, jobs

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    """The least id that each (id, fingerprint) reaches, by comparing all pairs."""
    ids = [key for key, _ in prints]
    values = np.array([value for _, value in prints], np.uint64)
    least = np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(values ^ value) <= radius) for value in values]
    while True:
        new = np.array([least[own].min() for own in near])
        if (new == least).all():
            return dict(zip(ids, least.tolist(), strict=True))
        least = new


def test_components_match_all_pairs(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    prints = [(r.doc_id, plain_simhash(r.text)) for r in rows]
    components = plain_components(prints)
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in jobs.fingerprint_copies(spark, sf001).collect()}
    assert found == {(key, f"{value:016x}", components[key]) for key, value in prints}


def test_hash_is_that_of_spark(spark):
    found = spark.createDataFrame([(1, "a b é🙂")], "doc_id long, text string").select(F.xxhash64("text")).first()[0]
    assert found % 2**64 == xxhash.xxh64_intdigest("a b é🙂".encode(), 42)


def test_odd_documents(spark):
    long_text = " ".join(f"word{k % 9973}" for k in range(250_000))
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "One two"), (7, "É two three four"), (7, "other text under the id"),
        (8, long_text), (9, long_text + " end"), (9, long_text + " end"), (None, "one"), (None, "nobody else has this text"),
    ]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    found = sorted(fingerprint_trie.fingerprint_components(docs).collect(), key=str)
    assert len(found) == len(rows)
    assert sorted(r.fingerprint for r in found) == sorted(f"{plain_simhash(text):016x}" for _, text in rows)
    own = {(r.doc_id, r.component_id) for r in found}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (8, 8), (9, 8), (None, 4), (None, None)} <= own
    assert fingerprint_trie.fingerprint_components(docs.limit(0)).collect() == []


def test_crowded_trie_links_all_neighbours(spark):
    """Chains and balls of fingerprints in few nodes, walked in pairs with few leaves each."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(150)}
    prints |= {(centres[0] & ~0xFFFF) | k for k in range(0, 600)} | {0, 2**64 - 1}
    rows = list(enumerate(sorted(prints, key=lambda x: x * 7919 % 10007)))
    leaves = spark.createDataFrame([(key, value - (value >> 63 << 64)) for key, value in rows], "first_id long, fingerprint long")
    expected = plain_components(rows)
    for most in (50, 100_000):
        links = fingerprint_trie.links(leaves, most=most).collect()
        assert len(links) < 60 * len(rows)
        root = {key: key for key, _ in rows}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        assert root == expected
