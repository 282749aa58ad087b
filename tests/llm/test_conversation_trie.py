"""The trie of conversations against one that a plain program builds."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from indexguard.llm import conversation_trie
from indexguard.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, without_turns=()):
    """Nodes by their turns, as tuples in the order of the result's columns."""
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {conv: tuple((role, text) for _, role, text in sorted(own)) for conv, own in told.items()}
    paths |= dict.fromkeys(without_turns, ())
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (
            min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if paths[c] == path).encode()).hexdigest(),
        )
        for path, own in members.items()
    )


def nodes(found):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


def test_sample_matches_the_plain_trie(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    rows = turns.select("conv_id", "turn", "role", "text").collect()
    assert nodes(prefix_trie(turns)) == plain_trie(rows)


@pytest.mark.parametrize("cells", [2**8, 2**20])
def test_shared_beginnings(spark, cells):
    """Made-up conversations over few turns, so that most beginnings are shared, with odd rows. A
    crowded sketch proves little, and the result is the same."""
    rng = random.Random(3)
    rows = [
        (conv, turn, rng.choice(["user", "assistant"]), rng.choice(["ja", "no é🙂", "", None]))
        for conv in range(150) for turn in range(rng.randrange(1, 7))
    ]
    rows += [(conv, turn, "user", f"turn {turn}") for conv in (500, 501, 502) for turn in range(12)]
    rows += [(600, None, None, None), (600, None, "user", "x"), (600, 1, "user", "x"), (600, 1, "user", "x"), (None, 0, "user", "lost")]
    rows += [(700, 0, "user", "long " * 300_000), (701, 0, "user", "long " * 300_000 + "end")]
    empty = spark.createDataFrame([(900,), (901,), (None,)], "conv_id long")
    turns = spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA)
    assert nodes(prefix_trie(turns, empty, most_cells=cells)) == plain_trie(rows, [900, 901])


def test_long_conversations_lie_in_several_tasks(spark):
    """Copies of a made-up conversation, some of which go on, each over more than one of eight tasks."""
    rows = [(conv, turn, "user", str(turn % 7)) for conv in (1, 2, 30) for turn in range(100 + conv)]
    turns = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie.beginnings(turns)
        assert found.select(F.spark_partition_id().alias("task"), "conv_id").distinct().count() > 5
        assert nodes(prefix_trie(turns)) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_without_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    assert nodes(prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long"))) == plain_trie([], [7])
