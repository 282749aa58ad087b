"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual finish time
is the number of tokens its source has sent up to and with it, divided by the source's target.
All sources reach time 1 with their targets, which sum to the budget; so a range sort by
finish time, cut at 1, is the mixture, and any beginning of it has the same proportions.

The running totals are kept per range of the shuffled order, so that a source with most of
the corpus is spread over all tasks. Only ids and sizes are shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Bits of the shuffled position that name its range: 4096 ranges for each source.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Weights repeat over the sources by name, null last. The targets share the size of all
    sources by weight; none is above ``repeats`` times its source's size, and what that
    leaves is shared by weight among the others. The shares are ``level * weight``: with the
    sources in order of the level at which they are full, the level is the greatest of what
    remains for each tail of the order. One task holds the table, a narrow row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weight = F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * repeats
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, tail, everything = (
        filling.rowsBetween(Window.unboundedPreceding, -1),
        filling.rowsBetween(0, Window.unboundedFollowing),
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    total = F.sum("source_size").over(everything)
    remains = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(tail)
    return (
        sources.withColumn("weight", weight)
        .withColumn("remains", remains)
        .withColumn("level", F.max("remains").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight")))
        .drop("remains", "level")
    )


def with_running_total(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same ``number`` up to and with this one,
    by the hash ``order``, without sorting all rows of a number in one task."""
    ranged = rows.withColumn("range", F.shiftright(order, 64 - RANGE_BITS))
    sums = ranged.groupBy("number", "range").agg(F.sum(value).alias("in_range"))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("number", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("number", "range").orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(carried, ["number", "range"])
        .withColumn(name, F.col("carried") + F.sum(value).over(within))
        .drop("range", "carried")
    )


def mixture(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often each document is taken so that its source comes to its target.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` (0 to ``repeats``), ``taken`` (words) and ``finish``, the virtual
    finish time of its first copy. What a source still lacks when its next document is too
    long goes to shorter ones behind it in the queue. The same input gives the same mixture.

    Rows that share id and source are one document. Null ids and sources are values like any
    other. Empty texts have size 0 and are never taken. An empty table gives no rows.
    """
    sizes = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
        .checkpoint()
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(totals, weights, repeats).withColumn(
        "number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    )
    queue = (
        sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "number",
            F.xxhash64("doc_id", F.lit(seed)).alias("place"),
            F.xxhash64("doc_id", F.lit(seed + 1)).alias("second_place"),
        )
    )
    served = (
        with_running_total(queue, "place", "size", "sent")
        .withColumn("finish", F.when(F.col("target") > 0, F.col("sent") / F.col("target")))
        # Copy k of a document ends k rounds of its source after the first; those that end by time 1 are taken.
        .withColumn("rounds", F.floor((F.col("target") - F.col("sent")) / F.col("source_size")) + 1)
        .withColumn("copies", F.when(F.col("size") > 0, F.least(F.lit(repeats), F.greatest(F.lit(0), "rounds"))).otherwise(0))
        .drop("rounds")
        .checkpoint()
    )
    lacking = served.groupBy("number").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("lacks")
    )
    short = served.join(lacking, "number").where(
        (F.col("size") > 0) & (F.col("size") <= F.col("lacks"))
        & (F.col("copies") < F.least(F.lit(repeats), F.ceil(F.col("target") / F.col("source_size"))))
    )
    added = (
        with_running_total(short.select("doc_id", "source", "number", "size", "second_place", "lacks"),
                           "second_place", "size", "filled")
        .where(F.col("filled") <= F.col("lacks"))
        .select(F.col("doc_id").alias("added_id"), F.col("source").alias("added_source"), F.lit(1).alias("one"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("added_id")) & F.col("source").eqNullSafe(F.col("added_source"))
    copies = (F.col("copies") + F.coalesce("one", F.lit(0))).cast("long")
    return served.join(added, same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"), "finish",
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the input's rows, each as often as it is taken, in the order of
    their virtual finish times (range-sorted), columns unchanged."""
    taken = mixture(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), "copies", "finish",
        (F.col("source_size") / F.col("target")).alias("round"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source").join(taken, same)
    copies = rows.select(
        "row", "finish", "round", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))).alias("copy")
    )
    return copies.orderBy(F.col("finish") + F.col("copy") * F.col("round")).select("row.*")
