"""Exact duplicates by content sort.

Sampled splitters deal the texts over ranges of their leading characters, each range is
sorted (spilling to disk when needed), equal texts become neighbours, and a full comparison
of neighbours finds the groups.

A text that holds more than one partition's share of all rows is counted first, before
anything is shuffled. There are at most as many such texts as partitions, so their table
is small by construction, and their copies need no sorting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of a text that take part in choosing its range; the comparison is on whole texts.
RANGE_CHARS = 32


def copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = True,
) -> DataFrame:
    """Every input row with the group of equal texts it belongs to.

    Returns ``row`` (a struct of the input's columns), ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the normalised text in UTF-8). Texts are equal when they are
    identical after ``normalise``; by default nothing is changed. One row of each group is
    kept: that with the largest id (the smallest with ``keep_largest=False``).

    A null text counts as empty. A null id loses against any other. Of repeated rows with
    the same id and text, exactly one is kept. An empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_column)
    content = F.coalesce(normalise(text) if normalise else text, F.lit(""))
    # The text is not carried twice: where it is the content itself, the row is put together again.
    others = [F.col(c) for c in docs.columns if normalise or c != text_column]
    rows = docs.select(
        F.struct(*others, text.isNull().alias("__no_text")).alias("rest"),
        F.col(id_column).alias("id"),
        content.alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))

    pick = F.max if keep_largest else F.min
    total = rows.select(F.count("*")).scalar()
    frequent = (
        rows.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"))
        .where(F.col("group_size") * parts > total)
    )
    marked = rows.join(F.broadcast(frequent), "text_sha256", "left")

    lead, mix = F.left("content", F.lit(RANGE_CHARS)), F.xxhash64("content")
    ranged = (
        marked.where(F.col("group_size").isNull())
        .select("rest", "id", "content", "text_sha256", lead.alias("lead"), mix.alias("mix"))
        .repartitionByRange("lead", "mix")
    )
    order = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    equal = Window.partitionBy("lead", "mix", "content")
    ordered = equal.orderBy(order)
    compared = ranged.select(
        "rest",
        "content",
        "text_sha256",
        F.first("id").over(ordered).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(ordered) == 1).alias("kept"),
    )

    counted = marked.where(F.col("group_size").isNotNull()).withColumn("best", F.col("id").eqNullSafe(F.col("keep_id")))
    same_id = Window.partitionBy("text_sha256").orderBy("id")
    outputs = ["rest", "content", "text_sha256", "keep_id", "group_size", "kept"]
    best = counted.where("best").withColumn("kept", F.row_number().over(same_id) == 1).select(*outputs)
    rest = counted.where("not best").withColumn("kept", F.lit(False)).select(*outputs)

    def field(name: str) -> Column:
        if name == text_column and not normalise:
            return F.when(~F.col("rest.__no_text"), F.col("content")).alias(name)
        return F.col("rest").getField(name).alias(name)

    return compared.unionByName(best).unionByName(rest).select(
        F.struct(*[field(c) for c in docs.columns]).alias("row"), "keep_id", "group_size", "kept", "text_sha256"
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input with one row of each group of equal texts, columns unchanged."""
    return copy_groups(docs, id_column, text_column).where("kept").select("row.*")
