"""Order-based operators that stay distributed: latest row per key and gaps between
consecutive rows of one ordered log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexguard.functions.dates import minutes_between


def null_last_key(*cols: str) -> Column:
    """A struct that orders rows by ``cols`` left to right with NULL below every value.

    Each column is preceded by its is-not-null flag, so the comparison never depends on
    how NULL fields of a struct are ranked.
    """
    fields = []
    for c in cols:
        fields += [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(c)]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right, a NULL
    ranking last), carrying ``payload``.

    Written as ``max(struct(...))`` rather than ``row_number``: it is an ordinary
    aggregate with a map-side partial step, so a hot key is reduced before the shuffle
    instead of being sorted whole in one task. Ties on ``order`` go to the greater
    payload, which makes the pick deterministic.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(null_last_key(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best").getField(c).alias(c) for c in fields])


# Leading characters of an ISO time that name its minute and its day.
MINUTE, DAY = 16, 10


def with_previous(
    df: DataFrame, ts: str, tie: str, prev_col: str = "prev_ts", buckets: Sequence[int] = (MINUTE, DAY)
) -> DataFrame:
    """Add the ``ts`` of the previous row in ``(ts, tie)`` order over the whole frame.

    A global ``lag`` would run in a single task. Instead rows are ordered within minutes,
    and each minute's first row takes the last ``ts`` before that minute. That is found in
    the same way among the minutes' last times, within days, and at the end among one row
    per day. The result equals the global ``lag``, across empty minutes and days too.
    """
    if not buckets:
        return df.withColumn(prev_col, F.lag(ts).over(Window.orderBy(ts, tie)))
    bucket, before = f"_bucket_{buckets[0]}", f"_before_{buckets[0]}"
    framed = df.withColumn(bucket, F.col(ts).cast("string").substr(1, buckets[0]))
    last = framed.groupBy(bucket).agg(F.max(ts).alias("_last"))
    carry = with_previous(last, "_last", bucket, before, buckets[1:]).select(bucket, before)
    inner = Window.partitionBy(bucket).orderBy(ts, tie)
    return (
        framed.withColumn(prev_col, F.lag(ts).over(inner))
        .join(carry, bucket, "left")
        .withColumn(prev_col, F.coalesce(prev_col, before))
        .drop(bucket, before)
    )


def with_gap_minutes(df: DataFrame, ts: str, tie: str, out: str = "gap_min", prev_col: str = "prev_ts") -> DataFrame:
    """Fractional minutes since the previous row in ``(ts, tie)`` order; NULL for the first."""
    return with_previous(df, ts, tie, prev_col=prev_col).withColumn(out, minutes_between(F.col(prev_col), F.col(ts)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count: Column | None = None, out: str = "ct") -> DataFrame:
    """Keys occurring more than once: ``groupBy(keys)`` with ``HAVING count > 1``.

    ``count`` defaults to ``count(*)``; pass ``F.count(key)`` to make a NULL key never
    qualify.
    """
    count = count if count is not None else F.count(F.lit(1))
    return df.groupBy(*keys).agg(count.alias(out)).where(F.col(out) > 1)
