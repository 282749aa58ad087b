"""Dated attributes without overlaps."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexguard.operators.attributes import entity_key

GROUP = ["entity_kind", "entity_key", "name", "provider_query_id"]
VALUES = ["string_value", "int_value", "bool_value", "currency", "stock_exchange_id"]
KINDS = ("security", "listing", "issuer", "exchange", "variation", "provider_symbol")
LAST_DAY = "9999-12-31"
BATCH = 10_000

TYPES = {
    "entity_kind": "string", "entity_key": "long", "name": "string", "provider_query_id": "int", "string_value": "string",
    "int_value": "long", "bool_value": "boolean", "currency": "string", "stock_exchange_id": "int",
}


def stretches(versions: Iterator[tuple[tuple, int, int]]) -> Iterator[tuple[tuple, int, int]]:
    """The longest stretches (values, first and last day) of one attribute, on each of whose days the same
    values hold. ``versions`` (values, first and last day) come by first day, and of those that start together
    the one that holds comes last.

    Only versions that may still come to hold are kept: those that outlast all later ones.
    """
    waiting: list[tuple[tuple, int]] = []
    day = held = None
    for values, first, last in chain(versions, [(None, None, None)]):
        while waiting and (first is None or day < first):
            own, end = waiting[-1]
            until = end if first is None else min(end, first - 1)
            if until >= day:
                if held and held[0] == own and held[2] == day - 1:
                    held = (own, held[1], until)
                else:
                    if held:
                        yield held
                    held = (own, day, until)
                day = until + 1
            if end < day:
                waiting.pop()
        if first is not None:
            day = first
            while waiting and waiting[-1][1] <= last:
                waiting.pop()
            waiting.append((values, last))
    if held:
        yield held


def clean_attribute_history(chars: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Each attribute's versions with at most one value on a day.

    On each day the covering version with the latest start holds; of several the one with the greatest
    values, in the order of ``VALUES``, NULL lowest. A row is a longest stretch of days with the same values. Days without a version stay
    gaps. A missing end is ``9999-12-31``; versions that start after their end drop out. Cleaning the result
    again returns it.

    The versions of an attribute meet in one task, sorted by Spark, and pass through it one by one. No rows are paired.
    """
    own_key = F.col("entity_key") if "entity_key" in chars.columns else entity_key()
    end = F.least(F.coalesce("valid_to", F.lit(LAST_DAY).cast("date")), F.lit(LAST_DAY).cast("date"))
    days = [F.unix_date("valid_from").alias("first"), F.unix_date(end).alias("last")]
    columns = [(own_key if c == "entity_key" else F.col(c)).cast(kind).alias(c) for c, kind in TYPES.items()]
    rows = chars.where(F.col("entity_kind").isin(*kinds) & (F.col("valid_from") <= end)).select(*columns, *days)
    placed = rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "first", *[F.col(c).asc_nulls_first() for c in VALUES], "last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        versions = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        row = next(versions, None)
        while row:
            group = row[:4]

            def own() -> Iterator[tuple[tuple, int, int]]:
                nonlocal row
                while row and row[:4] == group:
                    yield row[4:9], row[9], row[10]
                    row = next(versions, None)

            for values, first, last in stretches(own()):
                found.append((*group, *values, first, last))
                if len(found) == BATCH:
                    yield batch_of(found)
                    found = []
        yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
        types = [*(kinds[t] for t in TYPES.values()), pa.int32(), pa.int32()]
        columns = zip(*found, strict=True) if found else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*TYPES, "first", "last"])

    cleaned = placed.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in {**TYPES, "first": "int", "last": "int"}.items()))
    return cleaned.select(*TYPES, F.date_from_unix_date("first").alias("valid_from"), F.date_from_unix_date("last").alias("valid_to"))


_SAME = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in GROUP)
_GROUP = ", ".join(GROUP)
_VALUES = ", ".join(VALUES)

CLEAN_ATTRIBUTE_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT entity_kind, (CASE entity_kind WHEN 'security' THEN security_id
    WHEN 'listing' THEN listing_id WHEN 'issuer' THEN issuer_id WHEN 'exchange' THEN stock_exchange_id
    WHEN 'variation' THEN index_variation_id ELSE listing_id END)::BIGINT AS entity_key, name, provider_query_id, {_VALUES},
    valid_from, least(coalesce(valid_to, DATE '9999-12-31'), DATE '9999-12-31') AS valid_to
  FROM characteristics WHERE entity_kind <> 'calendar'),
v AS (SELECT * FROM r WHERE valid_from <= valid_to),
cuts AS (SELECT {_GROUP}, valid_from AS day FROM v UNION SELECT {_GROUP}, valid_to + 1 FROM v),
pieces AS (SELECT *, lead(day) OVER (PARTITION BY {_GROUP} ORDER BY day) AS next_day FROM cuts),
held AS (SELECT p.*, {", ".join(f"v.{c}" for c in VALUES)} FROM pieces p JOIN v ON {_SAME.format("p", "v")}
    AND v.valid_from <= p.day AND v.valid_to >= p.day
  QUALIFY row_number() OVER (PARTITION BY {", ".join(f"p.{c}" for c in GROUP)}, p.day
    ORDER BY v.valid_from DESC, {", ".join(f"v.{c} DESC NULLS LAST" for c in VALUES)}) = 1),
marked AS (SELECT *, lag(next_day) OVER w IS NOT DISTINCT FROM day
    AND {" AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in VALUES)} AS goes_on
  FROM held WINDOW w AS (PARTITION BY {_GROUP} ORDER BY day)),
numbered AS (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY {_GROUP} ORDER BY day) AS stretch FROM marked)
SELECT {_GROUP}, {_VALUES}, min(day)::DATE AS valid_from, (max(next_day) - 1)::DATE AS valid_to
FROM numbered GROUP BY {_GROUP}, {_VALUES}, stretch"""
