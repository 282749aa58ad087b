"""Point-in-time lookups on the dated attribute table.

``characteristics`` holds one row per attribute version: ``entity_kind`` names the
entity table, the key sits in that kind's own column, and the value sits in
``string_value``, ``int_value``, ``bool_value``, ``currency`` or
``stock_exchange_id`` depending on the attribute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexguard.functions.predicates import valid_on

# Key column of each entity kind.
KIND_KEYS = {
    "security": "security_id",
    "listing": "listing_id",
    "issuer": "issuer_id",
    "exchange": "stock_exchange_id",
    "variation": "index_variation_id",
    "provider_symbol": "listing_id",
    "calendar": "calendar_id",
}


def entity_key(kind_col: str = "entity_kind") -> Column:
    """The key of every row, whatever its kind, as one bigint column."""
    expr = None
    for kind, key in KIND_KEYS.items():
        cond = F.col(kind_col) == kind
        expr = F.when(cond, F.col(key).cast("bigint")) if expr is None else expr.when(cond, F.col(key).cast("bigint"))
    return expr


@dataclass(frozen=True)
class Attr:
    """One looked-up attribute: its ``name``, the column holding the value, an optional
    provider filter and the output column name."""

    name: str
    out: str
    value: str = "string_value"
    provider: int | None = None

    def matches(self) -> Column:
        cond = F.col("name") == self.name
        if self.provider is not None:
            cond = cond & (F.col("provider_query_id") == self.provider)
        return cond


def versions(chars: DataFrame, kind: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows of one entity kind, optionally for some attribute names only."""
    out = chars.where(F.col("entity_kind") == kind)
    if names is not None:
        out = out.where(F.col("name").isin(list(names)))
    return out


def versions_on(chars: DataFrame, kind: str, day: dt.date, names: Sequence[str] | None = None) -> DataFrame:
    """Versions of one kind valid on ``day`` (both ends inclusive, NULL end never valid)."""
    return versions(chars, kind, names).where(valid_on(day))


def attribute_as_of(
    chars: DataFrame, kind: str, name: str, day: dt.date, provider: int | None = None, value: str = "string_value"
) -> DataFrame:
    """Every version of one attribute valid on ``day``: ``(key, value, provider_query_id,
    valid_from, valid_to)``. Overlapping versions give several rows, a NULL value is kept."""
    key = KIND_KEYS[kind]
    rows = versions_on(chars, kind, day, [name])
    if provider is not None:
        rows = rows.where(F.col("provider_query_id") == provider)
    return rows.select(key, value, "provider_query_id", "valid_from", "valid_to")


def attribute_sets(
    chars: DataFrame,
    kind: str,
    day: dt.date,
    attrs: Sequence[Attr],
    keys: DataFrame | None = None,
    all_names: bool = False,
) -> DataFrame:
    """Long-to-wide snapshot: one row per entity with, for each attribute, the array of its
    distinct values valid on ``day`` (a NULL value is kept as a member).

    One scan and one aggregation replace a chain of self-joins; the aggregation is
    partial (map-side), so an entity with many versions does not land whole in one
    task before reduction. ``keys`` (a frame holding the key column) restricts the
    scan to the entities the caller needs before the shuffle. With ``all_names`` every
    entity holding any valid row gets a row, even without the listed attributes; a NULL
    key gets empty sets, as a lookup on it would find nothing.
    """
    key = KIND_KEYS[kind]
    rows = versions_on(chars, kind, day, None if all_names else sorted({a.name for a in attrs}))
    if keys is not None:
        rows = rows.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")
    aggs = [
        F.collect_set(F.when(a.matches() & F.col(key).isNotNull(), F.struct(F.col(a.value).alias("v")))).alias(a.out)
        for a in attrs
    ]
    return rows.groupBy(key).agg(*aggs)


def explode_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn attribute arrays into one row per combination of values; an empty or missing
    array contributes one NULL. Equal to chained left lookups followed by DISTINCT."""
    for c in columns:
        df = df.withColumn(c, F.explode_outer(c)).withColumn(c, F.col(c).getField("v"))
    return df


def lookup_wide(
    base: DataFrame,
    chars: DataFrame,
    kind: str,
    day: dt.date,
    attrs: Sequence[Attr],
    on: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left-lookup several attributes of the entity ``base[on]`` valid on ``day`` and
    expand them to one row per combination of values (see :func:`attribute_sets`).

    ``keys`` (a frame with the ``on`` column, usually the un-expanded input) limits the
    attribute scan to the entities in play before it is shuffled; pass it when the
    attribute table is much larger than the input. Take it from the original input,
    not from an already expanded frame, so the input plan is not evaluated again for
    every lookup.
    """
    key = KIND_KEYS[kind]
    on = on or key
    restrict = None if keys is None else keys.select(F.col(on).alias(key))
    sets = attribute_sets(chars, kind, day, attrs, keys=restrict)
    if on != key:
        sets = sets.withColumnRenamed(key, on)
    joined = base.join(sets, on, "left")
    return explode_sets(joined, [a.out for a in attrs])
