"""The index universe: which listings are in a client's snapshots on the run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexguard.functions.dates import date_lit


def snapshots_on(
    timespans: DataFrame, day: dt.date, types: Sequence[str], client_id: int | None = None
) -> DataFrame:
    """Snapshots dated ``day`` whose type is exactly one of ``types``, optionally of one client."""
    out = timespans.where((F.col("valid_from") == date_lit(day)) & F.col("type").isin(list(types)))
    if client_id is not None:
        out = out.where(F.col("client_id") == client_id)
    return out


def index_members(
    timespans: DataFrame,
    members: DataFrame,
    day: dt.date,
    types: Sequence[str] = ("Open",),
    client_id: int | None = 3,
    nonzero: bool = True,
    same_config: bool = False,
) -> DataFrame:
    """Distinct ``(timespan_id, variation_id, security_id, listing_id)`` of the members of the
    selected snapshots.

    ``same_config`` also requires the member row's ``config_id`` to be the snapshot's;
    ``nonzero`` keeps members with a present, non-zero ``fraction`` (a NULL fraction
    means the member has no weight aspect). The snapshot side is one date of one
    table, so the join is usually broadcast by adaptive execution; otherwise it is a
    shuffle join on ``timespan_id``.
    """
    snaps = snapshots_on(timespans, day, types, client_id).select("timespan_id", "variation_id", "config_id")
    m = members
    if nonzero:
        m = m.where(F.col("fraction").isNotNull() & (F.col("fraction") != 0))
    keys = ["timespan_id", "config_id"] if same_config else ["timespan_id"]
    if not same_config:
        snaps = snaps.drop("config_id")
    return (
        m.select("timespan_id", "config_id", "security_id", "listing_id")
        .join(snaps, keys, "inner")
        .select("timespan_id", "variation_id", "security_id", "listing_id")
        .distinct()
    )
