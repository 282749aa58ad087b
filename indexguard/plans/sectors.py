"""Sector reconciliation: in-house RBICS economy codes and names of index members
against the provider's latest daily sector record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexguard import config
from indexguard.functions.dates import date_lit
from indexguard.functions.predicates import strict_match
from indexguard.functions.text import strip_unicode
from indexguard.operators.attributes import Attr, lookup_wide, versions
from indexguard.operators.ordering import latest_per_key
from indexguard.operators.universe import index_members
from indexguard.plans.corporate_actions import isin_rows

SECTOR_ATTRS = [
    Attr("ISIN", "isin"),
    Attr("RBICSEconomyId", "in_house_num", "int_value"),
    Attr("RBICSEconomyName", "in_house_name"),
]


def provider_window(facts: DataFrame, as_of: dt.date, lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """Provider rows dated from ``lookback_days`` before the run date up to the run date."""
    day = date_lit(as_of)
    return facts.where((F.col("date") >= F.date_sub(day, lookback_days)) & (F.col("date") <= day))


def latest_provider_sectors(facts: DataFrame, as_of: dt.date, lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """The latest provider record per exact ISIN in the window (ties to the greater code,
    then the greater name)."""
    rows = provider_window(facts, as_of, lookback_days).where(F.col("isin").isNotNull())
    return latest_per_key(rows, ["isin"], ["date", "rbics_econ_num", "rbics_econ_name"]).select(
        "isin", "date", "rbics_econ_num", "rbics_econ_name"
    )


def sector_members(timespans: DataFrame, members: DataFrame, chars: DataFrame, as_of: dt.date,
                   client_id: int = config.MAIN_CLIENT_ID) -> DataFrame:
    """Distinct member securities of the client's weighted snapshots on the run date that
    have at least one security attribute row."""
    universe = index_members(timespans, members, as_of, config.SNAPSHOT_TYPES, client_id, nonzero=True)
    known = versions(chars, "security").select("security_id")
    return universe.select("security_id").join(known, "security_id", "left_semi").distinct()


def provider_facts_for_members(facts: DataFrame, timespans: DataFrame, members: DataFrame, chars: DataFrame,
                               as_of: dt.date, lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """Provider rows of the window restricted to the members' ISINs by a semi join inside
    Spark; no key list travels through the driver or into SQL text."""
    securities = sector_members(timespans, members, chars, as_of)
    member_isins = isin_rows(chars, as_of).join(securities, "security_id", "left_semi").select("isin")
    return provider_window(facts, as_of, lookback_days).join(member_isins, "isin", "left_semi").select(
        "isin", "rbics_econ_num", "rbics_econ_name", "date"
    )


def compared_sectors(facts: DataFrame, timespans: DataFrame, members: DataFrame, chars: DataFrame, as_of: dt.date,
                     lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """Every member's in-house sector values beside the provider's latest record, stripped
    and compared; distinct rows, matching or not."""
    securities = sector_members(timespans, members, chars, as_of)
    inhouse = lookup_wide(securities, chars, "security", as_of, SECTOR_ATTRS, keys=securities)
    provider = latest_provider_sectors(facts, as_of, lookback_days).select(
        "isin",
        F.col("date").alias("provider_date"),
        F.col("rbics_econ_num").alias("provider_num"),
        F.col("rbics_econ_name").alias("provider_name"),
    )
    joined = inhouse.join(provider, "isin", "left")
    stripped = joined.select(
        "provider_date",
        strip_unicode(F.col("isin")).alias("isin"),
        "in_house_num",
        strip_unicode(F.col("in_house_name")).alias("in_house_name"),
        "provider_num",
        strip_unicode(F.col("provider_name")).alias("provider_name"),
    )
    return stripped.select(
        "*",
        strict_match(F.col("in_house_name"), F.col("provider_name")).alias("name_match"),
        strict_match(F.col("in_house_num"), F.col("provider_num")).alias("num_match"),
    ).distinct()


def sector_mismatches(facts, timespans, members, chars, as_of, lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """Members whose in-house sector code or name differs from the provider's."""
    compared = compared_sectors(facts, timespans, members, chars, as_of, lookback_days)
    return compared.where(~F.col("name_match") | ~F.col("num_match"))


def sector_mismatch_counts(compared: DataFrame) -> DataFrame:
    """One row: compared rows and mismatches per field (zeros with no members)."""
    return compared.agg(
        F.count("*").alias("n_compared"),
        F.count_if(~F.col("name_match")).alias("n_name_mismatch"),
        F.count_if(~F.col("num_match")).alias("n_num_mismatch"),
    )


_MEMBERS = """WITH sec AS (SELECT DISTINCT m.security_id FROM index_timespans t JOIN timespan_members m USING (timespan_id)
  WHERE t.valid_from = DATE '2026-08-12' AND t.type IN ('Open', 'Rebalance', 'Fixing') AND t.client_id = 3
    AND m.fraction IS NOT NULL AND m.fraction <> 0
    AND m.security_id IN (SELECT security_id FROM characteristics WHERE entity_kind = 'security')),
c AS (SELECT * FROM characteristics WHERE entity_kind = 'security'
  AND valid_from <= DATE '2026-08-12' AND valid_to >= DATE '2026-08-12'),
win AS (SELECT * FROM provider_sectors WHERE date >= DATE '2026-08-08' AND date <= DATE '2026-08-12')"""

_COMPARED = f"""{_MEMBERS},
latest AS (SELECT isin, arg_max_null(date, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS date,
    arg_max_null(rbics_econ_num, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS num,
    arg_max_null(rbics_econ_name, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS name
  FROM win WHERE isin IS NOT NULL GROUP BY isin),
inhouse AS (SELECT s.security_id, i.string_value AS isin, n.int_value AS num, x.string_value AS name FROM sec s
  LEFT JOIN c i ON i.security_id = s.security_id AND i.name = 'ISIN'
  LEFT JOIN c n ON n.security_id = s.security_id AND n.name = 'RBICSEconomyId'
  LEFT JOIN c x ON x.security_id = s.security_id AND x.name = 'RBICSEconomyName'),
j AS (SELECT l.date AS provider_date,
    regexp_replace(h.isin, '^[\\s\\p{{Z}}\\x0b\\x85]+|[\\s\\p{{Z}}\\x0b\\x85]+$', '', 'g') AS isin, h.num AS in_house_num,
    regexp_replace(h.name, '^[\\s\\p{{Z}}\\x0b\\x85]+|[\\s\\p{{Z}}\\x0b\\x85]+$', '', 'g') AS in_house_name, l.num AS provider_num,
    regexp_replace(l.name, '^[\\s\\p{{Z}}\\x0b\\x85]+|[\\s\\p{{Z}}\\x0b\\x85]+$', '', 'g') AS provider_name
  FROM inhouse h LEFT JOIN latest l ON l.isin = h.isin),
compared AS (SELECT DISTINCT *, coalesce(in_house_name = provider_name, false) AS name_match,
  coalesce(in_house_num = provider_num, false) AS num_match FROM j)"""

LATEST_PROVIDER_SECTORS_SQL = """SELECT isin,
  arg_max_null(date, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS date,
  arg_max_null(rbics_econ_num, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS rbics_econ_num,
  arg_max_null(rbics_econ_name, (date, rbics_econ_num IS NOT NULL, rbics_econ_num, rbics_econ_name IS NOT NULL, rbics_econ_name)) AS rbics_econ_name
FROM provider_sectors WHERE isin IS NOT NULL AND date >= DATE '2026-08-08' AND date <= DATE '2026-08-12' GROUP BY isin"""

PROVIDER_FACTS_FOR_MEMBERS_SQL = f"""{_MEMBERS}
SELECT w.isin, w.rbics_econ_num, w.rbics_econ_name, w.date FROM win w
WHERE w.isin IN (SELECT i.string_value FROM c i JOIN sec s USING (security_id) WHERE i.name = 'ISIN')"""

SECTOR_MISMATCHES_SQL = f"""{_COMPARED}
SELECT * FROM compared WHERE NOT name_match OR NOT num_match"""

SECTOR_MISMATCH_COUNTS_SQL = f"""{_COMPARED}
SELECT count(*) AS n_compared, count(*) FILTER (WHERE NOT name_match) AS n_name_mismatch,
  count(*) FILTER (WHERE NOT num_match) AS n_num_mismatch FROM compared"""


def provider_sector_gaps(facts: DataFrame, timespans: DataFrame, members: DataFrame, chars: DataFrame, as_of: dt.date,
                         lookback_days: int = config.SECTOR_LOOKBACK_DAYS) -> DataFrame:
    """Member securities whose ISIN (exact, NULL included) has no provider sector record in
    the lookback window: the reconciliation cannot confirm their sector at all."""
    securities = sector_members(timespans, members, chars, as_of)
    with_isin = securities.join(isin_rows(chars, as_of), "security_id", "left")
    covered = provider_window(facts, as_of, lookback_days).select("isin").where(F.col("isin").isNotNull())
    return with_isin.join(covered, "isin", "left_anti").select("security_id", "isin").distinct()


PROVIDER_SECTOR_GAPS_SQL = f"""{_MEMBERS}
SELECT DISTINCT s.security_id, i.string_value AS isin FROM sec s
LEFT JOIN c i ON i.security_id = s.security_id AND i.name = 'ISIN'
WHERE i.string_value IS NULL OR i.string_value NOT IN (SELECT isin FROM win WHERE isin IS NOT NULL)"""
