"""Checks on index snapshots (timespans) and their member rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexguard import config
from indexguard.functions.dates import (
    date_lit, is_weekday, previous_weekday, previous_weekday_of, t_minus_1, three_weekday_horizon,
)
from indexguard.operators.business_days import calendar_holidays
from indexguard.operators.ordering import duplicate_keys


def duplicate_open_timespans(timespans: DataFrame, as_of: dt.date) -> DataFrame:
    """Variations with more than one ``Open`` snapshot on the run date. Counting
    ``variation_id`` means the NULL group counts 0 and never qualifies."""
    rows = timespans.where((F.col("valid_from") == date_lit(as_of)) & (F.col("type") == "Open"))
    return duplicate_keys(rows, ["variation_id"], F.count("variation_id"))


def duplicate_close_timespans(timespans: DataFrame, as_of: dt.date, use_sql_t_minus_1: bool = False) -> DataFrame:
    """Variations with more than one ``Close`` snapshot on the previous weekday (or on the SQL
    T-1, which gives Saturday for a Sunday run). Counting rows lets NULL variations qualify."""
    day = date_lit(as_of)
    prev = t_minus_1(day) if use_sql_t_minus_1 else previous_weekday(day)
    rows = timespans.where((F.col("valid_from") == prev) & (F.col("type") == "Close"))
    return duplicate_keys(rows, ["variation_id"])


def duplicate_open_timespans_all_dates(timespans: DataFrame) -> DataFrame:
    """Every ``(valid_from, variation_id)`` with more than one ``Open`` snapshot."""
    rows = timespans.where(
        (F.col("type") == "Open") & F.col("valid_from").isNotNull() & F.col("variation_id").isNotNull()
    )
    return duplicate_keys(rows, ["valid_from", "variation_id"])


def weekend_timespans(timespans: DataFrame) -> DataFrame:
    """Snapshots dated on a Saturday or Sunday."""
    return (
        timespans.withColumn("day_of_week", F.dayofweek("valid_from"))
        .where(F.col("day_of_week").isin(1, 7))
        .select("timespan_id", "variation_id", "valid_from", "type", "day_of_week")
    )


def missing_timespans(
    timespans: DataFrame, chars: DataFrame, as_of: dt.date, calendar_id: int = config.INDEX_CALENDAR_ID
) -> DataFrame:
    """Business days on which a variation lacks the ``Open`` or ``Close`` snapshot that it had
    before, as unbroken series; daily checks find nothing wrong on such days.

    Open snapshots are due up to the run date, Close ones up to the weekday before. Series are
    read off the pauses between a variation's snapshots, so only days with one are ordered.
    """
    last = F.when(F.col("type") == "Open", date_lit(as_of)).otherwise(date_lit(previous_weekday_of(as_of)))
    holidays = calendar_holidays(chars, calendar_id).agg(F.collect_set("day")).scalar()
    days = (
        timespans.where(F.col("variation_id").isNotNull() & F.col("type").isin("Open", "Close") & (F.col("valid_from") <= last))
        .select("variation_id", "type", F.col("valid_from").alias("day"))
        .distinct()
        .withColumn("holidays", holidays)
    )
    each = Window.partitionBy("variation_id", "type")
    business = is_weekday(F.col("day")) & ~F.array_contains("holidays", F.col("day"))
    # Snapshots on other days don't break a series.
    counted = days.withColumn("first", F.min("day").over(each)).where(business | (F.col("day") == F.col("first")))
    until = F.coalesce(F.lead("day").over(each.orderBy("day")), F.date_add(last, 1))
    pauses = counted.withColumn("until", until).where(F.date_diff("until", "day") > 1)
    between = F.filter(F.sequence(F.date_add("day", 1), F.date_sub("until", 1)), is_weekday)
    missing = pauses.withColumn("missing", F.array_except(between, "holidays")).where(F.size("missing") > 0)
    return missing.select(
        "variation_id",
        "type",
        F.element_at("missing", 1).alias("first_missing"),
        F.element_at("missing", -1).alias("last_missing"),
        F.size("missing").cast("bigint").alias("n_days"),
    )


def client_variations(timespans: DataFrame, client_id: int = 3) -> DataFrame:
    """A client's variations with their number of snapshots and last snapshot date."""
    return (
        timespans.where((F.col("client_id") == client_id) & F.col("variation_id").isNotNull())
        .groupBy("variation_id")
        .agg(F.count("*").alias("n_timespans"), F.max("valid_from").alias("last_date"))
    )


def run_date_offsets(timespans: DataFrame) -> DataFrame:
    """The run-date arithmetic for every snapshot date."""
    d = F.col("d")
    return (
        timespans.select(F.col("valid_from").alias("d"))
        .where(d.isNotNull())
        .distinct()
        .select(
            "d",
            F.weekday(d).alias("weekday"),
            previous_weekday(d).alias("prev_weekday"),
            t_minus_1(d).alias("t_minus_1"),
            three_weekday_horizon(d).alias("horizon"),
        )
    )


def daily_member_counts(timespans: DataFrame, members: DataFrame) -> DataFrame:
    """Per ``(valid_from, type)``: snapshots, joined member rows and distinct listings.

    Member rows are reduced to ``(timespan_id, listing_id, rows)`` before the join so
    the shuffle carries one row per distinct member, not every repeat.
    """
    per_member = members.groupBy("timespan_id", "listing_id").agg(F.count("*").alias("_rows"))
    joined = per_member.join(timespans.select("timespan_id", "valid_from", "type"), "timespan_id", "inner")
    member_stats = joined.groupBy("valid_from", "type").agg(
        F.sum("_rows").alias("n_member_rows"), F.count_distinct("listing_id").alias("n_listings")
    )
    snaps = timespans.groupBy("valid_from", "type").agg(F.count("*").alias("n_timespans"))
    cond = snaps["valid_from"].eqNullSafe(member_stats["valid_from"]) & (snaps["type"] == member_stats["type"])
    return snaps.join(member_stats, cond, "left").select(
        snaps["valid_from"],
        snaps["type"],
        "n_timespans",
        F.coalesce(F.col("n_member_rows"), F.lit(0)).cast("bigint").alias("n_member_rows"),
        F.coalesce(F.col("n_listings"), F.lit(0)).cast("bigint").alias("n_listings"),
    )


def member_turnover(timespans: DataFrame, members: DataFrame) -> DataFrame:
    """Day-over-day additions and removals of listings in each variation's ``Open`` snapshots.

    The member set of a date is the distinct listings of all that day's Open snapshots.
    Each set is compared with the previous date's set by a keyed union and aggregation
    on ``(variation_id, valid_from, listing_id)``, never by pairing rows.
    """
    opens = timespans.where(
        (F.col("type") == "Open") & F.col("variation_id").isNotNull() & F.col("valid_from").isNotNull()
    ).select("timespan_id", "variation_id", "valid_from")
    dates = opens.select("variation_id", "valid_from").distinct()
    dates = dates.withColumn(
        "prev_date", F.lag("valid_from").over(Window.partitionBy("variation_id").orderBy("valid_from"))
    )
    sets = members.select("timespan_id", "listing_id").join(opens, "timespan_id").select(
        "variation_id", "valid_from", "listing_id"
    ).distinct()
    nxt = dates.where(F.col("prev_date").isNotNull()).select(
        "variation_id", F.col("prev_date").alias("set_date"), F.col("valid_from").alias("next_date")
    )
    current = sets.select("variation_id", "valid_from", "listing_id", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
    previous = (
        sets.withColumnRenamed("valid_from", "set_date")
        .join(nxt, ["variation_id", "set_date"])
        .select("variation_id", F.col("next_date").alias("valid_from"), "listing_id", F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    )
    flags = (
        current.unionByName(previous)
        .groupBy("variation_id", "valid_from", "listing_id")
        .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    )
    counts = flags.groupBy("variation_id", "valid_from").agg(
        F.sum("cur").alias("n_members"),
        F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("n_added"),
        F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("n_removed"),
    )
    return (
        dates.where(F.col("prev_date").isNotNull())
        .join(counts, ["variation_id", "valid_from"], "left")
        .select(
            "variation_id",
            "valid_from",
            "prev_date",
            F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint").alias("n_members"),
            F.coalesce(F.col("n_added"), F.lit(0)).cast("bigint").alias("n_added"),
            F.coalesce(F.col("n_removed"), F.lit(0)).cast("bigint").alias("n_removed"),
        )
    )


def snapshot_weight_summary(members: DataFrame, timespans: DataFrame) -> DataFrame:
    """Per snapshot with members: rows, zero and missing weights and the weight total.
    Aggregated before the join, so the join sees one row per snapshot."""
    stats = members.groupBy("timespan_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("fraction") == 0).alias("n_zero"),
        F.count_if(F.col("fraction").isNull()).alias("n_null"),
        F.sum("fraction").alias("fraction_sum"),
    )
    snaps = timespans.select("timespan_id", "variation_id", "valid_from", "type")
    return stats.join(snaps, "timespan_id", "left").select(
        "timespan_id", "variation_id", "valid_from", "type", "n_rows", "n_zero", "n_null", "fraction_sum"
    )


def duplicate_member_rows(members: DataFrame) -> DataFrame:
    """Listings entered more than once in one snapshot, with the number of distinct weights
    and whether all the repeated rows are identical (NULLs equal)."""

    def same(c: str):
        n = F.count(c)
        return (n == 0) | ((n == F.count("*")) & (F.min(c) == F.max(c)))

    return (
        members.groupBy("timespan_id", "listing_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("fraction").alias("n_fractions"),
            (same("config_id") & same("security_id") & same("fraction")).alias("identical"),
        )
        .where(F.col("n_rows") > 1)
    )


def orphan_members(members: DataFrame, timespans: DataFrame, instruments: DataFrame) -> DataFrame:
    """Member rows pointing to no snapshot, to an unknown listing, or to a security other
    than the listing's; one row per problem."""
    snaps = timespans.select("timespan_id", F.lit(True).alias("_has_snapshot")).dropDuplicates(["timespan_id"])
    listings = instruments.select("listing_id", F.col("security_id").alias("_inst_security"), F.lit(True).alias("_known"))
    joined = members.select("timespan_id", "listing_id", "security_id").join(snaps, "timespan_id", "left").join(
        listings, "listing_id", "left"
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_has_snapshot").isNull(), F.lit("no_snapshot")),
            F.when(F.col("_known").isNull(), F.lit("no_listing")),
            F.when(
                F.col("_known").isNotNull()
                & (F.col("security_id").isNull() | (F.col("security_id") != F.col("_inst_security"))),
                F.lit("security_mismatch"),
            ),
        )
    )
    return joined.select("timespan_id", "listing_id", "security_id", F.explode(problems).alias("problem"))


DUPLICATE_OPEN_TIMESPANS_SQL = """SELECT variation_id, count(variation_id) AS ct FROM index_timespans
WHERE valid_from = DATE '2026-08-12' AND type = 'Open' GROUP BY variation_id HAVING count(variation_id) > 1"""

DUPLICATE_CLOSE_TIMESPANS_SQL = """SELECT variation_id, count(*) AS ct FROM index_timespans
WHERE valid_from = DATE '2026-08-11' AND type = 'Close' GROUP BY variation_id HAVING count(*) > 1"""

DUPLICATE_OPEN_TIMESPANS_ALL_DATES_SQL = """SELECT valid_from, variation_id, count(*) AS ct FROM index_timespans
WHERE type = 'Open' AND valid_from IS NOT NULL AND variation_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

WEEKEND_TIMESPANS_SQL = """SELECT timespan_id, variation_id, valid_from, type, dayofweek(valid_from) + 1 AS day_of_week
FROM index_timespans WHERE dayofweek(valid_from) IN (0, 6)"""

CLIENT_VARIATIONS_SQL = """SELECT variation_id, count(*) AS n_timespans, max(valid_from) AS last_date
FROM index_timespans WHERE client_id = 3 AND variation_id IS NOT NULL GROUP BY 1"""

RUN_DATE_OFFSETS_SQL = """SELECT d, isodow(d) - 1 AS weekday,
  CASE isodow(d) WHEN 1 THEN d - 3 WHEN 7 THEN d - 2 ELSE d - 1 END AS prev_weekday,
  CASE isodow(d) WHEN 1 THEN d - 3 ELSE d - 1 END AS t_minus_1,
  CASE WHEN isodow(d) <= 2 THEN d + 3 WHEN isodow(d) <= 5 THEN d + 5 END AS horizon
FROM (SELECT DISTINCT valid_from AS d FROM index_timespans WHERE valid_from IS NOT NULL)"""

DAILY_MEMBER_COUNTS_SQL = """WITH s AS (SELECT valid_from, type, count(*) AS n_timespans FROM index_timespans GROUP BY 1, 2),
m AS (SELECT t.valid_from, t.type, count(*) AS n_member_rows, count(DISTINCT m.listing_id) AS n_listings
      FROM timespan_members m JOIN index_timespans t USING (timespan_id) GROUP BY 1, 2)
SELECT s.valid_from, s.type, s.n_timespans, coalesce(m.n_member_rows, 0) AS n_member_rows,
  coalesce(m.n_listings, 0) AS n_listings
FROM s LEFT JOIN m ON s.valid_from IS NOT DISTINCT FROM m.valid_from AND s.type = m.type"""

MEMBER_TURNOVER_SQL = """WITH o AS (SELECT timespan_id, variation_id, valid_from FROM index_timespans
  WHERE type = 'Open' AND variation_id IS NOT NULL AND valid_from IS NOT NULL),
d AS (SELECT variation_id, valid_from, lag(valid_from) OVER (PARTITION BY variation_id ORDER BY valid_from) AS prev_date
      FROM (SELECT DISTINCT variation_id, valid_from FROM o)),
s AS (SELECT DISTINCT o.variation_id, o.valid_from, m.listing_id FROM timespan_members m JOIN o USING (timespan_id))
SELECT d.variation_id, d.valid_from, d.prev_date,
  (SELECT count(*) FROM s WHERE s.variation_id = d.variation_id AND s.valid_from = d.valid_from) AS n_members,
  (SELECT count(*) FROM s WHERE s.variation_id = d.variation_id AND s.valid_from = d.valid_from
     AND s.listing_id NOT IN (SELECT p.listing_id FROM s p WHERE p.variation_id = d.variation_id AND p.valid_from = d.prev_date)) AS n_added,
  (SELECT count(*) FROM s p WHERE p.variation_id = d.variation_id AND p.valid_from = d.prev_date
     AND p.listing_id NOT IN (SELECT c.listing_id FROM s c WHERE c.variation_id = d.variation_id AND c.valid_from = d.valid_from)) AS n_removed
FROM d WHERE d.prev_date IS NOT NULL"""

SNAPSHOT_WEIGHT_SUMMARY_SQL = """SELECT m.timespan_id, t.variation_id, t.valid_from, t.type, m.n_rows, m.n_zero, m.n_null, m.fraction_sum
FROM (SELECT timespan_id, count(*) AS n_rows, count(*) FILTER (WHERE fraction = 0) AS n_zero,
        count(*) FILTER (WHERE fraction IS NULL) AS n_null, sum(fraction) AS fraction_sum
      FROM timespan_members GROUP BY 1) m
LEFT JOIN index_timespans t USING (timespan_id)"""

DUPLICATE_MEMBER_ROWS_SQL = """SELECT timespan_id, listing_id, count(*) AS n_rows, count(DISTINCT fraction) AS n_fractions,
  count(DISTINCT (config_id, security_id, fraction)) = 1 AS identical
FROM timespan_members GROUP BY 1, 2 HAVING count(*) > 1"""

ORPHAN_MEMBERS_SQL = """SELECT m.timespan_id, m.listing_id, m.security_id, 'no_snapshot' AS problem FROM timespan_members m
WHERE m.timespan_id NOT IN (SELECT timespan_id FROM index_timespans)
UNION ALL
SELECT m.timespan_id, m.listing_id, m.security_id, 'no_listing' FROM timespan_members m
WHERE m.listing_id NOT IN (SELECT listing_id FROM instruments)
UNION ALL
SELECT m.timespan_id, m.listing_id, m.security_id, 'security_mismatch' FROM timespan_members m
JOIN instruments i USING (listing_id) WHERE m.security_id IS DISTINCT FROM i.security_id"""

MISSING_TIMESPANS_SQL = """WITH s AS (SELECT variation_id, type, valid_from FROM index_timespans
  WHERE variation_id IS NOT NULL AND type IN ('Open', 'Close')),
began AS (SELECT variation_id, type, min(valid_from) AS began,
    CASE type WHEN 'Open' THEN DATE '2026-08-12' ELSE DATE '2026-08-11' END AS due FROM s GROUP BY 1, 2),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS k
  FROM (SELECT CAST(unnest(generate_series((SELECT min(began) FROM began), DATE '2026-08-12', INTERVAL 1 DAY)) AS DATE) AS day)
  WHERE isodow(day) <= 5 AND day NOT IN (SELECT valid_from FROM characteristics
    WHERE entity_kind = 'calendar' AND calendar_id = 134 AND valid_from IS NOT NULL)),
missing AS (SELECT b.variation_id, b.type, d.day, d.k FROM began b JOIN days d ON d.day > b.began AND d.day <= b.due
  ANTI JOIN s ON s.variation_id = b.variation_id AND s.type = b.type AND s.valid_from = d.day),
series AS (SELECT *, k - row_number() OVER (PARTITION BY variation_id, type ORDER BY k) AS series FROM missing)
SELECT variation_id, type, min(day) AS first_missing, max(day) AS last_missing, count(*) AS n_days
FROM series GROUP BY variation_id, type, series"""
