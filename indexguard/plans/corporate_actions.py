"""Corporate actions: notices due from the provider feed, late confirmed actions on
index members, and reconciliation of provider records with in-house actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexguard import config
from indexguard.config import RunClock
from indexguard.functions.dates import date_lit, midnight, next_weekday, previous_weekday_of, three_weekday_horizon, ts_lit
from indexguard.functions.predicates import contains_any, valid_on
from indexguard.operators.attributes import versions
from indexguard.operators.business_days import calendar_holidays, shift_business_days
from indexguard.operators.ordering import latest_per_key, null_last_key
from indexguard.operators.universe import index_members
from indexguard.sources.feed import feed_date_of, feed_rows

# Provider records counted in one task; their events and ISINs then take some 100 MB.
RECORDS_PER_PARTITION = 250_000

DIVIDEND_FIELDS = [
    ("gross_distribution_rate", "gross_amount"),
    ("non_taxable_amount", "non_taxable_amount"),
    ("pid", "pid"),
    ("non_pid", "non_pid"),
    ("currency", "currency"),
]


def isin_rows(chars: DataFrame, as_of: dt.date) -> DataFrame:
    """``(security_id, isin)`` of every ISIN version valid on the run date."""
    return (
        versions(chars, "security", ["ISIN"])
        .where(valid_on(as_of))
        .select("security_id", F.col("string_value").alias("isin"))
    )


def business_day_shift(actions: DataFrame, chars: DataFrame, n: int = config.NOTICE_LEAD_DAYS,
                       calendar_id: int = config.INDEX_CALENDAR_ID) -> DataFrame:
    """Every distinct effective date moved ``n`` business days back and forward."""
    dates = actions.select(F.col("effective_date").alias("d"))
    return shift_business_days(dates, calendar_holidays(chars, calendar_id), n)


def noticed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows of confirmed mergers, takeovers, demergers and delistings."""
    return feed.where(
        (F.col("Status") == "confirmed")
        & (
            contains_any(F.col("CorpActionType"), config.NOTICE_TYPE_WORDS)
            | contains_any(F.col("CorpActionCategory"), config.NOTICE_CATEGORY_WORDS)
        )
    )


def with_notice_date(rows: DataFrame, chars: DataFrame, lead_days: int, calendar_id: int) -> DataFrame:
    """Adds ``notice_date``, ``lead_days`` business days before ``EffectiveDate``."""
    shifted = shift_business_days(
        rows.select(F.col("EffectiveDate").alias("d")), calendar_holidays(chars, calendar_id), lead_days
    ).select(F.col("d").alias("EffectiveDate"), F.col("d_minus").alias("notice_date"))
    return rows.join(shifted, "EffectiveDate", "left")


def notice_ledger(
    lines: DataFrame, chars: DataFrame, as_of: dt.date, lead_days: int = config.NOTICE_LEAD_DAYS,
    calendar_id: int = config.INDEX_CALENDAR_ID,
) -> DataFrame:
    """Whether each noticed action of the feed history was flagged on its notice date, missed, or is still to come.

    The daily check reads a weekday's file on the next weekday, its run day. ``first_run``, ``last_run`` and ``n_runs`` tell
    on which run days up to ``as_of`` an action was seen. A moved effective date makes another action.
    """
    feed_date = feed_date_of(F.col("path"))
    read = lines.where((F.weekday(feed_date) < 5) & (next_weekday(feed_date) <= date_lit(as_of)))
    seen = (
        noticed_rows(feed_rows(read))
        .groupBy("ISIN", "RIC", "CorpActionType", "EffectiveDate")
        .agg(F.collect_set(next_weekday(F.col("feed_date"))).alias("runs"))
    )
    state = F.when(F.array_contains("runs", F.col("notice_date")), "flagged").when(F.col("notice_date") > date_lit(as_of), "upcoming")
    return with_notice_date(seen, chars, lead_days, calendar_id).select(
        "ISIN", "RIC", "CorpActionType", "EffectiveDate", "notice_date", F.array_min("runs").alias("first_run"),
        F.array_max("runs").alias("last_run"), F.size("runs").cast("bigint").alias("n_runs"), state.otherwise("missed").alias("state"),
    )


def notice_schedule(
    lines: DataFrame, chars: DataFrame, as_of: dt.date, lead_days: int = config.NOTICE_LEAD_DAYS,
    calendar_id: int = config.INDEX_CALENDAR_ID,
) -> DataFrame:
    """Confirmed mergers, takeovers, demergers and delistings from the previous weekday's
    feed, with the notice date ``lead_days`` business days before they take effect.
    ``Send_notice_today = 'Yes'`` rows are the notices due on the run date."""
    read = feed_date_of(F.col("path")) == date_lit(previous_weekday_of(as_of))
    return (
        with_notice_date(noticed_rows(feed_rows(lines.where(read))), chars, lead_days, calendar_id)
        .select(
            "ISIN",
            "RIC",
            "ConstituentName",
            "CorpActionType",
            "EffectiveDate",
            "notice_date",
            F.when(F.col("notice_date") == date_lit(as_of), "Yes").otherwise("No").alias("Send_notice_today"),
        )
        .distinct()
    )


def confirmed_main_provider(updates: DataFrame) -> DataFrame:
    return updates.where(
        (F.col("status_id") == config.CA_CONFIRMED_STATUS) & (F.col("provider_id") == config.CA_MAIN_PROVIDER)
    )


def late_corporate_actions(
    updates: DataFrame, chars: DataFrame, actions: DataFrame, timespans: DataFrame, members: DataFrame,
    clock: RunClock, client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    """Actions on the client's weighted Open members confirmed or updated on the run date
    that take effect from the run date to three weekdays later; one row per
    ``(isin, action_name, effective_date)``, the latest update winning."""
    as_of = clock.as_of
    isins = isin_rows(chars, as_of)
    universe = index_members(timespans, members, as_of, ["Open"], client_id, nonzero=True).select("security_id")
    member_isins = isins.join(universe, "security_id", "left_semi").select("isin")
    todays = confirmed_main_provider(updates).where(
        (F.col("last_updated_at") >= ts_lit(midnight(as_of))) & (F.col("last_updated_at") <= ts_lit(clock.now))
    )
    records = todays.join(member_isins, "isin", "left_semi").select("isin", "provider_event_id", "last_updated_at")
    names = (
        versions(chars, "security", ["Name"]).where(valid_on(as_of)).select("security_id", F.col("string_value").alias("security_name"))
    )
    due = actions.where(
        (F.col("effective_date") >= date_lit(as_of)) & (F.col("effective_date") <= three_weekday_horizon(date_lit(as_of)))
    ).select(
        "security_id",
        F.col("provider_action_id").alias("provider_event_id"),
        "action_name",
        "effective_date",
        F.explode_outer("dividends").alias("d"),
    )
    rows = (
        records.join(isins, "isin")
        .join(names, "security_id")
        .join(due, ["security_id", "provider_event_id"])
        .select(
            "isin",
            "security_name",
            "action_name",
            "effective_date",
            *[F.col("d").getField(src).alias(out) for src, out in DIVIDEND_FIELDS],
            "last_updated_at",
        )
    )
    keys = ["isin", "action_name", "effective_date"]
    payload = ["security_name", "gross_amount", "non_taxable_amount", "pid", "non_pid", "currency"]
    latest = latest_per_key(rows, keys, ["last_updated_at"], payload)
    return latest.select(*keys[:1], "security_name", *keys[1:], *payload[1:], "last_updated_at")


def client_extract(late: DataFrame) -> DataFrame:
    """The late-action table as sent to the client: no update time, NULLs as empty text."""
    return late.drop("last_updated_at").select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in late.columns if c != "last_updated_at"]
    )


def isin_to_security(updates: DataFrame, chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Provider ISINs resolved, exactly, to the securities holding them on the run date."""
    provider_isins = updates.select("isin").where(F.col("isin").isNotNull()).distinct()
    return provider_isins.join(isin_rows(chars, as_of), "isin").select("isin", "security_id").distinct()


def unresolved_ca_updates(updates: DataFrame, chars: DataFrame, as_of: dt.date) -> DataFrame:
    """Confirmed main-provider records whose ISIN is NULL or held by no security on the run
    date. Records are reduced per ``(isin, event)`` before the anti join, so re-sent
    events of a busy ISIN are combined map-side."""
    per_event = confirmed_main_provider(updates).groupBy("isin", "provider_event_id").agg(
        F.count("*").alias("n_rows"), F.max("last_updated_at").alias("last_updated_at")
    )
    known = isin_rows(chars, as_of).select("isin").where(F.col("isin").isNotNull())
    return per_event.join(known, "isin", "left_anti")


def unmatched_ca_updates(updates: DataFrame, chars: DataFrame, actions: DataFrame, as_of: dt.date) -> DataFrame:
    """Confirmed main-provider records that resolve to a security but have no in-house action
    with the same event id on that security."""
    events = confirmed_main_provider(updates).select("isin", "provider_event_id").distinct()
    resolved = events.join(isin_rows(chars, as_of), "isin").select("isin", "security_id", "provider_event_id").distinct()
    inhouse = actions.select("security_id", F.col("provider_action_id").alias("provider_event_id"))
    return resolved.join(inhouse, ["security_id", "provider_event_id"], "left_anti").select(
        "isin", "security_id", "provider_event_id"
    )


def feed_action_reconciliation(
    lines: DataFrame, actions: DataFrame, updates: DataFrame, chars: DataFrame, timespans: DataFrame, members: DataFrame,
    as_of: dt.date, client_id: int = config.MAIN_CLIENT_ID,
) -> DataFrame:
    """Confirmed actions still to take effect on the client's members, by ISIN and date: what
    the previous weekday's feed and the in-house records hold, and which side lacks them."""
    universe = index_members(timespans, members, as_of, ["Open"], client_id, nonzero=True).select("security_id")
    held = isin_rows(chars, as_of).where(F.col("isin").isNotNull()).distinct()
    member_isins = held.join(universe, "security_id", "left_semi").select("isin")
    keys = ["isin", "effective_date"]
    feed = (
        feed_rows(lines)
        .where((F.col("feed_date") == date_lit(previous_weekday_of(as_of))) & (F.col("Status") == "confirmed"))
        .select(F.col("ISIN").alias("isin"), F.col("EffectiveDate").alias("effective_date"), "CorpActionType")
        .where(F.col("effective_date") >= date_lit(as_of))
        .join(member_isins, "isin", "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("CorpActionType")).alias("feed_types"))
    )
    main = updates.where(F.col("provider_id") == config.CA_MAIN_PROVIDER)
    confirmed = latest_ca_update_per_event(main).where(F.col("status_id") == config.CA_CONFIRMED_STATUS)
    in_house = (
        actions.where(F.col("effective_date") >= date_lit(as_of))
        .select("security_id", F.col("provider_action_id").alias("provider_event_id"), "action_name", "effective_date")
        .join(held.join(member_isins, "isin", "left_semi"), "security_id")
        .join(confirmed, "provider_event_id", "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("action_name")).alias("action_names"))
    )
    none = F.array().cast("array<string>")
    state = F.when(F.col("feed_types").isNull(), "in_house_only").when(F.col("action_names").isNull(), "feed_only").otherwise("both")
    return feed.join(in_house, keys, "full").select(
        *keys, F.coalesce("feed_types", none).alias("feed_types"), F.coalesce("action_names", none).alias("action_names"),
        state.alias("state"),
    )


def dividend_entry_anomalies(actions: DataFrame, names=config.DIVIDEND_ACTION_NAMES) -> DataFrame:
    """Dividend actions with no, several or incomplete dividend entries."""
    divs = F.col("dividends")
    n_entries = F.when(divs.isNotNull(), F.size(divs))
    n_null_gross = F.when(divs.isNotNull(), F.size(F.filter(divs, lambda e: e.getField("gross_distribution_rate").isNull())))
    rows = actions.where(F.col("action_name").isin(list(names))).select(
        "action_id", "action_name", "effective_date", n_entries.alias("n_entries"), n_null_gross.alias("n_null_gross")
    )
    bad = F.col("n_entries").isNull() | (F.col("n_entries") != 1) | (F.col("n_null_gross") > 0)
    return rows.where(bad)


def latest_ca_update_per_event(updates: DataFrame) -> DataFrame:
    """The latest provider record of every event (greatest time, then status, then ISIN;
    NULLs rank last) with the number of records of the event."""
    keys = ["provider_id", "provider_event_id"]
    best = F.max(null_last_key("last_updated_at", "status_id", "isin")).alias("_best")
    out = updates.groupBy(*keys).agg(best, F.count("*").alias("n_records"))
    return out.select(
        *keys,
        F.col("_best.isin").alias("isin"),
        F.col("_best.status_id").alias("status_id"),
        F.col("_best.last_updated_at").alias("last_updated_at"),
        "n_records",
    )


def ca_update_daily_volume(updates: DataFrame) -> DataFrame:
    """Per update date and provider: records, distinct events, distinct ISINs, confirmed records.

    Nearly every record has an event of its own, so counting before the shuffle would only hold a file's
    events in memory. Records are dealt out by event and by ISIN first, and counted where they arrive. The
    number of partitions follows that of the records, so a task's memory stays the same for larger tables."""
    day = ["update_date", "provider_id"]
    partitions = 1 + updates.count() // RECORDS_PER_PARTITION
    confirmed = F.coalesce(F.col("status_id") == config.CA_CONFIRMED_STATUS, F.lit(False))
    event = F.struct(F.lit(True).alias("is_event"), F.col("provider_event_id").alias("value"), confirmed.alias("confirmed"))
    isin = F.struct(F.lit(False).alias("is_event"), F.col("isin").alias("value"), F.lit(False).alias("confirmed"))
    values = (
        updates.where(F.col("last_updated_at").isNotNull())
        .select(F.to_date("last_updated_at").alias("update_date"), "provider_id", F.inline(F.array(event, isin)))
        .repartition(partitions, *day, "is_event", "value")
        .groupBy(*day, "is_event", "value")
        .agg(F.count("*").alias("n"), F.count_if("confirmed").alias("n_confirmed"))
    )
    found = F.col("value").isNotNull()
    return values.groupBy(*day).agg(
        F.sum(F.when(F.col("is_event"), F.col("n")).otherwise(0)).alias("n_records"),
        F.count_if(F.col("is_event") & found).alias("n_events"),
        F.count_if(~F.col("is_event") & found).alias("n_isins"),
        F.sum("n_confirmed").alias("n_confirmed"),
    )


def upcoming_member_actions(timespans: DataFrame, members: DataFrame, actions: DataFrame, as_of: dt.date,
                            horizon_days: int = 10) -> DataFrame:
    """Actions in the next ``horizon_days`` days on securities in each client's Open
    snapshots on the run date, with the number of the client's snapshots holding them.
    Memberships are reduced to ``(client, security)`` before meeting the actions."""
    snaps = timespans.where(
        (F.col("valid_from") == date_lit(as_of)) & (F.col("type") == "Open") & F.col("client_id").isNotNull()
    ).select("timespan_id", "client_id")
    held = (
        members.where(F.col("security_id").isNotNull())
        .select("timespan_id", "security_id")
        .join(snaps, "timespan_id")
        .groupBy("client_id", "security_id")
        .agg(F.count_distinct("timespan_id").alias("n_snapshots"))
    )
    soon = actions.where(
        (F.col("effective_date") >= date_lit(as_of)) & (F.col("effective_date") <= F.date_add(date_lit(as_of), horizon_days))
    ).select("security_id", "action_id", "action_name", "effective_date")
    return soon.join(held, "security_id").select(
        "client_id", "security_id", "action_id", "action_name", "effective_date", "n_snapshots"
    )


_ISIN_T = """SELECT security_id, string_value AS isin FROM characteristics WHERE entity_kind = 'security' AND name = 'ISIN'
  AND valid_from <= DATE '2026-08-12' AND valid_to >= DATE '2026-08-12'"""

ISIN_TO_SECURITY_SQL = f"""SELECT DISTINCT u.isin, s.security_id FROM ca_updates u JOIN ({_ISIN_T}) s ON s.isin = u.isin"""

UNRESOLVED_CA_UPDATES_SQL = f"""SELECT isin, provider_event_id, count(*) AS n_rows, max(last_updated_at) AS last_updated_at
FROM ca_updates u WHERE status_id = 2 AND provider_id = 7
  AND (isin IS NULL OR NOT EXISTS (SELECT 1 FROM ({_ISIN_T}) s WHERE s.isin = u.isin))
GROUP BY 1, 2"""

UNMATCHED_CA_UPDATES_SQL = f"""SELECT DISTINCT u.isin, s.security_id, u.provider_event_id
FROM ca_updates u JOIN ({_ISIN_T}) s ON s.isin = u.isin
WHERE u.status_id = 2 AND u.provider_id = 7
  AND NOT EXISTS (SELECT 1 FROM ca_actions a WHERE a.security_id = s.security_id AND a.provider_action_id = u.provider_event_id)"""

DIVIDEND_ENTRY_ANOMALIES_SQL = """SELECT action_id, action_name, effective_date, n_entries, n_null_gross FROM (
  SELECT action_id, action_name, effective_date, len(dividends)::INT AS n_entries,
    len(list_filter(dividends, lambda e: e.gross_distribution_rate IS NULL))::INT AS n_null_gross
  FROM ca_actions WHERE action_name IN ('Cash Dividend', 'Stock Dividend', 'Special Dividend'))
WHERE n_entries IS NULL OR n_entries <> 1 OR n_null_gross > 0"""

LATEST_CA_UPDATE_PER_EVENT_SQL = """SELECT provider_id, provider_event_id,
  arg_max_null(isin, (last_updated_at IS NOT NULL, last_updated_at, status_id IS NOT NULL, status_id, isin IS NOT NULL, isin)) AS isin,
  arg_max_null(status_id, (last_updated_at IS NOT NULL, last_updated_at, status_id IS NOT NULL, status_id, isin IS NOT NULL, isin)) AS status_id,
  max(last_updated_at) AS last_updated_at, count(*) AS n_records
FROM ca_updates GROUP BY 1, 2"""

CA_UPDATE_DAILY_VOLUME_SQL = """SELECT CAST(last_updated_at AS DATE) AS update_date, provider_id, count(*) AS n_records,
  count(DISTINCT provider_event_id) AS n_events, count(DISTINCT isin) AS n_isins,
  count(*) FILTER (WHERE status_id = 2) AS n_confirmed
FROM ca_updates WHERE last_updated_at IS NOT NULL GROUP BY 1, 2"""

UPCOMING_MEMBER_ACTIONS_SQL = """WITH held AS (SELECT t.client_id, m.security_id, count(DISTINCT t.timespan_id) AS n_snapshots
  FROM index_timespans t JOIN timespan_members m USING (timespan_id)
  WHERE t.valid_from = DATE '2026-08-12' AND t.type = 'Open' AND t.client_id IS NOT NULL AND m.security_id IS NOT NULL
  GROUP BY 1, 2)
SELECT h.client_id, a.security_id, a.action_id, a.action_name, a.effective_date, h.n_snapshots
FROM ca_actions a JOIN held h ON h.security_id = a.security_id
WHERE a.effective_date BETWEEN DATE '2026-08-12' AND DATE '2026-08-22'"""

_FEED_PARSED = """WITH h AS (SELECT path, string_split(line, ';') AS header FROM ca_feed_lines WHERE line_no = 1),
p AS (SELECT l.path, l.line_no, l.line, string_split(l.line, ';') AS f, h.header FROM ca_feed_lines l
  LEFT JOIN h USING (path) WHERE l.line_no > 1 AND l.line <> ''),
v AS (SELECT path, line_no, line, TRY_CAST(regexp_extract(path, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS feed_date,
  coalesce(len(f) = len(header), false) AS fields_ok,
  CASE WHEN list_position(header, 'ISIN') > 0 THEN f[list_position(header, 'ISIN')] END AS ISIN,
  CASE WHEN list_position(header, 'RIC') > 0 THEN f[list_position(header, 'RIC')] END AS RIC,
  CASE WHEN list_position(header, 'ConstituentName') > 0 THEN f[list_position(header, 'ConstituentName')] END AS ConstituentName,
  CASE WHEN list_position(header, 'CorpActionType') > 0 THEN f[list_position(header, 'CorpActionType')] END AS CorpActionType,
  CASE WHEN list_position(header, 'CorpActionCategory') > 0 THEN f[list_position(header, 'CorpActionCategory')] END AS CorpActionCategory,
  CASE WHEN list_position(header, 'Status') > 0 THEN f[list_position(header, 'Status')] END AS Status,
  CASE WHEN list_position(header, 'EffectiveDate') > 0 THEN f[list_position(header, 'EffectiveDate')] END AS eff,
  CASE WHEN list_position(header, 'AnnouncementDate') > 0 THEN f[list_position(header, 'AnnouncementDate')] END AS ann,
  CASE WHEN list_position(header, 'Comment') > 0 THEN f[list_position(header, 'Comment')] END AS Comment
  FROM p),
t AS (SELECT *, CASE WHEN regexp_full_match(eff, '[0-9]{8}') THEN try_strptime(eff, '%Y%m%d')::DATE END AS EffectiveDate,
  CASE WHEN regexp_full_match(ann, '[0-9]{8}') THEN try_strptime(ann, '%Y%m%d')::DATE END AS AnnouncementDate FROM v)"""

CA_FEED_INGEST_SQL = f"""{_FEED_PARSED}
SELECT path, line_no, feed_date, ISIN, RIC, ConstituentName, CorpActionType, CorpActionCategory, Status,
  EffectiveDate, AnnouncementDate, Comment FROM t WHERE fields_ok AND EffectiveDate IS NOT NULL"""

CA_FEED_REJECTS_SQL = f"""{_FEED_PARSED}
SELECT path, line_no, line, CASE WHEN NOT fields_ok THEN 'field_count' ELSE 'bad_effective_date' END AS reason
FROM t WHERE NOT fields_ok OR EffectiveDate IS NULL"""

CA_FEED_FILE_AUDIT_SQL = """SELECT path, TRY_CAST(regexp_extract(path, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS feed_date,
  count(*) AS n_lines, sum(octet_length(encode(line)) + 1)::BIGINT AS size_bytes,
  sum(octet_length(encode(line)) + 1) * 0.000977 AS size_kb, sum(octet_length(encode(line)) + 1) * 0.000977 < 100 AS undersized
FROM ca_feed_lines GROUP BY path"""

_BUSINESS_DAYS = """hol AS (SELECT DISTINCT valid_from AS day FROM characteristics WHERE entity_kind = 'calendar' AND calendar_id = 134
  AND valid_from IS NOT NULL),
spine AS (SELECT CAST(g.day AS DATE) AS day FROM (SELECT min(d) - INTERVAL 400 DAY AS lo, max(d) + INTERVAL 400 DAY AS hi FROM dates) b,
  generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(day)),
flag AS (SELECT s.day, isodow(s.day) <= 5 AND h.day IS NULL AS is_bd FROM spine s LEFT JOIN hol h ON h.day = s.day),
pos AS (SELECT day, is_bd, coalesce(sum(is_bd::INT) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM flag),
bd AS (SELECT before, day FROM pos WHERE is_bd),
shift AS (SELECT d.d, m.day AS d_minus, p.day AS d_plus FROM (SELECT DISTINCT d FROM dates WHERE d IS NOT NULL) d
  JOIN pos ON pos.day = d.d
  LEFT JOIN bd m ON m.before = pos.before - 3
  LEFT JOIN bd p ON p.before = pos.before + pos.is_bd::INT + 2)"""

BUSINESS_DAY_SHIFT_SQL = f"""WITH dates AS (SELECT effective_date AS d FROM ca_actions), {_BUSINESS_DAYS}
SELECT d, d_minus, d_plus FROM shift"""

CA_NOTICE_SCHEDULE_SQL = f"""{_FEED_PARSED},
feed AS (SELECT * FROM t WHERE fields_ok AND EffectiveDate IS NOT NULL AND feed_date = DATE '2026-08-11'
  AND Status = 'confirmed' AND (coalesce(contains(CorpActionType, 'merger'), false)
    OR coalesce(contains(CorpActionType, 'takeover'), false) OR coalesce(contains(CorpActionType, 'demerger'), false)
    OR coalesce(contains(CorpActionCategory, 'delist'), false))),
dates AS (SELECT EffectiveDate AS d FROM feed), {_BUSINESS_DAYS}
SELECT DISTINCT f.ISIN, f.RIC, f.ConstituentName, f.CorpActionType, f.EffectiveDate, s.d_minus AS notice_date,
  CASE WHEN s.d_minus = DATE '2026-08-12' THEN 'Yes' ELSE 'No' END AS Send_notice_today
FROM feed f LEFT JOIN shift s ON s.d = f.EffectiveDate"""

NOTICE_LEDGER_SQL = f"""{_FEED_PARSED},
feed AS (SELECT *, feed_date + CASE WHEN isodow(feed_date) = 5 THEN 3 ELSE 1 END AS run_day FROM t
  WHERE fields_ok AND EffectiveDate IS NOT NULL AND isodow(feed_date) <= 5
  AND Status = 'confirmed' AND (coalesce(contains(CorpActionType, 'merger'), false)
    OR coalesce(contains(CorpActionType, 'takeover'), false) OR coalesce(contains(CorpActionType, 'demerger'), false)
    OR coalesce(contains(CorpActionCategory, 'delist'), false))),
dates AS (SELECT EffectiveDate AS d FROM feed), {_BUSINESS_DAYS}
SELECT f.ISIN, f.RIC, f.CorpActionType, f.EffectiveDate, s.d_minus AS notice_date, min(run_day)::DATE AS first_run,
  max(run_day)::DATE AS last_run, count(DISTINCT run_day) AS n_runs,
  CASE WHEN coalesce(bool_or(run_day = s.d_minus), false) THEN 'flagged' WHEN s.d_minus > DATE '2026-08-12' THEN 'upcoming' ELSE 'missed' END AS state
FROM feed f LEFT JOIN shift s ON s.d = f.EffectiveDate WHERE run_day <= DATE '2026-08-12' GROUP BY 1, 2, 3, 4, 5"""

CA_FEED_REJECT_SUMMARY_SQL = f"""{_FEED_PARSED}
SELECT path, feed_date, CASE WHEN NOT fields_ok THEN 'field_count' ELSE 'bad_effective_date' END AS reason,
  count(*) AS n_lines, min(line_no) AS first_line_no
FROM t WHERE NOT fields_ok OR EffectiveDate IS NULL GROUP BY 1, 2, 3"""

FEED_ACTION_RECONCILIATION_SQL = f"""{_FEED_PARSED},
held AS (SELECT DISTINCT security_id, string_value AS isin FROM characteristics WHERE entity_kind = 'security' AND name = 'ISIN'
  AND valid_from <= DATE '2026-08-12' AND valid_to >= DATE '2026-08-12' AND string_value IS NOT NULL),
wanted AS (SELECT DISTINCT isin FROM held WHERE security_id IN (SELECT m.security_id FROM index_timespans t
  JOIN timespan_members m USING (timespan_id) WHERE t.valid_from = DATE '2026-08-12' AND t.type = 'Open' AND t.client_id = 3
    AND m.fraction IS NOT NULL AND m.fraction <> 0)),
feed AS (SELECT t.ISIN AS isin, EffectiveDate AS effective_date,
    coalesce(list_sort(list(DISTINCT CorpActionType) FILTER (WHERE CorpActionType IS NOT NULL)), []::VARCHAR[]) AS feed_types
  FROM t JOIN wanted w ON w.isin = t.ISIN
  WHERE fields_ok AND feed_date = DATE '2026-08-11' AND Status = 'confirmed' AND EffectiveDate >= DATE '2026-08-12' GROUP BY 1, 2),
confirmed AS (SELECT provider_event_id FROM ({LATEST_CA_UPDATE_PER_EVENT_SQL}) WHERE provider_id = 7 AND status_id = 2),
own AS (SELECT h.isin, a.effective_date,
    coalesce(list_sort(list(DISTINCT action_name) FILTER (WHERE action_name IS NOT NULL)), []::VARCHAR[]) AS action_names
  FROM ca_actions a JOIN held h USING (security_id) JOIN wanted w ON w.isin = h.isin
  WHERE a.effective_date >= DATE '2026-08-12' AND a.provider_action_id IN (SELECT provider_event_id FROM confirmed) GROUP BY 1, 2)
SELECT isin, effective_date, coalesce(feed_types, []::VARCHAR[]) AS feed_types, coalesce(action_names, []::VARCHAR[]) AS action_names,
  CASE WHEN feed_types IS NULL THEN 'in_house_only' WHEN action_names IS NULL THEN 'feed_only' ELSE 'both' END AS state
FROM feed FULL JOIN own USING (isin, effective_date)"""
