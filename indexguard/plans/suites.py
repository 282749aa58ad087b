"""The five daily suites. Each folds its checks into status entries
``(entry, check_name, label, text)``; a check fails when its query returns rows.

Texts are assembled from ``EXISTS`` and scalar subqueries over the check plans, so
no offending rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexguard import config
from indexguard.config import RunClock
from indexguard.functions.dates import previous_weekday_of
from indexguard.functions.text import python_str, render_list, whole_number
from indexguard.operators.universe import snapshots_on
from indexguard.plans import corporate_actions as ca
from indexguard.plans import import_runs as ir
from indexguard.plans import refdata as rd
from indexguard.plans import sectors as sec
from indexguard.plans import timespans as ts
from indexguard.sources.tables import Tables
from indexguard.streaming.late_actions import LATE_ACTION_STREAM_SQL


@dataclass(frozen=True)
class Suite:
    """A suite's storage key, its check name and the run name shown when it fails."""

    key: str
    check_name: str
    run_name: str


CORPORATE_ACTIONS = Suite("corporate_actions", "DCAF_CA_Check", "DCAF_CA_Check")
SECTORS = Suite("sectors", "CBOE_RBICS_Comparison", "CBOE_RBICS_Comparison")
DUPLICATE_TIMESPANS = Suite("duplicate_timespans", "Index_Timespan_Duplicate_Check", "Duplicate_Open_Timespans")
REFERENCE_DATA = Suite("reference_data", "Day_shift_QC_checks", "Day_Shift_QC_Check")
IMPORT_RUNS = Suite("import_runs", "Corporate_Action_Import_Run_Check", "Corporate_Action_Import_Run_Check")
# Report order.
SUITES = (CORPORATE_ACTIONS, SECTORS, DUPLICATE_TIMESPANS, REFERENCE_DATA, IMPORT_RUNS)


# Offending rows by check name, for suites whose checks have run already.
Found = dict[str, DataFrame] | None


def _flag(df: DataFrame, failing: str = "CHECK", passing: str = "clear") -> Column:
    return F.when(df.exists(), F.lit(failing)).otherwise(F.lit(passing))


def _entries(carrier: DataFrame, suite: Suite, entries: list[tuple[str, Column]]) -> DataFrame:
    """One status row per ``(label, text)``, the texts evaluated once on a one-row carrier."""
    texts = carrier.select(*[text.alias(f"_t{i}") for i, (_, text) in enumerate(entries)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("entry"), F.lit(label).alias("label"), F.col(f"_t{i}").alias("text"))
        for i, (label, _) in enumerate(entries)
    ])
    return texts.select(F.inline(rows)).select("entry", F.lit(suite.check_name).alias("check_name"), "label", "text")


def _one_row(tables: Tables) -> DataFrame:
    # In one partition: every task reports the metrics of all the checks' plans to the driver.
    return tables.spark.range(0, 1, numPartitions=1)


def _id_text(df: DataFrame, newest_first: bool, passing: str, suffix: str = "") -> Column:
    """``CHECK: ids [..]`` over the ids of ``df`` in end-time order, else ``passing``; rendered
    inside a one-row aggregate and used as a scalar subquery."""
    ordered = F.sort_array(F.collect_list(F.struct("end_time", "id")), asc=not newest_first)
    ids = F.transform(ordered, lambda s: s["id"])
    text = F.when(F.size(ids) > 0, F.concat(F.lit("CHECK: ids "), render_list(ids), F.lit(suffix))).otherwise(F.lit(passing))
    return df.agg(text.alias("text")).select("text").scalar()


def import_run_health_suite(tables: Tables, clock: RunClock, found: Found = None) -> DataFrame:
    runs = tables.import_runs
    recent = ir.recent_runs(runs, clock)
    latest = ir.latest_run_status(recent)
    z_text = f"{config.VOLUME_Z_THRESHOLD}"
    max_run, max_gap = config.MAX_RUN_MINUTES, config.MAX_GAP_MINUTES

    baseline = ir.weekday_ca_baseline(runs, clock)
    anomalies = ir.ca_volume_anomalies(runs, clock)
    figures = baseline.select(F.struct("mean_cas", "std_cas")).scalar()
    mean, std = whole_number(figures.getField("mean_cas")), whole_number(figures.getField("std_cas"))
    dates = F.sort_array(F.collect_list(F.date_format("run_date", "yyyy-MM-dd")))
    volume_text = (
        F.when(F.count_if(F.col("run_date").isNull()) > 0, F.lit("CHECK: not enough history to build baseline"))
        .when(
            F.size(dates) > 0,
            F.concat(F.lit("CHECK: unusual CA volume on "), render_list(dates, quote=True),
                     F.lit(" (baseline mean="), mean, F.lit(", std="), std, F.lit(")")),
        )
        .otherwise(F.concat(F.lit(f"CLEAR: CA volume within {z_text} std of baseline (mean="), mean, F.lit(")")))
    )
    volume = anomalies.agg(volume_text.alias("text")).select("text").scalar()
    latest_text = F.when(
        F.col("ok"), F.concat(F.lit("CLEAR: id "), F.col("id").cast("string"), F.lit(" status=success"))
    ).otherwise(F.concat(F.lit("CHECK: id "), python_str(F.col("id")), F.lit(" status="), python_str(F.col("status"))))
    six = [
        ("Latest run status", latest_text),
        ("Non-success entries (last 3 days)", _id_text(ir.failed_runs(recent), True, "CLEAR: all runs status=success")),
        ("Unexpected CA volume", volume),
        ("Total vs done securities mismatch",
         _id_text(ir.incomplete_runs(recent).join(recent.select("id", "end_time"), "id"), True,
                 "CLEAR: total_securities == done_securities for all runs")),
        (f"Start/End duration > {max_run}min",
         _id_text(ir.slow_runs(recent), True, f"CLEAR: all runs completed within {max_run} min", f" (run duration > {max_run} min)")),
        (f"Gap between runs > {max_gap}min",
         _id_text(ir.run_gaps(recent), False, f"CLEAR: no gaps > {max_gap} min between runs",
                 f" (gap since previous run > {max_gap} min)")),
    ]
    full = _entries(latest.where(F.col("id").isNotNull()), IMPORT_RUNS, six)
    empty = _entries(latest.where(F.col("id").isNull()), IMPORT_RUNS,
                     [("Latest run status", F.lit("CHECK: no rows found in last 3 days"))])
    return full.unionByName(empty)


def duplicate_timespan_suite(tables: Tables, clock: RunClock, found: Found = None) -> DataFrame:
    t = tables.index_timespans
    prev = previous_weekday_of(clock.as_of)
    text = F.concat(
        F.lit(f"T: {clock.as_of:%d/%m/%Y} "),
        _flag(found["duplicate_open_timespans"] if found else ts.duplicate_open_timespans(t, clock.as_of), "T:CHECK"),
        F.lit(f" | T-1: {prev:%d/%m/%Y} "),
        _flag(found["duplicate_close_timespans"] if found else ts.duplicate_close_timespans(t, clock.as_of), "T:CHECK"),
    )
    return _entries(_one_row(tables), DUPLICATE_TIMESPANS, [("Duplicate open timespans", text)])


# Labels of the reference-data checks in the status text, in its order, and the checks' names.
REFERENCE_DATA_CHECKS = {
    "4": "missing_realtime_config",
    "4.1": "missing_realtime_symbol",
    "5 CLOSE": "missing_close_currency_override",
    "5 REALTIME": "missing_realtime_currency_override",
    "6": "incomplete_member_identifiers",
    "6.1": "incomplete_fixing_identifiers",
    "12": "ric_mismatches",
    "14": "name_mismatches",
    "15": "duplicate_provider_symbols",
}


def reference_data_checks(tables: Tables, clock: RunClock, only: tuple[str, ...] | None = None) -> list[tuple[str, DataFrame]]:
    """The suite's checks under their labels, in status order (``only`` some labels)."""
    t, as_of = tables, clock.as_of
    plans = [
        ("4", lambda: rd.missing_realtime_config(t.calc_securities, t.index_timespans, t.characteristics, t.price_configs, as_of)),
        ("4.1", lambda: rd.missing_realtime_symbol(t.calc_securities, t.index_timespans, t.price_configs, t.characteristics, as_of)),
        ("5 CLOSE", lambda: rd.missing_currency_override(t.characteristics, t.price_configs, as_of, "CLOSE")),
        ("5 REALTIME", lambda: rd.missing_currency_override(t.characteristics, t.price_configs, as_of, "REALTIME")),
        ("6", lambda: rd.incomplete_member_identifiers(t.index_timespans, t.timespan_members, t.instruments, t.characteristics, as_of)),
        ("6.1", lambda: rd.incomplete_fixing_identifiers(t.fixing_members, t.index_timespans, t.instruments, t.characteristics, as_of)),
        ("12", lambda: rd.ric_mismatches(t.index_timespans, t.timespan_members, t.instruments, t.characteristics, as_of)),
        ("14", lambda: rd.name_mismatches(
            t.index_timespans, t.timespan_members, t.calc_securities, t.instruments, t.characteristics, as_of)),
        ("15", lambda: rd.duplicate_provider_symbols(t.characteristics, as_of)),
    ]
    return [(label, build()) for label, build in plans if only is None or label in only]


def reference_data_qc_suite(tables: Tables, clock: RunClock, found: Found = None) -> DataFrame:
    parts = []
    checks = [(label, found[name]) for label, name in REFERENCE_DATA_CHECKS.items()] if found else reference_data_checks(tables, clock)
    for i, (label, df) in enumerate(checks):
        if i:
            parts.append(F.lit(" | "))
        parts += [F.lit(f"{label}: "), _flag(df)]
    return _entries(_one_row(tables), REFERENCE_DATA, [(REFERENCE_DATA.check_name, F.concat(*parts))])


def fix_worklist(tables: Tables, clock: RunClock) -> DataFrame:
    """Every listing with a reference-data issue, the checks it fails, and how many variations
    and clients hold it in an Open snapshot of the run date, with its greatest weight there."""
    t = tables
    concerned = []
    for label, rows in reference_data_checks(tables, clock):
        name = REFERENCE_DATA_CHECKS[label]
        if name == "name_mismatches":
            rows = t.instruments.join(rows, "security_id", "left_semi")
        elif name == "duplicate_provider_symbols":
            repeated = rows.select(F.col("string_value").alias("repeated"))
            symbols = rd.unexpired_symbols(t.characteristics, clock.as_of).select("listing_id", "string_value")
            rows = symbols.join(repeated, F.col("string_value").eqNullSafe(F.col("repeated")), "left_semi")
        concerned.append(rows.select("listing_id", F.lit(name).alias("check")))
    listings = (
        reduce(DataFrame.unionByName, concerned)
        .where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.sort_array(F.collect_set("check")).alias("checks"))
    )
    opened = snapshots_on(t.index_timespans, clock.as_of, ["Open"]).select("timespan_id", "variation_id", "client_id")
    use = (
        t.timespan_members.select("timespan_id", "listing_id", "fraction")
        .join(opened, "timespan_id")
        .groupBy("listing_id")
        .agg(
            F.count_distinct("variation_id").alias("n_variations"),
            F.count_distinct("client_id").alias("n_clients"),
            F.max("fraction").alias("max_fraction"),
        )
    )
    return listings.join(use, "listing_id", "left").fillna(0, ["n_variations", "n_clients"])


def late_actions(tables: Tables, clock: RunClock) -> DataFrame:
    t = tables
    return ca.late_corporate_actions(t.ca_updates, t.characteristics, t.ca_actions, t.index_timespans, t.timespan_members, clock)


def notices_due(tables: Tables, clock: RunClock) -> DataFrame:
    schedule = ca.notice_schedule(tables.ca_feed_lines, tables.characteristics, clock.as_of)
    return schedule.where(F.col("Send_notice_today") == "Yes")


def corporate_action_suite(tables: Tables, clock: RunClock, found: Found = None) -> DataFrame:
    prev = previous_weekday_of(clock.as_of)
    text = F.concat(
        F.lit(f"Last bd: {prev:%Y-%m-%d} | Late CAs:"),
        _flag(found["late_corporate_actions"] if found else late_actions(tables, clock)),
        F.lit(" | ECA notice:"),
        _flag(found["ca_notice_schedule"] if found else notices_due(tables, clock)),
    )
    return _entries(_one_row(tables), CORPORATE_ACTIONS, [("DCAF_summary", text)])


def sector_reconciliation_suite(tables: Tables, clock: RunClock, found: Found = None) -> DataFrame:
    t = tables
    mismatches = found["sector_mismatches"] if found else sec.sector_mismatches(
        t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, clock.as_of)
    return _entries(_one_row(tables), SECTORS, [(SECTORS.check_name, _flag(mismatches))])


SUITE_PLANS = {
    CORPORATE_ACTIONS.key: corporate_action_suite,
    SECTORS.key: sector_reconciliation_suite,
    DUPLICATE_TIMESPANS.key: duplicate_timespan_suite,
    REFERENCE_DATA.key: reference_data_qc_suite,
    IMPORT_RUNS.key: import_run_health_suite,
}



def _exists(sql: str, failing: str = "CHECK") -> str:
    return f"CASE WHEN EXISTS ({sql}) THEN '{failing}' ELSE 'clear' END"


DUPLICATE_TIMESPAN_SUITE_SQL = (
    "SELECT 'Index_Timespan_Duplicate_Check' AS check_name, 'Duplicate open timespans' AS label, "
    f"'T: 12/08/2026 ' || {_exists(ts.DUPLICATE_OPEN_TIMESPANS_SQL, 'T:CHECK')} || ' | T-1: 11/08/2026 ' || "
    f"{_exists(ts.DUPLICATE_CLOSE_TIMESPANS_SQL, 'T:CHECK')} AS text"
)

REFERENCE_DATA_QC_SUITE_SQL = (
    "SELECT 'Day_shift_QC_checks' AS check_name, 'Day_shift_QC_checks' AS label, "
    + " || ' | ' || ".join(
        f"'{label}: ' || {_exists(sql)}"
        for label, sql in [
            ("4", rd.MISSING_REALTIME_CONFIG_SQL),
            ("4.1", rd.MISSING_REALTIME_SYMBOL_SQL),
            ("5 CLOSE", rd.MISSING_CLOSE_CURRENCY_OVERRIDE_SQL),
            ("5 REALTIME", rd.MISSING_REALTIME_CURRENCY_OVERRIDE_SQL),
            ("6", rd.INCOMPLETE_MEMBER_IDENTIFIERS_SQL),
            ("6.1", rd.INCOMPLETE_FIXING_IDENTIFIERS_SQL),
            ("12", rd.RIC_MISMATCHES_SQL),
            ("14", rd.NAME_MISMATCHES_SQL),
            ("15", rd.DUPLICATE_PROVIDER_SYMBOLS_SQL),
        ]
    )
    + " AS text"
)

SECTOR_RECONCILIATION_SUITE_SQL = (
    "SELECT 'CBOE_RBICS_Comparison' AS check_name, 'CBOE_RBICS_Comparison' AS label, "
    f"{_exists(sec.SECTOR_MISMATCHES_SQL)} AS text"
)


CORPORATE_ACTION_SUITE_SQL = (
    "SELECT 'DCAF_CA_Check' AS check_name, 'DCAF_summary' AS label, "
    f"'Last bd: 2026-08-11 | Late CAs:' || {_exists(LATE_ACTION_STREAM_SQL)} || ' | ECA notice:' || "
    f"{_exists('SELECT * FROM (' + ca.CA_NOTICE_SCHEDULE_SQL + ') WHERE Send_notice_today = ' + chr(39) + 'Yes' + chr(39))} AS text"
)


def _id_list(sql: str, order: str, ids: str = "id") -> str:
    return f"SELECT '[' || string_agg({ids}::VARCHAR, ', ' ORDER BY {order}) || ']' AS ids FROM ({sql})"


IMPORT_RUN_HEALTH_SUITE_SQL = f"""WITH lr AS ({ir.LATEST_RUN_STATUS_SQL}),
f AS ({_id_list(ir.FAILED_RUNS_SQL, "end_time DESC, id DESC")}),
inc AS ({_id_list(f"SELECT i.id, r.end_time FROM ({ir.INCOMPLETE_RUNS_SQL}) i JOIN ({ir.RECENT_RUNS_WINDOW_SQL}) r USING (id)",
                  "end_time DESC, id DESC")}),
sl AS ({_id_list(ir.SLOW_RUNS_SQL, "end_time DESC, id DESC")}),
g AS ({_id_list(ir.RUN_GAPS_SQL, "end_time, id")}),
b AS ({ir.WEEKDAY_CA_BASELINE_SQL}),
a AS ({ir.CA_VOLUME_ANOMALIES_SQL}),
fig AS (SELECT round_even(mean_cas, 0)::BIGINT::VARCHAR AS m, round_even(std_cas, 0)::BIGINT::VARCHAR AS s FROM b),
vol AS (SELECT CASE
    WHEN (SELECT count(*) FROM a WHERE run_date IS NULL) > 0 THEN 'CHECK: not enough history to build baseline'
    WHEN (SELECT count(*) FROM a) > 0 THEN 'CHECK: unusual CA volume on ['
      || (SELECT string_agg(chr(39) || strftime(run_date, '%Y-%m-%d') || chr(39), ', ' ORDER BY run_date) FROM a)
      || '] (baseline mean=' || (SELECT m FROM fig) || ', std=' || (SELECT s FROM fig) || ')'
    ELSE 'CLEAR: CA volume within 2.0 std of baseline (mean=' || (SELECT m FROM fig) || ')' END AS text),
rows AS (
  SELECT 'Latest run status' AS label, CASE WHEN ok THEN 'CLEAR: id ' || id || ' status=success'
    ELSE 'CHECK: id ' || id || ' status=' || coalesce(status, 'None') END AS text FROM lr WHERE id IS NOT NULL
  UNION ALL SELECT 'Non-success entries (last 3 days)',
    coalesce('CHECK: ids ' || f.ids, 'CLEAR: all runs status=success') FROM f, lr WHERE lr.id IS NOT NULL
  UNION ALL SELECT 'Unexpected CA volume', vol.text FROM vol, lr WHERE lr.id IS NOT NULL
  UNION ALL SELECT 'Total vs done securities mismatch',
    coalesce('CHECK: ids ' || inc.ids, 'CLEAR: total_securities == done_securities for all runs') FROM inc, lr WHERE lr.id IS NOT NULL
  UNION ALL SELECT 'Start/End duration > 10min',
    coalesce('CHECK: ids ' || sl.ids || ' (run duration > 10 min)', 'CLEAR: all runs completed within 10 min') FROM sl, lr WHERE lr.id IS NOT NULL
  UNION ALL SELECT 'Gap between runs > 20min',
    coalesce('CHECK: ids ' || g.ids || ' (gap since previous run > 20 min)', 'CLEAR: no gaps > 20 min between runs') FROM g, lr WHERE lr.id IS NOT NULL
  UNION ALL SELECT 'Latest run status', 'CHECK: no rows found in last 3 days' FROM lr WHERE id IS NULL)
SELECT 'Corporate_Action_Import_Run_Check' AS check_name, label, text FROM rows"""

DAILY_STATUS_REPORT_SQL = f"""WITH s AS (
  SELECT 1 AS ordinal, 1 AS entry, * FROM ({CORPORATE_ACTION_SUITE_SQL})
  UNION ALL SELECT 2, 1, * FROM ({SECTOR_RECONCILIATION_SUITE_SQL})
  UNION ALL SELECT 3, 1, * FROM ({DUPLICATE_TIMESPAN_SUITE_SQL})
  UNION ALL SELECT 4, 1, * FROM ({REFERENCE_DATA_QC_SUITE_SQL})
  UNION ALL SELECT 5, CASE label WHEN 'Latest run status' THEN 1 WHEN 'Non-success entries (last 3 days)' THEN 2
      WHEN 'Unexpected CA volume' THEN 3 WHEN 'Total vs done securities mismatch' THEN 4
      WHEN 'Start/End duration > 10min' THEN 5 ELSE 6 END, * FROM ({IMPORT_RUN_HEALTH_SUITE_SQL}))
SELECT DATE '2026-08-12' AS as_of, ordinal, entry, check_name, label, text,
  CASE WHEN text = 'ERROR' THEN 'orange' WHEN contains(text, 'CHECK') THEN 'red' ELSE 'green' END AS severity
FROM s"""

_CONCERNED = "\n  UNION ALL ".join(
    f"SELECT listing_id, '{name}' AS name FROM ({sql})"
    for name, sql in {
        "missing_realtime_config": rd.MISSING_REALTIME_CONFIG_SQL,
        "missing_realtime_symbol": rd.MISSING_REALTIME_SYMBOL_SQL,
        "missing_close_currency_override": rd.MISSING_CLOSE_CURRENCY_OVERRIDE_SQL,
        "missing_realtime_currency_override": rd.MISSING_REALTIME_CURRENCY_OVERRIDE_SQL,
        "incomplete_member_identifiers": rd.INCOMPLETE_MEMBER_IDENTIFIERS_SQL,
        "incomplete_fixing_identifiers": rd.INCOMPLETE_FIXING_IDENTIFIERS_SQL,
        "ric_mismatches": rd.RIC_MISMATCHES_SQL,
        "name_mismatches": f"SELECT i.listing_id FROM instruments i JOIN ({rd.NAME_MISMATCHES_SQL}) n USING (security_id)",
        "duplicate_provider_symbols": f"""SELECT c.listing_id FROM characteristics c JOIN ({rd.DUPLICATE_PROVIDER_SYMBOLS_SQL}) d
          ON c.string_value IS NOT DISTINCT FROM d.string_value WHERE c.entity_kind = 'provider_symbol'
          AND c.provider_query_id = 22 AND c.valid_to > DATE '2026-08-12'""",
    }.items()
)

QC_FIX_WORKLIST_SQL = f"""WITH concerned AS ({_CONCERNED}),
listings AS (SELECT listing_id, list_sort(list(DISTINCT name)) AS checks FROM concerned WHERE listing_id IS NOT NULL GROUP BY 1),
use AS (SELECT m.listing_id, count(DISTINCT t.variation_id) AS n_variations, count(DISTINCT t.client_id) AS n_clients,
    max(m.fraction) AS max_fraction FROM timespan_members m JOIN index_timespans t USING (timespan_id)
  WHERE t.valid_from = DATE '2026-08-12' AND t.type = 'Open' GROUP BY 1)
SELECT listing_id, checks, coalesce(n_variations, 0) AS n_variations, coalesce(n_clients, 0) AS n_clients, max_fraction
FROM listings LEFT JOIN use USING (listing_id)"""
