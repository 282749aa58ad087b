"""Running the suites for a date: status documents, the graded daily report, the
violations export and the backfill over past dates."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.config import RunClock
from indexguard.functions.dates import date_lit, previous_weekday_of
from indexguard.plans import corporate_actions as ca
from indexguard.plans import import_runs as ir
from indexguard.plans import refdata as rd
from indexguard.plans import sectors as sec
from indexguard.plans import suites as su
from indexguard.plans import timespans as ts
from indexguard.session import shuffled_joins
from indexguard.sources import feed
from indexguard.sources.status import read_status, write_status
from indexguard.sources.tables import Tables
from indexguard.streaming.late_actions import LATE_ACTION_STREAM_SQL

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["as_of", "ordinal", "entry", "check_name", "label", "text", "severity"]


def suite_status(tables: Tables, clock: RunClock, suite: su.Suite, found: dict[str, DataFrame] | None = None) -> DataFrame:
    """A suite's entries with the run date, suite key and run timestamp attached. ``found``
    holds offending rows by check, where they are known already."""
    rows = su.SUITE_PLANS[suite.key](tables, clock, found)
    return rows.select(
        date_lit(clock.as_of).alias("as_of"),
        F.lit(suite.key).alias("suite"),
        F.lit(f"{clock.now:%Y-%m-%d %H:%M:%S}").alias("timestamp"),
        "entry",
        "check_name",
        "label",
        "text",
    )


def error_status(spark: SparkSession, clock: RunClock, suite: su.Suite) -> DataFrame:
    """The entry of a suite that failed: ``ERROR`` under its run name."""
    return spark.range(1).select(
        date_lit(clock.as_of).alias("as_of"),
        F.lit(suite.key).alias("suite"),
        F.lit(f"{clock.now:%Y-%m-%d %H:%M:%S}").alias("timestamp"),
        F.lit(1).alias("entry"),
        F.lit(suite.run_name).alias("check_name"),
        F.lit(suite.run_name).alias("label"),
        F.lit("ERROR").alias("text"),
    )


def record_suite(tables: Tables, clock: RunClock, suite: su.Suite, status_dir: str) -> bool:
    """Run a suite and write its status document; whether it succeeded. A failure replaces
    the suite's earlier document for the date with an ``ERROR`` one."""
    try:
        write_status(suite_status(tables, clock, suite), status_dir)
    except Exception:
        log.exception("suite %s failed for %s", suite.key, clock.as_of)
        write_status(error_status(tables.spark, clock, suite), status_dir)
        return False
    return True


def run_suites(tables: Tables, clock: RunClock, status_dir: str, suites=su.SUITES, parallel_jobs: int = 4) -> list[str]:
    """Run the suites, several at once, and write their status documents. Returns the keys of those that failed."""
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        succeeded = list(pool.map(lambda suite: record_suite(tables, clock, suite, status_dir), suites))
    return [suite.key for suite, good in zip(suites, succeeded, strict=True) if not good]


def expected_suites(dates: DataFrame) -> DataFrame:
    """Every ``(as_of, suite)`` that should have a status, with its report ordinal."""
    suites = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(s.key).alias("suite"), F.lit(s.run_name).alias("run_name"))
        for i, s in enumerate(su.SUITES)
    ])
    return dates.select("as_of").distinct().select("as_of", F.inline(suites))


def fill_missing_suites(expected: DataFrame, statuses: DataFrame) -> DataFrame:
    """Statuses per expected suite; a suite with no readable document gives one ``ERROR``
    entry under its run name."""
    joined = expected.join(statuses, ["as_of", "suite"], "left")
    missing = F.col("text").isNull()
    return joined.select(
        "as_of",
        "ordinal",
        "suite",
        F.when(missing, 1).otherwise(F.col("entry")).cast("int").alias("entry"),
        F.when(missing, F.col("run_name")).otherwise(F.col("check_name")).alias("check_name"),
        F.when(missing, F.col("run_name")).otherwise(F.col("label")).alias("label"),
        F.when(missing, F.lit("ERROR")).otherwise(F.col("text")).alias("text"),
    )


def grade(text) -> F.Column:
    """orange for exactly ``ERROR``, red when the text contains ``CHECK``, green otherwise."""
    return F.when(text == "ERROR", "orange").when(text.contains("CHECK"), "red").otherwise("green")


def daily_status_report(tables: Tables, clock: RunClock, status_dir: str, report_dir: str | None = None) -> DataFrame:
    """The daily entry point: run all suites for ``clock``, write their status documents,
    then grade every entry into one report (written to ``report_dir`` when given)."""
    run_suites(tables, clock, status_dir)
    return graded_report(tables.spark, clock, status_dir, report_dir)


def daily_run(
    tables: Tables, clock: RunClock, out_dir: str, landing_dir: str | None = None, suites=su.SUITES, parallel_jobs: int = 4
) -> DataFrame:
    """The whole day: every suite with all that it leaves, and the graded report.

    With ``landing_dir`` the corporate-action feed is read from its landed files alone, and all of
    them are loaded first. Below ``out_dir`` the run writes ``violations/`` (the offending rows, the typed feed and its
    quarantine, the client's extract), ``status/`` and ``report/``. Small files give a warning and rejected lines are set aside; neither stops the
    run. Running again replaces the same rows.
    """
    out = out_dir.rstrip("/")
    if landing_dir:
        lines = feed.landed_lines(tables.spark, landing_dir)
        feed.load_feed(lines, f"{out}/violations/feed", f"{out}/violations/feed_rejects", by_file=True)
        for small in feed.landed_file_sizes(tables.spark, landing_dir).where("undersized").collect():
            log.warning("feed file %s has only %.1f KB", small.path, small.size_kb)
        tables = tables.with_frames({"ca_feed_lines": lines})
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(lambda suite: run_suite(tables, clock, suite, f"{out}/status", f"{out}/violations"), suites))
    return graded_report(tables.spark, clock, f"{out}/status", f"{out}/report")


def graded_report(spark: SparkSession, clock: RunClock, status_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every entry of the date's status documents with its severity, written to ``report_dir`` when given."""
    statuses = readable_status(spark, status_dir).where(F.col("as_of") == date_lit(clock.as_of))
    dates = spark.range(1).select(date_lit(clock.as_of).alias("as_of"))
    report = fill_missing_suites(expected_suites(dates), statuses).select(
        "as_of", "ordinal", "entry", "check_name", "label", "text", grade(F.col("text")).alias("severity")
    )
    if report_dir is None:
        return report
    (report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(report_dir))
    written = spark.read.parquet(report_dir).where(F.col("as_of") == date_lit(clock.as_of))
    return written.select(*REPORT_COLUMNS).orderBy("ordinal", "entry")


def readable_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """Entries of the documents that are neither malformed nor stale."""
    return read_status(spark, status_dir).where(F.col("problem").isNull())


def complete_dates(spark: SparkSession, status_dir: str) -> set[dt.date]:
    """Run dates on which every suite succeeded and left a readable status document."""
    try:
        statuses = readable_status(spark, status_dir).where(F.col("text") != "ERROR")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    done = statuses.groupBy("as_of").agg(F.count_distinct("suite").alias("n")).where(F.col("n") == len(su.SUITES))
    return {r["as_of"] for r in done.collect()}


def weekdays(start: dt.date, end: dt.date) -> list[dt.date]:
    days = (start + dt.timedelta(days=i) for i in range((end - start).days + 1))
    return [d for d in days if d.weekday() < 5]


def checks_backfill(
    tables: Tables, start: dt.date, end: dt.date, status_dir: str, hhmm: str = "16:30", parallel_jobs: int = 4
) -> DataFrame:
    """Replay every suite for each weekday from ``start`` to ``end``.

    The status folder is the progress record: a date whose five documents are all
    present is skipped; for any other date every suite is rerun and its document
    replaced, so a restarted run neither repeats complete dates nor keeps half of one.
    A suite that fails leaves an ``ERROR`` entry for its date; the others go on, and the
    next run tries that date again.
    Up to ``parallel_jobs`` (date, suite) runs go at once as concurrent Spark jobs; each
    writes only its own partition. Their joins shuffle both sides: broadcasting the tables anew for every
    date would send them through the driver as many times.
    """
    spark = tables.spark
    tables = tables.joined_by_shuffle()
    done = complete_dates(spark, status_dir)
    pending = [(day, suite) for day in weekdays(start, end) if day not in done for suite in su.SUITES]
    if pending:
        with shuffled_joins(spark), ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(pending)))) as pool:
            futures = [pool.submit(record_suite, tables, RunClock.at(day, hhmm), suite, status_dir) for day, suite in pending]
            for future in futures:
                future.result()
    statuses = read_status(spark, status_dir)
    in_range = (F.col("as_of") >= date_lit(start)) & (F.col("as_of") <= date_lit(end))
    return statuses.where(in_range).select("as_of", "check_name", "label", "text")


def backfill_report(
    tables: Tables, start: dt.date, end: dt.date, status_dir: str, report_dir: str, hhmm: str = "16:30"
) -> DataFrame:
    """The graded report of every weekday from ``start`` to ``end``, after replaying the dates
    that are not complete; written to ``report_dir`` by date."""
    spark = tables.spark
    checks_backfill(tables, start, end, status_dir, hhmm)
    days = F.explode(F.sequence(date_lit(start), date_lit(end))).alias("as_of")
    dates = spark.range(1).select(days).where(F.weekday("as_of") < 5)
    report = fill_missing_suites(expected_suites(dates), readable_status(spark, status_dir)).select(
        "as_of", "ordinal", "entry", "check_name", "label", "text", grade(F.col("text")).alias("severity")
    )
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(report_dir))
    in_range = (F.col("as_of") >= date_lit(start)) & (F.col("as_of") <= date_lit(end))
    return spark.read.parquet(report_dir).where(in_range).select(*REPORT_COLUMNS)


def violation_checks(tables: Tables, clock: RunClock) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    """``(check_id, query, builder of the offending rows)`` of every check, in check order.
    Plans are built on demand, so exporting a few checks does not analyse all of them."""
    t, as_of = tables, clock.as_of

    def recent() -> DataFrame:
        return ir.recent_runs(t.import_runs, clock)

    def qc(label: str) -> Callable[[], DataFrame]:
        return lambda: dict(su.reference_data_checks(tables, clock, only=(label,)))[label]

    checks = [
        ("latest_run_status", lambda: ir.latest_run_status(recent()).where(~F.col("ok"))),
        ("failed_runs", lambda: ir.failed_runs(recent())),
        ("ca_volume_anomalies", lambda: ir.ca_volume_anomalies(t.import_runs, clock)),
        ("incomplete_runs", lambda: ir.incomplete_runs(recent())),
        ("slow_runs", lambda: ir.slow_runs(recent())),
        ("run_gaps", lambda: ir.run_gaps(recent())),
        ("duplicate_open_timespans", lambda: ts.duplicate_open_timespans(t.index_timespans, as_of)),
        ("duplicate_close_timespans", lambda: ts.duplicate_close_timespans(t.index_timespans, as_of)),
        ("missing_realtime_config", qc("4")),
        ("missing_realtime_symbol", qc("4.1")),
        ("missing_close_currency_override", qc("5 CLOSE")),
        ("missing_realtime_currency_override", qc("5 REALTIME")),
        ("incomplete_member_identifiers", qc("6")),
        ("incomplete_fixing_identifiers", qc("6.1")),
        ("ric_mismatches", qc("12")),
        ("name_mismatches", qc("14")),
        ("duplicate_provider_symbols", qc("15")),
        ("ca_notice_schedule", lambda: su.notices_due(tables, clock)),
        ("late_corporate_actions", lambda: su.late_actions(tables, clock)),
        ("sector_mismatches", lambda: sec.sector_mismatches(
            t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, as_of)),
    ]
    return [(f"C{i + 1:02d}", name, build) for i, (name, build) in enumerate(checks)]


# The checks each suite folds into its status, for writing their offending rows.
SUITE_CHECKS = {
    su.IMPORT_RUNS.key: ("latest_run_status", "failed_runs", "ca_volume_anomalies", "incomplete_runs", "slow_runs", "run_gaps"),
    su.DUPLICATE_TIMESPANS.key: ("duplicate_open_timespans", "duplicate_close_timespans"),
    su.REFERENCE_DATA.key: tuple(su.REFERENCE_DATA_CHECKS.values()),
    su.CORPORATE_ACTIONS.key: ("ca_notice_schedule", "late_corporate_actions"),
    su.SECTORS.key: ("sector_mismatches",),
}


def violations_export(tables: Tables, clock: RunClock, out_dir: str, only: tuple[str, ...] | None = None) -> DataFrame:
    """Write each check's offending rows to ``{out_dir}/{check_id}/as_of=YYYY-MM-DD`` and
    return how many rows each wrote.

    The date folder is overwritten directly, so a rerun replaces that date only; a
    passing check writes an empty, typed file set. The counts are read back from what
    was written.
    """
    counts = [
        rows.agg(F.count("*").alias("n_rows")).select(
            F.lit(check_id).alias("check_id"), F.lit(name).alias("query"), date_lit(clock.as_of).alias("as_of"), "n_rows"
        )
        for (check_id, name), rows in write_violations(tables, clock, out_dir, only).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def write_violations(
    tables: Tables, clock: RunClock, out_dir: str, only: tuple[str, ...] | None = None, parallel_jobs: int = 4
) -> dict[tuple[str, str], DataFrame]:
    """Write the checks' offending rows, several at once; the written rows by check id and name."""

    def write(check_id: str, build: Callable[[], DataFrame]) -> DataFrame:
        folder = f"{out_dir.rstrip('/')}/{check_id}/as_of={clock.as_of:%Y-%m-%d}"
        build().write.mode("overwrite").parquet(folder)
        return tables.spark.read.parquet(folder)

    chosen = [check for check in violation_checks(tables, clock) if only is None or check[1] in only]
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = {(check_id, name): pool.submit(write, check_id, build) for check_id, name, build in chosen}
        return {key: future.result() for key, future in written.items()}


def status_history(spark: SparkSession, status_dir: str) -> DataFrame:
    """Every saved status entry, with an ``ERROR`` entry for each malformed or stale document
    and for each suite without a document on a date that has others."""
    saved = read_status(spark, status_dir)
    absent = expected_suites(saved).join(saved, ["as_of", "suite"], "left_anti")
    return saved.unionByName(absent.select(
        "as_of", "suite", F.col("run_name").alias("check_name"), F.lit(None).cast("string").alias("timestamp"),
        F.lit(1).alias("entry"), F.col("run_name").alias("label"), F.lit("ERROR").alias("text"), F.lit("missing").alias("problem"),
    ))


def missing_suite_status(spark: SparkSession, status_dir: str, dates: DataFrame) -> DataFrame:
    """For each run date in ``dates``, every suite's entries, or one ``ERROR`` entry for a
    suite that crashed or left no readable status."""
    statuses = readable_status(spark, status_dir)
    return fill_missing_suites(expected_suites(dates), statuses)


def write_further_files(
    tables: Tables, clock: RunClock, suite: su.Suite, found: dict[str, DataFrame], out_dir: str
) -> None:
    """What two suites leave besides their checks' rows: the corporate actions the feed and its
    quarantine, a warning for small files and the client's extract; the sectors the number of
    mismatches per field."""
    day = f"as_of={clock.as_of:%Y-%m-%d}"
    if suite == su.CORPORATE_ACTIONS:
        last_day = date_lit(previous_weekday_of(clock.as_of))
        lines = tables.ca_feed_lines.where(feed.feed_date_of(F.col("path")) == last_day)
        feed.load_feed(lines, f"{out_dir}/feed", f"{out_dir}/feed_rejects", by_file=True)
        for small in feed.feed_file_audit(lines).where("undersized").select("path", "size_kb").collect():
            log.warning("feed file %s has only %.1f KB", small.path, small.size_kb)
        extract = ca.client_extract(found["late_corporate_actions"])
        extract.write.mode("overwrite").parquet(f"{out_dir}/late_action_client_extract/{day}")
    elif suite == su.SECTORS:
        compared = sec.compared_sectors(
            tables.provider_sectors, tables.index_timespans, tables.timespan_members, tables.characteristics, clock.as_of)
        sec.sector_mismatch_counts(compared).write.mode("overwrite").parquet(f"{out_dir}/sector_mismatch_counts/{day}")


def run_suite(tables: Tables, clock: RunClock, suite: su.Suite, status_dir: str, violations_dir: str) -> DataFrame:
    """Run one suite for a date: write its checks' offending rows, its further files and its
    status document, and return the status entries as written. The status is read off the
    written rows, so that each check is computed once. A failure leaves an ``ERROR`` entry."""
    try:
        written = write_violations(tables, clock, violations_dir, only=SUITE_CHECKS[suite.key])
        found = {name: rows for (_, name), rows in written.items()}
        write_further_files(tables, clock, suite, found, violations_dir.rstrip("/"))
        write_status(suite_status(tables, clock, suite, found), status_dir)
    except Exception:
        log.exception("suite %s failed for %s", suite.key, clock.as_of)
        write_status(error_status(tables.spark, clock, suite), status_dir)
    written = read_status(tables.spark, status_dir).where(
        (F.col("as_of") == date_lit(clock.as_of)) & (F.col("suite") == suite.key)
    )
    return written.select("entry", "check_name", "label", "text")


def _violation_count_sql() -> str:
    sqls = [
        f"SELECT * FROM ({ir.LATEST_RUN_STATUS_SQL}) WHERE NOT ok", ir.FAILED_RUNS_SQL, ir.CA_VOLUME_ANOMALIES_SQL,
        ir.INCOMPLETE_RUNS_SQL, ir.SLOW_RUNS_SQL, ir.RUN_GAPS_SQL, ts.DUPLICATE_OPEN_TIMESPANS_SQL,
        ts.DUPLICATE_CLOSE_TIMESPANS_SQL, rd.MISSING_REALTIME_CONFIG_SQL, rd.MISSING_REALTIME_SYMBOL_SQL,
        rd.MISSING_CLOSE_CURRENCY_OVERRIDE_SQL, rd.MISSING_REALTIME_CURRENCY_OVERRIDE_SQL,
        rd.INCOMPLETE_MEMBER_IDENTIFIERS_SQL, rd.INCOMPLETE_FIXING_IDENTIFIERS_SQL, rd.RIC_MISMATCHES_SQL,
        rd.NAME_MISMATCHES_SQL, rd.DUPLICATE_PROVIDER_SYMBOLS_SQL,
        f"SELECT * FROM ({ca.CA_NOTICE_SCHEDULE_SQL}) WHERE Send_notice_today = 'Yes'", LATE_ACTION_STREAM_SQL,
        sec.SECTOR_MISMATCHES_SQL,
    ]
    names = [
        "latest_run_status", "failed_runs", "ca_volume_anomalies", "incomplete_runs", "slow_runs", "run_gaps",
        "duplicate_open_timespans", "duplicate_close_timespans", "missing_realtime_config", "missing_realtime_symbol",
        "missing_close_currency_override", "missing_realtime_currency_override", "incomplete_member_identifiers",
        "incomplete_fixing_identifiers", "ric_mismatches", "name_mismatches", "duplicate_provider_symbols",
        "ca_notice_schedule", "late_corporate_actions", "sector_mismatches",
    ]
    return "\nUNION ALL ".join(
        f"SELECT 'C{i + 1:02d}' AS check_id, '{name}' AS query, DATE '2026-08-12' AS as_of, count(*) AS n_rows FROM ({sql})"
        for i, (name, sql) in enumerate(zip(names, sqls))
    )


VIOLATIONS_EXPORT_SQL = _violation_count_sql()
