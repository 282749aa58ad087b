"""Named jobs: each takes ``(spark, data_dir)``, reads the tables stored as
``{data_dir}/{table}.parquet`` and returns the job's result as a DataFrame.

They run the checks with the sample run clock (``config.SAMPLE_CLOCK``); a
production scheduler calls the plan functions with its own clock and tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.config import SAMPLE_CLOCK
from indexguard import __version__, config
from indexguard.operators import attributes, history
from indexguard.operators.universe import index_members
from indexguard.plans import corporate_actions as ca
from indexguard.plans import import_runs as ir
from indexguard.plans import refdata as rd
from indexguard.plans import ageing, report, suites
from indexguard.plans import sectors as sec
from indexguard.plans import timespans as ts
from indexguard.sources import feed
from indexguard.session import work_dir
from indexguard.sources.tables import Tables, files_version
from indexguard.streaming import event_state, feed_loader, late_actions, run_monitor
from indexguard.streaming.common import table_stream


# Earlier date the RIC change report compares the run date with.
RIC_COMPARISON_DATE = config.SAMPLE_AS_OF - dt.timedelta(days=30)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.parquet(spark, data_dir)


def _work(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job over these tables keeps its results. Replaced files lead to a new folder."""
    return work_dir(spark, job, data_dir, files_version(spark, data_dir), __version__)


# Import-run health ---------------------------------------------------------------


def recent_runs_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK)


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.latest_run_status(ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.failed_runs(ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.incomplete_runs(ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.slow_runs(ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK))


def run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.run_gaps(ir.recent_runs(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK))


def ca_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.ca_volume_anomalies(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK)


def weekday_ca_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.weekday_ca_baseline(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK)


def ca_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.ca_volume_history(_tables(spark, data_dir).import_runs, SAMPLE_CLOCK)


def daily_ca_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.daily_ca_totals(_tables(spark, data_dir).import_runs)


def run_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.run_gap_history(_tables(spark, data_dir).import_runs)


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.run_daily_health(_tables(spark, data_dir).import_runs)


# Snapshots and members -----------------------------------------------------------

def duplicate_open_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.duplicate_open_timespans(_tables(spark, data_dir).index_timespans, SAMPLE_CLOCK.as_of)


def duplicate_close_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.duplicate_close_timespans(_tables(spark, data_dir).index_timespans, SAMPLE_CLOCK.as_of)


def duplicate_open_timespans_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.duplicate_open_timespans_all_dates(_tables(spark, data_dir).index_timespans)


def weekend_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.weekend_timespans(_tables(spark, data_dir).index_timespans)


def missing_timespans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ts.missing_timespans(t.index_timespans, t.characteristics, SAMPLE_CLOCK.as_of)


def client_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.client_variations(_tables(spark, data_dir).index_timespans)


def run_date_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.run_date_offsets(_tables(spark, data_dir).index_timespans)


def daily_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ts.daily_member_counts(t.index_timespans, t.timespan_members)


def member_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ts.member_turnover(t.index_timespans, t.timespan_members)


def snapshot_weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ts.snapshot_weight_summary(t.timespan_members, t.index_timespans)


def duplicate_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.duplicate_member_rows(_tables(spark, data_dir).timespan_members)


def orphan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ts.orphan_members(t.timespan_members, t.index_timespans, t.instruments)


# Reference data -------------------------------------------------------------------

AS_OF = SAMPLE_CLOCK.as_of


def index_member_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return index_members(t.index_timespans, t.timespan_members, AS_OF, ["Open"], client_id=3, nonzero=True)


def missing_realtime_config(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.missing_realtime_config(t.calc_securities, t.index_timespans, t.characteristics, t.price_configs, AS_OF)


def missing_realtime_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.missing_realtime_symbol(t.calc_securities, t.index_timespans, t.price_configs, t.characteristics, AS_OF)


def current_listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.current_listing_attributes(t.instruments, t.characteristics, AS_OF)


def missing_close_currency_override(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.missing_currency_override(t.characteristics, t.price_configs, AS_OF, "CLOSE")


def missing_realtime_currency_override(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.missing_currency_override(t.characteristics, t.price_configs, AS_OF, "REALTIME")


def incomplete_member_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.incomplete_member_identifiers(t.index_timespans, t.timespan_members, t.instruments, t.characteristics, AS_OF)


def identifier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.identifier_coverage(t.index_timespans, t.timespan_members, t.instruments, t.characteristics, AS_OF)


def incomplete_fixing_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.incomplete_fixing_identifiers(t.fixing_members, t.index_timespans, t.instruments, t.characteristics, AS_OF)


def ric_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.ric_mismatches(t.index_timespans, t.timespan_members, t.instruments, t.characteristics, AS_OF)


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.name_mismatches(
        t.index_timespans, t.timespan_members, t.calc_securities, t.instruments, t.characteristics, AS_OF
    )


def duplicate_provider_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.duplicate_provider_symbols(_tables(spark, data_dir).characteristics, AS_OF)


def attribute_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributes.attribute_as_of(_tables(spark, data_dir).characteristics, "security", "ISIN", AS_OF)


def attribute_snapshot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.attribute_snapshot_wide(_tables(spark, data_dir).characteristics, AS_OF)


def listing_exchange_mic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rd.listing_exchange_mic(t.instruments, t.characteristics, AS_OF)


def isin_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.isin_collisions(_tables(spark, data_dir).characteristics, AS_OF)


def attribute_validity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.attribute_validity_errors(_tables(spark, data_dir).characteristics)


def attribute_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.attribute_version_overlaps(_tables(spark, data_dir).characteristics)


def ric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.ric_changes(_tables(spark, data_dir).characteristics, RIC_COMPARISON_DATE, AS_OF)


def realtime_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.realtime_variations(_tables(spark, data_dir).characteristics, AS_OF)


def price_config_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.price_config_duplicates(_tables(spark, data_dir).price_configs)


# Corporate actions ----------------------------------------------------------------


def ca_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and quarantine tables from the raw lines; returns the feed table."""
    work = _work(spark, "feed", data_dir)
    feed.load_feed(_tables(spark, data_dir).ca_feed_lines, f"{work}/feed", f"{work}/rejects")
    return feed.loaded_feed(spark, f"{work}/feed")


def ca_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_rejects(_tables(spark, data_dir).ca_feed_lines)


def ca_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_audit(_tables(spark, data_dir).ca_feed_lines)


def business_day_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.business_day_shift(t.ca_actions, t.characteristics)


def ca_notice_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.notice_schedule(t.ca_feed_lines, t.characteristics, AS_OF)


def late_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.late_corporate_actions(
        t.ca_updates, t.characteristics, t.ca_actions, t.index_timespans, t.timespan_members, SAMPLE_CLOCK
    )


def isin_to_security(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.isin_to_security(t.ca_updates, t.characteristics, AS_OF)


def unresolved_ca_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.unresolved_ca_updates(t.ca_updates, t.characteristics, AS_OF)


def unmatched_ca_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.unmatched_ca_updates(t.ca_updates, t.characteristics, t.ca_actions, AS_OF)


def feed_action_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.feed_action_reconciliation(
        t.ca_feed_lines, t.ca_actions, t.ca_updates, t.characteristics, t.index_timespans, t.timespan_members, AS_OF
    )


def dividend_entry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.dividend_entry_anomalies(_tables(spark, data_dir).ca_actions)


def latest_ca_update_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.latest_ca_update_per_event(_tables(spark, data_dir).ca_updates)


def ca_update_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.ca_update_daily_volume(_tables(spark, data_dir).ca_updates)


def upcoming_member_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.upcoming_member_actions(t.index_timespans, t.timespan_members, t.ca_actions, AS_OF)


def notice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ca.notice_ledger(t.ca_feed_lines, t.characteristics, AS_OF)


def clean_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_attribute_history(_tables(spark, data_dir).characteristics)


# Sector reconciliation ------------------------------------------------------------


def latest_provider_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.latest_provider_sectors(_tables(spark, data_dir).provider_sectors, AS_OF)


def provider_facts_for_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sec.provider_facts_for_members(t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, AS_OF)


def sector_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sec.sector_mismatches(t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, AS_OF)


def sector_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sec.sector_mismatch_counts(
        sec.compared_sectors(t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, AS_OF)
    )


def sector_mismatch_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ageing.sector_mismatch_periods(t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, AS_OF)


def qc_issue_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age of every reference-data issue over the weekdays of the sample backfill."""
    return ageing.issue_ageing(_tables(spark, data_dir), report.weekdays(BACKFILL_START, BACKFILL_END))


# Suites, report and history -------------------------------------------------------


def _suite_job(spark: SparkSession, data_dir: str, suite) -> DataFrame:
    work = _work(spark, "daily", data_dir)
    rows = report.run_suite(_tables(spark, data_dir), SAMPLE_CLOCK, suite, f"{work}/status", f"{work}/violations")
    return rows.orderBy("entry").select("check_name", "label", "text")


def import_run_health_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suite_job(spark, data_dir, suites.IMPORT_RUNS)


def duplicate_timespan_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suite_job(spark, data_dir, suites.DUPLICATE_TIMESPANS)


def reference_data_qc_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suite_job(spark, data_dir, suites.REFERENCE_DATA)


def corporate_action_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suite_job(spark, data_dir, suites.CORPORATE_ACTIONS)


def sector_reconciliation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suite_job(spark, data_dir, suites.SECTORS)


def qc_fix_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites.fix_worklist(_tables(spark, data_dir), SAMPLE_CLOCK)


def daily_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "daily", data_dir)
    return report.daily_status_report(_tables(spark, data_dir), SAMPLE_CLOCK, f"{work}/status", f"{work}/report")


def violations_export(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "daily", data_dir)
    return report.violations_export(_tables(spark, data_dir), SAMPLE_CLOCK, f"{work}/violations")


# First and last run dates of the sample backfill.
BACKFILL_START = dt.date(2026, 8, 3)
BACKFILL_END = config.SAMPLE_AS_OF


def checks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "backfill", data_dir)
    return report.checks_backfill(_tables(spark, data_dir), BACKFILL_START, BACKFILL_END, f"{work}/status")


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded report rows of every weekday of the sample backfill."""
    work = _work(spark, "backfill", data_dir)
    return report.backfill_report(
        _tables(spark, data_dir), BACKFILL_START, BACKFILL_END, f"{work}/status", f"{work}/report")


def status_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved status history of the daily run over the sample tables (written first if absent)."""
    work = _work(spark, "daily", data_dir)
    report.run_suites(_tables(spark, data_dir), SAMPLE_CLOCK, f"{work}/status")
    return report.status_history(spark, f"{work}/status")


def missing_suite_status(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "daily", data_dir)
    report.run_suites(_tables(spark, data_dir), SAMPLE_CLOCK, f"{work}/status")
    dates = spark.range(1).select(F.lit(SAMPLE_CLOCK.as_of).alias("as_of"))
    return report.missing_suite_status(spark, f"{work}/status", dates)


# Run log merge and streams --------------------------------------------------------


def import_run_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run log into a run table keyed by id; merging the same extract again
    leaves the table unchanged."""
    table_dir = f"{_work(spark, 'run-table', data_dir)}/runs"
    return ir.merge_into_run_table(spark, _tables(spark, data_dir).import_runs, table_dir)


def _stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return _work(spark, f"stream-{job}", data_dir)


def import_run_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _tables(spark, data_dir).import_runs
    stream = table_stream(spark, data_dir, "import_runs", runs.schema)
    return run_monitor.monitor_available(spark, stream, _stream_dir(spark, "import-runs", data_dir))


def ca_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _tables(spark, data_dir).ca_feed_lines
    stream = table_stream(spark, data_dir, "ca_feed_lines", lines.schema)
    return feed_loader.load_available(spark, stream, _stream_dir(spark, "feed", data_dir))


def ca_event_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = _tables(spark, data_dir).ca_updates
    stream = table_stream(spark, data_dir, "ca_updates", updates.schema)
    return event_state.upsert_available(spark, stream, _stream_dir(spark, "events", data_dir))


def late_action_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    stream = table_stream(spark, data_dir, "ca_updates", t.ca_updates.schema)
    keys = late_actions.qualifying_keys(stream, t.characteristics, t.ca_actions, t.index_timespans, t.timespan_members,
                                        SAMPLE_CLOCK)
    return late_actions.alerts_available(spark, keys, _stream_dir(spark, "late-actions", data_dir))


# Further jobs ---------------------------------------------------------------------


def late_action_client_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-action table as sent to the client: no update time, NULLs as empty text."""
    return ca.client_extract(late_corporate_actions(spark, data_dir))


def provider_sector_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sec.provider_sector_gaps(t.provider_sectors, t.index_timespans, t.timespan_members, t.characteristics, AS_OF)


def run_status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ir.run_status_spellings(_tables(spark, data_dir).import_runs)


def ca_feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_reject_summary(_tables(spark, data_dir).ca_feed_lines)
