"""Status documents, the graded report, the backfill's resume and the violations export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from indexguard.config import RunClock
from indexguard.plans import report
from indexguard.plans import suites as su
from indexguard.sources.status import read_status
from indexguard.sources.tables import Tables

T = dt.date(2026, 8, 12)
CLOCK = RunClock.at(T)


def status_rows(spark, suite, texts, as_of=T, stamp="2026-08-12 16:30:00"):
    rows = [(as_of, suite, stamp, i + 1, suite.upper(), label, text) for i, (label, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "as_of date, suite string, timestamp string, entry int, check_name string, "
                                       "label string, text string")


def test_status_round_trip_keeps_label_order(spark, scratch):
    from indexguard.sources.status import write_status

    write_status(status_rows(spark, "s1", [("b", "clear"), ("a", "CHECK: x")]), scratch)
    got = [(r.entry, r.label, r.text) for r in read_status(spark, scratch).orderBy("entry").collect()]
    assert got == [(1, "b", "clear"), (2, "a", "CHECK: x")]


def test_rewriting_a_date_replaces_only_that_document(spark, scratch):
    from indexguard.sources.status import write_status

    write_status(status_rows(spark, "s1", [("a", "old")]), scratch)
    write_status(status_rows(spark, "s2", [("a", "other")]), scratch)
    write_status(status_rows(spark, "s1", [("a", "new")]), scratch)
    got = sorted((r.suite, r.text) for r in read_status(spark, scratch).collect())
    assert got == [("s1", "new"), ("s2", "other")]


def test_malformed_and_stale_documents_read_as_error(spark, scratch):
    from indexguard.sources.status import write_status

    write_status(status_rows(spark, "s1", [("a", "clear")], stamp="2026-08-03 10:03:40"), scratch)
    bad = f"{scratch}/as_of=2026-08-12/suite=s2"
    os.makedirs(bad)
    with open(f"{bad}/part-0.json", "w") as fh:
        fh.write("{not json\n")  # deliberately broken document, made up for the test
    got = sorted((r.suite, r.text, r.problem) for r in read_status(spark, scratch).collect())
    assert got == [("s1", "ERROR", "stale"), ("s2", "ERROR", "malformed")]


def test_missing_suites_become_orange_errors(spark, scratch):
    from indexguard.sources.status import write_status

    write_status(status_rows(spark, su.SECTORS.key, [("CBOE_RBICS_Comparison", "CHECK")]), scratch)
    dates = spark.range(1).select(F.lit(T).alias("as_of"))
    filled = report.fill_missing_suites(report.expected_suites(dates), read_status(spark, scratch))
    graded = {r.check_name: (r.text, r.severity) for r in filled.select("*", report.grade(F.col("text")).alias("severity")).collect()}
    assert graded["SECTORS"] == ("CHECK", "red")
    assert graded["DCAF_CA_Check"] == ("ERROR", "orange")
    assert graded["Duplicate_Open_Timespans"] == ("ERROR", "orange")
    assert len(graded) == 5


def test_daily_report_on_sample(spark, sf001, scratch):
    tables = Tables.parquet(spark, sf001)
    rows = report.daily_status_report(tables, CLOCK, f"{scratch}/status", f"{scratch}/report").orderBy("ordinal", "entry").collect()
    assert [r.ordinal for r in rows] == [1, 2, 3, 4, 5, 5, 5, 5, 5, 5]
    assert rows[0].text.startswith("Last bd: 2026-08-11 | Late CAs:")
    assert rows[2].text.startswith("T: 12/08/2026 ")
    assert {r.severity for r in rows} <= {"red", "green", "orange"}
    assert all(r.severity == ("red" if "CHECK" in r.text else "green") for r in rows)


def test_backfill_resumes_and_replaces_partial_dates(spark, sf001, scratch):
    tables = Tables.parquet(spark, sf001)
    status = f"{scratch}/status"
    start, end = dt.date(2026, 8, 10), dt.date(2026, 8, 12)
    # a stopped run: one complete date and one date with a single suite written
    report.checks_backfill(tables, start, dt.date(2026, 8, 10), status)
    part = report.suite_status(tables, RunClock.at(dt.date(2026, 8, 11)), su.SECTORS)
    from indexguard.sources.status import write_status
    write_status(part, status)
    assert report.complete_dates(spark, status) == {dt.date(2026, 8, 10)}
    resumed = report.checks_backfill(tables, start, end, status)
    counts = {r.as_of: r["count"] for r in resumed.groupBy("as_of").count().collect()}
    assert counts == {dt.date(2026, 8, 10): 10, dt.date(2026, 8, 11): 10, dt.date(2026, 8, 12): 10}
    assert resumed.groupBy("as_of", "check_name", "label").count().where("count > 1").count() == 0


def test_violations_export_counts_and_empty_partitions(spark, sf001, scratch):
    tables = Tables.parquet(spark, sf001)
    out = f"{scratch}/violations"
    summary = {r.check_id: r for r in report.violations_export(tables, CLOCK, out).collect()}
    assert sorted(summary) == [f"C{i:02d}" for i in range(1, 21)]
    assert summary["C01"].n_rows == 0 and summary["C07"].query == "duplicate_open_timespans"
    # a passing check still leaves a typed, empty partition for the date
    written = spark.read.parquet(f"{out}/C07")
    assert "variation_id" in written.columns and written.count() == 0
    again = {r.check_id: r.n_rows for r in report.violations_export(tables, CLOCK, out).collect()}
    assert again == {k: v.n_rows for k, v in summary.items()}


def _failing(tables, clock, found=None):
    raise RuntimeError("the suite breaks, as the test wants it to")


def test_a_crash_replaces_the_earlier_good_status(spark, sf001, scratch, monkeypatch):
    tables, status = Tables.parquet(spark, sf001), f"{scratch}/status"
    dates = spark.range(1).select(F.lit(T).alias("as_of"))
    assert report.run_suites(tables, RunClock.at(T, "09:00"), status, [su.DUPLICATE_TIMESPANS]) == []
    monkeypatch.setitem(su.SUITE_PLANS, su.DUPLICATE_TIMESPANS.key, _failing)
    assert report.run_suites(tables, CLOCK, status, [su.DUPLICATE_TIMESPANS]) == [su.DUPLICATE_TIMESPANS.key]
    left = report.missing_suite_status(spark, status, dates).where(F.col("suite") == su.DUPLICATE_TIMESPANS.key).collect()
    assert [(r.entry, r.check_name, r.label, r.text) for r in left] == [(1,) + ("Duplicate_Open_Timespans",) * 2 + ("ERROR",)]
    assert report.complete_dates(spark, status) == set()


def test_backfill_goes_on_after_a_failing_suite(spark, sf001, scratch, monkeypatch):
    tables, status = Tables.parquet(spark, sf001), f"{scratch}/status"
    monkeypatch.setattr(su, "SUITES", (su.SECTORS, su.DUPLICATE_TIMESPANS))
    monkeypatch.setitem(su.SUITE_PLANS, su.SECTORS.key, _failing)
    rows = report.checks_backfill(tables, dt.date(2026, 8, 11), T, status).collect()
    assert sorted((r.as_of.day, r.text == "ERROR") for r in rows) == [(11, False), (11, True), (12, False), (12, True)]
    graded = report.backfill_report(tables, dt.date(2026, 8, 8), T, status, f"{scratch}/report")
    assert {(r.as_of.day, r.ordinal): r.severity for r in graded.collect() if r.ordinal == 1} == {(d, 1): "orange" for d in (10, 11, 12)}
    assert graded.count() == 6 and graded.select("as_of", "ordinal").distinct().count() == 6


def test_history_reads_indented_documents_and_fills_missing_suites(spark, scratch):
    folder = f"{scratch}/as_of=2026-08-12/suite={su.SECTORS.key}"
    os.makedirs(folder)
    # A status document made up for the test, indented as other tools write it.
    text = '{\n  "check_name": "CBOE_RBICS_Comparison",\n  "timestamp": "2026-08-12 10:00:00",\n  "checks": {\n    "a": "clear"\n  }\n}\n'
    with open(f"{folder}/status.json", "w") as fh:
        fh.write(text)
    rows = report.status_history(spark, scratch).collect()
    assert [(r.label, r.text) for r in rows if r.problem is None] == [("a", "clear")]
    assert sorted(r.suite for r in rows if r.problem == "missing") == sorted(s.key for s in su.SUITES if s != su.SECTORS)


def test_suites_write_their_further_files(spark, sf001, scratch):
    tables, day = Tables.parquet(spark, sf001), "as_of=2026-08-12"
    for suite in (su.CORPORATE_ACTIONS, su.SECTORS):
        entries = report.run_suite(tables, CLOCK, suite, f"{scratch}/status", f"{scratch}/out").collect()
        expected = report.suite_status(tables, CLOCK, suite).collect()
        assert [(r.label, r.text) for r in entries] == [(r.label, r.text) for r in expected]
    extract = spark.read.parquet(f"{scratch}/out/late_action_client_extract/{day}")
    assert extract.count() == spark.read.parquet(f"{scratch}/out/C19/{day}").count() and "last_updated_at" not in extract.columns
    assert spark.read.parquet(f"{scratch}/out/sector_mismatch_counts/{day}").count() > 0
    assert {str(r.feed_date) for r in spark.read.parquet(f"{scratch}/out/feed").select("feed_date").collect()} == {"2026-08-11"}


def test_backfill_sends_no_table_through_the_driver(spark, sf001, scratch, monkeypatch, capsys):
    given = []
    monkeypatch.setattr(report, "record_suite", lambda tables, clock, suite, folder: given.append(tables))
    monkeypatch.setattr(report, "read_status", lambda spark, folder: status_rows(spark, "s1", [("a", "clear")]).withColumn("problem", F.lit(None)))
    report.checks_backfill(Tables.parquet(spark, sf001), T, T, scratch)
    assert len(given) == len(su.SUITES)
    capsys.readouterr()
    report.suite_status(given[0], CLOCK, su.CORPORATE_ACTIONS).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_backfill_report_grades_dates_run_with_shuffled_joins(spark, sf001, scratch, monkeypatch, capsys):
    plans = []

    def record(tables, clock, suite, folder):
        capsys.readouterr()
        su.late_actions(tables, clock).explain()
        plans.append(capsys.readouterr().out)
        report.write_status(report.error_status(spark, clock, suite), folder)

    monkeypatch.setattr(su, "SUITES", (su.CORPORATE_ACTIONS,))
    monkeypatch.setattr(report, "record_suite", record)
    graded = report.backfill_report(Tables.parquet(spark, sf001), T, T, f"{scratch}/status", f"{scratch}/report")
    assert [(r.ordinal, r.severity) for r in graded.collect()] == [(1, "orange")]
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_backfill_also_shuffles_joins_on_joined_tables(spark, sf001, scratch, monkeypatch, capsys):
    plans = []

    def record(tables, clock, suite, folder):
        capsys.readouterr()
        for _, failing in su.reference_data_checks(tables, clock):
            failing.explain()
        plans.append(capsys.readouterr().out)
        report.write_status(report.error_status(spark, clock, suite), folder)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(su, "SUITES", (su.REFERENCE_DATA,))
    monkeypatch.setattr(report, "record_suite", record)
    report.checks_backfill(Tables.parquet(spark, sf001), T, T, f"{scratch}/status")
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
