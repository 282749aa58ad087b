"""Hand-made import-run cases: boundaries, NULL conventions, the two guards and gaps."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from indexguard.config import RunClock
from indexguard.operators.ordering import with_gap_minutes
from indexguard.plans import import_runs as ir
from indexguard.plans import suites
from indexguard.sources.tables import Tables

T = dt.date(2026, 8, 12)
CLOCK = RunClock.at(T)
SCHEMA = ("id bigint, start_time timestamp_ntz, end_time timestamp_ntz, total_securities bigint, "
          "done_securities bigint, no_of_cas bigint, import_after timestamp_ntz, status string")


def at(hhmmss, day=T):
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return dt.datetime.combine(day, dt.time(h, m, s))


def runs(spark, rows):
    return spark.createDataFrame([(i, s, e, tot, done, cas, None, st) for i, s, e, tot, done, cas, st in rows], SCHEMA)


@pytest.fixture
def day_runs(spark):
    # Five runs on the run date: exactly ten minutes, a gap of exactly twenty minutes with two
    # NULL counts, a failed incomplete run after a long gap, a NULL start and status, and a
    # run still going.
    return runs(spark, [
        (1, at("09:00:00"), at("09:10:00"), 5, 5, 10, "success"),
        (2, at("09:19:59"), at("09:30:00"), None, None, 10, "success"),
        (3, at("09:45:00"), at("09:50:01"), 5, None, 10, "failed"),
        (4, None, at("10:00:00"), 5, 5, 10, None),
        (5, at("10:05:00"), None, 5, 0, 10, "running"),
        (3, at("09:45:00"), at("09:50:01"), 5, None, 10, "failed"),
    ])


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_checks_on_the_hand_made_day(day_runs):
    recent = ir.recent_runs(day_runs, CLOCK)
    assert ids(recent) == [1, 2, 3, 4]
    assert ids(ir.failed_runs(recent)) == [3, 4]
    assert ids(ir.incomplete_runs(recent)) == [3]
    assert ids(ir.slow_runs(recent)) == [2]
    assert ids(ir.run_gaps(recent)) == [3]
    latest = ir.latest_run_status(recent).collect()
    assert [(r.id, r.status, r.ok) for r in latest] == [(4, None, False)]


def test_latest_run_status_without_runs(spark):
    empty = runs(spark, [])
    rows = ir.latest_run_status(ir.recent_runs(empty, CLOCK)).collect()
    assert [(r.id, r.status, r.ok) for r in rows] == [(None, None, False)]


def test_latest_run_status_ties_go_to_greater_id(spark):
    df = runs(spark, [(7, None, at("11:00:00"), 1, 1, 1, "failed"), (8, None, at("11:00:00"), 1, 1, 1, "success")])
    row = ir.latest_run_status(ir.recent_runs(df, CLOCK)).first()
    assert (row.id, row.ok) == (8, True)


def test_status_is_compared_exactly(spark):
    df = runs(spark, [(1, None, at("11:00:00"), 1, 1, 1, "Success"), (2, None, at("11:05:00"), 1, 1, 1, "success ")])
    assert ids(ir.failed_runs(ir.recent_runs(df, CLOCK))) == [1, 2]


def test_window_bounds(spark):
    df = runs(spark, [
        (1, None, dt.datetime(2026, 8, 9, 23, 59, 59), 1, 1, 1, "success"),
        (2, None, dt.datetime(2026, 8, 10, 0, 0, 0), 1, 1, 1, "success"),
        (3, None, CLOCK.now, 1, 1, 1, "success"),
        (4, None, CLOCK.now + dt.timedelta(microseconds=1), 1, 1, 1, "success"),
    ])
    assert ids(ir.recent_runs(df, CLOCK)) == [2, 3]


def test_gap_across_midnight_and_an_empty_day(spark):
    df = runs(spark, [
        (1, None, dt.datetime(2026, 8, 10, 23, 50), 1, 1, 1, "success"),
        (2, None, dt.datetime(2026, 8, 11, 0, 5), 1, 1, 1, "success"),
        (3, None, dt.datetime(2026, 8, 13, 9, 0), 1, 1, 1, "success"),
    ])
    gaps = {r.id: r.gap_min for r in ir.run_gap_history(df).collect()}
    assert gaps[1] is None and gaps[2] == pytest.approx(15.0)
    assert gaps[3] == pytest.approx((dt.datetime(2026, 8, 13, 9) - dt.datetime(2026, 8, 11, 0, 5)).total_seconds() / 60)


def test_bucketed_previous_equals_global_lag(spark, sf001):
    from pyspark.sql import Window

    log = ir.finished_runs(spark.read.parquet(f"{sf001}/import_runs.parquet")).select("id", "end_time")
    mine = with_gap_minutes(log.repartition(7), "end_time", "id").select("id", "gap_min")
    lag = F.lag("end_time").over(Window.orderBy("end_time", "id"))
    plain = log.select("id", ((F.unix_micros(F.col("end_time").cast("timestamp"))
                               - F.unix_micros(lag.cast("timestamp"))) / 6e7).alias("gap_min"))
    a = {r.id: r.gap_min for r in mine.collect()}
    b = {r.id: r.gap_min for r in plain.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]) for k in a)


def _history(spark, totals, extra=()):
    rows, i = [], 0
    for day, cas in totals:
        i += 1
        rows.append((i, None, dt.datetime.combine(day, dt.time(12)), 1, 1, cas, "success"))
    return runs(spark, rows + list(extra))


def test_volume_guard_with_one_day(spark):
    df = _history(spark, [(T, 10)])
    rows = ir.ca_volume_anomalies(df, CLOCK).collect()
    assert len(rows) == 1 and rows[0].run_date is None and rows[0].mean_cas == 10 and rows[0].std_cas is None


def test_volume_guard_with_constant_baseline(spark):
    df = _history(spark, [(T - dt.timedelta(days=d), 10) for d in (0, 1, 2, 5, 6)])
    rows = ir.ca_volume_anomalies(df, CLOCK).collect()
    assert len(rows) == 1 and rows[0].run_date is None and rows[0].std_cas == 0


def test_volume_spike_and_weekend(spark):
    days = [T - dt.timedelta(days=d) for d in range(3, 60) if (T - dt.timedelta(days=d)).weekday() < 5]
    base = [(d, 100 + (i % 3)) for i, d in enumerate(days)]
    df = _history(spark, base + [(T, 1000), (dt.date(2026, 8, 9), 5000)])
    rows = ir.ca_volume_anomalies(df, CLOCK).collect()
    assert [r.run_date for r in rows] == [T]
    assert rows[0].total_cas == 1000 and abs(rows[0].z) > 2


def test_all_null_day_is_zero_when_tested(spark):
    days = [T - dt.timedelta(days=d) for d in range(3, 60) if (T - dt.timedelta(days=d)).weekday() < 5]
    base = [(d, 100 + (i % 5)) for i, d in enumerate(days)]
    df = _history(spark, base, extra=[(999, None, at("12:00:00"), 1, 1, None, "success")])
    rows = ir.ca_volume_anomalies(df, CLOCK).collect()
    assert [(r.run_date, r.total_cas) for r in rows] == [(T, 0)]


def test_suite_texts_for_the_hand_made_day(spark, day_runs):
    tables = Tables.from_frames(spark, {"import_runs": day_runs})
    texts = {r.label: r.text for r in suites.import_run_health_suite(tables, CLOCK).collect()}
    assert texts["Latest run status"] == "CHECK: id 4 status=None"
    assert texts["Non-success entries (last 3 days)"] == "CHECK: ids [4, 3]"
    assert texts["Total vs done securities mismatch"] == "CHECK: ids [3]"
    assert texts["Start/End duration > 10min"] == "CHECK: ids [2] (run duration > 10 min)"
    assert texts["Gap between runs > 20min"] == "CHECK: ids [3] (gap since previous run > 20 min)"
    assert texts["Unexpected CA volume"] == "CHECK: not enough history to build baseline"


def test_suite_without_recent_runs(spark):
    tables = Tables.from_frames(spark, {"import_runs": runs(spark, [])})
    rows = [(r.label, r.text) for r in suites.import_run_health_suite(tables, CLOCK).collect()]
    assert rows == [("Latest run status", "CHECK: no rows found in last 3 days")]


def test_passing_suite_texts(spark):
    days = [T - dt.timedelta(days=d) for d in range(0, 40) if (T - dt.timedelta(days=d)).weekday() < 5]
    rows = []
    for i, d in enumerate(days):
        rows.append((i + 1, None, dt.datetime.combine(d, dt.time(12)), 1, 1, 2400 + 10 * (i % 3), "success"))
    recent_ok = [(1000 + k, at(f"09:{10 * k:02d}:00"), at(f"09:{10 * k + 5:02d}:00"), 3, 3, 0, "success") for k in range(5)]
    df = runs(spark, rows + recent_ok)
    tables = Tables.from_frames(spark, {"import_runs": df})
    texts = {r.label: r.text for r in suites.import_run_health_suite(tables, CLOCK).collect()}
    assert texts["Latest run status"].startswith("CLEAR: id ")
    assert texts["Unexpected CA volume"].startswith("CLEAR: CA volume within 2.0 std of baseline (mean=")
    assert texts["Total vs done securities mismatch"] == "CLEAR: total_securities == done_securities for all runs"
    assert texts["Start/End duration > 10min"] == "CLEAR: all runs completed within 10 min"


def test_merging_again_writes_nothing_and_broken_merges_are_completed(spark, day_runs, scratch):
    def written():
        return sorted(str(p) for p in Path(scratch).rglob("*"))

    assert ids(ir.merge_into_run_table(spark, day_runs.limit(0), scratch)) == [] == written()
    assert ids(ir.merge_into_run_table(spark, day_runs.where("id <= 3"), scratch)) == [1, 2, 3]
    assert ids(ir.merge_into_run_table(spark, day_runs, scratch)) == [1, 2, 3, 4, 5]
    before = written()
    assert ids(ir.merge_into_run_table(spark, day_runs, scratch)) == [1, 2, 3, 4, 5]
    assert written() == before
    later = [(9, None, dt.datetime(2026, 9, 1, 11), 1, 1, 1, "success"), (10, None, None, 1, 1, 1, "running")]
    # a merge that broke off has written one of its two months
    assert ids(ir.merge_into_run_table(spark, runs(spark, later[:1]), scratch)) == [1, 2, 3, 4, 5, 9]
    for _ in range(2):
        assert ids(ir.merge_into_run_table(spark, runs(spark, later), scratch)) == [1, 2, 3, 4, 5, 9, 10]


def test_previous_run_in_a_crowded_minute_and_after_long_pauses(spark):
    times = [dt.datetime(2026, 8, 10, 9, 0, s // 2) for s in range(40)]
    times += [dt.datetime(2026, 8, 10, 9, 1), dt.datetime(2026, 8, 10, 17), dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 1)]
    df = runs(spark, [(k, None, t, 1, 1, 1, "success") for k, t in enumerate(times)])
    found = {r.id: r.prev_ts for r in with_gap_minutes(df, "end_time", "id").collect()}
    assert found == {k: times[k - 1] if k else None for k in range(len(times))}
