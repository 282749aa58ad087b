"""Plan shape: built-in expressions only, no cartesian products, pruned and pushed scans."""

import datetime as dt

import pytest

from indexguard import jobs
from indexguard.plans import corporate_actions as ca

BATCH_JOBS = [
    "failed_runs", "run_gap_history", "run_daily_health", "ca_volume_anomalies", "member_turnover",
    "daily_member_counts", "missing_realtime_config", "missing_realtime_symbol", "incomplete_member_identifiers",
    "incomplete_fixing_identifiers", "identifier_coverage", "ric_mismatches", "name_mismatches",
    "attribute_snapshot_wide", "attribute_version_overlaps", "listing_exchange_mic", "ca_feed_ingest",
    "ca_notice_schedule", "late_corporate_actions", "business_day_shift", "unresolved_ca_updates",
    "upcoming_member_actions", "sector_mismatches", "provider_facts_for_members",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_attribute_scan_is_pushed_down_and_pruned(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_text(jobs.incomplete_member_identifiers(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "characteristics.parquet" in line]
    assert scans
    for scan in scans:
        assert "EqualTo(entity_kind," in scan
        assert "bool_value" not in scan.split("ReadSchema")[1]


def test_recent_run_window_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_text(jobs.failed_runs(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "import_runs.parquet" in line][0]
    assert "GreaterThanOrEqual(end_time" in scan and "LessThanOrEqual(end_time" in scan


def test_gap_window_is_partitioned(spark, sf001):
    """The run-gap window is partitioned by time bucket, never one global partition."""
    plan = plan_text(jobs.run_gap_history(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [lag(end_time" in line]
    assert windows and all("_bucket" in w for w in windows)


def test_partitioned_attribute_table_prunes_by_kind(spark, sf001, scratch):
    from helpers import spark_rows
    from indexguard.plans.refdata import ric_mismatches
    from indexguard.sources.layout import write_attribute_table

    chars = spark.read.parquet(f"{sf001}/characteristics.parquet")
    write_attribute_table(chars, f"{scratch}/characteristics")
    stored = spark.read.parquet(f"{scratch}/characteristics")
    assert spark_rows(stored.select(*chars.columns)) == spark_rows(chars)
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("index_timespans", "timespan_members", "instruments")}
    import datetime as dt

    day = dt.date(2026, 8, 12)
    from_layout = ric_mismatches(t["index_timespans"], t["timespan_members"], t["instruments"], stored, day)
    from_file = ric_mismatches(t["index_timespans"], t["timespan_members"], t["instruments"], chars, day)
    assert spark_rows(from_layout) == spark_rows(from_file)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_text(from_layout)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "characteristics" in line]
    assert scans and all("PartitionFilters: [isnotnull(entity_kind" in s for s in scans)


def test_open_ended_versions_overlap_in_any_year(spark):
    from indexguard.plans.refdata import attribute_version_overlaps

    rows = spark.sql("""
        SELECT 'listing' AS entity_kind, 1L AS listing_id, name, 1 AS provider_query_id, valid_from, valid_to
        FROM VALUES ('RIC', date'2020-01-01', CAST(NULL AS date)), ('RIC', date'9999-12-31' + 5, NULL),
                    ('Sedol', date'2020-01-01', date'2020-01-31'), ('Sedol', date'2020-01-31', date'2020-02-01'),
                    ('Sedol', date'2020-01-31', date'2020-01-31'), ('Sedol', date'2020-02-02', NULL),
                    ('Name', date'2020-01-01', date'2020-01-02'), ('Name', date'2020-01-03', date'2020-01-04')
        AS t(name, valid_from, valid_to)
    """).selectExpr("*", "0L AS security_id", "0L AS issuer_id", "0 AS stock_exchange_id", "0L AS index_variation_id", "0 AS calendar_id")
    found = {r.name: (r.n_versions, r.n_overlap_pairs) for r in attribute_version_overlaps(rows).collect()}
    assert found == {"RIC": (2, 1), "Sedol": (4, 3)}


def test_daily_volume_counts_after_the_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(ca, "RECORDS_PER_PARTITION", 2)
    day, late = dt.datetime(2026, 8, 11, 9), dt.datetime(2026, 8, 12, 23, 59)
    rows = [
        ("A", "e1", 1, 2, day), ("A", "e1", 1, 2, day), ("a", "e2", 1, None, day), (None, "e3", 1, 1, day),
        (None, "A", 2, 2, day), ("A", "e1", 1, 1, late), ("A", "e9", 1, 2, None),
    ]
    updates = spark.createDataFrame(rows, "isin string, provider_event_id string, provider_id int, status_id int, last_updated_at timestamp_ntz")
    volume = ca.ca_update_daily_volume(updates)
    assert sorted((r.update_date.day, *r[1:]) for r in volume.collect()) == [(11, 1, 4, 3, 2, 2), (11, 2, 1, 1, 0, 1), (12, 1, 1, 1, 1, 0)]
    capsys.readouterr()
    volume.explain()
    before_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "Scan" in before_shuffle and "Aggregate" not in before_shuffle
