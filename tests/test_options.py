"""Options of the checks: how T-1, missing exchanges and snapshot types are taken."""

import datetime as dt

from indexguard.plans import refdata, timespans


def test_close_duplicates_on_a_sunday_run(spark):
    rows = [(1, 7, 1, dt.date(2026, 8, 14), "Close", None, 3), (2, 7, 1, dt.date(2026, 8, 14), "Close", None, 3),
            (3, 8, 1, dt.date(2026, 8, 15), "Close", None, 3), (4, 8, 1, dt.date(2026, 8, 15), "Close", None, 3),
            (5, None, 1, dt.date(2026, 8, 14), "Close", None, 3), (6, None, 1, dt.date(2026, 8, 14), "Close", None, 3)]
    df = spark.createDataFrame(rows, "timespan_id bigint, variation_id bigint, config_id bigint, valid_from date, "
                                     "type string, masterdata_id bigint, client_id int")
    sunday = dt.date(2026, 8, 16)
    friday = {(r.variation_id, r.ct) for r in timespans.duplicate_close_timespans(df, sunday).collect()}
    saturday = {(r.variation_id, r.ct) for r in timespans.duplicate_close_timespans(df, sunday, use_sql_t_minus_1=True).collect()}
    assert friday == {(7, 2), (None, 2)}
    assert saturday == {(8, 2)}


def test_open_duplicates_ignore_null_variations_and_case(spark):
    rows = [(1, None, 1, dt.date(2026, 8, 12), "Open"), (2, None, 1, dt.date(2026, 8, 12), "Open"),
            (3, 9, 1, dt.date(2026, 8, 12), "Open"), (4, 9, 1, dt.date(2026, 8, 12), "OPEN")]
    df = spark.createDataFrame(rows, "timespan_id bigint, variation_id bigint, config_id bigint, valid_from date, type string")
    assert timespans.duplicate_open_timespans(df, dt.date(2026, 8, 12)).count() == 0


def test_fixing_identifiers_null_exchange_option(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("fixing_members", "index_timespans", "instruments", "characteristics")}
    day = dt.date(2026, 8, 12)
    kept = refdata.incomplete_fixing_identifiers(t["fixing_members"], t["index_timespans"], t["instruments"], t["characteristics"], day)
    dropped = refdata.incomplete_fixing_identifiers(t["fixing_members"], t["index_timespans"], t["instruments"], t["characteristics"], day,
                                                    keep_null_exchange=False)
    assert dropped.where("stock_exchange_id IS NULL").count() == 0
    assert kept.where("stock_exchange_id IS NOT NULL").count() == dropped.count()


def test_name_check_limited_to_fixing_snapshots_is_a_subset(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet")
         for n in ("index_timespans", "timespan_members", "calc_securities", "instruments", "characteristics")}
    args = (t["index_timespans"], t["timespan_members"], t["calc_securities"], t["instruments"], t["characteristics"], dt.date(2026, 8, 12))
    every = {tuple(r) for r in refdata.name_mismatches(*args).collect()}
    fixing_only = {tuple(r) for r in refdata.name_mismatches(*args, types=("Fixing",)).collect()}
    assert fixing_only <= every


def test_missing_snapshots_form_series_across_weekends_and_holidays(spark):
    def day(d):
        return dt.date(2026, 8, d)

    opened = [(7, "Open", day(d)) for d in (3, 4, 8, 12)]  # the 8th is a Saturday
    closed = [(7, "Close", day(10)), (8, "Open", day(11)), (8, "Open", day(12)), (None, "Open", day(3)), (9, "OPEN", day(3))]
    snapshots = spark.createDataFrame(opened + closed, "variation_id bigint, type string, valid_from date")
    holidays = spark.createDataFrame([("calendar", 134, day(7))], "entity_kind string, calendar_id int, valid_from date")
    found = timespans.missing_timespans(snapshots, holidays, day(12)).collect()
    assert sorted(tuple(r) for r in found) == [(7, "Close", day(11), day(11), 1), (7, "Open", day(5), day(11), 4)]
