"""Operators against brute-force versions built from small, odd inputs."""

import datetime as dt
import itertools
import random

import pandas as pd
import pytest
from pandas.tseries.offsets import CustomBusinessDay

from indexguard.operators.business_days import shift_business_days
from indexguard.operators.ordering import latest_per_key
from indexguard.plans.refdata import attribute_version_overlaps


def test_business_day_shift_equals_pandas_offsets(spark):
    holidays = [dt.date(2026, 8, 31), dt.date(2026, 12, 25), dt.date(2026, 12, 28), dt.date(2027, 1, 1)]
    start = dt.date(2026, 8, 1)
    days = [start + dt.timedelta(days=i) for i in range(160)]
    dates = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date")
    hol = spark.createDataFrame([(h,) for h in holidays], "day date")
    got = {r.d: (r.d_minus, r.d_plus) for r in shift_business_days(dates, hol, 3).collect()}
    bd = CustomBusinessDay(holidays=holidays)
    for d in days:
        ts = pd.Timestamp(d)
        assert got[d] == ((ts - 3 * bd).date(), (ts + 3 * bd).date()), d
    assert None not in got


def test_business_day_shift_with_empty_calendar(spark):
    dates = spark.createDataFrame([(dt.date(2026, 8, 15),), (dt.date(2026, 8, 12),)], "d date")
    hol = spark.createDataFrame([], "day date")
    got = {r.d: (r.d_minus, r.d_plus) for r in shift_business_days(dates, hol, 1).collect()}
    assert got[dt.date(2026, 8, 15)] == (dt.date(2026, 8, 14), dt.date(2026, 8, 17))
    assert got[dt.date(2026, 8, 12)] == (dt.date(2026, 8, 11), dt.date(2026, 8, 13))


def test_latest_per_key_ranks_nulls_last(spark):
    rows = [("a", dt.date(2026, 8, 12), None, "x"), ("a", dt.date(2026, 8, 12), 5, None),
            ("a", dt.date(2026, 8, 11), 9, "z"), ("b", None, 1, "y"), ("b", dt.date(2026, 1, 1), None, None)]
    df = spark.createDataFrame(rows, "k string, d date, n int, s string")
    got = {r.k: (r.d, r.n, r.s) for r in latest_per_key(df, ["k"], ["d", "n", "s"]).collect()}
    assert got == {"a": (dt.date(2026, 8, 12), 5, None), "b": (dt.date(2026, 1, 1), None, None)}


def _brute_overlaps(rows):
    groups = {}
    for r in rows:
        kind, key, name, prov, vf, vt = r
        if vt is not None and vf > vt:
            continue
        groups.setdefault((kind, key, name, prov), []).append((vf, vt or dt.date(9999, 12, 31)))
    out = {}
    for g, spans in groups.items():
        pairs = sum(1 for a, b in itertools.combinations(spans, 2) if a[0] <= b[1] and b[0] <= a[1])
        if pairs:
            out[g] = (len(spans), pairs)
    return out


def test_overlap_pairs_equal_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2026, 1, 1)
    rows = []
    for _ in range(400):
        vf = base + dt.timedelta(days=rng.randint(0, 60))
        vt = None if rng.random() < 0.1 else vf + dt.timedelta(days=rng.randint(-3, 30))
        rows.append(("listing", rng.choice([1, 2, 3, None]), rng.choice(["RIC", "Sedol", None]),
                     rng.choice([1, 22, None]), vf, vt))
    rows += rows[:20]  # identical repeats count as overlapping pairs
    df = spark.createDataFrame(
        [(k, key, n, p, vf, vt) for k, key, n, p, vf, vt in rows],
        "entity_kind string, listing_id bigint, name string, provider_query_id int, valid_from date, valid_to date",
    )
    for col, typ in [("security_id", "bigint"), ("issuer_id", "bigint"), ("stock_exchange_id", "int"),
                     ("index_variation_id", "bigint"), ("calendar_id", "int")]:
        from pyspark.sql import functions as F
        df = df.withColumn(col, F.lit(None).cast(typ))
    got = {(r.entity_kind, r.entity_key, r.name, r.provider_query_id): (r.n_versions, r.n_overlap_pairs)
           for r in attribute_version_overlaps(df).collect()}
    assert got == _brute_overlaps(rows)
