"""Comparison helpers shared by the tests."""

import datetime
import decimal
import glob
import importlib
import math
import os
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

YEAR_SIGN = re.compile(r"^\+\d{5}-\d{2}-\d{2}$")

SQL_MODULES = [
    "indexguard.operators.history",
    "indexguard.plans.import_runs",
    "indexguard.plans.timespans",
    "indexguard.plans.refdata",
    "indexguard.plans.corporate_actions",
    "indexguard.plans.sectors",
    "indexguard.plans.suites",
    "indexguard.plans.report",
    "indexguard.streaming.run_monitor",
    "indexguard.streaming.event_state",
]


def reference_sql() -> dict[str, str]:
    """Every ``NAME_SQL`` constant of the library, keyed by job name."""
    found = {}
    for name in SQL_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                found[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return found


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    """Rows as a multiset; dates as ISO text (some test dates lie past year 9999)."""
    cols = [F.col(c).cast("string").alias(c) if t == "date" else F.col(c) for c, t in df.dtypes]
    return Counter(tuple(norm(v) for v in row) for row in df.select(*cols).collect())


def duck_views(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in res.fetchall())


def without_year_sign(counter: Counter) -> Counter:
    """Spark writes dates past year 9999 as ``+10000-01-03``; DuckDB without the sign."""
    out = Counter()
    for row, n in counter.items():
        out[tuple(v[1:] if isinstance(v, str) and YEAR_SIGN.match(v) else v for v in row)] += n
    return out
