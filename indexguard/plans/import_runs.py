"""Health of the corporate-action importer, from its run log.

The daily checks read the runs that finished in a trailing window (from midnight
``lookback_days`` before the run date up to ``now``); the history queries read the
whole log. The log may repeat a run; rows with one id are identical, so a run is
kept once by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexguard import config
from indexguard.config import RunClock
from indexguard.functions.dates import is_weekday, midnight, minutes_between, ts_lit
from indexguard.functions.predicates import differs_null_safe, is_not_exactly
from indexguard.operators.ordering import null_last_key, with_gap_minutes
from indexguard.sources.tables import read_if_written

RUN_COLUMNS = [
    "id",
    "start_time",
    "end_time",
    "total_securities",
    "done_securities",
    "no_of_cas",
    "import_after",
    "status",
]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id."""
    return runs.dropDuplicates(["id"])


def finished_runs(runs: DataFrame) -> DataFrame:
    """Distinct runs with an end time; runs still going are invisible to the checks."""
    return distinct_runs(runs.where(F.col("end_time").isNotNull()))


def recent_runs(runs: DataFrame, clock: RunClock, lookback_days: int = config.RUN_LOOKBACK_DAYS) -> DataFrame:
    """Runs ending from midnight ``lookback_days`` before the run date up to ``now``.

    Both bounds are plain timestamp comparisons, so they reach the Parquet scan (or the
    JDBC query) as pushed filters.
    """
    start = midnight(clock.as_of - dt.timedelta(days=lookback_days))
    window = (F.col("end_time") >= ts_lit(start)) & (F.col("end_time") <= ts_lit(clock.now))
    return distinct_runs(runs.where(window)).select(*RUN_COLUMNS)


def latest_run_status(recent: DataFrame) -> DataFrame:
    """Exactly one row: the recent run with the greatest ``end_time`` (ties to the greater id),
    its verbatim status and ``ok`` (status exactly ``success``). With no recent run, id
    and status are NULL and ok is false. A global aggregate, so it always has a row."""
    best = recent.agg(F.max(null_last_key("end_time", "id", "status")).alias("r"))
    return best.select(
        F.col("r.id").alias("id"),
        F.col("r.status").alias("status"),
        F.coalesce(F.col("r.status") == "success", F.lit(False)).alias("ok"),
    )


def failed_runs(recent: DataFrame) -> DataFrame:
    """Recent runs whose status is not exactly ``success``, NULL included."""
    return recent.where(is_not_exactly(F.col("status"), "success")).select("id", "status", "end_time")


def incomplete_runs(recent: DataFrame) -> DataFrame:
    """Recent runs whose total and done security counts differ; two NULLs agree."""
    return recent.where(differs_null_safe(F.col("total_securities"), F.col("done_securities"))).select(
        "id", "total_securities", "done_securities"
    )


def slow_runs(recent: DataFrame, max_minutes: float = config.MAX_RUN_MINUTES) -> DataFrame:
    """Recent runs longer than ``max_minutes`` (strict); a NULL start is never reported."""
    return (
        recent.withColumn("duration_min", minutes_between(F.col("start_time"), F.col("end_time")))
        .where(F.col("duration_min") > max_minutes)
        .select("id", "start_time", "end_time", "duration_min")
    )


def run_gaps(recent: DataFrame, max_minutes: float = config.MAX_GAP_MINUTES) -> DataFrame:
    """Recent runs ending more than ``max_minutes`` after the previous recent run, in
    ``(end_time, id)`` order; the later run of each pair is reported."""
    return (
        with_gap_minutes(recent, "end_time", "id", prev_col="prev_end_time")
        .where(F.col("gap_min") > max_minutes)
        .select("id", "end_time", "prev_end_time", "gap_min")
    )


def weekday_daily_totals(runs: DataFrame, clock: RunClock, history_days: int = config.BASELINE_HISTORY_DAYS) -> DataFrame:
    """Per weekday date of the last ``history_days``: the summed ``no_of_cas``, NULLs ignored,
    dates whose values are all NULL dropped."""
    start = midnight(clock.as_of - dt.timedelta(days=history_days))
    window = (F.col("end_time") >= ts_lit(start)) & (F.col("end_time") <= ts_lit(clock.now))
    daily = (
        distinct_runs(runs.where(window))
        .withColumn("run_date", F.to_date("end_time"))
        .where(is_weekday(F.col("run_date")))
        .groupBy("run_date")
        .agg(F.sum("no_of_cas").alias("total_cas"))
    )
    return daily.where(F.col("total_cas").isNotNull())


def weekday_ca_baseline(runs: DataFrame, clock: RunClock, history_days: int = config.BASELINE_HISTORY_DAYS) -> DataFrame:
    """One row: ``n_days``, ``mean_cas`` and the sample ``std_cas`` of the weekday totals."""
    return weekday_daily_totals(runs, clock, history_days).agg(
        F.count("*").alias("n_days"),
        F.avg("total_cas").cast("double").alias("mean_cas"),
        F.stddev_samp("total_cas").cast("double").alias("std_cas"),
    )


def ca_volume_anomalies(
    runs: DataFrame,
    clock: RunClock,
    history_days: int = config.BASELINE_HISTORY_DAYS,
    z_max: float = config.VOLUME_Z_THRESHOLD,
    lookback_days: int = config.RUN_LOOKBACK_DAYS,
) -> DataFrame:
    """Recent weekdays whose total ``no_of_cas`` lies more than ``z_max`` sample standard
    deviations from the weekday baseline. The baseline includes the tested days.

    When the baseline is unusable (under two days, or zero spread) the result is one
    row with NULL date, total and z and the baseline figures. The baseline is a
    one-row aggregate applied to the tested days as scalar subqueries.
    """
    baseline = weekday_ca_baseline(runs, clock, history_days)
    figures = baseline.select(F.struct("n_days", "mean_cas", "std_cas")).scalar()
    mean, std = figures.getField("mean_cas"), figures.getField("std_cas")
    usable = (figures.getField("n_days") >= 2) & (std != 0)
    tested = (
        recent_runs(runs, clock, lookback_days)
        .withColumn("run_date", F.to_date("end_time"))
        .where(is_weekday(F.col("run_date")))
        .groupBy("run_date")
        .agg(F.sum(F.coalesce(F.col("no_of_cas"), F.lit(0))).alias("total_cas"))
    )
    flagged = (
        tested.where(usable)
        .select(
            "run_date",
            F.col("total_cas").cast("bigint").alias("total_cas"),
            mean.alias("mean_cas"),
            std.alias("std_cas"),
        )
        .withColumn("z", (F.col("total_cas") - F.col("mean_cas")) / F.col("std_cas"))
        .where(F.abs(F.col("z")) > z_max)
    )
    fallback = baseline.where(~F.coalesce((F.col("n_days") >= 2) & (F.col("std_cas") != 0), F.lit(False))).select(
        F.lit(None).cast("date").alias("run_date"),
        F.lit(None).cast("bigint").alias("total_cas"),
        "mean_cas",
        "std_cas",
        F.lit(None).cast("double").alias("z"),
    )
    return flagged.unionByName(fallback)


def ca_volume_history(
    runs: DataFrame, clock: RunClock, history_days: int = config.BASELINE_HISTORY_DAYS, z_max: float = config.VOLUME_Z_THRESHOLD
) -> DataFrame:
    """Every weekday's corporate-action volume against the weekdays of its own trailing ``history_days``, itself
    included: the baseline figures, ``z`` and whether it is ``unusual``.

    A day whose counts are all NULL is tested as 0 but is in no baseline. Only one row per day meets in the window.
    """
    days = (
        distinct_runs(runs.where(F.col("end_time") <= ts_lit(clock.now)))
        .withColumn("run_date", F.to_date("end_time"))
        .where(is_weekday(F.col("run_date")))
        .groupBy("run_date")
        .agg(F.sum("no_of_cas").alias("known_cas"))
    )
    trailing = Window.orderBy(F.unix_date("run_date")).rangeBetween(-history_days, 0)
    z = F.when(F.col("std_cas") != 0, (F.col("total_cas") - F.col("mean_cas")) / F.col("std_cas"))
    return days.select(
        "run_date",
        F.coalesce("known_cas", F.lit(0)).cast("bigint").alias("total_cas"),
        F.count("known_cas").over(trailing).alias("n_days"),
        F.avg("known_cas").over(trailing).cast("double").alias("mean_cas"),
        F.stddev_samp("known_cas").over(trailing).cast("double").alias("std_cas"),
    ).withColumn("z", z).withColumn("unusual", F.coalesce(F.abs("z") > z_max, F.lit(False)))


def daily_ca_totals(runs: DataFrame) -> DataFrame:
    """Per calendar date of ``end_time`` over the whole log: runs, summed ``no_of_cas``
    (NULL when all NULL) and whether it is a weekday."""
    return (
        finished_runs(runs)
        .withColumn("run_date", F.to_date("end_time"))
        .groupBy("run_date")
        .agg(F.count("*").alias("n_runs"), F.sum("no_of_cas").alias("total_cas"))
        .withColumn("is_weekday", is_weekday(F.col("run_date")))
    )


def run_gap_history(runs: DataFrame) -> DataFrame:
    """Minutes between consecutive finished runs over the whole log in ``(end_time, id)`` order."""
    return with_gap_minutes(finished_runs(runs).select("id", "end_time"), "end_time", "id").select(
        "id", "end_time", "gap_min"
    )


def run_daily_health(runs: DataFrame, max_run_minutes: float = config.MAX_RUN_MINUTES) -> DataFrame:
    """Per date of ``end_time``: runs, failures, incomplete runs, slow runs and the largest gap
    since the previous run (which may reach back to an earlier day)."""
    runs_ = finished_runs(runs)
    flagged = with_gap_minutes(runs_, "end_time", "id").withColumn("run_date", F.to_date("end_time"))
    return flagged.groupBy("run_date").agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_not_exactly(F.col("status"), "success")).alias("n_failed"),
        F.count_if(differs_null_safe(F.col("total_securities"), F.col("done_securities"))).alias("n_incomplete"),
        F.count_if(minutes_between(F.col("start_time"), F.col("end_time")) > max_run_minutes).alias("n_slow"),
        F.max("gap_min").alias("max_gap_min"),
    )


def run_status_spellings(runs: DataFrame) -> DataFrame:
    """Every verbatim status of the run log (NULL included) with its number of runs and
    whether it is exactly ``success``; variants such as ``Success`` count as failures."""
    return (
        distinct_runs(runs)
        .groupBy("status")
        .agg(F.count("*").alias("n_runs"), F.max("end_time").alias("last_end_time"))
        .withColumn("is_success", F.coalesce(F.col("status") == "success", F.lit(False)))
    )


def merge_into_run_table(spark: SparkSession, extract: DataFrame, table_dir: str) -> DataFrame:
    """Add the runs of ``extract`` whose id the run table in ``table_dir`` lacks; returns the table.

    The table is plain Parquet, partitioned by month of ``end_time``. Rows with one id are identical, so
    known runs lie in the extract's months and are left alone. A merge that broke off is completed
    by the next one, and one that brings nothing new writes nothing. Merge one extract at a time.
    """
    new = distinct_runs(extract.select(*RUN_COLUMNS)).withColumn("run_month", F.trunc("end_time", "month"))
    table = read_if_written(spark, table_dir)
    if table is not None:
        first, last = new.agg(F.min("run_month"), F.max("run_month")).first()
        months = F.col("run_month").between(F.lit(first), F.lit(last)) | F.col("run_month").isNull()
        known = table.where(months).select(F.col("id").alias("known"))
        new = new.join(known, F.col("id").eqNullSafe(F.col("known")), "left_anti")
    if not new.isEmpty():
        new.repartition(F.to_date("end_time")).write.mode("append").partitionBy("run_month").parquet(table_dir)
        table = spark.read.parquet(table_dir)
    return (new if table is None else table).select(*RUN_COLUMNS)


_RECENT = """recent AS (
  SELECT DISTINCT * FROM import_runs
  WHERE end_time >= TIMESTAMP '2026-08-10 00:00:00' AND end_time <= TIMESTAMP '2026-08-12 16:30:00')"""

RECENT_RUNS_WINDOW_SQL = f"WITH {_RECENT} SELECT * FROM recent"

LATEST_RUN_STATUS_SQL = f"""WITH {_RECENT},
best AS (SELECT id, status FROM recent ORDER BY end_time DESC, id DESC LIMIT 1)
SELECT b.id, b.status, coalesce(b.status = 'success', false) AS ok
FROM (SELECT 1) one LEFT JOIN best b ON true"""

FAILED_RUNS_SQL = f"""WITH {_RECENT}
SELECT id, status, end_time FROM recent WHERE status IS DISTINCT FROM 'success'"""

INCOMPLETE_RUNS_SQL = f"""WITH {_RECENT}
SELECT id, total_securities, done_securities FROM recent
WHERE total_securities IS DISTINCT FROM done_securities"""

SLOW_RUNS_SQL = f"""WITH {_RECENT}
SELECT id, start_time, end_time, duration_min FROM (
  SELECT *, date_diff('microsecond', start_time, end_time) / 60000000.0 AS duration_min FROM recent)
WHERE duration_min > 10"""

RUN_GAPS_SQL = f"""WITH {_RECENT},
g AS (SELECT id, end_time, lag(end_time) OVER (ORDER BY end_time, id) AS prev_end_time FROM recent)
SELECT id, end_time, prev_end_time, date_diff('microsecond', prev_end_time, end_time) / 60000000.0 AS gap_min
FROM g WHERE date_diff('microsecond', prev_end_time, end_time) / 60000000.0 > 20"""

_BASELINE_DAYS = """days AS (
  SELECT CAST(end_time AS DATE) AS run_date, sum(no_of_cas) AS total_cas
  FROM (SELECT DISTINCT * FROM import_runs
        WHERE end_time >= TIMESTAMP '2025-08-12 00:00:00' AND end_time <= TIMESTAMP '2026-08-12 16:30:00')
  WHERE isodow(end_time) <= 5
  GROUP BY 1 HAVING sum(no_of_cas) IS NOT NULL)"""

CA_VOLUME_HISTORY_SQL = """WITH r AS (SELECT DISTINCT * FROM import_runs WHERE end_time <= TIMESTAMP '2026-08-12 16:30:00'),
d AS (SELECT CAST(end_time AS DATE) AS run_date, sum(no_of_cas)::BIGINT AS known FROM r WHERE isodow(end_time) <= 5 GROUP BY 1),
b AS (SELECT d.run_date, coalesce(any_value(d.known), 0)::BIGINT AS total_cas, count(p.known) AS n_days,
    avg(p.known)::DOUBLE AS mean_cas, stddev_samp(p.known)::DOUBLE AS std_cas
  FROM d JOIN d p ON p.run_date BETWEEN d.run_date - 365 AND d.run_date GROUP BY 1),
z AS (SELECT *, CASE WHEN std_cas <> 0 THEN (total_cas - mean_cas) / std_cas END AS z FROM b)
SELECT *, coalesce(abs(z) > 2.0, false) AS unusual FROM z"""

WEEKDAY_CA_BASELINE_SQL = f"""WITH {_BASELINE_DAYS}
SELECT count(*) AS n_days, avg(total_cas)::DOUBLE AS mean_cas, stddev_samp(total_cas)::DOUBLE AS std_cas FROM days"""

CA_VOLUME_ANOMALIES_SQL = f"""WITH {_BASELINE_DAYS}, {_RECENT},
b AS (SELECT count(*) AS n_days, avg(total_cas)::DOUBLE AS mean_cas, stddev_samp(total_cas)::DOUBLE AS std_cas FROM days),
t AS (SELECT CAST(end_time AS DATE) AS run_date, sum(coalesce(no_of_cas, 0))::BIGINT AS total_cas
      FROM recent WHERE isodow(end_time) <= 5 GROUP BY 1)
SELECT t.run_date, t.total_cas, b.mean_cas, b.std_cas, (t.total_cas - b.mean_cas) / b.std_cas AS z
FROM t, b WHERE b.n_days >= 2 AND b.std_cas <> 0 AND abs((t.total_cas - b.mean_cas) / b.std_cas) > 2.0
UNION ALL
SELECT NULL::DATE, NULL::BIGINT, mean_cas, std_cas, NULL::DOUBLE FROM b
WHERE NOT coalesce(n_days >= 2 AND std_cas <> 0, false)"""

DAILY_CA_TOTALS_SQL = """SELECT CAST(end_time AS DATE) AS run_date, count(*) AS n_runs, sum(no_of_cas) AS total_cas,
  isodow(CAST(end_time AS DATE)) <= 5 AS is_weekday
FROM (SELECT DISTINCT * FROM import_runs WHERE end_time IS NOT NULL) GROUP BY 1"""

RUN_GAP_HISTORY_SQL = """SELECT id, end_time,
  date_diff('microsecond', lag(end_time) OVER (ORDER BY end_time, id), end_time) / 60000000.0 AS gap_min
FROM (SELECT DISTINCT * FROM import_runs WHERE end_time IS NOT NULL)"""

RUN_DAILY_HEALTH_SQL = """WITH r AS (SELECT DISTINCT * FROM import_runs WHERE end_time IS NOT NULL),
g AS (SELECT *, date_diff('microsecond', lag(end_time) OVER (ORDER BY end_time, id), end_time) / 60000000.0 AS gap_min FROM r)
SELECT CAST(end_time AS DATE) AS run_date, count(*) AS n_runs,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS n_failed,
  count(*) FILTER (WHERE total_securities IS DISTINCT FROM done_securities) AS n_incomplete,
  count(*) FILTER (WHERE date_diff('microsecond', start_time, end_time) / 60000000.0 > 10) AS n_slow,
  max(gap_min) AS max_gap_min
FROM g GROUP BY 1"""

IMPORT_RUN_LOG_MERGE_SQL = "SELECT DISTINCT * FROM import_runs"

RUN_STATUS_SPELLINGS_SQL = """SELECT status, count(*) AS n_runs, max(end_time) AS last_end_time,
  coalesce(status = 'success', false) AS is_success
FROM (SELECT DISTINCT * FROM import_runs) GROUP BY status"""
