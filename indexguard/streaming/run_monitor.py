"""Continuous monitoring of the importer's run log.

Runs arrive in any order and may repeat. Each micro-batch adds the runs not seen
before to the run table, then recomputes the flags of the months it brings and of the
next month that has runs, because a late (back-dated) run changes the gap of the run
that follows it. An alert that a late run cancels is replaced too.

The run table is partitioned by month of ``end_time`` and ``batch_id``. A repeated
run is identical to its first copy, so it falls in the same month: finding
already-seen runs reads only the batch's own months. Gaps also need the last month
with runs before each recomputed one. A replayed batch overwrites exactly its own
``(run_month, batch_id)`` partitions; flags are rewritten per month, a day's in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard import config
from indexguard.functions.dates import minutes_between
from indexguard.functions.predicates import differs_null_safe, is_not_exactly
from indexguard.operators.ordering import with_gap_minutes
from indexguard.plans.import_runs import RUN_COLUMNS
from indexguard.streaming.common import drain
from indexguard.sources.tables import read_if_written

ALERT_COLUMNS = ["id", "end_time", "failed", "incomplete", "slow", "gap_min"]


def run_flags(runs: DataFrame, max_run_minutes: float = config.MAX_RUN_MINUTES) -> DataFrame:
    """Per run: failed, incomplete, slow and the gap since the previous run."""
    gaps = with_gap_minutes(runs, "end_time", "id")
    return gaps.select(
        "id",
        "end_time",
        is_not_exactly(F.col("status"), "success").alias("failed"),
        differs_null_safe(F.col("total_securities"), F.col("done_securities")).alias("incomplete"),
        F.coalesce(minutes_between(F.col("start_time"), F.col("end_time")) > max_run_minutes, F.lit(False)).alias("slow"),
        "gap_min",
    )


def flagged(flags: DataFrame, max_gap_minutes: float = config.MAX_GAP_MINUTES) -> DataFrame:
    cond = F.col("failed") | F.col("incomplete") | F.col("slow") | F.coalesce(F.col("gap_min") > max_gap_minutes, F.lit(False))
    return flags.where(cond).select(*ALERT_COLUMNS)


def _process(spark: SparkSession, state_dir: str):
    runs_dir, flags_dir = f"{state_dir}/runs", f"{state_dir}/flags"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = (
            batch.where(F.col("end_time").isNotNull())
            .dropDuplicates(["id"])
            .select(*RUN_COLUMNS)
            .withColumn("run_month", F.trunc("end_time", "month"))
        )
        months = [r[0] for r in batch.select("run_month").distinct().collect()]
        if not months:
            return
        stored = read_if_written(spark, runs_dir)
        new = batch
        if stored is not None:
            seen = stored.where(F.col("run_month").isin(months) & (F.col("batch_id") != batch_id)).select("id")
            new = batch.join(seen, "id", "left_anti")
        (
            new.withColumn("batch_id", F.lit(batch_id))
            .repartition(F.to_date("end_time"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_month", "batch_id")
            .parquet(runs_dir)
        )
        runs = spark.read.parquet(runs_dir)
        stored_months = sorted(r[0] for r in runs.select("run_month").distinct().collect())
        changed = {k + step for k, month in enumerate(stored_months) if month in months for step in (0, 1)}
        needed = changed | {k - 1 for k in changed}
        in_scope = runs.where(F.col("run_month").isin([m for k, m in enumerate(stored_months) if k in needed]))
        flags = run_flags(in_scope.drop("batch_id", "run_month")).withColumn("run_month", F.trunc("end_time", "month"))
        (
            flags.where(F.col("run_month").isin([m for k, m in enumerate(stored_months) if k in changed]))
            .repartition(F.to_date("end_time"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_month")
            .parquet(flags_dir)
        )

    return process


def monitor_runs(spark: SparkSession, runs_stream: DataFrame, state_dir: str, checkpoint_dir: str):
    """Start the monitor over a stream of run records; returns the streaming query."""
    return (
        runs_stream.writeStream.foreachBatch(_process(spark, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alert table: one row per flagged run."""
    return flagged(spark.read.parquet(f"{state_dir}/flags"))


def monitor_available(spark: SparkSession, runs_stream: DataFrame, state_dir: str) -> DataFrame:
    """Process every run record available now and return the alert table."""
    drain(monitor_runs(spark, runs_stream, state_dir, f"{state_dir}/_checkpoint"))
    return run_alerts(spark, state_dir)


IMPORT_RUN_STREAM_MONITOR_SQL = """WITH r AS (SELECT DISTINCT * FROM import_runs WHERE end_time IS NOT NULL),
f AS (SELECT id, end_time, status IS DISTINCT FROM 'success' AS failed,
    total_securities IS DISTINCT FROM done_securities AS incomplete,
    coalesce(date_diff('microsecond', start_time, end_time) / 60000000.0 > 10, false) AS slow,
    date_diff('microsecond', lag(end_time) OVER (ORDER BY end_time, id), end_time) / 60000000.0 AS gap_min
  FROM r)
SELECT * FROM f WHERE failed OR incomplete OR slow OR coalesce(gap_min > 20, false)"""
