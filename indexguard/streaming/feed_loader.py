"""Continuous loading of corporate-action feed files as they land.

Each micro-batch holds whole files, so every file is parsed by its own header with
the same rules as the batch load; accepted rows and quarantined lines are written
per batch, and the stream checkpoint makes each file load exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.sources.feed import FEED_COLUMNS, parsed_lines
from indexguard.streaming.common import drain, write_batch


def landed_file_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Feed files landing in a folder as ``(path, line_no, line)``, one whole file per row
    before splitting, so a file is never split across micro-batches."""
    files = (
        spark.readStream.option("pathGlobFilter", pattern)
        .text(landing_dir, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    )
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return files.select("path", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def load_feed_stream(spark: SparkSession, lines: DataFrame, feed_dir: str, rejects_dir: str, checkpoint_dir: str):
    """Start loading a stream of feed lines into the typed feed table and the quarantine."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).cache()
        try:
            write_batch(parsed.where(F.col("reason").isNull()).select(*FEED_COLUMNS), feed_dir, batch_id)
            write_batch(parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"),
                        rejects_dir, batch_id)
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def loaded_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.parquet(feed_dir).select(*FEED_COLUMNS)


def loaded_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.parquet(rejects_dir).select("path", "line_no", "line", "reason")


def load_available(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Load every file available now and return the typed feed table."""
    feed_dir, rejects_dir = f"{state_dir}/feed", f"{state_dir}/rejects"
    drain(load_feed_stream(spark, lines, feed_dir, rejects_dir, f"{state_dir}/_checkpoint"))
    return loaded_feed(spark, feed_dir)
