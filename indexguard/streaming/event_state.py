"""The provider event table kept current from arriving provider records.

Each micro-batch is reduced to the best record per ``(provider_id, provider_event_id)``
(latest time, then status, then ISIN; NULLs rank last) and written as plain Parquet. The
current row of an event is the best of its rows, so a late record with an older time changes
nothing, a repeated batch changes nothing, and no state has to be kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexguard.operators.ordering import null_last_key
from indexguard.streaming.common import drain, write_batch

KEY = ["provider_id", "provider_event_id"]


def best_records(updates: DataFrame) -> DataFrame:
    best = F.max(null_last_key("last_updated_at", "status_id", "isin")).alias("best")
    return updates.groupBy(*KEY).agg(best).select(
        *KEY, F.col("best.isin").alias("isin"), F.col("best.status_id").alias("status_id"),
        F.col("best.last_updated_at").alias("last_updated_at"),
    )


def upsert_events(spark: SparkSession, updates: DataFrame, table_dir: str, checkpoint_dir: str):
    """Start upserting a stream of provider records into the event table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(best_records(batch), table_dir, batch_id)

    return (
        updates.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every event."""
    return best_records(spark.read.parquet(table_dir))


def upsert_available(spark: SparkSession, updates: DataFrame, state_dir: str) -> DataFrame:
    """Apply every record available now and return the event table."""
    table_dir = f"{state_dir}/events"
    drain(upsert_events(spark, updates, table_dir, f"{state_dir}/_checkpoint"))
    return event_table(spark, table_dir)


CA_EVENT_STATE_UPSERT_SQL = """SELECT provider_id, provider_event_id,
  arg_max_null(isin, (last_updated_at IS NOT NULL, last_updated_at, status_id IS NOT NULL, status_id, isin IS NOT NULL, isin)) AS isin,
  arg_max_null(status_id, (last_updated_at IS NOT NULL, last_updated_at, status_id IS NOT NULL, status_id, isin IS NOT NULL, isin)) AS status_id,
  max(last_updated_at) AS last_updated_at
FROM ca_updates GROUP BY 1, 2"""
