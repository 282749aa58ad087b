"""Streams fed in several files, stopped and restarted, end where a batch run ends."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import spark_rows
from indexguard.plans.corporate_actions import latest_ca_update_per_event
from indexguard.plans.import_runs import finished_runs


def split_table(src: str, dest: str, name: str, parts: int, order=None):
    """Write ``src`` as ``parts`` files ``{name}-NN.parquet`` in ``dest``."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order(table))
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{dest}/{name}-{i:02d}.parquet")


def land(dest, staged, names):
    for n in names:
        os.link(f"{staged}/{n}", f"{dest}/{n}")


@pytest.fixture
def staged(scratch, sf001):
    staged = f"{scratch}/staged"
    split_table(f"{sf001}/import_runs.parquet", staged, "import_runs", 4)
    split_table(f"{sf001}/ca_updates.parquet", staged, "ca_updates", 3)
    split_table(f"{sf001}/ca_feed_lines.parquet", staged, "ca_feed_lines", 1)
    os.makedirs(f"{scratch}/landing")
    return staged


def test_jobs_read_a_replaced_file_again(spark, scratch, sf001):
    from indexguard import jobs

    updates = spark.read.parquet(f"{sf001}/ca_updates.parquet")
    for part in (updates.where("status_id = 2"), updates.where("provider_id = 7")):
        part.write.mode("overwrite").parquet(f"{scratch}/data/ca_updates.parquet")
        expected = latest_ca_update_per_event(part).drop("n_records")
        for _ in range(2):
            assert spark_rows(jobs.ca_event_state_upsert(spark, f"{scratch}/data")) == spark_rows(expected)
