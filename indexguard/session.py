"""Spark session set-up and the shared work folder.

Jobs that keep state (streams, status history, exports) write below the folder the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions are split or merged at run time toward this size, so the static
    # partition count only needs to be large enough for the biggest stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "indexguard", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the checks assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


BROADCAST_THRESHOLDS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Equi-joins run inside the block shuffle both sides, small or not, and so do those on joined tables,
    which a join hint on the tables does not reach. It holds for the whole session until the block ends."""
    before = {key: spark.conf.get(key, None) for key in BROADCAST_THRESHOLDS}
    try:
        for key in BROADCAST_THRESHOLDS:
            spark.conf.set(key, "-1")
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an object-store prefix)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs, below the checkpoint folder.

    The same job over the same inputs maps to the same folder, so a restarted run
    resumes from the state it left behind.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/indexguard/{job}/{digest}"
