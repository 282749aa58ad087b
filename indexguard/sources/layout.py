"""Storage layout for the attribute table.

Every check reads one entity kind and a few attribute names. Stored partitioned by
``entity_kind`` and range-clustered by ``name`` and ``valid_to``, a check's scan reads
only its kind's folder and skips row groups by the min/max statistics of the names and
validity it filters on. Range partitioning on the clustering columns splits a large kind
over many tasks, so one dominant kind does not become one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_COLUMNS = ("entity_kind", "name", "valid_to")


def write_attribute_table(chars: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write ``chars`` to ``path`` partitioned by entity kind and clustered for skipping."""
    n = num_partitions or int(chars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        chars.repartitionByRange(n, *[F.col(c) for c in CLUSTER_COLUMNS])
        .sortWithinPartitions(*CLUSTER_COLUMNS)
        .write.mode("overwrite")
        .partitionBy("entity_kind")
        .parquet(path)
    )
