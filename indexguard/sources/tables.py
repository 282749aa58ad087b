"""Readers for the tables the checks consume.

``Tables`` hands out one lazy DataFrame per table name. Parquet extracts are the
default; a JDBC source reads the same names from a database with partitioned
reads, so the checks never see where the data came from.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "import_runs",
    "index_timespans",
    "timespan_members",
    "instruments",
    "characteristics",
    "calc_securities",
    "price_configs",
    "fixing_members",
    "ca_actions",
    "ca_updates",
    "ca_feed_lines",
    "provider_sectors",
)


class Tables:
    """Lazy, cached access to the input tables by name (``tables.import_runs``)."""

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> Tables:
        """Tables stored as ``{root}/{name}.parquet``."""
        root = root.rstrip("/")
        return cls(spark, lambda name: spark.read.parquet(f"{root}/{name}.parquet"))

    @classmethod
    def jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
        partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
    ) -> Tables:
        """Tables read over JDBC.

        ``table_names`` maps a logical name to the database table or a ``(subquery) alias``.
        ``partitioning`` gives, per logical name, ``(column, lower, upper, num_partitions)``
        so large tables are read by parallel range scans instead of one connection.
        """
        table_names = dict(table_names or {})
        partitioning = dict(partitioning or {})

        def load(name: str) -> DataFrame:
            reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_names.get(name, name))
            for key, value in properties.items():
                reader = reader.option(key, value)
            if name in partitioning:
                column, lower, upper, parts = partitioning[name]
                reader = (
                    reader.option("partitionColumn", column)
                    .option("lowerBound", lower)
                    .option("upperBound", upper)
                    .option("numPartitions", parts)
                )
            return reader.load()

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Tables given as DataFrames, for callers that build their own inputs."""
        frames = dict(frames)
        return cls(spark, lambda name: frames[name])

    def with_frames(self, frames: Mapping[str, DataFrame]) -> Tables:
        """The same tables, some of them replaced by the given DataFrames."""
        return Tables(self.spark, lambda name: frames[name] if name in frames else self.table(name))

    def joined_by_shuffle(self) -> Tables:
        """The same tables, whose joins never broadcast them, small or not. A broadcast table passes through
        the driver, which adds up where many plans run at once."""
        return Tables(self.spark, lambda name: self.table(name).hint("merge"))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


# What Spark reports for a folder that is missing or in which no write has finished.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` before its first write. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return None
        raise


def files_version(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of all files below a folder. It differs once one is replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])
