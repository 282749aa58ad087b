"""Status documents: one JSON document per run date and suite.

A document is ``{"check_name", "timestamp", "checks": {label: text}}`` and lives at
``{dir}/as_of=YYYY-MM-DD/suite=NAME/``. Writing uses dynamic partition overwrite, so a
rerun replaces the document of that date and suite only. Reading turns malformed
documents and documents whose timestamp is not on their run date into ``ERROR``
entries instead of failing. A document may be indented over several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

DOCUMENT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("timestamp", StringType()),
        StructField("checks", MapType(StringType(), StringType())),
        StructField("_corrupt_record", StringType()),
    ]
)


def status_documents(rows: DataFrame) -> DataFrame:
    """Fold status rows ``(as_of, suite, timestamp, entry, check_name, label, text)`` into one
    document per ``(as_of, suite)``, labels in entry order."""
    entries = F.sort_array(F.collect_list(F.struct("entry", "label", "text")))
    return rows.groupBy("as_of", "suite").agg(
        F.first("check_name").alias("check_name"),
        F.first("timestamp").alias("timestamp"),
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["label"], e["text"]))).alias("checks"),
    )


def write_status(rows: DataFrame, status_dir: str) -> None:
    """Write (replace) the documents for the dates and suites present in ``rows``."""
    (
        status_documents(rows)
        .select("check_name", "timestamp", "checks", "as_of", "suite")
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of", "suite")
        .json(status_dir)
    )


def read_status(spark: SparkSession, status_dir: str) -> DataFrame:
    """All saved documents flattened to ``(as_of, suite, check_name, timestamp, entry, label,
    text, problem)``; a malformed or stale document yields one ``ERROR`` entry with its
    problem named."""
    parsed = F.from_json("value", DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})
    docs = spark.read.text(status_dir, wholetext=True).select(parsed.alias("document"), "as_of", "suite")
    docs = docs.select("document.*", "as_of", "suite")
    stamp_day = F.try_to_date(F.substring("timestamp", 1, 10), "yyyy-MM-dd")
    problem = (
        F.when(F.col("_corrupt_record").isNotNull() | F.col("checks").isNull(), F.lit("malformed"))
        .when(stamp_day.isNull() | (stamp_day != F.col("as_of")), F.lit("stale"))
    )
    docs = docs.withColumn("problem", problem)
    good = docs.where(F.col("problem").isNull()).select(
        "as_of", "suite", "check_name", "timestamp", F.posexplode("checks").alias("pos", "label", "text"), "problem"
    )
    good = good.select("as_of", "suite", "check_name", "timestamp", (F.col("pos") + 1).alias("entry"), "label", "text", "problem")
    bad = docs.where(F.col("problem").isNotNull()).select(
        "as_of",
        "suite",
        "check_name",
        "timestamp",
        F.lit(1).alias("entry"),
        F.coalesce(F.col("check_name"), F.col("suite")).alias("label"),
        F.lit("ERROR").alias("text"),
        "problem",
    )
    return good.unionByName(bad)
