"""The daily corporate-action feed: ``;``-separated text files with a header line.

Files are handled as ``(path, line_no, line)`` rows. Each file is parsed by its own
header, so column order may differ from day to day; a data line whose field count
does not match its header, or whose ``EffectiveDate`` is not a ``yyyyMMdd`` date,
goes to a quarantine table with the reason instead of failing the load. Text stays
verbatim (``NA``, leading zeros and empty strings included).
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from indexguard import config

TEXT_COLUMNS = ["ISIN", "RIC", "ConstituentName", "CorpActionType", "CorpActionCategory", "Status"]
FEED_COLUMNS = [
    "path",
    "line_no",
    "feed_date",
    *TEXT_COLUMNS,
    "EffectiveDate",
    "AnnouncementDate",
    "Comment",
]
LINE_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("line_no", IntegerType()), StructField("line", StringType())]
)
FEED_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def read_feed_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Landed feed files as ``(path, line_no, line)``, ``line_no`` starting at 1.

    Each file is read whole (the feed is about 100 KB a day) and split into lines in
    the task that read it, so line numbers are exact.
    """
    files = spark.read.text(f"{landing_dir.rstrip('/')}/{pattern}", wholetext=True)
    files = files.select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    body = F.regexp_replace("value", r"\r?\n\z", "")
    return files.select("path", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def relative_path(path: Column, landing_dir: str) -> Column:
    """A file's path below the landing folder."""
    root = urlsplit(landing_dir).path.rstrip("/") + "/"
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The lines of all files at any depth below the landing folder as ``(path, line_no, line)``, with paths relative
    to it. Only a newline ends a line."""
    files = spark.read.option("recursiveFileLookup", True).text(landing_dir, wholetext=True)
    path = relative_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), landing_dir)
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select(path.alias("path"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def feed_date_of(path: Column) -> Column:
    """The ``yyyy-MM-dd`` date in a feed file name."""
    return F.try_to_date(F.regexp_extract(path, FEED_DATE_PATTERN, 1), "yyyy-MM-dd")


def parse_compact_date(text: Column) -> Column:
    """A ``yyyyMMdd`` calendar date, NULL for anything else (ISO form, ``NA``, impossible days)."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def _split(line: Column) -> Column:
    return F.split(line, ";", -1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its file's header, its fields and its verdict."""
    headers = lines.where(F.col("line_no") == 1).select("path", _split(F.col("line")).alias("_header"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "path", "left")
    fields = _split(F.col("line"))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), name).cast("int")
        return F.when(pos > 0, F.try_element_at(fields, pos))

    parsed = joined.select(
        "path",
        "line_no",
        "line",
        feed_date_of(F.col("path")).alias("feed_date"),
        (F.size(fields) == F.size("_header")).alias("_fields_ok"),
        *[field(c).alias(c) for c in TEXT_COLUMNS],
        field("EffectiveDate").alias("_effective"),
        field("AnnouncementDate").alias("_announced"),
        field("Comment").alias("Comment"),
    )
    parsed = parsed.withColumn("EffectiveDate", parse_compact_date(F.col("_effective"))).withColumn(
        "AnnouncementDate", parse_compact_date(F.col("_announced"))
    )
    reason = F.when(~F.coalesce(F.col("_fields_ok"), F.lit(False)), F.lit("field_count")).when(
        F.col("EffectiveDate").isNull(), F.lit("bad_effective_date")
    )
    return parsed.withColumn("reason", reason)


def feed_rows(lines: DataFrame) -> DataFrame:
    """Accepted feed lines as typed rows."""
    return parsed_lines(lines).where(F.col("reason").isNull()).select(*FEED_COLUMNS)


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Rejected feed lines with the reason (``field_count`` or ``bad_effective_date``)."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def feed_reject_summary(lines: DataFrame) -> DataFrame:
    """Per feed file and reason: rejected lines, for the daily review of the quarantine."""
    rejects = parsed_lines(lines).where(F.col("reason").isNotNull())
    return rejects.groupBy("path", "feed_date", "reason").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def load_feed(lines: DataFrame, feed_dir: str, rejects_dir: str, by_file: bool = False) -> None:
    """Write the typed feed table and the quarantine table, partitioned by feed date.

    With dynamic partition overwrite, reloading some days replaces only those days. ``by_file`` also partitions by
    file, so that a file delivered again replaces its own rows only. Either way, loading the same lines twice doubles
    nothing. Each loaded day or file also gets a row without a line number in both tables, so that a corrected one
    clears its old rejects. Read the tables with ``loaded_feed`` and ``loaded_rejects``.
    """
    keys = ["feed_date", "file"] if by_file else ["feed_date"]
    parsed = parsed_lines(lines).withColumn("file", F.col("path"))
    loads = lines.select(feed_date_of(F.col("path")).alias("feed_date"), F.col("path").alias("file")).select(*keys).distinct()
    parsed = parsed.unionByName(loads, allowMissingColumns=True).cache()
    loaded = F.col("line_no").isNull()
    try:
        (
            parsed.where(loaded | F.col("reason").isNull())
            .select(*dict.fromkeys([*FEED_COLUMNS, *keys]))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(feed_dir)
        )
        (
            parsed.where(loaded | F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason", *keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(rejects_dir)
        )
    finally:
        parsed.unpersist()


def loaded_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed feed table that ``load_feed`` wrote."""
    rows = spark.read.parquet(feed_dir).where(F.col("line_no").isNotNull())
    return rows.withColumn("feed_date", F.col("feed_date").cast("date")).select(*FEED_COLUMNS)


def loaded_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """The quarantine table that ``load_feed`` wrote."""
    return spark.read.parquet(rejects_dir).where(F.col("line_no").isNotNull()).select("path", "line_no", "line", "reason")


def feed_file_audit(lines: DataFrame, min_kb: float = config.FEED_MIN_KB) -> DataFrame:
    """Per file: date, line count, size in bytes (UTF-8 plus one newline per line), size in
    KB and whether it is under ``min_kb``. The flag is a warning only."""
    sized = lines.groupBy("path").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes")
    )
    size_kb = F.col("size_bytes") * F.lit(config.FEED_KB_PER_BYTE)
    return sized.select(
        "path",
        feed_date_of(F.col("path")).alias("feed_date"),
        "n_lines",
        "size_bytes",
        size_kb.alias("size_kb"),
        (size_kb < min_kb).alias("undersized"),
    )


def landed_file_sizes(spark: SparkSession, landing_dir: str, min_kb: float = config.FEED_MIN_KB) -> DataFrame:
    """The same audit of the files at any depth below a landing folder, from their lengths only. ``path`` is relative
    to the folder; empty files and names without a date count too.

    The files are listed by the store's own interface, since Spark's readers pass over empty ones.
    """
    store = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = store.Path(landing_dir)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while listed.hasNext():
        status = listed.next()
        found.append((status.getPath().toUri().getPath(), status.getLen()))
    size_kb = F.col("size_bytes") * F.lit(config.FEED_KB_PER_BYTE)
    files = spark.createDataFrame(found, "path string, size_bytes bigint").withColumn("path", relative_path(F.col("path"), landing_dir))
    return files.select(
        "path",
        feed_date_of(F.substring_index("path", "/", -1)).alias("feed_date"),
        "size_bytes",
        size_kb.alias("size_kb"),
        (size_kb < min_kb).alias("undersized"),
    )
