"""An archive of the topic's raw records by day, for replays after the broker has dropped them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.functions.timecols import day_of
from paywatch.schema import MESSAGE_SCHEMA

#: Offsets whose gaps one task looks for.
OFFSETS = 1_000_000


def start_archive(records: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 60):
    """Append every raw record, unchanged, under the UTC day of its timestamp.

    The file sink's own log makes a batch appear once and whole, also if it runs again.
    """
    day = F.date_from_unix_date(day_of("timestamp").cast("int"))
    writer = records.withColumn("day", day).writeStream.format("parquet").partitionBy("day").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(path)


def archived(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with their `day`."""
    return spark.read.schema(T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])).parquet(path)


def archive_report(records: DataFrame) -> DataFrame:
    """Per topic, partition and day: archived records, their offsets, and how many are missing before them.

    Offsets are compared with the next smaller one of the partition in ranges of a million; a
    range's first offset is compared with the last one of the range before. A record that was
    archived twice counts once.
    """
    part = ["topic", "partition"]
    held = records.groupBy(*part, "offset").agg(F.min("day").alias("day")).withColumn("_range", F.floor(F.col("offset") / OFFSETS))
    ranges = held.groupBy(*part, "_range").agg(F.max("offset").alias("_last"))
    before = ranges.select(*part, "_range", F.lag("_last").over(Window.partitionBy(*part).orderBy("_range")).alias("_before"))
    previous = F.coalesce(F.lag("offset").over(Window.partitionBy(*part, "_range").orderBy("offset")), F.col("_before"))
    return held.join(before, [*part, "_range"]).withColumn("_missing", F.coalesce(F.col("offset") - previous - 1, F.lit(0))).groupBy(*part, "day").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("_missing").alias("missing"))


# The same result in plain SQL (DuckDB, over a view `txn_messages`) for the tests.
ARCHIVE_REPORT_SQL = """
WITH held AS (SELECT topic, partition, "offset", min(CAST(timestamp AS DATE)) AS day FROM txn_messages GROUP BY ALL),
     gaps AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS gap FROM held)
SELECT topic, partition, day, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing
FROM gaps GROUP BY topic, partition, day
"""
