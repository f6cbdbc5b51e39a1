"""Streaming sources: the Kafka topic in production, stored tables offline.

Both give the same columns as the stored topic table (key and value as strings,
topic, partition, offset, timestamp, timestampType), so every query runs unchanged
on either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "transactions",
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to `topic`. A new consumer starts at the end of the topic, as by default.

    `max_offsets_per_trigger` bounds a micro-batch, which bounds everything a batch
    holds in memory. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def stored_table(
    spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` stored in `folder`, for replays.

    The table is one file or a folder of part files. With `file_glob`, the files of
    `folder` whose names match are read instead. Files are taken oldest first;
    `max_files_per_trigger` cuts the stream into several batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob is not None:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A pattern is resolved to the file or folder itself; a plain path to one file is refused.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
