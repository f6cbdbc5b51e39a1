"""Rewriting stored tables by day, once micro-batches have left them in many small files.

A compaction writes all rows of a table into a new folder beside it, grouped by UTC day, in as
many files as the rows fill. Only when that folder is complete does an entry in the table of
versions name it. Readers follow the latest entry, so a compaction that fails leaves the table
as it was. Every row keeps its `batch_id`: batches that came later are read from where their
jobs wrote them, as are rows that a stream still replaces, and jobs go on as before. Old files are left for whoever owns the storage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywatch.functions.timecols import day_of
from paywatch.plans import store
from paywatch.schema import SUMMARY_SCHEMA, TRANSACTION_SCHEMA

ROWS_PER_FILE = 5_000_000


def compact(spark: SparkSession, path: str, schema: StructType, time_column: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the table at `path` by the UTC day of `time_column`; returns the rewritten rows with `day`.

    Rows without a time are a group of their own. A day with many rows is dealt over several
    tasks by a hash of the row, and no file holds more than `rows_per_file`.
    """
    # The files are listed here, once: batches that arrive later are not covered.
    rows = store.read_table(spark, path, schema).where(F.col("batch_id") != store.OPEN_BATCH)
    by_day = rows.withColumn("day", F.date_from_unix_date(day_of(time_column).cast("int")))
    files = by_day.groupBy(F.col("day").alias("_day")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    dealt = by_day.join(F.broadcast(files), F.col("day").eqNullSafe(F.col("_day"))).withColumn(  # a row for each day
        "_file", F.pmod(F.xxhash64(*schema.names), F.col("_files")))
    version = uuid.uuid4().hex
    folder = f"{store.versions_path(path)}/{version}"
    dealt.repartition("day", "_file").drop("_day", "_files", "_file").write.partitionBy("day").option(
        "maxRecordsPerFile", rows_per_file).parquet(folder)
    store.publish_version(path, version, rows.select("batch_id").distinct())
    return spark.read.schema(by_day.schema).parquet(folder)


def compact_tables(spark: SparkSession, target: str, ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Compact the ledger and the summary under `target` and count the rewritten rows of each day.

    Tables that are absent are first created from `ledger` and `summary`.
    """
    store.create_tables(spark, target, ledger, summary)
    ledger_rows = compact(spark, store.ledger_path(target), TRANSACTION_SCHEMA, "transactionDate")
    summary_rows = compact(spark, store.summary_path(target), SUMMARY_SCHEMA, "timestamp")
    return ledger_rows.select(F.lit("ledger").alias("table_name"), "day").unionByName(
        summary_rows.select(F.lit("summary").alias("table_name"), "day")).groupBy("table_name", "day").agg(F.count("*").alias("row_count"))


# The same result in plain SQL (DuckDB, over views `txn_ledger` and `txn_summary`) for the tests.
COMPACTED_ROWS_SQL = """
SELECT 'ledger' AS table_name, CAST(transactionDate AS DATE) AS day, count(*) AS row_count FROM txn_ledger GROUP BY ALL
UNION ALL
SELECT 'summary', CAST(timestamp AS DATE), count(*) FROM txn_summary GROUP BY ALL
"""
