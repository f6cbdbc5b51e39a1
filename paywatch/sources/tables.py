"""Batch readers for the monitoring tables stored as Parquet.

Each table is read with its declared schema, so Spark never infers one from the
files, and every later filter and projection is pushed into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from paywatch.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A table stored as one small file with one row group scans in a single task, which
    would decode every JSON message on one core. When the scan already has enough
    splits, as any large table does, this changes nothing and adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the monitoring tables stored under `root`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic as a stream source gives it: key, value, topic, partition, offset, timestamp."""
    return spread(read_table(spark, root, "txn_messages"))


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw request bodies received by the payment API."""
    return spread(read_table(spark, root, "txn_requests"))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger, one row per transaction id."""
    return read_table(spark, root, "txn_ledger")


def summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary series: id, total_amount, timestamp."""
    return read_table(spark, root, "txn_summary")


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    """The consumer groups' offset commit log."""
    return read_table(spark, root, "offset_commits")
