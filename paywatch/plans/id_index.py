"""An index of a table's transaction ids, so that a micro-batch reads a few small files.

The ledger takes a payment only if its id is new, over all history, and the repeated-payment
stream counts an id only once. Without an index each micro-batch reads every stored id. The index
holds the ids by hash bucket, one file for each, in as many buckets as keep them small. A batch
reads the buckets of its own ids, and the ids of the batches that came after the index was built.
How much that is depends on the batch and on how often the index is rebuilt, not on the table.

Tables are those of `paywatch.plans.store`, given by path, with a column transactionId.

An index is used once it is complete: `published` names the latest, with the batches it covers.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paywatch.operators.ledger import stored_ids_among
from paywatch.plans import store

IDS_PER_BUCKET = 1_000_000
IDS = StructType([StructField("transactionId", StringType())])
PUBLISHED = "version string, published_at timestamp, buckets long, up_to long, others array<string>"


def index_path(path: str) -> str:
    return f"{path.rstrip('/')}_ids"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("transactionId"), F.lit(buckets)).alias("bucket")


def _number(batch_id: str = "batch_id") -> Column:
    """The number of a stream's batch; NULL for batches that jobs name otherwise."""
    return F.col(batch_id).try_cast("long")


def build_index(spark: SparkSession, path: str, ids_per_bucket: int = IDS_PER_BUCKET) -> None:
    """Index all ids that the table at `path` holds now."""
    ids = store.read_table(spark, path, IDS)  # lists the files: later batches are not covered
    covered = ids.groupBy("batch_id").agg(F.count("*").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("ids"), F.max(_number()).alias("up_to"),
        F.collect_list(F.when(_number().isNull(), F.col("batch_id"))).alias("others")).first()
    buckets, version = max(1, -(-covered.ids // ids_per_bucket)), uuid.uuid4().hex
    ids.select("transactionId", "batch_id", _bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(f"{index_path(path)}/{version}")
    entry = spark.createDataFrame([(version, None, buckets, covered.up_to, covered.others)], PUBLISHED)
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{index_path(path)}/published")


def rows_to_search(spark: SparkSession, path: str, records: DataFrame, batch_id: str) -> DataFrame:
    """transactionId of the table's rows, those of `batch_id` aside, that may share an id with `records`."""
    published = store.read_files(spark, f"{index_path(path)}/published", PUBLISHED)
    latest = published and published.orderBy(F.desc("published_at"), "version").first()
    if not latest:
        return store.history(spark, path, IDS, batch_id)
    # No more numbers than there are buckets, or ids in the batch.
    wanted = [r.bucket for r in records.where("transactionId is not null").select(_bucket(latest.buckets)).distinct().collect()]
    schema = "transactionId string, batch_id string, bucket long"
    indexed = store.read_files(spark, f"{index_path(path)}/{latest.version}", schema)
    later = F.when(_number().isNull(), ~F.col("batch_id").isin(latest.others)).otherwise(_number() > (-1 if latest.up_to is None else latest.up_to))
    newer = store.read_files(spark, path, store.with_batch_id(IDS)).where(later)
    found = newer if indexed is None else newer.unionByName(indexed.where(F.col("bucket").isin(wanted)).drop("bucket"))
    return found.where(F.col("batch_id") != batch_id).select("transactionId")


def stored_ids(spark: SparkSession, path: str, records: DataFrame, batch_id: str) -> DataFrame:
    """The ids of `records` that the table at `path` holds from other batches than `batch_id`."""
    return stored_ids_among(rows_to_search(spark, path, records, batch_id), records)
