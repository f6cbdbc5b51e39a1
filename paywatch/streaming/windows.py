"""The summary series of a topic stream, one row per 10-second window of arrivals.

The consumer in `paywatch.streaming.consumer` writes one total for each micro-batch that Spark
forms, whatever it holds. Here the windows are stated: a micro-batch may hold many of them, or
part of one. Each batch adds its records to the sums of the windows that they belong to. All
windows but the last are complete and get their final row in the batch's own partition of the
summary. The last one may go on, so its sum is carried to the next batch, and its row is written
apart and replaced until the window is complete. Stored at any moment, the series is therefore that
of all records read so far, and a batch that runs again writes the same rows.

Records must arrive in the order of their timestamps, give or take the window that is open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions.timecols import bucket_end, shift
from paywatch.operators.messages import parse_messages
from paywatch.operators.summary import number_in_time_order
from paywatch.plans import store
from paywatch.schema import BATCH_SECONDS, LOOKBACK_SECONDS, SUMMARY_SCHEMA, TOTAL_TYPE, TRANSACTION_SCHEMA
from paywatch.sources.tables import spread

SUMS = "timestamp timestamp, total decimal(38,2)"


def add_batch(batch: DataFrame, epoch: int, target: str, batch_seconds: int = BATCH_SECONDS, lookback_seconds: float = LOOKBACK_SECONDS) -> None:
    """Add one micro-batch of raw records to the summary under `target`; an empty one writes nothing."""
    if batch.isEmpty():
        return
    spark, bid = batch.sparkSession, str(int(epoch))
    recent = F.col("transactionDate") > shift("timestamp", -lookback_seconds)
    sums = (
        parse_messages(spread(batch)).select(bucket_end("arrival_ts", batch_seconds).alias("timestamp"), "amount", "transactionDate")
        .groupBy("timestamp").agg(F.sum(F.when(recent, F.col("amount"))).cast("decimal(38,2)").alias("total"))
    )
    carried = store.read_snapshot(spark, f"{target}/open_windows", SUMS, int(epoch))
    windows = sums.unionByName(carried).groupBy("timestamp").agg(F.sum("total").cast("decimal(38,2)").alias("total")).checkpoint()
    last = windows.agg(F.max("timestamp")).first()[0]

    earlier = store.read_summary(spark, target).where(~F.col("batch_id").isin(bid, store.OPEN_BATCH))
    last_id = earlier.agg(F.max("id")).first()[0] or 0
    rows = number_in_time_order(windows, "timestamp", start=last_id).select("id", F.col("total").cast(TOTAL_TYPE).alias("total_amount"), "timestamp").checkpoint()
    store.write_batch(rows.where(F.col("timestamp") == F.lit(last)), store.summary_path(target), store.OPEN_BATCH)
    store.write_batch(rows.where(F.col("timestamp") < F.lit(last)), store.summary_path(target), bid)
    store.write_snapshot(windows.where(F.col("timestamp") == F.lit(last)), f"{target}/open_windows", int(epoch))


def start_window_summary(records: DataFrame, target: str, checkpoint: str, summary: DataFrame, available_now: bool = False, trigger_seconds: int = BATCH_SECONDS):
    """Append the summary rows of a stream of raw records; ids go on after those of `summary`."""
    spark = records.sparkSession
    store.create_tables(spark, target, spark.createDataFrame([], TRANSACTION_SCHEMA), summary)
    writer = records.writeStream.foreachBatch(lambda df, epoch: add_batch(df, epoch, target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def summaries_added(spark: SparkSession, target: str) -> DataFrame:
    """The rows that the stream has appended so far."""
    return store.read_summary(spark, target).where(F.col("batch_id") != store.SEED_BATCH).select(*SUMMARY_SCHEMA.names)
