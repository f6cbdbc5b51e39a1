"""Alert streams: high-value alerts stored as records arrive, and the repeated-payment rule.

High-value alerts need no state: each record is checked alone, and the Parquet file sink
with a checkpoint writes every alert exactly once, whatever the batch boundaries.

The repeated-payment rule needs two kinds of state, both kept as tables next to the alerts:

* `seen_ids`: every transaction id already counted, so only an id's first arrival is a
  candidate (the earliest within a batch, then none from later batches). Exact first
  arrival needs every id ever seen, so this table grows with the distinct ids. It is indexed
  by hash bucket, and each batch reads the buckets of its own ids only;
* `repeat_state`: a snapshot of the candidates still able to pair with a future one: those
  dated after (latest date seen - watermark - window). Older candidates are dropped, which
  bounds the state by the watermark, and each snapshot replaces the last but one.

With `batch_seconds`, what the watermark misses is exact: a candidate counts as late when it is
dated before the latest date among the candidates of earlier arrival windows, less the watermark,
and late candidates neither alert nor pair. The latest date is kept per window, so it makes no
difference how many windows, or which part of one, a micro-batch holds.

Each batch flags every candidate of the pool (snapshot plus new candidates) with at least
two hits that was not flagged before, appends those alerts, and writes the next
snapshot. Batch partitions make a retried batch rewrite identical rows. A flagged row
always has real partners, so the alerts are a subset of the rule's exact answer; a row
is missed only when it or its partner was older than the watermark on arrival.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywatch.functions.timecols import bucket_end, shift
from paywatch.operators.alerts import high_value_alerts, repeat_candidates, repeat_hits
from paywatch.operators.ledger import first_write_wins
from paywatch.operators.messages import parse_messages
from paywatch.plans import id_index, store
from paywatch.schema import HIGH_VALUE_THRESHOLD, MESSAGE_SCHEMA, REPEAT_THRESHOLD, REPEAT_WITHIN_SECONDS
from paywatch.sources.tables import spread

ALERT_COLUMNS = ("transactionId", "fromAccountId", "amount", "transactionDate")


def start_high_value_alerts(records: DataFrame, path: str, checkpoint: str, threshold=HIGH_VALUE_THRESHOLD, available_now: bool = False, trigger_seconds: int = 10):
    """Append every high-value alert to the Parquet table at `path` as records arrive."""
    alerts = high_value_alerts(parse_messages(records), threshold)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(path)


def high_value_alerts_found(spark: SparkSession, path: str) -> DataFrame:
    """The alerts stored at `path`; an empty frame of their shape when there are none."""
    shape = high_value_alerts(parse_messages(spark.createDataFrame([], MESSAGE_SCHEMA)))
    return spark.read.schema(shape.schema).parquet(path)


STATE_DDL = "transactionId string, fromAccountId string, amount decimal(10,2), transactionDate timestamp, alerted boolean"


def in_time(candidates: DataFrame, epoch: int, path: str, watermark_seconds: int, batch_seconds: int) -> DataFrame:
    """The candidates not dated before the latest date of earlier arrival windows, less the watermark.

    The table at `path` carries the latest date of the last window and that of all before it.
    """
    end = bucket_end("arrival_ts", batch_seconds)
    dates = candidates.groupBy(end.alias("window_end")).agg(F.max("transactionDate").alias("latest"))
    known = store.read_snapshot(candidates.sparkSession, path, "window_end timestamp, latest timestamp", epoch)
    # One row for each window of arrivals in the batch, whatever number of payments they hold.
    dates = known.unionByName(dates).groupBy("window_end").agg(F.max("latest").alias("latest")).checkpoint()
    last = dates.agg(F.max("window_end")).first()[0]
    before = dates.where(F.col("window_end") < F.lit(last)).agg(F.max("window_end").alias("window_end"), F.max("latest").alias("latest")).where("latest is not null")
    if last is not None:
        store.write_snapshot(dates.where(F.col("window_end") == F.lit(last)).unionByName(before), path, int(epoch))
    earlier = Window.orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
    limits = dates.select("window_end", shift(F.max("latest").over(earlier), -watermark_seconds).alias("_from"))
    return candidates.withColumn("window_end", end).join(limits, "window_end").where("_from is null or transactionDate >= _from").drop("_from")


def advance_pairs(
    firsts: DataFrame,
    epoch: int,
    target: str,
    threshold=REPEAT_THRESHOLD,
    within_seconds: int = REPEAT_WITHIN_SECONDS,
    watermark_seconds: int = 120,
    batch_seconds: int | None = None,
) -> None:
    """Pair one batch of first arrivals with the live candidates and append new alerts."""
    spark = firsts.sparkSession
    bid = str(int(epoch))
    state_path, alerts_path = f"{target}/repeat_state", f"{target}/repeat_alerts"
    fresh = repeat_candidates(firsts, threshold).where(F.col("transactionDate") <= shift("arrival_ts", watermark_seconds))
    if batch_seconds is not None:
        fresh = in_time(fresh, epoch, f"{target}/latest_dates", watermark_seconds, batch_seconds)
    fresh = fresh.select(*ALERT_COLUMNS, F.lit(False).alias("alerted"))
    pool = store.read_snapshot(spark, state_path, STATE_DDL, int(epoch)).unionByName(fresh).persist()
    try:
        flagged = repeat_hits(pool, within_seconds).persist()
        new_alerts = flagged.where(~F.col("alerted")).select(*ALERT_COLUMNS)
        store.write_batch(new_alerts, alerts_path, bid)

        horizon = shift(pool.select(F.max("transactionDate")).scalar(), -(watermark_seconds + within_seconds))
        hit = flagged.select("transactionId", F.lit(True).alias("_hit"))
        snapshot = (
            pool.join(hit, "transactionId", "left")
            .select(*ALERT_COLUMNS, (F.col("alerted") | F.coalesce("_hit", F.lit(False))).alias("alerted"))
            .where(F.col("transactionDate") > horizon)
        )
        store.write_snapshot(snapshot, state_path, int(epoch))
        flagged.unpersist()
    finally:
        pool.unpersist()


def repeat_alerts_batch(batch: DataFrame, epoch: int, target: str, **rule) -> None:
    """Advance the repeated-payment rule by one micro-batch of raw records.

    First arrivals are found against the `seen_ids` table of earlier batches.
    """
    if batch.isEmpty():
        return
    seen_path, bid = f"{target}/seen_ids", str(int(epoch))
    batch_firsts = first_write_wins(parse_messages(spread(batch))).persist()
    try:
        seen = id_index.stored_ids(batch.sparkSession, seen_path, batch_firsts, bid)
        firsts = batch_firsts.join(seen, "transactionId", "left_anti").persist()
        store.write_batch(firsts.select("transactionId"), seen_path, bid)
        advance_pairs(firsts, epoch, target, **rule)
        firsts.unpersist()
    finally:
        batch_firsts.unpersist()


def start_repeat_alerts(records: DataFrame, target: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 10, reindex_every: int = 1_000, **rule):
    """Run the repeated-payment rule continuously; alerts go to `target`/repeat_alerts.

    The index of ids already counted is rebuilt after every `reindex_every` batches. `rule`
    has the parameters of `advance_pairs`.
    """
    def run_batch(batch: DataFrame, epoch: int) -> None:
        if epoch and epoch % reindex_every == 0:
            id_index.build_index(batch.sparkSession, f"{target}/seen_ids")
        repeat_alerts_batch(batch, epoch, target, **rule)

    writer = records.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def repeat_alerts_found(spark: SparkSession, target: str) -> DataFrame:
    """Every alert the repeated-payment stream has appended so far."""
    table = store.read_batches(spark, f"{target}/repeat_alerts")
    if table is None:
        return spark.createDataFrame([], "transactionId string, fromAccountId string, amount decimal(10,2), transactionDate timestamp")
    return table.select(*ALERT_COLUMNS)
