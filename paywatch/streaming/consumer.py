"""The transactions consumer: 10-second micro-batches into the ledger, summary and alerts.

Each non-empty micro-batch, in `foreachBatch`:

1. decodes the records (`parse_messages`);
2. decides the ledger outcome of each record against every earlier batch's ledger rows;
3. writes accepted rows to the ledger, refused ones to `ledger_rejects` with their
   reason, high-value alerts to `alerts`, and one summary row: the exact total of the
   amounts dated within the lookback before the batch's processing time, its id one
   more than the largest stored id.

Every write replaces the batch's own `batch_id` partition, and the processing time is
taken from the stream (Spark gives a retried batch the same value), so a batch rerun
after a failure rewrites identical rows. Offsets are committed to the checkpoint only
after the batch function returns, that is after all writes succeeded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions.timecols import shift
from paywatch.operators import ledger as ledger_ops
from paywatch.operators.alerts import high_value_alerts
from paywatch.operators.messages import parse_values
from paywatch.plans import id_index, store
from paywatch.sources.tables import spread
from paywatch.schema import (
    HIGH_VALUE_THRESHOLD,
    LOOKBACK_SECONDS,
    SUMMARY_SCHEMA,
    TOTAL_TYPE,
    TRANSACTION_FIELDS,
)

AS_OF = "_as_of"


def write_outcomes(
    parsed: DataFrame,
    outcomes: DataFrame,
    accepted: DataFrame,
    bid: str,
    target: str,
    lookback_seconds: float = LOOKBACK_SECONDS,
    threshold=HIGH_VALUE_THRESHOLD,
    dedupe_analytics: bool = False,
    preview: bool = False,
) -> None:
    """Write one decided micro-batch: ledger rows, rejects, alerts and the summary row.

    `parsed` holds every record of the batch with `_as_of`, `outcomes` the same records
    with their `reason` (NULL when accepted), and `accepted` the accepted records, one
    per id. Each table gets the batch's own partition `bid`.
    """
    spark = parsed.sparkSession
    store.write_batch(accepted.select(*TRANSACTION_FIELDS), store.ledger_path(target), bid)
    store.write_batch(
        outcomes.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "transactionId", "reason"),
        f"{target}/ledger_rejects",
        bid,
    )
    store.write_batch(high_value_alerts(parsed, threshold), f"{target}/alerts", bid)

    previous = store.history(spark, store.summary_path(target), SUMMARY_SCHEMA, bid)
    last_id = F.coalesce(previous.select(F.max("id")).scalar(), F.lit(0))
    counted, recent = parsed, F.col("transactionDate") > shift(F.col(AS_OF), -lookback_seconds)
    if dedupe_analytics:
        counted, recent = outcomes, recent & F.col("reason").isNull()
    row = counted.agg(
        F.max(AS_OF).alias("timestamp"),
        F.sum(F.when(recent, F.col("amount"))).cast(TOTAL_TYPE).alias("total_amount"),
    ).select((last_id + 1).cast("long").alias("id"), "total_amount", "timestamp")
    store.write_batch(row, store.summary_path(target), bid)
    if preview:
        store.read_summary(spark, target).where(F.col("batch_id") == bid).drop("batch_id").show()
        high_value_alerts(parsed.orderBy("arrival_ts", "partition", "offset"), threshold).show(20, truncate=False)


def process_batch(
    batch: DataFrame,
    batch_id,
    target: str,
    lookback_seconds: float = LOOKBACK_SECONDS,
    threshold=HIGH_VALUE_THRESHOLD,
    dedupe_analytics: bool = False,
    preview: bool = False,
) -> None:
    """Run one micro-batch of raw records (with an `_as_of` column) into the tables.

    The ledger decision is made against the stored ids that occur in the batch. The
    batch's total counts every record by default, refused ones included; with
    `dedupe_analytics` it counts only the records the ledger accepts. With `preview`
    the batch's summary row and its first 20 alerts in arrival order are printed, as a
    console view of the batch (at most 20 rows reach the driver).
    """
    spark = batch.sparkSession
    bid = str(batch_id)
    keep = ("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"), AS_OF)
    # Decoded once, by the count, and kept for the batch: all steps after it read the kept rows.
    parsed = parse_values(spread(batch), keep).persist()
    if parsed.count() == 0:
        parsed.unpersist()
        return
    stored = id_index.stored_ids(spark, store.ledger_path(target), parsed, bid)
    accepted = ledger_ops.accepted_records(parsed, stored).persist()
    outcomes = ledger_ops.ledger_outcomes(parsed, stored, accepted)
    if dedupe_analytics:
        outcomes.persist()  # the total reads them as well as the rejects
    try:
        write_outcomes(parsed, outcomes, accepted, bid, target, lookback_seconds, threshold, dedupe_analytics, preview)
    finally:
        outcomes.unpersist()
        accepted.unpersist()
        parsed.unpersist()


def start_consumer(
    records: DataFrame,
    target: str,
    checkpoint: str,
    ledger: DataFrame,
    summary: DataFrame,
    trigger_seconds: int = 10,
    available_now: bool = False,
    as_of=None,
    dedupe_analytics: bool = False,
    reindex_every: int = 1_000,
):
    """Start the consumer over a stream of raw records; returns the StreamingQuery.

    Creates the ledger and summary tables under `target` where absent (starting from
    `ledger` and `summary`). `as_of` is a column for the batch's processing time; by
    default the stream's current time. The index of stored ids is rebuilt after every
    `reindex_every` batches.
    """
    spark = records.sparkSession
    store.create_tables(spark, target, ledger, summary)
    stamped = records.withColumn(AS_OF, F.current_timestamp() if as_of is None else as_of)

    def run_batch(batch: DataFrame, epoch: int) -> None:
        if epoch and epoch % reindex_every == 0:
            id_index.build_index(spark, store.ledger_path(target))
        process_batch(batch, epoch, target, dedupe_analytics=dedupe_analytics)

    writer = stamped.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def ledger_additions(spark: SparkSession, target: str) -> DataFrame:
    """Ledger rows added by the consumer, all batches but the initial rows."""
    return store.read_ledger(spark, target).where(F.col("batch_id") != store.SEED_BATCH).select(*TRANSACTION_FIELDS)


def run_to_end(records: DataFrame, target: str, ledger: DataFrame, summary: DataFrame, as_of=None) -> DataFrame:
    """Consume everything available now, then return the ledger additions."""
    query = start_consumer(records, target, f"{target}/_checkpoints/consumer", ledger, summary, available_now=True, as_of=as_of)
    query.awaitTermination()
    return ledger_additions(records.sparkSession, target)


def commits_so_far(spark: SparkSession, target: str, commits: DataFrame, group: str) -> DataFrame:
    """The commit log with the positions that earlier restarts under `target` reached for `group`."""
    fields = ("group_id", "topic", "partition", "committed_offset", "commit_ts")
    own = store.read_table(spark, f"{target}/offset_commits", commits.select(*fields[1:]).schema)
    return commits.select(*fields).unionByName(own.select(F.lit(group).alias("group_id"), *fields[1:]))


def restart_from_commits(
    spark: SparkSession,
    target: str,
    resumed: DataFrame,
    ledger: DataFrame,
    summary: DataFrame,
    label: str | None = None,
) -> DataFrame:
    """Process records resumed from committed offsets as one batch, then commit.

    The batch is written as partition `label`, by default named after its records; only
    after its writes succeed does the group's new position (one past the last offset read
    per partition) go to the `offset_commits` table, where `commits_so_far` finds it. A
    second restart from the same commits rewrites the same partitions. Returns the resumed
    records.
    """
    label = label or store.batch_name(resumed, "topic", "partition", "offset")
    store.create_tables(spark, target, ledger, summary)
    # The batch's processing time is taken as the last arrival it holds.
    as_of = resumed.select(F.max("timestamp")).scalar()
    process_batch(resumed.withColumn(AS_OF, as_of), label, target)
    commits = resumed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset"), F.max("timestamp").alias("commit_ts")
    )
    store.write_batch(commits, f"{target}/offset_commits", label)
    return resumed
