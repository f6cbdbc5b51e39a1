"""Batch jobs over the stored tables: table setup, backfills, the API path and reports.

Each job takes its inputs as DataFrames and a `target` folder for the tables it
writes, writes only its own `batch_id` partition, and returns what it produced read
back from storage, so the returned rows are exactly the stored ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.operators import accounts, trace
from paywatch.operators import ledger as ledger_ops
from paywatch.operators import requests as request_ops
from paywatch.operators.messages import parse_values
from paywatch.operators.summary import window_totals, number_in_time_order, summary_history
from paywatch.plans import store
from paywatch.schema import BATCH_SECONDS, LOOKBACK_SECONDS, SUMMARY_SCHEMA, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

TOPIC_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
REFUSALS_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("reason", T.StringType())])


def decode_topic(spark: SparkSession, target: str, messages: DataFrame, batch_id: str = "decoded") -> DataFrame:
    """Decode the topic once into a typed table, partitioned by batch and arrival day.

    Every report over the topic starts by decoding JSON, the most expensive step; at
    scale a team runs this once per batch of arrivals and points the reports at the
    typed table (`parsed` in the operators) instead of the raw messages. Returns the
    stored rows.
    """
    from paywatch.operators.messages import parse_messages

    path = f"{target.rstrip('/')}/decoded_topic"
    from paywatch.functions.timecols import day_of

    # Whole UTC days since the epoch, whatever the session time zone.
    decoded = parse_messages(messages).withColumn("arrival_day", day_of("arrival_ts"))
    (
        decoded.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "arrival_day")
        .parquet(path)
    )
    stored = store.read_table(spark, path, decoded.schema)
    return stored.where(F.col("batch_id") == batch_id).drop("batch_id", "arrival_day")


def table_setup(spark: SparkSession, target: str, ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Create the ledger and summary tables if absent and report their row counts."""
    store.create_tables(spark, target, ledger, summary)
    counts = [
        store.read_ledger(spark, target).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("ledger").alias("table_name"), "row_count"),
        store.read_summary(spark, target).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("summary").alias("table_name"), "row_count"),
    ]
    return counts[0].unionByName(counts[1])


def ledger_backfill(spark: SparkSession, target: str, parsed: DataFrame, ledger: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge a parsed topic into the ledger, insert-only with first write winning.

    Accepted records go to the ledger's `batch_id` partition, refused ones with their
    reason to `ledger_rejects`. Stored rows are never updated; the returned ledger is
    every stored row plus the accepted records. The batch is named after its records
    unless `batch_id` names it: the same records rewrite their own partitions, and other
    records are added.
    """
    # Kept from its first reading on: naming the batch decodes every record, and the steps below use those rows.
    parsed = parsed.persist()
    batch_id = batch_id or store.batch_name(parsed, "topic", "partition", "offset")
    store.create_tables(spark, target, ledger, spark.createDataFrame([], SUMMARY_SCHEMA))
    stored = store.history(spark, store.ledger_path(target), TRANSACTION_SCHEMA, batch_id)
    stored_ids = ledger_ops.stored_ids_among(stored, parsed)
    accepted = ledger_ops.accepted_records(parsed, stored_ids).persist()
    outcomes = ledger_ops.ledger_outcomes(parsed, stored_ids, accepted)
    try:
        store.write_batch(accepted.select(*TRANSACTION_FIELDS), store.ledger_path(target), batch_id)
        store.write_batch(
            outcomes.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "transactionId", "reason"),
            f"{target}/ledger_rejects",
            batch_id,
        )
    finally:
        accepted.unpersist()
        parsed.unpersist()
    return store.read_ledger(spark, target).select(*TRANSACTION_FIELDS)


def summary_backfill(spark: SparkSession, target: str, parsed: DataFrame, summary: DataFrame) -> DataFrame:
    """Rebuild the summary series from stored arrivals and append it, ids continuing.

    One row per 10-second arrival window; windows that a job or the consumer already stored
    under `target` are left as they are, so a topic that has grown adds only its new windows.
    The k-th new window gets the largest stored id plus k. Returns the stored rows of all
    windows that hold arrivals.
    """
    store.create_tables(spark, target, spark.createDataFrame([], TRANSACTION_SCHEMA), summary)
    stored = store.read_summary(spark, target)
    totals = window_totals(parsed, F.lit(True), BATCH_SECONDS, LOOKBACK_SECONDS).checkpoint()
    known = stored.where(F.col("batch_id") != store.SEED_BATCH)
    new = totals.join(known.select("timestamp"), "timestamp", "left_anti").checkpoint()
    if not new.isEmpty():
        last_id = stored.agg(F.max("id")).first()[0] or 0
        rows = number_in_time_order(new, "timestamp", start=last_id).select("id", "total_amount", "timestamp")
        store.write_batch(rows, store.summary_path(target), store.batch_name(new, "timestamp"))
    written = store.read_summary(spark, target).where(F.col("batch_id") != store.SEED_BATCH)
    return written.join(totals.select("timestamp"), "timestamp", "left_semi").select("id", "total_amount", "timestamp")


def submit_transactions(spark: SparkSession, target: str, requests: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Validate raw requests and publish each accepted one as an unkeyed JSON message.

    Messages are written to the `topic` table in received_at order (request_id breaking
    ties); refused requests go to `request_refusals` with their reason. The batch is named
    after its requests unless `batch_id` names it.
    """
    batch_id = batch_id or store.batch_name(requests, "request_id")
    checked = request_ops.checked_requests(requests).persist()
    try:
        messages = request_ops.encoded_messages(checked).orderBy("received_at", "request_id")
        store.write_batch(messages, f"{target}/topic", batch_id)
        refused = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")
        store.write_batch(refused, f"{target}/request_refusals", batch_id)
    finally:
        checked.unpersist()
    topic = store.read_table(spark, f"{target}/topic", messages.schema)
    return topic.where(F.col("batch_id") == batch_id).select("request_id", "key", "value")


def recover_requests(
    spark: SparkSession, target: str, requests: DataFrame, batch_id: str | None = None, refused: DataFrame | None = None
) -> DataFrame:
    """Publish the requests that were refused only because their strings stand in single quotes.

    Recovered requests go to the `topic` table as in `submit_transactions`; the others that are
    not JSON go to `request_refusals` with the reason that remains. `refused` may pass in the
    refusals that `submit_transactions` stored for these requests. Returns each recovered
    request with the six fields as the consumer reads its message.
    """
    batch_id = batch_id or "recovered-" + store.batch_name(requests, "request_id")
    tried = request_ops.recovered_requests(requests, refused).persist()
    try:
        messages = request_ops.encoded_messages(tried).orderBy("received_at", "request_id")
        store.write_batch(messages, f"{target}/topic", batch_id)
        store.write_batch(tried.where(F.col("reason").isNotNull()).select("request_id", "reason"), f"{target}/request_refusals", batch_id)
    finally:
        tried.unpersist()
    topic = store.read_table(spark, f"{target}/topic", TOPIC_SCHEMA).where(F.col("batch_id") == batch_id)
    return parse_values(topic, ("request_id",)).drop("corrupt")


def scheduler_check(spark: SparkSession, target: str, requests: DataFrame) -> DataFrame:
    """Publish all requests that can be, and tell which of the scheduler's payments are suspicious.

    The scheduler's requests are those that only their single quotes kept from being accepted.
    """
    submit_transactions(spark, target, requests, "accepted")
    refused = store.read_table(spark, f"{target}/request_refusals", REFUSALS_SCHEMA).where(F.col("batch_id") == "accepted")
    recover_requests(spark, target, requests, "recovered", refused)
    topic = store.read_table(spark, f"{target}/topic", TOPIC_SCHEMA).withColumn("scheduled", F.col("batch_id") == "recovered")
    return accounts.scheduler_check(parse_values(topic, ("request_id", "received_at", "scheduled")))


def payment_trace(spark: SparkSession, target: str, requests: DataFrame, parsed: DataFrame, ledger: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """How far each payment got; lost and unpublished ones are also stored in `to_retry`, for another attempt."""
    accepted = parse_values(request_ops.request_messages(requests), ())
    traced = trace.payment_trace(accepted, parsed, ledger, commits, group).checkpoint()
    store.write_batch(traced.where("stage in ('lost', 'unpublished')"), f"{target}/to_retry", store.batch_name(traced, "transactionId", "stage"))
    return traced


def requests_to_ledger(spark: SparkSession, target: str, requests: DataFrame, ledger: DataFrame, batch_id: str | None = None) -> DataFrame:
    """The whole system as one batch: validate requests, publish them, insert into the ledger.

    Published messages are parsed as the consumer parses them and inserted in received_at
    order (request_id breaking ties): refused when the id is NULL, a string is over 255
    characters, or the id is stored or taken by an earlier accepted message. Refused
    requests and rejected messages are stored with their reason.
    """
    batch_id = batch_id or store.batch_name(requests, "request_id")
    submit_transactions(spark, target, requests, batch_id)
    topic = store.read_table(spark, f"{target}/topic", TOPIC_SCHEMA).where(F.col("batch_id") == batch_id)
    parsed = parse_values(topic, ("request_id", "received_at"))
    store.create_tables(spark, target, ledger, spark.createDataFrame([], SUMMARY_SCHEMA))
    stored = store.history(spark, store.ledger_path(target), TRANSACTION_SCHEMA, batch_id)
    order = ("received_at", "request_id")
    accepted = ledger_ops.accepted_records(parsed, stored, order=order).persist()
    try:
        store.write_batch(accepted.select(*TRANSACTION_FIELDS), store.ledger_path(target), batch_id)
        inserted = accepted.select("transactionId", "request_id", *[f for f in TRANSACTION_FIELDS if f != "transactionId"])
        store.write_batch(inserted, f"{target}/inserted", batch_id)
        rejected = (
            parsed.join(accepted.select("request_id", F.lit(True).alias("_ok")), "request_id", "left")
            .where(F.col("_ok").isNull())
            .select("request_id", F.coalesce(ledger_ops.refusal_reason(), F.lit("duplicate_id")).alias("reason"))
        )
        store.write_batch(rejected, f"{target}/message_rejects", batch_id)
    finally:
        accepted.unpersist()
    stored = store.read_table(spark, f"{target}/inserted", inserted.schema)
    return stored.where(F.col("batch_id") == batch_id).drop("batch_id")


def export_history_json(summary: DataFrame, path: str) -> None:
    """Write the admin analytics as one JSON array of {id, totalAmount, timestamp} objects.

    Rows are written in order (newest first) as text lines, the first opening the array
    and every other one preceded by a comma, so reading the part files in name order
    gives one JSON array without gathering the series in one task.
    """
    history = summary_history(summary)
    newest = summary.select(F.max(F.struct("timestamp", "id"))).scalar()
    obj = F.to_json(F.struct("id", "totalAmount", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp")), {"ignoreNullFields": "false"})
    is_first = F.struct("timestamp", "id") == newest
    lines = history.select(
        "timestamp", "id", F.lit(0).alias("_tail"),
        F.concat(F.when(is_first, F.lit("[")).otherwise(F.lit(",")), obj).alias("value"),
    )
    closing = summary.sparkSession.range(1).select(
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("long").alias("id"), F.lit(1).alias("_tail"),
        F.when(newest.isNull(), F.lit("[]")).otherwise(F.lit("]")).alias("value"),
    )
    (
        lines.unionByName(closing)
        .orderBy(F.col("_tail"), F.col("timestamp").desc(), F.col("id").desc())
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def analytics_report(spark: SparkSession, summary: DataFrame, export_path: str | None = None) -> DataFrame:
    """Every stored summary, newest first, as id, totalAmount and timestamp.

    When `export_path` is given the same rows are also written there as one JSON array.
    """
    if export_path is not None:
        export_history_json(summary, export_path)
    return summary_history(summary)


# The same result in plain SQL (DuckDB, over views `txn_ledger` and `txn_summary`) for the tests: a
# fresh target starts from the stored tables, so the counts are theirs.
TABLE_SETUP_SQL = """
SELECT 'ledger' AS table_name, count(*) AS row_count FROM txn_ledger
UNION ALL
SELECT 'summary', count(*) FROM txn_summary
"""
