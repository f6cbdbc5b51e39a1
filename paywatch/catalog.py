"""Every monitoring query as a function of (spark, folder).

`folder` holds the stored tables (txn_messages, txn_requests, txn_ledger, txn_summary,
offset_commits as Parquet). Reports return a DataFrame computed from them. Jobs that
write tables write them under a fresh folder in the session's `spark.checkpoint.dir`
and return what they stored; the job functions in `paywatch.plans` and
`paywatch.streaming` take an explicit target instead.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators import accounts, alerts, batches, health, ledger, messages, offsets, requests, sqlview, summary
from paywatch.plans import compaction, jobs, store
from paywatch.schema import BATCH_SECONDS, MESSAGE_SCHEMA, REQUEST_SCHEMA
from paywatch.sources import tables
from paywatch.streaming import alerts as alert_streams
from paywatch.streaming import archive, consumer, publisher, windows
from paywatch.streaming import sources as stream_sources


def _parsed(spark, folder) -> DataFrame:
    return messages.parse_messages(tables.messages(spark, folder))


def _target(spark: SparkSession, job: str) -> str:
    return store.shared_folder(spark, "paywatch", job, uuid.uuid4().hex)


def _decoded_once(spark, folder) -> DataFrame:
    """The decoded topic, stored under a fresh folder for reports that read it more than once."""
    return jobs.decode_topic(spark, _target(spark, "decoded_topic"), tables.messages(spark, folder))


def _latest_arrival(spark, folder):
    """The time of the last stored record: `as_of` for a report over the stored topic."""
    return tables.read_table(spark, folder, "txn_messages").select(F.max("timestamp")).scalar()


# ---- decoding the topic ---------------------------------------------------------------


def parse_messages(spark, folder):
    """Every topic record decoded into six typed fields, with `corrupt`."""
    return _parsed(spark, folder)


def message_values(spark, folder):
    """Every topic record's payload as text with its position: the consumer's first step."""
    return messages.message_values(tables.read_table(spark, folder, "txn_messages"))


def sql_view_alerts(spark, folder):
    """High-value payments per transaction type, asked in SQL of a view of the decoded topic."""
    return sqlview.sql_view(_parsed(spark, folder), sqlview.ALERTS_BY_TYPE, view="decoded_transactions")


def corrupt_messages(spark, folder):
    """Records that cannot be read as one transaction, with the problem, stored as a quarantine table."""
    target = _target(spark, "corrupt_messages")
    quarantined = messages.corrupt_messages(tables.messages(spark, folder))
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def field_presence_report(spark, folder):
    """How many well-formed messages carry each top-level field: schema drift."""
    return messages.field_presence_report(tables.messages(spark, folder))


def duplicate_deliveries(spark, folder):
    """Message values delivered more than once: traces of redelivery."""
    return messages.duplicate_deliveries(tables.messages(spark, folder))


def conflicting_ids(spark, folder):
    """Ids sent more than once with differing content, and whether the ledger holds them."""
    return messages.conflicting_ids(_parsed(spark, folder), tables.ledger(spark, folder))


def encode_transactions(spark, folder):
    """Ledger rows as producer-style JSON messages, for republishing."""
    return messages.encode_transactions(tables.ledger(spark, folder))


# ---- alerts ---------------------------------------------------------------------------


def high_value_alerts(spark, folder):
    """Topic records with an amount above 10000."""
    return alerts.high_value_alerts(_parsed(spark, folder))


def transaction_labels(spark, folder):
    """Every topic record labelled suspicious or normal by the high-value rule."""
    return alerts.transaction_labels(_parsed(spark, folder))


def repeat_alerts(spark, folder):
    """Ledger payments above 1000 that follow another from the same sender within a minute."""
    return alerts.repeat_alerts(tables.ledger(spark, folder))


def repeat_alerts_topic(spark, folder):
    """The repeated-payment rule over the topic, each id counted once by its first arrival."""
    return alerts.repeat_alerts_topic(ledger.first_write_wins(_parsed(spark, folder)))


def alert_feed(spark, folder):
    """Both rules over the ledger in one feed, naming the rule that fired."""
    return alerts.alert_feed(tables.ledger(spark, folder))


def repeat_accounts(spark, folder):
    """Per sender, the ledger payments the repeated-payment rule flags."""
    return alerts.repeat_accounts(tables.ledger(spark, folder))


def alert_cases_job(spark, folder):
    """Suspicious ledger payments grouped into cases through the accounts that they share."""
    return alerts.alert_cases(tables.ledger(spark, folder))


def daily_status_report(spark, folder):
    """Each day's stored payments as suspicious or normal, with their number and total."""
    return accounts.daily_status_report(tables.ledger(spark, folder))


def account_statement_job(spark, folder):
    """Each account's stored payments in date order, with a running net amount and suspicious ones marked."""
    return accounts.account_statements(tables.ledger(spark, folder))


def alerts_per_batch(spark, folder):
    """Per 10-second arrival batch: records and high-value alerts."""
    return batches.alerts_per_batch(_parsed(spark, folder))


def batch_preview(spark, folder):
    """Per arrival batch, its first 20 high-value alerts in arrival order."""
    return batches.batch_preview(_parsed(spark, folder))


# ---- ledger ---------------------------------------------------------------------------


def first_write_wins(spark, folder):
    """The earliest-arriving record of each transaction id."""
    return ledger.first_write_wins(_parsed(spark, folder))


def ledger_new_rows(spark, folder):
    """Topic records whose id the stored ledger does not hold yet."""
    return ledger.ledger_new_rows(_parsed(spark, folder), tables.ledger(spark, folder))


def ledger_rejects(spark, folder):
    """Topic records the ledger refuses, with the first reason."""
    return ledger.ledger_rejects(_decoded_once(spark, folder), tables.ledger(spark, folder))


def type_domain_report(spark, folder):
    """Ledger rows per transaction type outside the three valid ones."""
    return ledger.type_domain_report(tables.ledger(spark, folder))


# ---- totals and the summary series ----------------------------------------------------


def recent_rows(spark, folder):
    """Records dated within the minute before the last stored arrival."""
    return summary.recent_rows(_parsed(spark, folder), _latest_arrival(spark, folder))


def recent_total(spark, folder):
    """The exact total of those recent amounts, as one row."""
    return summary.recent_total(_parsed(spark, folder), _latest_arrival(spark, folder))


def summary_replay(spark, folder):
    """The summary series each stored arrival window would have written."""
    return summary.summary_replay(_parsed(spark, folder))


def summary_replay_deduped(spark, folder):
    """The replayed series counting only the records the ledger accepts."""
    return summary.summary_replay_deduped(ledger.ledger_outcomes(_decoded_once(spark, folder), tables.ledger(spark, folder)))


def summary_ids(spark, folder):
    """Stored summaries numbered 1, 2, 3 in insert order."""
    return summary.summary_ids(tables.summary(spark, folder))


def summary_gaps(spark, folder):
    """Stretches of more than a minute without a summary row: downtime or idle topics."""
    return summary.summary_gaps(tables.summary(spark, folder))


def summary_history(spark, folder):
    """Every stored summary, newest first, as the admin API returns it."""
    return summary.summary_history(tables.summary(spark, folder))


def sliding_minute_totals(spark, folder):
    """True one-minute totals by transaction date, sliding every 10 seconds."""
    return summary.sliding_minute_totals(_parsed(spark, folder))


def batch_report(spark, folder):
    """Per arrival batch: records, corrupt, accepted, rejected, alerts, late rows and the total."""
    return batches.batch_report(ledger.ledger_outcomes(_decoded_once(spark, folder), tables.ledger(spark, folder)))


def load_report(spark, folder):
    """Per hour: records, the fullest batch, and percentiles of how long payments took to arrive."""
    return batches.load_report(_parsed(spark, folder))


def late_rows(spark, folder):
    """Records too old for their batch's recent total."""
    return batches.late_rows(_parsed(spark, folder))


def future_dated_rows(spark, folder):
    """Records dated after their own arrival, which every recent total counts."""
    return batches.future_dated_rows(_parsed(spark, folder))


# ---- requests -------------------------------------------------------------------------


def validate_requests(spark, folder):
    """Every API request accepted or refused with the first failed check."""
    return requests.validate_requests(tables.requests(spark, folder))


def validation_report(spark, folder):
    """API requests per UTC hour and validation outcome."""
    return requests.validation_report(tables.requests(spark, folder))


# ---- offsets and tables ---------------------------------------------------------------


def committed_offsets(spark, folder):
    """Each consumer group's current position per topic partition."""
    return offsets.committed_offsets(tables.offset_commits(spark, folder))


def consumer_lag(spark, folder):
    """How far each group lags behind the end of each partition."""
    return offsets.consumer_lag(tables.offset_commits(spark, folder), tables.read_table(spark, folder, "txn_messages"))


def table_health(spark, folder):
    """Row count of each table and whether it holds rows."""
    names = ("txn_messages", "txn_requests", "txn_ledger", "txn_summary", "offset_commits")
    return health.table_health({n: tables.read_table(spark, folder, n) for n in names})


# ---- jobs -----------------------------------------------------------------------------


def analytics_report_job(spark, folder):
    """The admin analytics, newest first, also exported as one JSON array."""
    target = _target(spark, "analytics_report")
    return jobs.analytics_report(spark, tables.summary(spark, folder), export_path=f"{target}/analytics.json")


def table_setup_job(spark, folder):
    """Create the ledger and summary tables where absent and count their rows."""
    return jobs.table_setup(spark, _target(spark, "table_setup"), tables.ledger(spark, folder), tables.summary(spark, folder))


def table_compaction_job(spark, folder):
    """Rewrite the stored ledger and summary grouped by day and count each day's rows."""
    return compaction.compact_tables(spark, _target(spark, "table_compaction"), tables.ledger(spark, folder), tables.summary(spark, folder))


def ledger_backfill_job(spark, folder):
    """Merge the stored topic into the ledger, insert-only, quarantining refused records."""
    return jobs.ledger_backfill(spark, _target(spark, "ledger_backfill"), _parsed(spark, folder), tables.ledger(spark, folder))


def summary_backfill_job(spark, folder):
    """Rebuild the summary series from stored arrivals and append it, ids continuing."""
    return jobs.summary_backfill(spark, _target(spark, "summary_backfill"), _parsed(spark, folder), tables.summary(spark, folder))


def submit_transactions_job(spark, folder):
    """Validate API requests and publish the accepted ones as topic messages."""
    return jobs.submit_transactions(spark, _target(spark, "submit_transactions"), tables.requests(spark, folder))


def recover_requests_job(spark, folder):
    """Publish the requests refused only for their single quotes; returns them as the consumer reads them."""
    return jobs.recover_requests(spark, _target(spark, "recover_requests"), tables.requests(spark, folder))


def scheduler_check_job(spark, folder):
    """Which of the scheduler's test payments are reported as suspicious."""
    return jobs.scheduler_check(spark, _target(spark, "scheduler_check"), tables.requests(spark, folder))


def payment_trace_job(spark, folder, group: str = "ledger-writer"):
    """How far each payment got from API request through topic to ledger; lost ones are set aside."""
    return jobs.payment_trace(
        spark, _target(spark, "payment_trace"), tables.requests(spark, folder), _parsed(spark, folder), tables.ledger(spark, folder),
        tables.offset_commits(spark, folder), group)


def requests_to_ledger_job(spark, folder):
    """The whole system as one batch: validate, publish, insert into the ledger."""
    target = _target(spark, "requests_to_ledger")
    return jobs.requests_to_ledger(spark, target, tables.requests(spark, folder), tables.ledger(spark, folder))


def transaction_stream_job(spark, folder):
    """The consumer over the stored topic as a stream, run to the end of the stored data
    (live it triggers every 10 seconds); returns the ledger additions."""
    target = _target(spark, "transaction_stream")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    return consumer.run_to_end(records, target, tables.ledger(spark, folder), tables.summary(spark, folder))


def stream_restart_job(spark, folder, group: str = "ledger-writer"):
    """Resume the consumer from a group's committed offsets; returns the records read."""
    target = _target(spark, "stream_restart")
    commits = consumer.commits_so_far(spark, target, tables.offset_commits(spark, folder), group)
    resumed = offsets.resumed_records(tables.read_table(spark, folder, "txn_messages"), commits, group).checkpoint()
    return consumer.restart_from_commits(spark, target, resumed, tables.ledger(spark, folder), tables.summary(spark, folder))


def high_value_alerts_stream(spark, folder):
    """High-value alerts stored as records stream in, run to the end of the stored data."""
    target = _target(spark, "high_value_alerts_stream")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    query = alert_streams.start_high_value_alerts(records, f"{target}/alerts", f"{target}/_checkpoints/alerts", available_now=True)
    query.awaitTermination()
    return alert_streams.high_value_alerts_found(spark, f"{target}/alerts")


def repeat_alerts_stream(spark, folder):
    """The repeated-payment rule over the topic stream, run to the end of the stored data."""
    target = _target(spark, "repeat_alerts_stream")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    query = alert_streams.start_repeat_alerts(records, target, f"{target}/_checkpoints/repeat", available_now=True)
    query.awaitTermination()
    return alert_streams.repeat_alerts_found(spark, target)


def repeat_alerts_stream_late(spark, folder):
    """The repeated-payment rule over the topic stream in 10-second windows, with an exact rule for late payments."""
    target = _target(spark, "repeat_alerts_stream_late")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    query = alert_streams.start_repeat_alerts(records, target, f"{target}/_checkpoints/repeat", available_now=True, batch_seconds=BATCH_SECONDS)
    query.awaitTermination()
    return alert_streams.repeat_alerts_found(spark, target)


def transaction_stream_summary(spark, folder):
    """The summary rows that the topic stream appends, one per 10-second window with records."""
    target = _target(spark, "transaction_stream_summary")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    query = windows.start_window_summary(records, target, f"{target}/_checkpoints/summary", tables.summary(spark, folder), available_now=True)
    query.awaitTermination()
    return windows.summaries_added(spark, target)


def topic_archive_job(spark, folder):
    """The topic's raw records archived by day as they arrive, with the offsets that are missing."""
    target = _target(spark, "topic_archive")
    records = stream_sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    archive.start_archive(records, f"{target}/archive", f"{target}/_checkpoints/archive", available_now=True).awaitTermination()
    return archive.archive_report(archive.archived(spark, f"{target}/archive"))


def submit_stream_job(spark, folder):
    """API requests validated and published as a stream, run to the end of the stored data."""
    target = _target(spark, "submit_stream")
    records = stream_sources.stored_table(spark, folder, "txn_requests", REQUEST_SCHEMA)
    query = publisher.start_publisher(records, target, f"{target}/_checkpoints/publisher", available_now=True)
    query.awaitTermination()
    return publisher.published(spark, target)
