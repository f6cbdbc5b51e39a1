import datetime as dt
import glob
import os
import time

import pyarrow.parquet as pq
from helpers import FIELDS, UTC, as_set, parse_value, repeat_flags
from pyspark.sql import functions as F

from paywatch.operators import alerts, ledger, messages
from paywatch.plans import compaction, jobs, store
from paywatch.schema import MESSAGE_SCHEMA, REQUEST_SCHEMA, SUMMARY_SCHEMA
from paywatch.sources import tables
from paywatch.streaming import alerts as alert_streams
from paywatch.streaming import consumer, publisher, windows
from paywatch.streaming import sources


def split_by_time(src, out, name, ts_col, parts):
    """Write table `src` as `parts` files cut by `ts_col`, oldest first, for a multi-batch stream."""
    os.makedirs(out, exist_ok=True)
    table = pq.read_table(src).sort_by(ts_col)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/{name}-{i}.parquet")
        os.utime(f"{out}/{name}-{i}.parquet", (time.time() + i, time.time() + i))
    return out


def test_consumer_matches_batch_ledger_and_survives_restart(spark, scratch, folder):
    stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in", "txn_messages", "timestamp", 3)
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
    led, summ = tables.ledger(spark, folder), tables.summary(spark, folder)
    target = f"{scratch}/out"
    added = consumer.run_to_end(records, target, led, summ, as_of=F.col("timestamp"))
    parsed = messages.parse_messages(tables.messages(spark, folder))
    expected = ledger.accepted_records(parsed, led).select(*FIELDS)
    assert as_set(added.collect(), list(FIELDS)) == as_set(expected.collect(), list(FIELDS))

    batches = store.read_summary(spark, target).where("batch_id != 'seed'")
    assert batches.count() == 3
    last = summ.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in batches.collect()) == [last + 1, last + 2, last + 3]
    alert_rows = spark.read.parquet(f"{target}/alerts")
    assert alert_rows.count() == alerts.high_value_alerts(parsed).count()

    before = {p: store.read_batches(spark, f"{target}/{p}").count() for p in ("ledger", "summary", "alerts", "ledger_rejects")}
    consumer.run_to_end(records, target, led, summ, as_of=F.col("timestamp"))
    consumer.process_batch(spark.read.parquet(f"{stream_dir}/txn_messages-1.parquet").withColumn(consumer.AS_OF, F.col("timestamp")), 1, target)
    after = {p: store.read_batches(spark, f"{target}/{p}").count() for p in ("ledger", "summary", "alerts", "ledger_rejects")}
    assert after == before


def test_consumer_with_an_index_of_stored_ids(spark, scratch, data_root):
    folder = f"{data_root}/odd"
    stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in", "txn_messages", "timestamp", 4)
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
    led = tables.ledger(spark, folder)
    consumer.start_consumer(records, f"{scratch}/out", f"{scratch}/ck", led, tables.summary(spark, folder), available_now=True, reindex_every=2).awaitTermination()
    expected = ledger.accepted_records(messages.parse_messages(tables.messages(spark, folder)), led).select(*FIELDS)
    assert as_set(consumer.ledger_additions(spark, f"{scratch}/out").collect(), list(FIELDS)) == as_set(expected.collect(), list(FIELDS))


def test_restart_from_commits_is_repeatable(spark, scratch, folder):
    from paywatch.operators import offsets

    msgs = tables.read_table(spark, folder, "txn_messages")
    resumed = offsets.resumed_records(msgs, tables.offset_commits(spark, folder), "ledger-writer").checkpoint()
    led, summ = tables.ledger(spark, folder), tables.summary(spark, folder)
    consumer.restart_from_commits(spark, scratch, resumed, led, summ)
    first = as_set(store.read_ledger(spark, scratch).collect(), list(FIELDS))
    commits = spark.read.parquet(f"{scratch}/offset_commits").collect()
    consumer.restart_from_commits(spark, scratch, resumed, led, summ)
    assert as_set(store.read_ledger(spark, scratch).collect(), list(FIELDS)) == first
    assert len(spark.read.parquet(f"{scratch}/offset_commits").collect()) == len(commits)


def test_high_value_alert_stream_equals_batch(spark, scratch, folder):
    stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in", "txn_messages", "timestamp", 2)
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
    query = alert_streams.start_high_value_alerts(records, f"{scratch}/alerts", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch}/alerts")
    expected = alerts.high_value_alerts(messages.parse_messages(tables.messages(spark, folder)))
    cols = ["topic", "partition", "offset", "amount"]
    assert as_set(got.collect(), cols) == as_set(expected.collect(), cols)


def _rule_over_topic(spark, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    first = ledger.first_write_wins(parsed).where(
        F.col("transactionDate") <= F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(120_000_000))
    )
    return {r["transactionId"] for r in alerts.repeat_alerts_topic(first).collect()}


def test_repeat_alert_stream(spark, scratch, folder):
    exact = _rule_over_topic(spark, folder)
    records = sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
    query = alert_streams.start_repeat_alerts(records, f"{scratch}/one", f"{scratch}/ck1", available_now=True)
    query.awaitTermination()
    found = [r["transactionId"] for r in alert_streams.repeat_alerts_found(spark, f"{scratch}/one").collect()]
    assert set(found) == exact and len(found) == len(set(found))

    stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in", "txn_messages", "timestamp", 4)
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
    query = alert_streams.start_repeat_alerts(records, f"{scratch}/many", f"{scratch}/ck2", available_now=True)
    query.awaitTermination()
    found = [r["transactionId"] for r in alert_streams.repeat_alerts_found(spark, f"{scratch}/many").collect()]
    assert set(found) <= exact and len(found) == len(set(found))


def test_publisher_stream_equals_batch_submit(spark, scratch, folder):
    stream_dir = split_by_time(f"{folder}/txn_requests.parquet", f"{scratch}/in", "txn_requests", "received_at", 3)
    reqs = sources.stored_table(spark, stream_dir, "txn_requests", REQUEST_SCHEMA, max_files_per_trigger=1, file_glob="txn_requests-*.parquet")
    query = publisher.start_publisher(reqs, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    got = publisher.published(spark, f"{scratch}/out")
    expected = jobs.submit_transactions(spark, f"{scratch}/batch", tables.requests(spark, folder))
    assert as_set(got.collect(), ["request_id", "key", "value"]) == as_set(expected.collect(), ["request_id", "key", "value"])


def test_deduplicated_totals_count_only_accepted_records(spark, scratch):
    import golden

    from paywatch.operators import summary as summary_ops

    empty = spark.createDataFrame([], "transactionId string, fromAccountId string, toAccountId string, amount decimal(10,2), transactionDate timestamp, transactionType string")
    no_summary = spark.createDataFrame([], "id bigint, total_amount decimal(19,2), timestamp timestamp")
    store.create_tables(spark, scratch, empty, no_summary)
    batch = golden.records(spark).withColumn(consumer.AS_OF, golden.as_of_column())
    # One batch per as_of, in order, as the consumer would see them.
    for i, as_of in enumerate(["14:20:30", "14:20:50", "14:21:00", "14:21:50"]):
        part = batch.where(F.col(consumer.AS_OF) == F.lit(golden.t(as_of)))
        consumer.process_batch(part, i, scratch, dedupe_analytics=True, preview=(i == 0))
    got = {r["timestamp"].replace(tzinfo=golden.UTC): r["total_amount"] for r in store.read_summary(spark, scratch).collect()}
    parsed = messages.parse_messages(golden.records(spark))
    replay = summary_ops.summary_replay_deduped(ledger.ledger_outcomes(parsed, empty))
    assert got == {r["timestamp"].replace(tzinfo=golden.UTC): r["total_amount"] for r in replay.collect()}


def test_high_value_alert_stream_restart_neither_loses_nor_repeats(spark, scratch, folder):
    src = f"{folder}/txn_messages.parquet"
    stream_dir = split_by_time(src, f"{scratch}/in", "txn_messages", "timestamp", 3)
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-[01].parquet")
    query = alert_streams.start_high_value_alerts(records, f"{scratch}/alerts", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    first = spark.read.parquet(f"{scratch}/alerts").count()
    # Restart on the same checkpoint with one more file available: only its alerts are added.
    records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
    query = alert_streams.start_high_value_alerts(records, f"{scratch}/alerts", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch}/alerts")
    expected = alerts.high_value_alerts(messages.parse_messages(tables.messages(spark, folder)))
    cols = ["topic", "partition", "offset"]
    assert as_set(got.collect(), cols) == as_set(expected.collect(), cols)
    assert got.count() >= first


def test_a_table_of_part_files_streams_like_one_file(spark, data_root, scratch):
    one = f"{data_root}/sf0.001"
    tables.read_table(spark, one, "txn_messages").repartition(3).write.parquet(f"{scratch}/txn_messages.parquet")
    found = []
    for i, folder in enumerate((one, scratch)):
        records = sources.stored_table(spark, folder, "txn_messages", MESSAGE_SCHEMA)
        alert_streams.start_high_value_alerts(records, f"{scratch}/alerts{i}", f"{scratch}/ck{i}", available_now=True).awaitTermination()
        found.append(as_set(alert_streams.high_value_alerts_found(spark, f"{scratch}/alerts{i}").collect(), ["partition", "offset"]))
    assert found[0] and found[0] == found[1]


def brute_force_late(values, within=60, watermark=120, threshold=1000):
    """Ids flagged by the repeated-payment rule when the topic is taken window by window."""
    records = sorted((r["timestamp"].replace(tzinfo=UTC), r["partition"], r["offset"], parse_value(r["value"])) for r in values)
    first, latest, kept, window, dates = set(), None, [], None, []
    for arrived, _, _, p in records:
        if (end := int(arrived.timestamp()) // 10) != window:
            latest = max([d for d in (latest, *dates) if d], default=None)
            window, dates = end, []
        if p["transactionId"] is None or p["transactionId"] in first:
            continue
        first.add(p["transactionId"])
        date = p["transactionDate"]
        if p["amount"] is None or p["amount"] <= threshold or p["fromAccountId"] is None or date is None or date > arrived + dt.timedelta(seconds=watermark):
            continue
        dates.append(date)
        if latest is None or date >= latest - dt.timedelta(seconds=watermark):
            kept.append((p["transactionId"], p["fromAccountId"], date))
    return set(repeat_flags(kept, within))


def test_late_payments_are_exact_however_the_topic_is_cut(spark, scratch, folder):
    values = pq.read_table(f"{folder}/txn_messages.parquet").to_pylist()
    expected = brute_force_late(values)
    assert expected
    for parts in (1, 5):  # five pieces end within a window
        stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in{parts}", "txn_messages", "timestamp", parts)
        records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob="txn_messages-*.parquet")
        out = f"{scratch}/out{parts}"
        for _ in range(2):  # a restart on the same checkpoint adds nothing
            alert_streams.start_repeat_alerts(records, out, f"{out}/ck", available_now=True, batch_seconds=10, reindex_every=2).awaitTermination()
        found = [r["transactionId"] for r in alert_streams.repeat_alerts_found(spark, out).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
        assert len(glob.glob(f"{out}/repeat_state/slot=*")) == min(parts, 2)  # earlier snapshots are replaced


def test_window_summaries_are_the_same_for_any_cut(spark, scratch, folder):
    from paywatch.operators import summary as summary_ops

    summ = tables.summary(spark, folder)
    last = summ.agg(F.max("id")).first()[0]
    replay = summary_ops.summary_replay(messages.parse_messages(tables.messages(spark, folder))).withColumn("id", F.col("id") + last)
    columns = ["id", "total_amount", "timestamp"]
    expected = as_set(replay.collect(), columns)
    for parts in (1, 4):
        stream_dir = split_by_time(f"{folder}/txn_messages.parquet", f"{scratch}/in{parts}", "txn_messages", "timestamp", parts)
        out = f"{scratch}/out{parts}"
        for files in ("txn_messages-[01].parquet", "txn_messages-*.parquet"):  # the second run goes on after a restart
            records = sources.stored_table(spark, stream_dir, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1, file_glob=files)
            windows.start_window_summary(records, out, f"{out}/ck", summ, available_now=True).awaitTermination()
            # A compaction while the last window is open neither keeps its old total nor repeats it.
            compaction.compact(spark, store.summary_path(out), SUMMARY_SCHEMA, "timestamp")
        assert as_set(windows.summaries_added(spark, out).collect(), columns) == expected
        # The last batch once more, as after a crash.
        windows.add_batch(spark.read.parquet(f"{stream_dir}/txn_messages-{parts - 1}.parquet"), parts - 1, out)
        assert as_set(windows.summaries_added(spark, out).collect(), columns) == expected
        windows.add_batch(spark.createDataFrame([], MESSAGE_SCHEMA), parts, out)
        assert store.read_summary(spark, out).count() == summ.count() + len(expected)


def test_a_micro_batch_is_decoded_once_before_the_ledger_is_searched(spark, scratch, monkeypatch):
    import golden

    from paywatch.plans import id_index
    from paywatch.schema import TRANSACTION_SCHEMA

    # Made-up batch: an id sent twice, a record stored twice, a NULL value, a NULL id and an id that the ledger holds.
    date = '"transactionDate":"2026-03-03T14:00:00Z"'
    values = [f'{{"transactionId":"a","amount":20000,{date}}}', f'{{"transactionId":"a","amount":2,{date}}}', None, f'{{"amount":3,{date}}}',
              f'{{"transactionId":"old","amount":4,{date}}}', '{"transactionId":"b","amount":5}', '{"transactionId":"b","amount":5}']
    as_of = F.lit("2026-03-03 14:00:30").cast("timestamp")
    batch = spark.createDataFrame([(None, v, "transactions", 0, o, golden.t("14:00:00"), 1) for v, o in zip(values, [0, 1, 2, 3, 4, 5, 5])], MESSAGE_SCHEMA)
    stored, no_summary = spark.createDataFrame([("old", None, None, None, None, None)], TRANSACTION_SCHEMA), spark.createDataFrame([], SUMMARY_SCHEMA)

    read, before = spark.sparkContext.accumulator(0), []

    def seen(value):
        read.add(1)
        return value

    def search(*args, find=id_index.stored_ids):
        before.append(read.value)
        return find(*args)

    monkeypatch.setattr(id_index, "stored_ids", search)
    counted = batch.withColumn("value", F.udf(seen, "string")("value")).withColumn(consumer.AS_OF, as_of)
    for batch_id, dedupe, total in ((0, False, 20009), (1, True, 20000)):
        read.value, target = 0, f"{scratch}/{batch_id}"
        store.create_tables(spark, target, stored, no_summary)
        consumer.process_batch(counted, batch_id, target, dedupe_analytics=dedupe)
        assert (before.pop(), read.value) == (len(values), len(values))
        assert {(r["transactionId"], r["amount"]) for r in consumer.ledger_additions(spark, target).collect()} == {("a", 20000), ("b", 5)}
        rejects = spark.read.parquet(f"{target}/ledger_rejects").select("offset", "reason").collect()
        assert sorted(map(tuple, rejects)) == [(1, "duplicate_id"), (2, "null_id"), (3, "null_id"), (4, "duplicate_id")]
        assert [r["offset"] for r in spark.read.parquet(f"{target}/alerts").collect()] == [0]
        assert [(r["id"], r["total_amount"]) for r in store.read_summary(spark, target).collect()] == [(1, total)]
    consumer.process_batch(counted.where("offset < 0"), 2, target)
    assert {r["batch_id"] for r in store.read_summary(spark, target).collect()} == {"1"} and not before
