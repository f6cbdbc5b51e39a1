from helpers import FIELDS, as_set
from pyspark.sql import functions as F

from paywatch.operators import ledger, messages, requests, summary
from paywatch.plans import jobs, store
from paywatch.sources import tables


def snapshot(df, cols):
    return as_set(df.collect(), cols)


def test_table_setup_creates_once_and_keeps_rows(spark, scratch):
    folder = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001"
    led, summ = tables.ledger(spark, folder), tables.summary(spark, folder)
    first = {r["table_name"]: r["row_count"] for r in jobs.table_setup(spark, scratch, led, summ).collect()}
    assert first == {"ledger": led.count(), "summary": summ.count()}
    again = {r["table_name"]: r["row_count"] for r in jobs.table_setup(spark, scratch, led, summ).collect()}
    assert again == first
    assert store.read_ledger(spark, scratch).select(*FIELDS).exceptAll(led).count() == 0


def test_ledger_backfill_is_insert_only_and_rerunnable(spark, scratch, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    stored = tables.ledger(spark, folder)
    merged = jobs.ledger_backfill(spark, scratch, parsed, stored)
    first = snapshot(merged, list(FIELDS))
    assert first == snapshot(ledger.merged_ledger(parsed, stored), list(FIELDS))
    rejected = spark.read.parquet(f"{scratch}/ledger_rejects").count()
    assert rejected + (merged.count() - stored.count()) == parsed.count()
    again = jobs.ledger_backfill(spark, scratch, parsed, stored)
    assert snapshot(again, list(FIELDS)) == first
    assert spark.read.parquet(f"{scratch}/ledger_rejects").count() == rejected


def test_summary_backfill_continues_ids_and_adds_nothing_on_rerun(spark, scratch, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    stored = tables.summary(spark, folder)
    last = stored.agg(F.max("id")).first()[0]
    added = jobs.summary_backfill(spark, scratch, parsed, stored)
    replay = summary.summary_replay(parsed).select((F.col("id") + last).alias("id"), "total_amount", "timestamp")
    cols = ["id", "total_amount", "timestamp"]
    assert snapshot(added, cols) == snapshot(replay, cols)
    jobs.summary_backfill(spark, scratch, parsed, stored)
    assert store.read_summary(spark, scratch).count() == stored.count() + replay.count()


def test_submit_and_requests_to_ledger(spark, scratch, folder):
    reqs = tables.requests(spark, folder)
    published = jobs.submit_transactions(spark, scratch, reqs)
    accepted = requests.validate_requests(reqs).where("accepted")
    assert snapshot(published, ["request_id"]) == snapshot(accepted, ["request_id"])
    refused = spark.read.parquet(f"{scratch}/request_refusals")
    assert refused.count() + published.count() == reqs.count()

    target = f"{scratch}/system"
    stored = tables.ledger(spark, folder)
    added = jobs.requests_to_ledger(spark, target, reqs, stored)
    ids = [r["transactionId"] for r in added.collect()]
    assert None not in ids and len(ids) == len(set(ids))
    assert added.join(stored, "transactionId").count() == 0
    rejected = spark.read.parquet(f"{target}/message_rejects").count()
    assert rejected + added.count() == published.count()


def test_analytics_export_is_one_json_array_newest_first(spark, scratch, folder):
    import glob
    import json

    summ = tables.summary(spark, folder)
    jobs.analytics_report(spark, summ, export_path=f"{scratch}/analytics")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/analytics/part-*")))
    items = json.loads(text)
    expected = [r["id"] for r in summary.summary_history(summ).collect()]
    assert [i["id"] for i in items] == expected
    assert set(items[0]) == {"id", "totalAmount", "timestamp"}


def test_decoded_topic_table_holds_the_decoded_records(spark, scratch, folder):
    msgs = tables.messages(spark, folder)
    stored = jobs.decode_topic(spark, scratch, msgs)
    expected = messages.parse_messages(msgs)
    cols = ["topic", "partition", "offset", *FIELDS, "corrupt"]
    assert snapshot(stored, cols) == snapshot(expected, cols)
    again = jobs.decode_topic(spark, scratch, msgs)
    assert again.count() == expected.count()


def test_table_setup_with_empty_tables(spark, scratch):
    from paywatch.schema import SUMMARY_SCHEMA, TRANSACTION_SCHEMA

    counts = jobs.table_setup(spark, scratch, spark.createDataFrame([], TRANSACTION_SCHEMA), spark.createDataFrame([], SUMMARY_SCHEMA))
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {"ledger": 0, "summary": 0}


def test_requests_to_ledger_matches_sequential_inserts(spark, scratch, folder):
    from helpers import parse_value, request_reason, rows

    claimed = {r["transactionId"] for r in rows(f"{folder}/txn_ledger.parquet")}
    expected = []
    for r in sorted(rows(f"{folder}/txn_requests.parquet"), key=lambda r: (r["received_at"], r["request_id"])):
        if request_reason(r["body"]) is not None:
            continue
        p = parse_value(r["body"])
        if p["transactionDate"] is not None:
            p["transactionDate"] = p["transactionDate"].replace(microsecond=p["transactionDate"].microsecond // 1000 * 1000)
        tid = p["transactionId"]
        too_long = any(p[f] is not None and len(p[f]) > 255 for f in ("transactionId", "fromAccountId", "toAccountId", "transactionType"))
        if tid is None or too_long or tid in claimed:
            continue
        claimed.add(tid)
        expected.append({"request_id": r["request_id"]} | p)
    got = jobs.requests_to_ledger(spark, scratch, tables.requests(spark, folder), tables.ledger(spark, folder))
    cols = ["transactionId", "request_id", *FIELDS[1:]]
    assert snapshot(got, cols) == as_set(expected, cols)


def test_analytics_export_of_an_empty_series_is_an_empty_array(spark, scratch):
    import glob
    import json

    from paywatch.schema import SUMMARY_SCHEMA

    jobs.export_history_json(spark.createDataFrame([], SUMMARY_SCHEMA), f"{scratch}/empty")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/empty/part-*")))
    assert json.loads(text) == []


def test_a_second_backfill_adds_to_the_first(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    parsed = messages.parse_messages(tables.messages(spark, folder))
    led, summ = tables.ledger(spark, folder), tables.summary(spark, folder)
    noon = F.lit("2026-03-03 12:00:00").cast("timestamp")
    halves = [parsed.where(F.col("arrival_ts") < noon), parsed.where(F.col("arrival_ts") >= noon)]
    whole = as_set(jobs.ledger_backfill(spark, f"{scratch}/one", parsed, led).collect(), list(FIELDS))
    jobs.summary_backfill(spark, f"{scratch}/one", parsed, summ)
    for half in [*halves, halves[0]]:
        twice = jobs.ledger_backfill(spark, f"{scratch}/two", half, led)
        jobs.summary_backfill(spark, f"{scratch}/two", half, summ)
    assert as_set(twice.collect(), list(FIELDS)) == whole
    series = [as_set(store.read_summary(spark, f"{scratch}/{t}").collect(), ["id", "total_amount", "timestamp"]) for t in ("one", "two")]
    assert series[0] == series[1]


def test_an_empty_batch_replaces_its_rows(spark, scratch):
    rows = spark.range(3)
    store.write_batch(rows, f"{scratch}/t", "a")
    store.write_batch(rows.limit(0), f"{scratch}/t", "a")
    assert store.read_batches(spark, f"{scratch}/t", rows.schema).count() == 0


def test_a_grown_topic_adds_only_its_new_windows(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    parsed = messages.parse_messages(tables.messages(spark, folder)).persist()
    summ = tables.summary(spark, folder)
    columns = ["id", "total_amount", "timestamp"]
    whole = snapshot(jobs.summary_backfill(spark, f"{scratch}/one", parsed, summ), columns)
    half = parsed.where(F.col("arrival_ts") < F.lit("2026-03-03 12:00:00").cast("timestamp"))
    first = snapshot(jobs.summary_backfill(spark, f"{scratch}/two", half, summ), columns)
    assert 0 < len(first) < len(whole)
    for _ in range(2):
        assert snapshot(jobs.summary_backfill(spark, f"{scratch}/two", parsed, summ), columns) == whole
    assert store.read_summary(spark, f"{scratch}/two").count() == summ.count() + len(whole)
    parsed.unpersist()


def test_a_backfill_decodes_each_record_once(spark, scratch):
    import golden

    from paywatch.schema import MESSAGE_SCHEMA, TRANSACTION_SCHEMA

    # Made-up topic: an id sent twice, a record stored twice, a NULL value, a NULL id, an id that
    # the ledger holds and a text that is too long.
    values = ['{"transactionId":"a","amount":1}', '{"transactionId":"a","amount":2}', None, '{"amount":3}', '{"transactionId":"old"}',
              f'{{"transactionId":"b","toAccountId":"{"x" * 256}"}}', '{"transactionId":"b"}', '{"transactionId":"b"}']
    offsets = [0, 1, 2, 3, 4, 5, 6, 6]
    topic = spark.createDataFrame([(None, v, "transactions", 0, o, golden.t("14:00:00"), 1) for v, o in zip(values, offsets)], MESSAGE_SCHEMA)
    stored = spark.createDataFrame([("old", None, None, None, None, None)], TRANSACTION_SCHEMA)

    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    counted = topic.withColumn("value", F.udf(seen, "string")("value"))
    merged = jobs.ledger_backfill(spark, scratch, messages.parse_messages(counted), stored)
    assert {r["transactionId"]: r["amount"] for r in merged.collect()} == {"a": 1, "b": None, "old": None}
    rejected = spark.read.parquet(f"{scratch}/ledger_rejects").select("offset", "transactionId", "reason").collect()
    assert sorted(map(tuple, rejected)) == [
        (1, "a", "duplicate_id"), (2, None, "null_id"), (3, None, "null_id"), (4, "old", "duplicate_id"), (5, "b", "too_long")]
    assert read.value == len(values)
