import golden
from helpers import FIELDS, as_set, ledger_outcomes, parse_value, rows
from pyspark.sql import functions as F

from paywatch.operators import ledger, messages
from paywatch.schema import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from paywatch.sources import tables


def empty_ledger(spark):
    return spark.createDataFrame([], TRANSACTION_SCHEMA)


def test_golden_stream_ledger_and_rejects(spark):
    parsed = messages.parse_messages(golden.records(spark))
    rejects = {r["offset"]: r["reason"] for r in ledger.ledger_rejects(parsed, empty_ledger(spark)).collect()}
    assert rejects == {6: "duplicate_id", 7: "null_id"}
    merged = ledger.merged_ledger(parsed, empty_ledger(spark)).collect()
    assert len(merged) == 11
    assert {r["transactionId"]: r["amount"] for r in merged}["1234567899"] == golden.Decimal("10001.00")


def test_refused_record_claims_no_id(spark):
    # Three made-up records with one id: the first is refused for its length, so the
    # second is stored and the third is a duplicate.
    long_account = "A" * 256
    values = [
        f'{{"transactionId":"same","fromAccountId":"{long_account}"}}',
        '{"transactionId":"same","fromAccountId":"ok"}',
        '{"transactionId":"same","fromAccountId":"late"}',
    ]
    data = [(None, v, "transactions", 0, i, golden.t("14:00:00"), 1) for i, v in enumerate(values)]
    parsed = messages.parse_messages(spark.createDataFrame(data, MESSAGE_SCHEMA))
    outcomes = {r["offset"]: r["reason"] for r in ledger.ledger_outcomes(parsed, empty_ledger(spark)).collect()}
    assert outcomes == {0: "too_long", 1: None, 2: "duplicate_id"}


def _decoded_rows(folder):
    recs = []
    for r in rows(f"{folder}/txn_messages.parquet"):
        p = parse_value(r["value"])
        recs.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "arrival_ts": r["timestamp"]} | p)
    stored = [r["transactionId"] for r in rows(f"{folder}/txn_ledger.parquet")]
    return recs, stored


def test_ledger_outcomes_match_sequential_inserts(spark, folder):
    recs, stored = _decoded_rows(folder)
    expected = ledger_outcomes(recs, stored)
    parsed = messages.parse_messages(tables.messages(spark, folder))
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in ledger.ledger_outcomes(parsed, tables.ledger(spark, folder)).collect()}
    assert got == expected
    rejects = ledger.ledger_rejects(parsed, tables.ledger(spark, folder)).collect()
    assert {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in rejects} == {k: v for k, v in expected.items() if v}


def test_merged_ledger_keeps_stored_rows_and_unique_ids(spark, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    stored = tables.ledger(spark, folder)
    merged = ledger.merged_ledger(parsed, stored)
    ids = [r["transactionId"] for r in merged.select("transactionId").collect()]
    assert None not in ids and len(ids) == len(set(ids))
    assert stored.exceptAll(merged).count() == 0
    accepted = ledger.ledger_outcomes(parsed, stored).where(F.col("reason").isNull()).count()
    assert merged.count() == stored.count() + accepted


def test_first_write_wins_keeps_earliest_arrival(spark, folder):
    recs, _ = _decoded_rows(folder)
    first = {}
    for r in sorted(recs, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
        if r["transactionId"] is not None:
            first.setdefault(r["transactionId"], r)
    got = ledger.first_write_wins(messages.parse_messages(tables.messages(spark, folder))).collect()
    cols = ["transactionId", "partition", "offset", *FIELDS[1:]]
    assert as_set(got, cols) == as_set(list(first.values()), cols)


def test_ledger_new_rows_drop_only_stored_ids(spark, folder):
    recs, stored = _decoded_rows(folder)
    stored = set(stored)
    expected = [r for r in recs if r["transactionId"] is not None and r["transactionId"] not in stored]
    got = ledger.ledger_new_rows(messages.parse_messages(tables.messages(spark, folder)), tables.ledger(spark, folder)).collect()
    assert as_set(got, ["partition", "offset"]) == as_set(expected, ["partition", "offset"])


def test_type_domain_report_matches_sql(spark, folder):
    from helpers import duck, sql_rows

    got = ledger.type_domain_report(tables.ledger(spark, folder)).collect()
    expected = sql_rows(duck(folder), ledger.TYPE_DOMAIN_REPORT_SQL)
    assert as_set(got, ["transactionType", "rows"]) == as_set(expected, ["transactionType", "rows"])


def test_a_copied_record_is_stored_once(spark, scratch):
    from paywatch.plans import jobs

    # A made-up topic where one record appears twice with the same position.
    value = '{"transactionId":"dup","fromAccountId":"a","amount":5}'
    data = [(None, value, "transactions", 0, 7, golden.t("14:00:00"), 1)] * 2
    parsed = messages.parse_messages(spark.createDataFrame(data, MESSAGE_SCHEMA))
    merged = jobs.ledger_backfill(spark, scratch, parsed, empty_ledger(spark))
    assert [r["transactionId"] for r in merged.collect()] == ["dup"]


def test_a_hot_id_holding_a_third_of_the_records(spark):
    import datetime as dt

    from helpers import ledger_outcomes as sequential

    # Made-up topic: every third record reuses one id, arriving in shuffled order.
    t0 = golden.t("12:00:00")
    data, reference = [], []
    for i in range(600):
        tid = "HOT" if i % 3 == 0 else f"id-{i}"
        arrival = t0 + dt.timedelta(milliseconds=(i * 7919) % 600)
        acct = "x" * 300 if i == 0 else f"acct-{i % 5}"
        data.append((None, f'{{"transactionId":"{tid}","fromAccountId":"{acct}","amount":1}}', "transactions", i % 4, i, arrival, 1))
        reference.append({"topic": "transactions", "partition": i % 4, "offset": i, "arrival_ts": arrival,
                          "transactionId": tid, "fromAccountId": acct, "toAccountId": None, "transactionType": None})
    parsed = messages.parse_messages(spark.createDataFrame(data, MESSAGE_SCHEMA).repartition(8))
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in ledger.ledger_outcomes(parsed, empty_ledger(spark)).collect()}
    assert got == sequential(reference, [])
    hot_accepted = [k for k, v in got.items() if v is None and k[2] % 3 == 0]
    assert len(hot_accepted) == 1


def test_outcomes_without_texts_shuffle_none(spark, capsys):
    parsed = messages.parse_messages(golden.records(spark)).persist()
    capsys.readouterr()
    ledger.ledger_outcomes(parsed, empty_ledger(spark)).select("offset", "reason").explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    parsed.unpersist()
    from_record = plan[plan.index("Join LeftOuter"):].splitlines()[1]
    assert "offset" in from_record and "toAccountId" not in from_record.split("CASE WHEN")[0]
