import datetime as dt
from decimal import Decimal

import pytest
from helpers import FIELDS, UTC, as_set, duck, load_object, parse_value, rows, sql_rows
from pyspark.sql import functions as F

from paywatch.operators import messages
from paywatch.schema import MESSAGE_SCHEMA
from paywatch.sources import tables

T0 = dt.datetime(2024, 7, 21, 14, 20, 24, tzinfo=UTC)


def records(spark, values):
    data = [(None, v, "transactions", 0, i, T0, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


# Messages and their decoded fields: (value, expected fields, corrupt).
GOLDEN = [
    ('{"transactionDate":"2024-07-21T14:20:24.104119"}', {"transactionDate": T0.replace(microsecond=104119)}, False),
    ('{"transactionDate":1721571624104}', {"transactionDate": T0.replace(microsecond=104000)}, False),
    ('{"transactionDate":"2024-07-21T17:20:24.104+03:00"}', {"transactionDate": T0.replace(microsecond=104000)}, False),
    ('{"transactionDate":"2024-07-21 14:20:24Z"}', {"transactionDate": T0}, False),
    ('{"transactionDate":"soon","amount":1}', {"amount": Decimal("1.00")}, False),
    ('{"amount":10000.004}', {"amount": Decimal("10000.00")}, False),
    ('{"amount":10000.005}', {"amount": Decimal("10000.01")}, False),
    ('{"amount":"12.50"}', {"amount": Decimal("12.50")}, False),
    ('{"amount":99999999.99}', {"amount": Decimal("99999999.99")}, False),
    ('{"transactionId":"big","amount":100000000.00}', {"transactionId": "big"}, True),
    ('{"amount":"lots"}', {}, True),
    ('{"amount":"1,500.00"}', {}, True),
    ('{"amount":""}', {}, True),
    ('{"amount":null}', {}, False),
    ('{"transactionType":"transfer"}', {"transactionType": "transfer"}, False),
    ('{"transactionId":7,"extra":1}', {"transactionId": "7"}, False),
    # Numbers as sent, whatever stands before them or how many digits they have.
    ('{"transactionId":7.50,"fromAccountId":1e5,"toAccountId":-0.0}', {"transactionId": "7.50", "fromAccountId": "1e5", "toAccountId": "-0.0"}, False),
    ('{"transactionId":' + "1234567890" * 4 + '1234}', {"transactionId": "1234567890" * 4 + "1234"}, False),
    ('{"memo":{"transactionId":1.5},"transactionId":7.50}', {"transactionId": "7.50"}, False),
    ('{"memo":"\\"transactionId\\": 3, \\\\","transactionId":"7.50"}', {"transactionId": "7.50"}, False),
    ('{"amount":1.00499999999999999999}', {"amount": Decimal("1.00")}, False),
    ('{"amount":1e400}', {}, True),
    ('{"amount":007}', {}, True),
    ('{"transactionDate":1.0}', {}, False),
    ('{"transactionDate":"1721571624104"}', {}, False),
    ('{"transactionId":"~end of value~"}', {"transactionId": "~end of value~"}, False),
    ('{"transactionId":"sn"}', {"transactionId": "sn"}, False),
    ('{"transactionId":{"a":[1.50,"x"]}}', {"transactionId": '{"a":[1.50,"x"]}'}, False),
    ('{"transactionId":true,"toAccountId":""}', {"transactionId": "true", "toAccountId": ""}, False),
    ('{1:2}', {}, True),
    ("{'transactionId': 'say \"5\"'}", {"transactionId": 'say "5"'}, False),
    ('{"transactionId":"O\'Neil"}', {"transactionId": "O'Neil"}, False),
    ('{}', {}, False),
    ("{'transactionId': 'txn_1001'}", {"transactionId": "txn_1001"}, False),
    ('  {"fromAccountId":" ACC-1 "}\n', {"fromAccountId": " ACC-1 "}, False),
    ('{"transactionId":', {}, True),
    ('[{"transactionId":"x"}]', {}, True),
    ('{"transactionId":"x"}}', {}, True),
    ('{"transactionId":"x"} trailing', {}, True),
    ("ping", {}, True),
    ("", {}, True),
    (None, {}, True),
]


def test_decoding_golden_cases(spark):
    got = messages.parse_messages(records(spark, [v for v, _, _ in GOLDEN])).orderBy("offset").collect()
    for (value, fields, corrupt), row in zip(GOLDEN, got):
        expected = dict.fromkeys(FIELDS) | fields
        actual = {f: row[f] for f in FIELDS}
        if actual["transactionDate"] is not None:
            actual["transactionDate"] = actual["transactionDate"].replace(tzinfo=UTC)
        assert actual == expected, value
        assert row["corrupt"] is corrupt, value


def test_decoding_matches_row_by_row_reading(spark, folder):
    got = messages.parse_messages(tables.messages(spark, folder)).collect()
    expected = []
    for r in rows(f"{folder}/txn_messages.parquet"):
        expected.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"]} | parse_value(r["value"]))
    cols = ["topic", "partition", "offset", *FIELDS, "corrupt"]
    assert as_set(got, cols) == as_set(expected, cols)


def test_corrupt_messages_are_exactly_the_corrupt_records(spark, folder):
    msgs = tables.messages(spark, folder)
    corrupt = messages.corrupt_messages(msgs)
    parsed = messages.parse_messages(msgs).where("corrupt")
    assert as_set(corrupt.collect(), ["offset", "partition"]) == as_set(parsed.collect(), ["offset", "partition"])
    kinds = {r["problem"] for r in corrupt.collect()}
    assert kinds <= {"null_value", "malformed", "bad_amount"}
    for r in corrupt.where("problem = 'malformed'").collect():
        assert load_object(r["value"]) is None


def test_field_presence_counts_each_name_once_per_object(spark, folder):
    got = {r["field"]: (r["records"], r["expected"]) for r in messages.field_presence_report(tables.messages(spark, folder)).collect()}
    counts = {}
    for r in rows(f"{folder}/txn_messages.parquet"):
        obj = load_object(r["value"])
        if obj is not None:
            for k in set(obj):
                counts[k] = counts.get(k, 0) + 1
    assert {k: v[0] for k, v in got.items()} == counts
    assert {k for k, v in got.items() if v[1]} == set(FIELDS) & set(counts)


def test_duplicate_deliveries_match_sql(spark, folder):
    got = messages.duplicate_deliveries(tables.messages(spark, folder)).collect()
    expected = sql_rows(duck(folder), messages.DUPLICATE_DELIVERIES_SQL)
    cols = ["value", "copies", "first_arrival", "last_arrival"]
    assert as_set(got, cols) == as_set(expected, cols)


def test_conflicting_ids_count_versions_with_nulls_equal(spark, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    got = messages.conflicting_ids(parsed, tables.ledger(spark, folder)).collect()
    ledger_ids = {r["transactionId"] for r in rows(f"{folder}/txn_ledger.parquet")}
    per_id = {}
    for r in rows(f"{folder}/txn_messages.parquet"):
        p = parse_value(r["value"])
        if p["transactionId"] is not None:
            per_id.setdefault(p["transactionId"], []).append(tuple(p[f] for f in FIELDS))
    expected = [
        {"transactionId": k, "records": len(v), "versions": len(set(v)), "in_ledger": k in ledger_ids}
        for k, v in per_id.items()
        if len(set(v)) >= 2
    ]
    cols = ["transactionId", "records", "versions", "in_ledger"]
    assert as_set(got, cols) == as_set(expected, cols)


def test_encoding_then_decoding_gives_the_ledger_row_back(spark, folder):
    ledger = tables.ledger(spark, folder)
    encoded = messages.encode_transactions(ledger)
    as_records = encoded.select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"),
    )
    back = messages.parse_messages(as_records)
    assert back.where("corrupt").count() == 0
    truncated = ledger.select(
        *[c for c in FIELDS if c != "transactionDate"],
        F.timestamp_millis(F.unix_millis("transactionDate")).alias("transactionDate"),
    )
    assert as_set(back.collect(), list(FIELDS)) == as_set(truncated.collect(), list(FIELDS))


@pytest.mark.parametrize("value", ['{"transactionId":"a\\"b","memo":"x"}', '{"transactionId":"tab\\tin"}'])
def test_escaped_strings_survive_encoding(spark, value):
    parsed = messages.parse_messages(records(spark, [value]))
    encoded = messages.encode_transactions(parsed.select(*FIELDS))
    again = messages.parse_messages(records(spark, [encoded.first()["value"]]))
    assert again.first()["transactionId"] == parsed.first()["transactionId"]


def test_sql_view_counts_the_high_value_rows(spark):
    from paywatch.operators import alerts, sqlview

    import golden

    parsed = messages.parse_messages(golden.records(spark))
    by_sql = sqlview.sql_view(parsed, sqlview.ALERTS_BY_TYPE, view="golden_batch").collect()
    assert sum(r["alerts"] for r in by_sql) == alerts.high_value_alerts(parsed).count()


# Made up for the test: values that look like one object but are not, and numbers to keep as sent.
@pytest.mark.parametrize(("value", "well_formed", "transaction_id", "date_read"), [
    ("null", False, None, False),
    ('{"transactionId":"x"}] trailing', False, None, False),
    ('{"transactionId":"x"},{"transactionId":"y"}', False, None, False),
    ('{"transactionId":7.50}', True, "7.50", False),
    ('{"transactionId":1e5}', True, "1e5", False),
    ('{"transactionId":"7.50","transactionDate":1721571624104}', True, "7.50", True),
    ('{"transactionId":"x","transactionDate":"1721571624104"}', True, "x", False),
    ('{"transactionId":"x","transactionDate":"2024-07-21T14:20:24Z"}', True, "x", True),
])
def test_one_object_and_its_numbers_as_sent(spark, value, well_formed, transaction_id, date_read):
    row = messages.parse_messages(records(spark, [value])).first()
    assert row["corrupt"] is not well_formed
    assert row["transactionId"] == transaction_id
    assert (row["transactionDate"] is not None) == date_read


def test_message_values_keep_every_record(spark, folder):
    recs = tables.read_table(spark, folder, "txn_messages")
    assert messages.message_values(recs).count() == recs.count()
