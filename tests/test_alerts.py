from decimal import Decimal

import golden
from helpers import as_set, duck, parse_value, repeat_flags, rows, sql_rows
from pyspark.sql import functions as F

from paywatch.operators import alerts, ledger, messages
from paywatch.sources import tables


def test_golden_stream_alerts(spark):
    parsed = messages.parse_messages(golden.records(spark))
    high = sorted(r["offset"] for r in alerts.high_value_alerts(parsed).collect())
    assert high == [1, 6, 10]
    labels = {r["offset"]: r["label"] for r in alerts.transaction_labels(parsed).collect()}
    assert [o for o, lab in labels.items() if lab == "suspicious"] == [1, 6, 10] or sorted(o for o, lab in labels.items() if lab == "suspicious") == [1, 6, 10]
    stored = ledger.merged_ledger(parsed, spark.createDataFrame([], "transactionId string, fromAccountId string, toAccountId string, amount decimal(10,2), transactionDate timestamp, transactionType string"))
    assert [r["transactionId"] for r in alerts.repeat_alerts(stored).collect()] == ["txn_1002"]


def test_equal_dates_flag_each_other_and_the_boundary_does_not(spark):
    t0 = golden.t("10:00:00")
    made_up = [
        ("a", "s1", Decimal("1500.00"), t0),
        ("b", "s1", Decimal("1500.00"), t0),
        ("c", "s2", Decimal("1500.00"), t0),
        ("d", "s2", Decimal("1500.00"), golden.t("10:01:00")),
        ("e", "S2", Decimal("1500.00"), golden.t("10:00:30")),
        ("f", "s3", Decimal("1000.00"), t0),
        ("g", "s3", Decimal("1000.01"), golden.t("10:00:59", 999999)),
    ]
    df = spark.createDataFrame(
        [(i, a, "x", amt, d, "Transfer") for i, a, amt, d in made_up],
        "transactionId string, fromAccountId string, toAccountId string, amount decimal(10,2), transactionDate timestamp, transactionType string",
    )
    got = {r["transactionId"]: r["hits"] for r in alerts.repeat_alerts(df).collect()}
    assert got == {"a": 2, "b": 2}


def test_repeat_rules_match_sql(spark, folder):
    con = duck(folder)
    led = tables.ledger(spark, folder)
    for fn, sql, cols in [
        (alerts.repeat_alerts, alerts.REPEAT_ALERTS_SQL, ["transactionId", "hits", "amount"]),
        (alerts.alert_feed, alerts.ALERT_FEED_SQL, ["transactionId", "rule", "amount", "transactionDate"]),
        (alerts.repeat_accounts, alerts.REPEAT_ACCOUNTS_SQL, ["fromAccountId", "flagged", "first_flagged", "last_flagged", "total_flagged"]),
    ]:
        expected = sql_rows(con, sql)
        assert as_set(fn(led).collect(), cols) == as_set(expected, cols)


def test_repeat_rule_over_a_hot_sender_matches_brute_force(spark, folder):
    # Shift every ledger payment onto one sender to make a hot key.
    led = tables.ledger(spark, folder).withColumn("fromAccountId", F.when(F.col("fromAccountId").isNotNull(), F.lit("HOT")))
    got = {r["transactionId"]: r["hits"] for r in alerts.repeat_alerts(led).collect()}
    cands = [
        (r["transactionId"], "HOT", r["transactionDate"])
        for r in rows(f"{folder}/txn_ledger.parquet")
        if r["amount"] is not None and r["amount"] > 1000 and r["fromAccountId"] is not None and r["transactionDate"] is not None
    ]
    assert got == repeat_flags(cands)


def test_repeat_alerts_topic_counts_first_arrivals_only(spark, folder):
    first = {}
    recs = rows(f"{folder}/txn_messages.parquet")
    for r in sorted(recs, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        p = parse_value(r["value"])
        if p["transactionId"] is not None:
            first.setdefault(p["transactionId"], p)
    cands = [
        (k, p["fromAccountId"], p["transactionDate"])
        for k, p in first.items()
        if p["amount"] is not None and p["amount"] > 1000 and p["fromAccountId"] is not None and p["transactionDate"] is not None
    ]
    expected = repeat_flags(cands)
    parsed = messages.parse_messages(tables.messages(spark, folder))
    got = {r["transactionId"]: r["hits"] for r in alerts.repeat_alerts_topic(ledger.first_write_wins(parsed)).collect()}
    assert got == expected
