"""Daily status, account statements, payment traces, the scheduler's payments and the topic archive."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import UTC, as_set, duck, parse_value, repeat_flags, request_reason, rows, sql_rows
from pyspark.sql import functions as F

from paywatch import catalog
from paywatch.operators import accounts
from paywatch.schema import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from paywatch.sources import tables
from paywatch.streaming import archive, sources

SQL = {
    "daily_status_report": (accounts.DAILY_STATUS_SQL, ["day", "status", "payments", "total_amount"]),
    "account_statement_job": (accounts.ACCOUNT_STATEMENTS_SQL, [
        "account", "position", "transactionId", "side", "counterparty", "transactionDate", "amount", "net_amount", "suspicious"]),
    "topic_archive_job": (archive.ARCHIVE_REPORT_SQL, ["topic", "partition", "day", "records", "first_offset", "last_offset", "missing"]),
}


@pytest.mark.parametrize("name", SQL)
def test_reports_equal_plain_sql(spark, folder, name):
    sql, columns = SQL[name]
    expected = sql_rows(duck(folder), sql)
    assert expected and as_set(getattr(catalog, name)(spark, folder).collect(), columns) == as_set(expected, columns)


def test_statement_made_by_hand(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 1, h, m, tzinfo=UTC)
    # Made-up payments: one to itself, equal dates, no date, no amount, no counterparty.
    data = [("t2", "a", "b", Decimal("5.00"), at(9), None), ("t1", "b", "a", Decimal("7.50"), at(9), None), ("t3", "a", "a", Decimal("1.00"), at(11), None),
            ("t4", "a", None, Decimal("-2.00"), None, None), ("t5", "c", "a", None, at(10), None), ("t0", "a", "b", Decimal("20000.00"), at(12), None)]
    found = accounts.account_statements(spark.createDataFrame(data, TRANSACTION_SCHEMA)).where("account = 'a'").orderBy("position").collect()
    assert [(r.position, r.transactionId, r.side, str(r.net_amount), r.suspicious) for r in found] == [
        (1, "t1", "received", "7.50", False), (2, "t2", "sent", "2.50", False), (3, "t5", "received", "2.50", False), (4, "t3", "received", "3.50", False),
        (5, "t3", "sent", "2.50", False), (6, "t0", "sent", "-19997.50", True), (7, "t4", "sent", "-19995.50", False)]


def test_payment_trace(spark, folder):
    stored = {r["transactionId"] for r in rows(f"{folder}/txn_ledger.parquet")}
    position = {}
    for c in sorted(rows(f"{folder}/offset_commits.parquet"), key=lambda c: (c["commit_ts"], c["committed_offset"])):
        if c["group_id"] == "ledger-writer":
            position[c["topic"], c["partition"]] = c["committed_offset"]
    asked, sent = {}, {}
    for r in rows(f"{folder}/txn_requests.parquet"):
        if request_reason(r["body"]) is None:
            asked.setdefault(parse_value(r["body"])["transactionId"], []).append(r)
    for r in rows(f"{folder}/txn_messages.parquet"):
        p = parse_value(r["value"])
        fits = all(len(p[f] or "") <= 255 for f in ("transactionId", "fromAccountId", "toAccountId", "transactionType"))
        passed = r["offset"] < position.get((r["topic"], r["partition"]), float("inf"))
        sent.setdefault(p["transactionId"], []).append((fits, passed))
    expected = []
    for i in (stored | set(asked) | set(sent)) - {None}:
        held = sent.get(i, [])
        stage = ("stored" if i in stored else "lost" if (True, True) in held else "waiting" if (True, False) in held else "refused" if held else "unpublished")
        expected.append((i, stage, len(asked.get(i, [])), len(held)))
    assert sorted(map(tuple, catalog.payment_trace_job(spark, folder).collect())) == sorted(expected)


def test_scheduler_payments(spark, folder):
    quoted = {r["request_id"] for r in catalog.recover_requests_job(spark, folder).collect()}
    first = {}
    for r in sorted(rows(f"{folder}/txn_requests.parquet"), key=lambda r: (r["received_at"], r["request_id"])):
        if r["request_id"] in quoted or request_reason(r["body"]) is None:
            p = parse_value(r["body"])
            if p["transactionDate"] is not None:  # messages hold whole milliseconds
                p["transactionDate"] = p["transactionDate"].replace(microsecond=p["transactionDate"].microsecond // 1000 * 1000)
            first.setdefault(p["transactionId"], p | {"request_id": r["request_id"]})
    first.pop(None, None)
    large = [(i, p["fromAccountId"], p["transactionDate"]) for i, p in first.items() if (p["amount"] or 0) > 1000 and p["fromAccountId"] is not None and p["transactionDate"]]
    repeated = repeat_flags(large)
    expected = [p | {"suspicious": (p["amount"] or 0) > 10000 or i in repeated} for i, p in first.items() if p["request_id"] in quoted]
    columns = ["transactionId", "request_id", "fromAccountId", "amount", "transactionDate", "suspicious"]
    assert expected and as_set(catalog.scheduler_check_job(spark, folder).collect(), columns) == as_set(expected, columns)


def test_archive_holds_every_record_once_after_a_restart(spark, scratch, folder):
    messages = tables.read_table(spark, folder, "txn_messages")
    messages.repartition(3).write.parquet(f"{scratch}/txn_messages.parquet")
    records = sources.stored_table(spark, scratch, "txn_messages", MESSAGE_SCHEMA, max_files_per_trigger=1)
    for _ in range(2):
        archive.start_archive(records, f"{scratch}/archive", f"{scratch}/ck", available_now=True).awaitTermination()
    kept = archive.archived(spark, f"{scratch}/archive")
    assert kept.drop("day").exceptAll(messages).isEmpty() and kept.count() == messages.count()
    report = archive.archive_report(kept).groupBy("topic", "partition").agg(
        F.sum(F.col("records") + F.col("missing")).alias("n"), (F.max("last_offset") - F.min("first_offset") + 1).alias("span"))
    assert report.where("n <> span").isEmpty()
