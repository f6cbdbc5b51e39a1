"""Alert cases and the load report against plain row-by-row versions."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from helpers import UTC, as_set, parse_value, repeat_flags, rows

from paywatch.operators import alerts, batches, messages
from paywatch.schema import TRANSACTION_SCHEMA
from paywatch.sources import tables


def cases(payments):
    """(transactionId, case_id, case_payments) of the suspicious payments, joined account by account."""
    large = [(p["transactionId"], p["fromAccountId"], p["transactionDate"]) for p in payments
             if p["amount"] is not None and p["amount"] > 1000 and p["fromAccountId"] is not None and p["transactionDate"] is not None]
    repeated = repeat_flags(large)
    flagged = [p for p in payments if p["transactionId"] in repeated or (p["amount"] is not None and p["amount"] > 10000)]
    case = {p["transactionId"]: {p["transactionId"]} for p in flagged}
    by_account = defaultdict(list)
    for p in flagged:
        for account in {p["fromAccountId"], p["toAccountId"]} - {None}:
            by_account[account].append(p["transactionId"])
    for first, *others in by_account.values():
        for other in others:
            if case[first] is not case[other]:
                case[first] |= case[other]
                for member in case[other]:
                    case[member] = case[first]
    return sorted((i, min(members), len(members)) for i, members in case.items())


def test_cases_of_the_stored_ledger(spark, folder):
    found = alerts.alert_cases(tables.ledger(spark, folder)).collect()
    assert found and sorted(map(tuple, found)) == cases(rows(f"{folder}/txn_ledger.parquet"))


def test_cases_made_by_hand(spark):
    """Made-up payments above the limit, named after the case they belong to, and others that link nothing."""
    links = [("a1", "x", "y"), ("a2", "z", "y"), ("a3", "z", "w"), ("a4", None, "w"), ("b1", "X", "Y"), ("c1", "", "q"), ("c2", "", None),
             ("d1", None, None), ("e1", None, None), ("f1", "self", "self"), ("g1", "d1", None), ("h1", "x ", None)]
    hot = [(f"k{i:03}", "busy", f"p{i}") for i in range(300)] + [("k300", "p299", "far")]
    date = dt.datetime(2026, 3, 1, tzinfo=UTC)
    data = [(i, a, b, Decimal("20000.00"), date, None) for i, a, b in links + hot] + [("n1", "y", "Y", Decimal("10.00"), date, None)]
    found = {r[0]: (r[1], r[2]) for r in alerts.alert_cases(spark.createDataFrame(data, TRANSACTION_SCHEMA)).collect()}
    sizes = Counter(i[0] for i, *_ in links + hot)
    assert found == {i: (min(j for j, *_ in links + hot if j[0] == i[0]), sizes[i[0]]) for i, *_ in links + hot}
    assert alerts.alert_cases(spark.createDataFrame([], TRANSACTION_SCHEMA)).count() == 0


def load(records):
    """Rows of the load report from (arrival, date or None)."""
    hours = defaultdict(list)
    for arrived, date in records:
        hours[arrived.replace(minute=0, second=0, microsecond=0)].append((arrived, date))
    out = []
    for hour, held in hours.items():
        delays = sorted((a - d) / dt.timedelta(microseconds=1) for a, d in held if d is not None)
        at = lambda p: delays[-(-len(delays) * p // 100) - 1] / 1e6 if delays else None
        peak = max(Counter(int(a.timestamp()) // 10 for a, _ in held).values())
        out.append({"hour": hour, "records": len(held), "peak_batch": peak, "p50_seconds": at(50), "p95_seconds": at(95),
                    "p99_seconds": at(99), "max_seconds": delays[-1] / 1e6 if delays else None})
    return out


COLUMNS = ["hour", "records", "peak_batch", "p50_seconds", "p95_seconds", "p99_seconds", "max_seconds"]


def test_load_of_the_stored_topic(spark, folder):
    found = batches.load_report(messages.parse_messages(tables.messages(spark, folder))).collect()
    given = [(r["timestamp"].replace(tzinfo=UTC), parse_value(r["value"])["transactionDate"]) for r in rows(f"{folder}/txn_messages.parquet")]
    assert as_set(found, COLUMNS) == as_set(load(given), COLUMNS)


def test_load_with_ties_early_dates_and_hours_without_dates(spark):
    start = dt.datetime(2026, 3, 1, 10, tzinfo=UTC)
    after = lambda **k: start + dt.timedelta(**k)
    given = [(after(seconds=i), after(seconds=i - 2)) for i in range(90)] + [(after(minutes=5), after(minutes=5, seconds=x, microseconds=1)) for x in range(10)]
    given += [(after(hours=1), None), (after(hours=1, seconds=10), None), (after(hours=2), after(hours=2, microseconds=1))]
    frame = spark.createDataFrame(given, "arrival_ts timestamp, transactionDate timestamp")
    found = batches.load_report(frame).collect()
    assert as_set(found, COLUMNS) == as_set(load(given), COLUMNS)
    assert batches.load_report(frame.limit(0)).count() == 0
