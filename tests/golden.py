"""A small stream whose results are known by hand; all times 2024-07-21 UTC.

Made-up payments for the tests. Rows with the same `as_of` form one micro-batch and
arrive one second before it.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from paywatch.schema import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def t(hms, micro=0):
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2024, 7, 21, h, m, s, micro, tzinfo=UTC)


# ingest_seq, as_of, transactionId, fromAccountId, amount, transactionDate
STREAM = [
    (1, "14:20:30", "1234567899", "acc1", "10001.00", t("14:20:24", 104119)),
    (2, "14:20:30", "txn_1001", "account_1", "1500.00", t("14:20:20")),
    (3, "14:20:30", "1", "acc1", "100.00", t("14:20:25")),
    (4, "14:20:30", "edge", "acc3", "10000.00", t("14:19:30")),
    (5, "14:20:50", "txn_1002", "account_1", "1500.00", t("14:20:40")),
    (6, "14:20:50", "1234567899", "acc1", "20000.00", t("14:20:45")),
    (7, "14:20:50", None, "acc4", "50.00", t("14:20:46")),
    (8, "14:20:50", "future", "acc5", "-25.00", t("15:00:00")),
    (9, "14:20:50", "no_amount", "acc5", None, t("14:20:47")),
    (10, "14:21:00", "stale", "acc6", "12000.00", t("14:00:00")),
    (11, "14:21:00", "no_date", "acc6", "5.00", None),
    (12, "14:21:50", "txn_1003", "account_1", "1500.00", t("14:21:40")),
    (13, "14:21:50", "at_limit", "account_1", "1000.00", t("14:21:45")),
]

EXPECTED_HISTORY = [
    (4, Decimal("2500.00"), t("14:21:50")),
    (3, None, t("14:21:00")),
    (2, Decimal("21525.00"), t("14:20:50")),
    (1, Decimal("11601.00"), t("14:20:30")),
]


def message(tid, acct, amount, date):
    body = {
        "transactionId": tid,
        "fromAccountId": acct,
        "toAccountId": "acc2",
        "amount": None if amount is None else float(amount),
        "transactionDate": None if date is None else date.strftime("%Y-%m-%dT%H:%M:%S.%f"),
        "transactionType": "Transfer",
    }
    return json.dumps(body)


def records(spark):
    data = [
        (None, message(tid, acct, amount, date), "transactions", 0, seq, t(as_of) - dt.timedelta(seconds=1), 1)
        for seq, as_of, tid, acct, amount, date in STREAM
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def as_of_column():
    """The batch's processing time: one second after its records arrived."""
    return F.timestamp_micros(F.unix_micros("timestamp") + F.lit(1_000_000))
