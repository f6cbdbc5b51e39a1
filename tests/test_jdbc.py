"""JDBC round trips through an in-memory Derby database inside the test's own JVM."""

import uuid

import golden
from helpers import FIELDS, as_set

from paywatch.operators import ledger, messages, summary
from paywatch.plans import jdbc


def derby_url():
    return f"jdbc:derby:memory:pw{uuid.uuid4().hex[:8]};create=true"


def test_ledger_and_summary_round_trip(spark):
    url = derby_url()
    parsed = messages.parse_messages(golden.records(spark))
    empty = spark.createDataFrame([], "transactionId string, fromAccountId string, toAccountId string, amount decimal(10,2), transactionDate timestamp, transactionType string")
    rows = ledger.merged_ledger(parsed, empty)
    jdbc.append(rows, url, "LEDGER", batch_size=4, max_connections=2)
    back = jdbc.read(spark, url, "LEDGER")
    assert as_set(back.collect(), list(FIELDS)) == as_set(rows.collect(), list(FIELDS))

    series = summary.summary_replay(parsed)
    jdbc.append(series, url, "TRANSACTION_SUMMARY")
    back = jdbc.read(spark, url, "TRANSACTION_SUMMARY", partition_column="id", lower_bound=1, upper_bound=5, num_partitions=2)
    assert as_set(back.collect(), ["id", "total_amount", "timestamp"]) == as_set(series.collect(), ["id", "total_amount", "timestamp"])
    assert back.where("total_amount IS NULL").count() == 1
