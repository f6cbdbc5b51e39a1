"""Results must not depend on the session time zone: buckets and dates are UTC instants."""

from helpers import as_set

from paywatch.operators import batches, messages, requests, summary
from paywatch.sources import tables


def _results(spark, folder):
    parsed = messages.parse_messages(tables.messages(spark, folder))
    return (
        as_set(parsed.select("offset", "partition", "transactionDate").collect(), ["offset", "partition", "transactionDate"]),
        as_set(summary.summary_replay(parsed).collect(), ["id", "total_amount", "timestamp"]),
        as_set(summary.sliding_minute_totals(parsed).collect(), ["window_end", "records", "total_amount"]),
        as_set(batches.late_rows(parsed).collect(), ["offset", "partition", "lag_seconds"]),
        as_set(requests.validation_report(tables.requests(spark, folder)).collect(), ["hour", "outcome", "requests"]),
    )


def test_session_time_zone_changes_nothing(spark, folder):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _results(spark, folder)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _results(spark, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
