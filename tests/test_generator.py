import datetime as dt

from helpers import UTC
from pyspark.sql import functions as F

from paywatch.operators import alerts, messages, requests
from paywatch.schema import MESSAGE_SCHEMA, REQUEST_SCHEMA
from paywatch.sources.generator import generate_transactions


def test_generated_load_validates_and_trips_the_repeat_rule(spark):
    start = dt.datetime(2024, 7, 21, 14, 0, tzinfo=UTC)
    load = generate_transactions(spark, 50, start)
    assert [r["transactionId"] for r in load.orderBy("transactionDate").limit(2).collect()] == ["txn_1001", "txn_1002"]

    bodies = load.select(
        F.monotonically_increasing_id().alias("request_id"), F.col("transactionDate").alias("received_at"),
        F.lit(None).cast("string").alias("client_addr"), F.lit("application/json").alias("content_type"), F.col("body"),
    )
    assert requests.validate_requests(spark.createDataFrame(bodies.rdd, REQUEST_SCHEMA)).where("accepted").count() == 50

    records = load.select(
        F.lit(None).cast("string").alias("key"), F.col("message").alias("value"), F.lit("transactions").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.col("transactionDate").alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    parsed = messages.parse_messages(spark.createDataFrame(records.rdd, MESSAGE_SCHEMA))
    from paywatch.operators import ledger

    flagged = alerts.repeat_alerts_topic(ledger.first_write_wins(parsed))
    assert flagged.count() == 49
    assert {r["hits"] for r in flagged.collect()} == {2, 3}


def test_body_dates_name_the_same_instant_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        start = dt.datetime(2024, 7, 21, 14, 0, tzinfo=UTC)
        body = generate_transactions(spark, 1, start).first()["body"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert '"transactionDate":"2024-07-21T10:00:00.000000-04:00"' in body
