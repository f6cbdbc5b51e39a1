"""Following payments through the system: from API request over the topic to the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.operators.ledger import refusal_reason
from paywatch.operators.offsets import resume_points


def payment_trace(requests: DataFrame, records: DataFrame, ledger: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """How far each transaction id got, with its accepted requests and its topic records.

    `requests` holds the transactionId of every accepted request and `records` the decoded topic.
    The stage is 'stored' for an id that the ledger holds. Otherwise a record that the ledger could
    take makes it 'lost' if the consumer `group` has read past it, and 'waiting' if not. Other ids on
    the topic are 'refused', and ids that only requests have are 'unpublished'.

    The three tables are joined by one aggregate that combines before the shuffle, so an id in very
    many records costs one row per task.
    """
    zero, no = F.lit(0).cast("long"), F.lit(False)
    # A row for each partition of the topic. A group that never committed one starts at its end.
    read = records.join(F.broadcast(resume_points(commits, group)), ["topic", "partition"], "left")
    passed = F.coalesce(F.col("offset") < F.col("resume_offset"), F.lit(True))
    storable = refusal_reason().isNull()
    one = F.lit(1).cast("long")
    seen = (
        requests.select("transactionId", one.alias("requests"), zero.alias("records"), no.alias("stored"), no.alias("lost"), no.alias("waiting"))
        .union(read.select("transactionId", zero, one, no, storable & passed, storable & ~passed))
        .union(ledger.select("transactionId", zero, zero, F.lit(True), no, no))
    )
    stage = (
        F.when(F.max("stored"), F.lit("stored")).when(F.max("lost"), F.lit("lost")).when(F.max("waiting"), F.lit("waiting"))
        .when(F.sum("records") > 0, F.lit("refused")).otherwise(F.lit("unpublished"))
    )
    return seen.where("transactionId is not null").groupBy("transactionId").agg(
        stage.alias("stage"), F.sum("requests").alias("requests"), F.sum("records").alias("records"))
