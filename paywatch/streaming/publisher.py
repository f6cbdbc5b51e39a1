"""The API side as a stream: validate requests as they arrive and publish accepted ones.

Each micro-batch writes its messages (no key, six-field JSON value) to the `topic`
table and its refused requests with their reason to `request_refusals`, each in the
batch's own partition, so a retried batch rewrites identical rows and a restart from
the checkpoint neither loses nor repeats a message. With Kafka as the topic, the batch
function would publish with `write.format("kafka")` instead, at least once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.operators import requests as request_ops
from paywatch.plans import store


def publish_batch(batch: DataFrame, epoch, target: str) -> None:
    if batch.isEmpty():
        return
    bid = str(epoch)
    checked = request_ops.checked_requests(batch).persist()
    try:
        messages = request_ops.encoded_messages(checked).orderBy("received_at", "request_id")
        store.write_batch(messages, f"{target}/topic", bid)
        refused = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")
        store.write_batch(refused, f"{target}/request_refusals", bid)
    finally:
        checked.unpersist()


def start_publisher(requests: DataFrame, target: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 10):
    writer = requests.writeStream.foreachBatch(lambda df, eid: publish_batch(df, eid, target)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def published(spark: SparkSession, target: str) -> DataFrame:
    """Every message published so far: request_id, key, value."""
    table = store.read_batches(spark, f"{target}/topic")
    if table is None:
        return spark.createDataFrame([], "request_id bigint, key string, value string")
    return table.select("request_id", "key", "value")
