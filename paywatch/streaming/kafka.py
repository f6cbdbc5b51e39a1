"""Publishing to and resuming from the Kafka topic.

Both need the Kafka connector on the classpath. Publishing is at least once, like the
producer: messages go out without a key and without waiting for the broker.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, bootstrap_servers: str, topic: str = "transactions", **options: str) -> None:
    """Append `messages` (columns key and value, key usually NULL) to `topic`."""
    writer = messages.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def starting_offsets(resume_points: DataFrame, topic: str, partitions: list[int]) -> str:
    """The Kafka `startingOffsets` option resuming from committed positions.

    `resume_points` is `offsets.resume_points` (one row per committed partition, so the
    collect is bounded by the topic's partition count). A partition never committed
    starts at the end (-1), as a new consumer does.
    """
    committed = {
        r["partition"]: r["resume_offset"]
        for r in resume_points.where(F.col("topic") == topic).select("partition", "resume_offset").collect()
    }
    return json.dumps({topic: {str(p): int(committed.get(p, -1)) for p in partitions}})
