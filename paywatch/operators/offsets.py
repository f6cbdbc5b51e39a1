"""Consumer positions from the offset commit log, and how far each group lags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition.

    The commit with the latest commit_ts wins, even when it moved backwards; among
    commits sharing that time the greatest offset wins. Exact repeats change nothing.
    """
    latest = F.max(F.struct("commit_ts", "committed_offset")).alias("_latest")
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest)
        .select(
            "group_id", "topic", "partition",
            F.col("_latest.committed_offset").alias("committed_offset"),
            F.col("_latest.commit_ts").alias("commit_ts"),
        )
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """One more than the largest offset seen in each topic partition."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group lags behind the end of each partition of the topics it consumes.

    Every group that committed to a topic is paired with every partition of that topic
    seen on the topic; a partition the group never committed has NULL position and lag,
    since a new consumer starts at the end. Both sides are metadata-sized: one row per
    group and topic, one per topic partition.
    """
    groups = commits.select("group_id", "topic").distinct()
    ends = end_offsets(messages)
    positions = committed_offsets(commits).select("group_id", "topic", "partition", "committed_offset")
    return (
        groups.join(ends, "topic")
        .join(positions, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id", "topic", "partition", "end_offset", "committed_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def resume_points(commits: DataFrame, group: str) -> DataFrame:
    """Per topic partition, the offset `group` resumes from: its latest commit."""
    return committed_offsets(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("resume_offset")
    )


def resumed_records(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or after `group`'s resume point in their partition.

    A partition the group never committed starts at its end, so none of its stored
    records is read. The resume table holds one row per partition the group committed.
    """
    points = resume_points(commits, group)
    return messages.join(points, ["topic", "partition"], "inner").where(
        F.col("offset") >= F.col("resume_offset")
    ).select("topic", "partition", "offset", "timestamp", "value")


# The same result in plain SQL (DuckDB, over views `offset_commits` and `txn_messages`) for the tests.
COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, partition,
       arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
       max(commit_ts) AS commit_ts
FROM offset_commits
GROUP BY group_id, topic, partition
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({COMMITTED_OFFSETS_SQL}),
     ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM txn_messages GROUP BY topic, partition),
     groups AS (SELECT DISTINCT group_id, topic FROM offset_commits)
SELECT g.group_id, e.topic, e.partition, e.end_offset, p.committed_offset, e.end_offset - p.committed_offset AS lag
FROM groups g JOIN ends e ON e.topic = g.topic
LEFT JOIN pos p ON p.group_id = g.group_id AND p.topic = e.topic AND p.partition = e.partition
"""

RESUMED_RECORDS_SQL = f"""
WITH pos AS ({COMMITTED_OFFSETS_SQL})
SELECT m.topic, m.partition, m."offset", m.timestamp, m.value
FROM txn_messages m JOIN pos p ON p.topic = m.topic AND p.partition = m.partition
WHERE p.group_id = 'ledger-writer' AND m."offset" >= p.committed_offset
"""
