from helpers import as_set, duck, sql_rows

from paywatch.operators import offsets
from paywatch.sources import tables


def test_committed_offsets_and_lag_match_sql(spark, folder):
    con = duck(folder)
    commits = tables.offset_commits(spark, folder)
    msgs = tables.read_table(spark, folder, "txn_messages")
    cols = ["group_id", "topic", "partition", "committed_offset", "commit_ts"]
    assert as_set(offsets.committed_offsets(commits).collect(), cols) == as_set(sql_rows(con, offsets.COMMITTED_OFFSETS_SQL), cols)
    cols = ["group_id", "topic", "partition", "end_offset", "committed_offset", "lag"]
    assert as_set(offsets.consumer_lag(commits, msgs).collect(), cols) == as_set(sql_rows(con, offsets.CONSUMER_LAG_SQL), cols)
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    got = offsets.resumed_records(msgs, commits, "ledger-writer").collect()
    assert as_set(got, cols) == as_set(sql_rows(con, offsets.RESUMED_RECORDS_SQL), cols)


def test_latest_commit_wins_even_backwards(spark):
    # Made-up commit log: the last commit moved backwards; a tie on time takes the larger offset.
    data = [
        ("g", "t", 0, 10, "2026-03-02 00:00:00"),
        ("g", "t", 0, 50, "2026-03-02 00:01:00"),
        ("g", "t", 0, 30, "2026-03-02 00:02:00"),
        ("g", "t", 1, 5, "2026-03-02 00:02:00"),
        ("g", "t", 1, 7, "2026-03-02 00:02:00"),
        ("g", "t", 1, 7, "2026-03-02 00:02:00"),
    ]
    df = spark.createDataFrame(data, "group_id string, topic string, partition int, committed_offset bigint, ts string").selectExpr(
        "*", "cast(ts as timestamp) as commit_ts", "cast(null as string) as metadata"
    )
    got = {r["partition"]: r["committed_offset"] for r in offsets.committed_offsets(df).collect()}
    assert got == {0: 30, 1: 7}
