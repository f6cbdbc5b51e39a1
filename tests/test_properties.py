"""Results must not depend on how the input is partitioned."""

from helpers import as_set
from pyspark.sql import functions as F

from paywatch.operators import alerts, ledger, messages, offsets, summary
from paywatch.sources import tables
from paywatch.streaming import kafka


def test_results_do_not_depend_on_partitioning(spark, folder):
    msgs = tables.read_table(spark, folder, "txn_messages")
    led = tables.ledger(spark, folder)
    results = []
    for parts in (1, 7):
        parsed = messages.parse_messages(msgs.repartition(parts))
        results.append(
            (
                as_set(ledger.ledger_rejects(parsed, led.repartition(parts)).collect(), ["partition", "offset", "reason"]),
                as_set(summary.summary_replay(parsed).collect(), ["id", "total_amount", "timestamp"]),
                as_set(alerts.repeat_alerts(led.repartition(parts)).collect(), ["transactionId", "hits"]),
            )
        )
    assert results[0] == results[1]


def test_starting_offsets_resume_committed_partitions_and_start_others_at_the_end(spark, folder):
    points = offsets.resume_points(tables.offset_commits(spark, folder), "ledger-writer")
    committed = {r["partition"]: r["resume_offset"] for r in points.collect()}
    text = kafka.starting_offsets(points, "transactions", [0, 1, 2, 3, 99])
    import json

    got = json.loads(text)["transactions"]
    assert got["99"] == -1
    assert all(got[str(p)] == committed[p] for p in committed)
    assert points.where(F.col("resume_offset").isNull()).count() == 0
