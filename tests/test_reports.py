"""Per-record and per-batch reports over the topic, checked row by row against plain Python."""

import datetime as dt
from decimal import Decimal

from helpers import UTC, as_set, ledger_outcomes, parse_value, request_reason, rows

from paywatch import catalog
from paywatch.operators import ledger

MINUTE = dt.timedelta(seconds=60)
LIMIT = Decimal("10000.00")


def window_end(ts):
    us = int(ts.timestamp() * 1_000_000)
    return dt.datetime.fromtimestamp((us - us % 10_000_000 + 10_000_000) / 1e6, UTC)


def decoded(folder):
    out = []
    for r in rows(f"{folder}/txn_messages.parquet"):
        arrival = r["timestamp"].astimezone(UTC)
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "arrival_ts": arrival} | parse_value(r["value"]))
    return out


def test_topic_reports_match_row_by_row(spark, folder):
    recs = decoded(folder)
    alert = [r for r in recs if r["amount"] is not None and r["amount"] > LIMIT]
    cols = ["topic", "partition", "offset"]
    assert as_set(catalog.high_value_alerts(spark, folder).collect(), cols) == as_set(alert, cols)
    labels = [r | {"label": "suspicious" if r in alert else "normal"} for r in recs]
    assert as_set(catalog.transaction_labels(spark, folder).collect(), cols + ["label"]) == as_set(labels, cols + ["label"])

    late = [r | {"lag_seconds": (r["arrival_ts"] - r["transactionDate"]).total_seconds()} for r in recs
            if r["transactionDate"] is not None and r["transactionDate"] <= window_end(r["arrival_ts"]) - MINUTE]
    assert as_set(catalog.late_rows(spark, folder).collect(), cols + ["lag_seconds"]) == as_set(late, cols + ["lag_seconds"])
    ahead = [r | {"ahead_seconds": (r["transactionDate"] - r["arrival_ts"]).total_seconds()} for r in recs
             if r["transactionDate"] is not None and r["transactionDate"] > r["arrival_ts"] + dt.timedelta(seconds=1)]
    assert as_set(catalog.future_dated_rows(spark, folder).collect(), cols + ["ahead_seconds"]) == as_set(ahead, cols + ["ahead_seconds"])

    as_of = max(r["arrival_ts"] for r in recs)
    recent = [r for r in recs if r["transactionDate"] is not None and r["transactionDate"] > as_of - MINUTE]
    assert as_set(catalog.recent_rows(spark, folder).collect(), cols) == as_set(recent, cols)
    total = catalog.recent_total(spark, folder).collect()
    amounts = [r["amount"] for r in recent if r["amount"] is not None]
    assert len(total) == 1 and total[0]["total_amount"] == (sum(amounts) if amounts else None)


def test_batch_reports_match_row_by_row(spark, folder):
    recs = decoded(folder)
    stored = [r["transactionId"] for r in rows(f"{folder}/txn_ledger.parquet")]
    reasons = ledger_outcomes(recs, stored)
    report = {}
    for r in recs:
        end = window_end(r["arrival_ts"])
        b = report.setdefault(end, {"window_end": end, "records": 0, "corrupt": 0, "rejected": 0, "alerts": 0, "late": 0, "total_amount": None})
        b["records"] += 1
        b["corrupt"] += r["corrupt"]
        b["rejected"] += reasons[(r["topic"], r["partition"], r["offset"])] is not None
        b["alerts"] += r["amount"] is not None and r["amount"] > LIMIT
        if r["transactionDate"] is not None:
            if r["transactionDate"] <= end - MINUTE:
                b["late"] += 1
            elif r["amount"] is not None:
                b["total_amount"] = (b["total_amount"] or Decimal(0)) + r["amount"]
    expected = [b | {"accepted": b["records"] - b["rejected"]} for b in report.values()]
    cols = ["window_end", "records", "corrupt", "accepted", "rejected", "alerts", "late", "total_amount"]
    assert as_set(catalog.batch_report(spark, folder).collect(), cols) == as_set(expected, cols)
    per_batch = catalog.alerts_per_batch(spark, folder).collect()
    assert as_set(per_batch, ["window_end", "records", "alerts"]) == as_set(expected, ["window_end", "records", "alerts"])


def test_validation_report_matches_row_by_row(spark, folder):
    counts = {}
    for r in rows(f"{folder}/txn_requests.parquet"):
        t = r["received_at"].astimezone(UTC)
        hour = t.replace(minute=0, second=0, microsecond=0)
        key = (hour, request_reason(r["body"]) or "accepted")
        counts[key] = counts.get(key, 0) + 1
    expected = [{"hour": h, "outcome": o, "requests": n} for (h, o), n in counts.items()]
    got = catalog.validation_report(spark, folder).collect()
    assert as_set(got, ["hour", "outcome", "requests"]) == as_set(expected, ["hour", "outcome", "requests"])
    assert sum(r["requests"] for r in got) == sum(counts.values())


def test_reports_on_ledger_outcomes_decode_the_topic_once(spark, folder, monkeypatch, capsys):
    plans, decide = [], ledger.ledger_outcomes

    def watched(*args):
        outcomes = decide(*args)
        capsys.readouterr()
        outcomes.explain()
        plans.append(capsys.readouterr().out)
        return outcomes

    monkeypatch.setattr(ledger, "ledger_outcomes", watched)
    for report in (catalog.summary_replay_deduped, catalog.batch_report, catalog.ledger_rejects):
        report(spark, folder)
    # Each decides on stored rows, which it reads twice, and not on messages still to be decoded.
    assert [("Scan parquet" in p, "from_json" in p) for p in plans] == [(True, False)] * 3
