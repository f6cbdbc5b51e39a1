"""Suspicious-payment rules: single high-value payments and repeated payments.

The repeated-payment rule flags a payment above a threshold when at least two such
payments of the same sender, itself included, are dated within the last `within`
seconds (t - within, t]. It is a range count per sender. A plain window partitioned by
sender would send a hot sender's whole history to one task, so the count runs per
(sender, time bucket of `within` seconds): each candidate also visits the next bucket
as a partner, which is the only other bucket its range can reach. Every task then
holds at most two buckets of one sender.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.timecols import MICROS
from paywatch.operators.components import connected_components
from paywatch.schema import HIGH_VALUE_THRESHOLD, REPEAT_THRESHOLD, REPEAT_WITHIN_SECONDS


def amount_limit(value) -> F.Column:
    """A threshold as a DECIMAL literal, so comparisons with amounts stay exact."""
    return F.lit(Decimal(str(value))).cast("decimal(38,2)")


def high_value_alerts(parsed: DataFrame, threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Records whose amount is strictly above `threshold`, whatever their date, type or id.

    NULL amounts never alert, so an amount too large for DECIMAL(10,2) raises none.
    """
    return parsed.where(F.col("amount") > amount_limit(threshold)).select(
        "topic", "partition", "offset", "transactionId", "fromAccountId", "toAccountId",
        "amount", "transactionDate", "transactionType",
    )


def transaction_labels(parsed: DataFrame, threshold=HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Every record labelled 'suspicious' (amount above `threshold`) or 'normal'."""
    label = F.when(F.col("amount") > amount_limit(threshold), F.lit("suspicious")).otherwise(F.lit("normal"))
    return parsed.select("topic", "partition", "offset", "transactionId", "amount", label.alias("label"))


def repeat_candidates(rows: DataFrame, threshold=REPEAT_THRESHOLD) -> DataFrame:
    """Rows the repeated-payment rule considers: amount above `threshold`, sender and date set."""
    return rows.where(
        (F.col("amount") > amount_limit(threshold))
        & F.col("fromAccountId").isNotNull()
        & F.col("transactionDate").isNotNull()
    )


def repeat_hits(candidates: DataFrame, within_seconds: int = REPEAT_WITHIN_SECONDS) -> DataFrame:
    """Add `hits`: candidates of the same sender dated in (t - within, t], itself included.

    Keeps only rows with at least two hits. Senders compare exactly. Payments are first
    counted per sender and exact time, so a sender with very many payments at one time is
    one row in the range count.
    """
    width = within_seconds * MICROS
    key = ["fromAccountId", "transactionDate"]
    us = F.unix_micros("transactionDate")
    bucket = F.floor(us / F.lit(width)).cast("long")
    visits = candidates.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).select(
        "*",
        F.inline(
            F.array(
                F.struct(bucket.alias("_bucket"), F.lit(True).alias("_own")),
                F.struct((bucket + 1).alias("_bucket"), F.lit(False).alias("_own")),
            )
        ),
    )
    in_range = Window.partitionBy("fromAccountId", "_bucket").orderBy(us).rangeBetween(-(width - 1), 0)
    hits = visits.withColumn("hits", F.sum("_n").over(in_range)).where(F.col("_own") & (F.col("hits") >= 2)).select(*key, "hits")
    return candidates.join(hits, key)


def repeat_alerts(ledger: DataFrame, threshold=REPEAT_THRESHOLD, within_seconds=REPEAT_WITHIN_SECONDS) -> DataFrame:
    """Stored ledger payments flagged by the repeated-payment rule, with their `hits`."""
    cols = ["transactionId", "fromAccountId", "toAccountId", "amount", "transactionDate", "transactionType"]
    return repeat_hits(repeat_candidates(ledger.select(*cols), threshold), within_seconds).select(*cols, "hits")


def repeat_alerts_topic(first_arrivals: DataFrame, threshold=REPEAT_THRESHOLD, within_seconds=REPEAT_WITHIN_SECONDS) -> DataFrame:
    """The repeated-payment rule over the topic, each id counted once by its first arrival.

    `first_arrivals` is the output of `ledger.first_write_wins`.
    """
    cols = ["transactionId", "fromAccountId", "amount", "transactionDate"]
    return repeat_hits(repeat_candidates(first_arrivals.select(*cols), threshold), within_seconds).select(*cols, "hits")


def alert_feed(ledger: DataFrame) -> DataFrame:
    """Both rules over the stored ledger in one feed, naming the rule that fired.

    A row flagged by both rules appears twice, once per rule.
    """
    cols = ["transactionId", "fromAccountId", "amount", "transactionDate"]
    high = ledger.where(F.col("amount") > amount_limit(HIGH_VALUE_THRESHOLD)).select(
        "transactionId", F.lit("high_value").alias("rule"), *cols[1:]
    )
    repeat = repeat_alerts(ledger).select("transactionId", F.lit("repeat").alias("rule"), *cols[1:])
    return high.unionByName(repeat)


def repeat_accounts(ledger: DataFrame) -> DataFrame:
    """Per sender, the ledger payments the repeated-payment rule flags.

    The aggregate combines map-side, so a hot sender costs one partial row per task.
    """
    return (
        repeat_alerts(ledger)
        .groupBy("fromAccountId")
        .agg(
            F.count(F.lit(1)).alias("flagged"),
            F.min("transactionDate").alias("first_flagged"),
            F.max("transactionDate").alias("last_flagged"),
            F.sum("amount").cast("decimal(20,2)").alias("total_flagged"),
        )
    )


def alert_cases(ledger: DataFrame) -> DataFrame:
    """Suspicious ledger payments grouped into cases, so that linked payments are reviewed once.

    Two payments that share an account, as sender or receiver, are in the same case, and so
    are all that a chain of such payments links. A payment without any account is a case of
    its own. case_id is the smallest transactionId of the case.

    The graph has accounts as nodes and payments as links between two of them, so an account
    in very many payments costs one link for each account it deals with, and payments are
    never paired with each other.
    """
    flagged = alert_feed(ledger).select("transactionId").distinct()
    payments = ledger.select("transactionId", "fromAccountId", "toAccountId").join(flagged, "transactionId", "left_semi").checkpoint()
    links = payments.where("fromAccountId <> toAccountId").select(F.col("fromAccountId").alias("a"), F.col("toAccountId").alias("b"))
    groups = connected_components(links).withColumnsRenamed({"node": "account", "component": "linked"})
    placed = payments.select("transactionId", F.coalesce("fromAccountId", "toAccountId").alias("account")).join(groups, "account", "left").select(
        "transactionId",
        # Marked, so that an account and a payment of the same name are different cases.
        F.coalesce(F.concat(F.lit("a"), F.coalesce("linked", "account")), F.concat(F.lit("p"), F.col("transactionId"))).alias("_case"))
    cases = placed.groupBy("_case").agg(F.min("transactionId").alias("case_id"), F.count("*").alias("case_payments"))
    return placed.join(cases, "_case").select("transactionId", "case_id", "case_payments")


# The same result in plain SQL (DuckDB, over a view `txn_ledger`) for the tests: the same rules written
# as correlated subqueries, the plain statement of what the Spark plans compute.
REPEAT_ALERTS_SQL = """
WITH c AS (
  SELECT * FROM txn_ledger
  WHERE amount > 1000.00 AND fromAccountId IS NOT NULL AND transactionDate IS NOT NULL
)
SELECT a.transactionId, a.fromAccountId, a.toAccountId, a.amount, a.transactionDate, a.transactionType,
       (SELECT count(*) FROM c b
         WHERE b.fromAccountId = a.fromAccountId
           AND b.transactionDate > a.transactionDate - INTERVAL 60 SECOND
           AND b.transactionDate <= a.transactionDate) AS hits
FROM c a
WHERE (SELECT count(*) FROM c b
        WHERE b.fromAccountId = a.fromAccountId
          AND b.transactionDate > a.transactionDate - INTERVAL 60 SECOND
          AND b.transactionDate <= a.transactionDate) >= 2
"""

ALERT_FEED_SQL = f"""
SELECT transactionId, 'high_value' AS rule, fromAccountId, amount, transactionDate
FROM txn_ledger WHERE amount > 10000.00
UNION ALL
SELECT transactionId, 'repeat' AS rule, fromAccountId, amount, transactionDate
FROM ({REPEAT_ALERTS_SQL}) r
"""

REPEAT_ACCOUNTS_SQL = f"""
SELECT fromAccountId, count(*) AS flagged, min(transactionDate) AS first_flagged,
       max(transactionDate) AS last_flagged, CAST(sum(amount) AS DECIMAL(20,2)) AS total_flagged
FROM ({REPEAT_ALERTS_SQL}) r
GROUP BY fromAccountId
"""
