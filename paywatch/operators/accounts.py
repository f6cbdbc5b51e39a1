"""Reports on stored payments that put suspicious ones in context: per day, per account, per source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.timecols import bucket_start, day_of
from paywatch.operators.alerts import ALERT_FEED_SQL, alert_feed, amount_limit, repeat_candidates, repeat_hits
from paywatch.operators.ledger import earliest_per_id
from paywatch.schema import HIGH_VALUE_THRESHOLD


def with_suspicion(ledger: DataFrame) -> DataFrame:
    """Ledger rows with `suspicious`: whether either rule lists the payment."""
    flagged = alert_feed(ledger).select("transactionId").distinct().withColumn("_flag", F.lit(True))
    return ledger.join(flagged, "transactionId", "left").withColumn("suspicious", F.coalesce("_flag", F.lit(False))).drop("_flag")


def daily_status_report(ledger: DataFrame) -> DataFrame:
    """Per UTC day, the number and exact total of the suspicious and of the normal payments.

    Payments without a date are reported under a NULL day. The rules see the whole ledger, so a
    payment just before midnight still counts for one just after it.
    """
    status = F.when(F.col("suspicious"), F.lit("suspicious")).otherwise(F.lit("normal"))
    day = F.date_from_unix_date(day_of("transactionDate").cast("int"))
    return with_suspicion(ledger).groupBy(day.alias("day"), status.alias("status")).agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def account_statements(ledger: DataFrame) -> DataFrame:
    """Every account's payments in date order, with the net amount received up to each.

    A payment stands in the statements of its sender and of its receiver. Undated payments come
    last, and equal dates are ordered by transactionId, then received before sent. Positions
    and sums are added up per account and hour first, so the payments of a busy account are put
    in order by many tasks.
    """
    payments = with_suspicion(ledger).select("transactionId", "fromAccountId", "toAccountId", "amount", "transactionDate", "suspicious")
    sides = F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(own).alias("account"), F.col(other).alias("counterparty"), (F.coalesce("amount", F.lit(0)) * sign).alias("_change"))
        for side, own, other, sign in (("received", "toAccountId", "fromAccountId", 1), ("sent", "fromAccountId", "toAccountId", -1))]))
    rows = payments.select("*", sides).where("account is not null").withColumn(
        "_hour", F.struct(F.col("transactionDate").isNull().alias("undated"), bucket_start("transactionDate", 3600).alias("start")))
    per_hour = rows.groupBy("account", "_hour").agg(F.count("*").alias("_n"), F.sum("_change").alias("_sum"))
    earlier = Window.partitionBy("account").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = per_hour.select("account", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_net"))
    within = Window.partitionBy("account", "_hour").orderBy("transactionDate", "transactionId", "side")
    up_to = within.rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, ["account", "_hour"]).select(
        "account", (F.col("_before") + F.row_number().over(within)).alias("position"), "transactionId", "side", "counterparty", "transactionDate", "amount",
        (F.col("_net") + F.sum("_change").over(up_to)).cast("decimal(20,2)").alias("net_amount"), "suspicious")


def scheduler_check(payments: DataFrame) -> DataFrame:
    """Which of the scheduler's test payments the rules report as suspicious.

    `payments` has the parsed fields, request_id, received_at and `scheduled`, true for those of
    the scheduler. Each id counts once, by the payment received first, and the repeated-payment
    rule sees the payments of all clients.
    """
    fields = ("fromAccountId", "amount", "transactionDate", "scheduled")
    counted = earliest_per_id(payments, ("received_at", "request_id"), ("received_at", "request_id", *fields)).checkpoint()
    repeated = repeat_hits(repeat_candidates(counted)).select("transactionId", F.lit(True).alias("_repeated"))
    return counted.where("scheduled").join(repeated, "transactionId", "left").select(
        "transactionId", "request_id", "fromAccountId", "amount", "transactionDate",
        (F.coalesce(F.col("amount") > amount_limit(HIGH_VALUE_THRESHOLD), F.lit(False)) | F.col("_repeated").isNotNull()).alias("suspicious"))


# The same results in plain SQL (DuckDB, over a view `txn_ledger`) for the tests.
DAILY_STATUS_SQL = f"""
WITH flagged AS (SELECT DISTINCT transactionId FROM ({ALERT_FEED_SQL}))
SELECT CAST(transactionDate AS DATE) AS day, CASE WHEN f.transactionId IS NULL THEN 'normal' ELSE 'suspicious' END AS status,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM txn_ledger l LEFT JOIN flagged f USING (transactionId) GROUP BY ALL
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH flagged AS (SELECT DISTINCT transactionId FROM ({ALERT_FEED_SQL})),
     sides AS (
       SELECT toAccountId AS account, 'received' AS side, fromAccountId AS counterparty, coalesce(amount, 0) AS change, * FROM txn_ledger
       UNION ALL
       SELECT fromAccountId, 'sent', toAccountId, -coalesce(amount, 0), * FROM txn_ledger)
SELECT account, row_number() OVER w AS position, transactionId, side, counterparty, transactionDate, amount,
       CAST(sum(change) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS net_amount,
       transactionId IN (SELECT transactionId FROM flagged) AS suspicious
FROM sides WHERE account IS NOT NULL
WINDOW w AS (PARTITION BY account ORDER BY transactionDate NULLS LAST, transactionId, side)
"""
