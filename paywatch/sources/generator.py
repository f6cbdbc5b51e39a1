"""Load generation: a steady stream of identical payments, for load and rule tests.

Each payment repeats the same transfer (by default 1500.00 from `account_1` to
`account_2`, type `Transfer`) every `step_seconds`, with ids `txn_<n>` counting up
from `first_id`. Above 1000 and less than a minute apart, every payment after the
first trips the repeated-payment rule. Rows come from `spark.range`, so any number of
them is generated in parallel. This is not a query over stored data; it feeds tests
and load runs of the API and consumer.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions import jsoncols
from paywatch.schema import AMOUNT_TYPE


def generate_transactions(
    spark: SparkSession,
    n: int,
    start: dt.datetime,
    step_seconds: int = 20,
    first_id: int = 1001,
    from_account: str = "account_1",
    to_account: str = "account_2",
    amount: Decimal = Decimal("1500.00"),
    transaction_type: str = "Transfer",
) -> DataFrame:
    """`n` payments starting at `start`, one every `step_seconds`, with their request `body`.

    The body carries the date as ISO text with microseconds and its zone offset, so it
    names the same instant in any session time zone.
    """
    start_us = int(start.timestamp() * 1_000_000)
    rows = spark.range(n).select(
        F.concat(F.lit("txn_"), (F.col("id") + first_id).cast("string")).alias("transactionId"),
        F.lit(from_account).alias("fromAccountId"),
        F.lit(to_account).alias("toAccountId"),
        F.lit(amount).cast(AMOUNT_TYPE).alias("amount"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * (step_seconds * 1_000_000)).alias("transactionDate"),
        F.lit(transaction_type).alias("transactionType"),
    )
    iso = F.date_format("transactionDate", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    body = F.to_json(
        F.struct("transactionId", "fromAccountId", "toAccountId", "amount", iso.alias("transactionDate"), "transactionType")
    )
    return rows.withColumn("body", body).withColumn("message", jsoncols.encode_transaction())
