"""Ledger rules: an insert-only table keyed by transaction id, first write winning.

A record is refused, checks in this order, when its id is NULL (`null_id`), when one of
its four strings exceeds 255 characters (`too_long`), or when its id is already in the
stored ledger or claimed by an earlier accepted record (`duplicate_id`). A refused
record claims nothing. Since the first two checks do not depend on order, the accepted
record of an id is simply its earliest-arriving record among those that pass them,
provided the stored ledger does not hold the id.

The earliest record per id is found with `min(struct(arrival order, fields))`, an
aggregate Spark combines map-side: an id repeated a million times costs one partial
row per task, never a group in one task. Per-record outcomes join back on the full
record key (id, timestamp, partition, offset), which spreads a hot id over all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.schema import LEDGER_MAX_CHARS, LEDGER_STRING_FIELDS, TRANSACTION_FIELDS, VALID_TYPES

ARRIVAL_ORDER = ("arrival_ts", "partition", "offset")
OTHER_FIELDS = tuple(f for f in TRANSACTION_FIELDS if f != "transactionId")


def refusal_reason(id_col: str = "transactionId") -> F.Column:
    """`null_id` or `too_long` for a record the ledger refuses whatever came before, else NULL."""
    too_long = None
    for f in LEDGER_STRING_FIELDS:
        cond = F.coalesce(F.length(f) > LEDGER_MAX_CHARS, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    return F.when(F.col(id_col).isNull(), F.lit("null_id")).when(too_long, F.lit("too_long"))


def earliest_per_id(rows: DataFrame, order: tuple, carry: tuple) -> DataFrame:
    """One row per non-NULL transactionId: the `carry` columns of its first row by `order`."""
    first = F.min(F.struct(*order, *[c for c in carry if c not in order])).alias("_first")
    return (
        rows.where(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(first)
        .select("transactionId", *[F.col("_first").getField(c).alias(c) for c in carry])
    )


def first_write_wins(parsed: DataFrame) -> DataFrame:
    """The earliest-arriving record of each transaction id on the topic, whatever its content."""
    carry = ("topic", "partition", "offset", "arrival_ts") + OTHER_FIELDS
    return earliest_per_id(parsed, ARRIVAL_ORDER, carry)


def stored_ids_among(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The stored transaction ids that also occur in `records`.

    Spark measures the records' distinct ids while it runs: few of them, as in a
    micro-batch, are broadcast to the stored table, many are joined by a shuffle.
    """
    ids = records.where(F.col("transactionId").isNotNull()).select("transactionId").distinct()
    return stored.select("transactionId").join(ids, "transactionId", "left_semi")


def ledger_new_rows(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records whose id the stored ledger does not hold yet; repeats on the topic all stay."""
    return parsed.where(F.col("transactionId").isNotNull()).join(
        ledger.select("transactionId"), "transactionId", "left_anti"
    ).select("topic", "partition", "offset", *TRANSACTION_FIELDS)


def accepted_records(
    parsed: DataFrame, ledger: DataFrame, order: tuple = ARRIVAL_ORDER, carry: tuple = (), fields: tuple = OTHER_FIELDS
) -> DataFrame:
    """The records the ledger accepts: one per id, its first eligible arrival, id not stored.

    Returns transactionId, the arrival-order columns, `fields` (the other five) and `carry`.
    """
    keep = tuple(order) + tuple(c for c in carry if c not in order) + fields
    eligible = parsed.where(refusal_reason().isNull())
    first = earliest_per_id(eligible, tuple(order), keep)
    return first.join(ledger.select("transactionId"), "transactionId", "left_anti")


def ledger_outcomes(parsed: DataFrame, ledger: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Every record with `reason`: NULL when accepted, else null_id, too_long or duplicate_id.

    `accepted` may pass in `accepted_records(parsed, ledger)` when the caller already
    has it. Tables written from the decision should take their rows from `accepted`,
    which holds one row per id by construction. `parsed` is read twice, so give it stored
    or persisted: decoding messages costs far more than all the rest.
    """
    if accepted is None:
        # Only the place of each accepted record is needed, so only that is shuffled.
        accepted = accepted_records(parsed, ledger, fields=())
    winners = accepted.select("transactionId", *ARRIVAL_ORDER, F.lit(True).alias("_accepted"))
    # Checked before the join, so that the texts are shuffled only for callers that use them.
    checked = parsed.withColumn("_refused", refusal_reason())
    return (
        checked.join(winners, ["transactionId", *ARRIVAL_ORDER], "left")
        .withColumn("reason", F.coalesce("_refused", F.when(F.col("_accepted").isNull(), F.lit("duplicate_id"))))
        .drop("_refused", "_accepted")
    )


def ledger_rejects(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The records the ledger refuses, each with its first reason."""
    return ledger_outcomes(parsed, ledger).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "transactionId", "reason"
    )


def merged_ledger(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger after inserting the topic: stored rows unchanged plus accepted records."""
    added = accepted_records(parsed, ledger).select(*TRANSACTION_FIELDS)
    return ledger.select(*TRANSACTION_FIELDS).unionByName(added)


def type_domain_report(ledger: DataFrame) -> DataFrame:
    """Ledger rows per transaction type outside Deposit, Withdrawal and Transfer (NULL included)."""
    outside = F.col("transactionType").isNull() | ~F.col("transactionType").isin(*VALID_TYPES)
    return ledger.where(outside).groupBy("transactionType").agg(F.count(F.lit(1)).alias("rows"))


# The same result in plain SQL (DuckDB, over a view `txn_ledger`) for the tests.
TYPE_DOMAIN_REPORT_SQL = """
SELECT transactionType, count(*) AS rows
FROM txn_ledger
WHERE transactionType IS NULL OR transactionType NOT IN ('Deposit', 'Withdrawal', 'Transfer')
GROUP BY transactionType
"""
