"""Reading the topic: decoding messages, and finding corrupt, repeated or drifting ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions import jsoncols
from paywatch.schema import TRANSACTION_FIELDS

RECORD_KEY = ("topic", "partition", "offset")


def message_values(records: DataFrame) -> DataFrame:
    """Each record's payload as text with its position: the consumer's first step.

    A Kafka source gives `value` as bytes; a stored topic already as text.
    """
    return records.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def parse_values(df: DataFrame, keep: tuple, value: str = "value", well_formed: bool = False) -> DataFrame:
    """The `keep` columns of `df`, the six typed fields decoded from `value`, and `corrupt`.

    With `well_formed`, also a column telling whether the value was exactly one object.

    The JSON text is parsed once per row. Its fields leave the parse through a generator
    (`inline_outer` of the one-object array), which the optimizer cannot push filters
    beneath: a later filter on `amount` or `transactionId` runs on the decoded fields
    instead of being inlined as repeated JSON parses next to the scan.
    """
    staged = df.select(*keep, jsoncols.wrapped_fields(value).alias("_wrapped"))
    names = [c for c in staged.columns if c != "_wrapped"]
    one = staged.select(
        *names,
        jsoncols.is_single_object(F.col("_wrapped")).alias("_well_formed"),
        jsoncols.single_object_fields("_wrapped").alias("_one"),
    )
    raw = one.select(*names, "_well_formed", F.inline_outer("_one"))
    # A step of its own, so that each text is taken once, however often its type's rules look at it.
    texts = raw.select(*names, "_well_formed", *jsoncols.field_texts())
    typed = jsoncols.typed_fields()
    return texts.select(
        *names,
        *[typed[f].alias(f) for f in TRANSACTION_FIELDS],
        (~F.col("_well_formed") | typed["bad_amount"]).alias("corrupt"),
        *([F.col("_well_formed").alias("well_formed")] if well_formed else []),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode every record's JSON value into the six typed transaction fields.

    One row per record, repeats included. A value is read when it is exactly one JSON
    object; otherwise the six fields are NULL and `corrupt` is true. An amount that is
    not a number (or numeric text) or does not fit DECIMAL(10,2) is NULL and also marks
    the record corrupt; an unreadable date is only NULL. `arrival_ts` is the record
    timestamp.
    """
    keep = ("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"))
    return parse_values(messages, keep)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Records that cannot be read as one transaction, with the kind of problem.

    `problem` is 'null_value', 'malformed' (not exactly one JSON object) or
    'bad_amount' (an amount present but not a number, or beyond DECIMAL(10,2)).
    Values are returned unchanged so the records can be inspected and replayed.
    """
    keep = ("topic", "partition", "offset", "timestamp", "value")
    parsed = parse_values(messages, keep, well_formed=True)
    problem = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .otherwise(F.lit("bad_amount"))
    )
    return parsed.where("corrupt").select(*keep, problem.alias("problem"))


def field_presence_report(messages: DataFrame) -> DataFrame:
    """How many well-formed messages carry each top-level field name.

    Catches schema drift that a fixed-schema reader silently ignores: extra, renamed
    or missing fields. A name repeated inside one object counts once; `expected` marks
    the six fields of the producer's schema.
    """
    well_formed = jsoncols.is_single_object(jsoncols.wrapped_fields("value"))
    keys = messages.where(well_formed).select(
        F.explode(F.array_distinct(F.json_object_keys("value"))).alias("field")
    )
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
    ).select("field", "records", F.col("field").isin(*TRANSACTION_FIELDS).alias("expected"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message values delivered more than once: the trace of at-least-once redelivery.

    Values compare exactly, with no parsing; NULL values are left out. The grouping
    combines map-side, so a value repeated millions of times costs one row per task.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_ids(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transaction ids sent more than once with differing content.

    `versions` counts distinct combinations of the six parsed fields (NULL equal to
    NULL); `in_ledger` tells whether the stored ledger already holds the id.
    """
    per_id = (
        parsed.where(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct(*TRANSACTION_FIELDS)).alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )
    ledger_ids = ledger.select("transactionId", F.lit(True).alias("in_ledger"))
    return per_id.join(ledger_ids, "transactionId", "left").select(
        "transactionId", "records", "versions", F.coalesce("in_ledger", F.lit(False)).alias("in_ledger")
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Encode ledger rows as producer-style JSON messages for republishing.

    Six fields, NULLs written as null, amount as a JSON number and the date as epoch
    milliseconds (microseconds dropped, as the producer's date type does).
    """
    return transactions.select("transactionId", jsoncols.encode_transaction().alias("value"))


# The same result in plain SQL (DuckDB, over a view `txn_messages`) for the tests.
DUPLICATE_DELIVERIES_SQL = """
SELECT value, count(*) AS copies, min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM txn_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
"""
