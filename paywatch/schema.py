"""Schemas, field names and the rule constants that the monitoring jobs share."""

from decimal import Decimal

from pyspark.sql import types as T

# The six fields of one payment message, in the order the producer writes them.
TRANSACTION_FIELDS = (
    "transactionId",
    "fromAccountId",
    "toAccountId",
    "amount",
    "transactionDate",
    "transactionType",
)

# The four string fields the ledger stores in VARCHAR(255) columns.
LEDGER_STRING_FIELDS = ("transactionId", "fromAccountId", "toAccountId", "transactionType")
LEDGER_MAX_CHARS = 255

# The transaction types the producer's enum accepts, spelled exactly.
VALID_TYPES = ("Deposit", "Withdrawal", "Transfer")

# Rule constants: a single payment above HIGH_VALUE_THRESHOLD is suspicious; a payment
# above REPEAT_THRESHOLD is suspicious when another one from the same account precedes
# it within REPEAT_WITHIN_SECONDS.
HIGH_VALUE_THRESHOLD = Decimal("10000.00")
REPEAT_THRESHOLD = Decimal("1000.00")
REPEAT_WITHIN_SECONDS = 60

# The consumer cuts the topic into 10-second micro-batches and sums the amounts dated
# within the last minute of each batch.
BATCH_SECONDS = 10
LOOKBACK_SECONDS = 60

AMOUNT_TYPE = T.DecimalType(10, 2)
TOTAL_TYPE = T.DecimalType(19, 2)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("fromAccountId", T.StringType()),
        T.StructField("toAccountId", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("transactionDate", T.TimestampType()),
        T.StructField("transactionType", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("total_amount", TOTAL_TYPE),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

OFFSET_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "txn_messages": MESSAGE_SCHEMA,
    "txn_requests": REQUEST_SCHEMA,
    "txn_ledger": TRANSACTION_SCHEMA,
    "txn_summary": SUMMARY_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
}
