"""The payment API's side: validating raw request bodies and turning them into messages.

Validation is strict JSON (no single quotes, no trailing text) and reports the first
check that fails: malformed_json, bad_amount, bad_date, bad_type. An accepted request is
encoded as one unkeyed JSON message of exactly six fields: strings as sent (a numeric id
becomes its text), the amount as the JSON number sent, not limited to DECIMAL(10,2), and
the date as epoch milliseconds.

The body is parsed once into six text fields that keep their kind; the checks and the
encoding read those fields in later projections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions import jsoncols
from paywatch.functions.timecols import bucket_start


def checked_requests(requests: DataFrame) -> DataFrame:
    """request_id, received_at, `reason` (NULL when accepted) and the encoded message `value`.

    `value` is the six-field JSON message the request would publish; it is set for
    accepted requests only.
    """
    parsed = requests.select("request_id", "received_at", jsoncols.wrapped_fields("body", single_quotes=False).alias("_w"))
    one = parsed.select(
        "request_id", "received_at",
        jsoncols.is_single_object(F.col("_w")).alias("_ok"),
        jsoncols.single_object_fields("_w").alias("_one"),
    )
    # The fields leave the parse through a generator, so filters on the outcome are not
    # pushed down as repeated parses of the body.
    fields = one.select("request_id", "received_at", "_ok", F.inline_outer("_one"))
    reason = jsoncols.request_reason("_ok")
    return fields.select(
        "request_id", "received_at", reason.alias("reason"), F.when(reason.isNull(), jsoncols.request_message()).alias("value"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with `accepted` and the first failed check as `reason` (NULL when accepted)."""
    return checked_requests(requests).select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def validation_report(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour and outcome (its reason, or 'accepted')."""
    return (
        checked_requests(requests)
        .groupBy(
            bucket_start("received_at", 3600).alias("hour"),
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def encoded_messages(checked: DataFrame) -> DataFrame:
    """Accepted rows of `checked_requests` as topic messages: request_id, received_at, key, value."""
    return checked.where(F.col("reason").isNull()).select(
        "request_id", "received_at", F.lit(None).cast("string").alias("key"), "value"
    )


def request_messages(requests: DataFrame) -> DataFrame:
    """Accepted requests as topic messages: request_id, received_at, key (NULL) and value."""
    return encoded_messages(checked_requests(requests))


def recovered_requests(requests: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """The malformed requests as `checked_requests` gives them once single quotes count as double ones.

    This is what a scheduler sends that writes a Python dictionary into the body. `reason` is
    NULL for a request that only the quotes kept from being accepted. `refused` may pass in the
    request_id and reason of the refused ones when the caller has checked the requests already.
    """
    refused = checked_requests(requests) if refused is None else refused
    malformed = refused.where("reason = 'malformed_json'").select("request_id")
    # Found first, so that only these are rewritten and parsed again.
    found = requests.join(malformed, "request_id", "left_semi")
    return checked_requests(found.withColumn("body", jsoncols.in_double_quotes("body")))
