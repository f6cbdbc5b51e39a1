"""Decoding and encoding of payment messages as column expressions.

Decoding is lenient, like the consumer's fixed-schema JSON reader: a message is
read when it holds exactly one JSON object (single-quoted strings tolerated), the
six fields are taken as text and then typed here, so that one bad field never hides
the others. Validation of API requests is strict JSON and reports the first check
that fails.

Spark's JSON reader rewrites numbers (7.50 as 7.5) and does not tell them from
strings. So every string first gets an `s` as its first character, and every number
becomes a string that begins with `n`. One parse then gives each field's kind and its
text exactly as sent. All of it is built from Spark's own functions, with no Python in
the row path.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paywatch.schema import AMOUNT_TYPE, TRANSACTION_FIELDS, VALID_TYPES

STRING, NUMBER = "s", "n"
# Names are strings too, so each field's name begins with `s`.
_MARKED_FIELDS = T.ArrayType(T.StructType([T.StructField(STRING + f, T.StringType()) for f in TRANSACTION_FIELDS]))
# Follows a value to show that the parser read all of it. No marked string or number is like it.
_END = "end"

# The rest of a string after its first quote, for either quote.
_REST = {quote: rf"[^{quote}\\]*+(?:\\.[^{quote}\\]*+)*+{quote}" for quote in "\"'"}
# A whole JSON number that is no field name; anything else stays as it is, for the parser to refuse.
_NUMBER = r"(?<![\w.+-])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![\w.+-]|\s*+:)"
# JSON has no control characters of its own, so these can stand for places in it.
_CONTROL = ("\x01", "\x02", "\x03")

# A JSON number, or a string holding one, as the lenient reader accepts for amounts.
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A plain decimal number, the only form a strictly validated string amount may take.
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?$"
INTEGER = r"^-?\d+$"
# An integer of at most 13 digits: epoch milliseconds.
EPOCH_MILLIS = r"^-?\d{1,13}$"
# ISO-8601 date-time text: date, 'T' or space, hours and minutes, optional seconds with
# fraction, optional zone (Z or an offset). Text without a zone is UTC.
ISO_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_control(value: Column) -> Column:
    return reduce(or_, [F.contains(value, F.lit(c)) for c in _CONTROL])


def marked(value, single_quotes: bool = True) -> Column:
    """JSON text whose strings begin with `s` and whose numbers are strings that begin with `n`.

    Strings are matched whole, so what looks like a number or a quote inside them stays as it is.
    NULL for text with control characters that JSON does not allow.
    """
    value = _col(value)
    single = rf"(')({_REST["'"]})" if single_quotes else "(\\b\\B)()"
    tokens = F.regexp_replace(value, rf'(?s)(")({_REST['"']})|{single}|({_NUMBER})', "$1$3\x02$2$4\x01$5\x03")
    for places, text in (("\x02\x01", '"' + NUMBER), ("\x01\x03", ""), ("\x03", '"'), ("\x02", STRING)):
        tokens = F.replace(tokens, F.lit(places), F.lit(text))
    return F.when(~_has_control(value), tokens)


def wrapped_fields(value, single_quotes: bool = True) -> Column:
    """Parse `[value, end]` as an array of objects with the six fields as `marked` text.

    Wrapping makes the parser check the whole text. The end comes back as the last element
    only when nothing closed the array before it, so text after a stray bracket shows, as
    do a second object, an array or a scalar. Single quotes are refused unless allowed.
    """
    text = F.concat(F.lit("["), marked(value, single_quotes), F.lit(f',{{"{STRING}transactionId":"{_END}"}}]'))
    # NaN and Infinity are not JSON.
    return F.from_json(text, _MARKED_FIELDS, {"allowNonNumericNumbers": "false", "allowSingleQuotes": str(single_quotes).lower()})


def is_single_object(wrapped: Column) -> Column:
    """True when the wrapped parse holds exactly one object and then the end; never NULL."""
    last = F.get(wrapped, F.lit(1)).getField(STRING + "transactionId")
    return F.coalesce((F.size(wrapped) == 2) & F.get(wrapped, F.lit(0)).isNotNull() & (last == _END), F.lit(False))


def single_object_fields(wrapped) -> Column:
    """An array of the one object that the wrapped parse holds, else NULL (see `wrapped_fields`)."""
    wrapped = _col(wrapped)
    return F.when(is_single_object(wrapped), F.slice(wrapped, 1, 1))


def is_kind(field, kind: str) -> Column:
    """Whether a marked field is a string or a number."""
    return F.left(_col(field), F.lit(1)) == kind


def text_of(field) -> Column:
    """A marked field as sent: a string's text, a number as written, any other value as JSON."""
    field = _col(field)
    nested = F.regexp_replace(F.regexp_replace(field, rf'"{NUMBER}(-?[0-9][0-9.eE+-]*)"', "$1"), rf'(?<!\\)"{STRING}', '"')
    return F.when(is_kind(field, STRING) | is_kind(field, NUMBER), F.substring(field, 2, (1 << 31) - 1)).otherwise(nested)


def amount_from_text(raw) -> Column:
    """Amount text to DECIMAL(10,2), rounding half-up; NULL when not numeric or too large."""
    raw = _col(raw)
    return F.when(raw.rlike(NUMERIC_TEXT), raw.try_cast(AMOUNT_TYPE))


def timestamp_from_text(raw) -> Column:
    """Date text to a timestamp: epoch milliseconds, or ISO-8601 date-time text.

    ISO text is rebuilt with seconds and an explicit zone ('Z' when absent) before the
    cast, so the result does not depend on the session time zone. Anything else,
    including impossible dates, gives NULL.
    """
    raw = _col(raw)
    # Date, hours and minutes have fixed places in text that matches; `$` also matches before a line end.
    text = F.rtrim(raw, F.lit("\r\n\u0085\u2028\u2029"))
    rest = F.substring(text, 17, (1 << 31) - 1)
    seconds = F.when(F.startswith(rest, F.lit(":")), F.lit("")).otherwise(F.lit(":00"))
    zone = F.when(rest.rlike("[Z+-]"), F.lit("")).otherwise(F.lit("Z"))
    iso = F.concat(F.left(text, F.lit(10)), F.lit("T"), F.substring(text, 12, 5), seconds, rest, zone)
    return (
        F.when(raw.rlike(EPOCH_MILLIS), F.timestamp_millis(raw.cast("long")))
        .when(raw.rlike(ISO_DATE_TIME), iso.try_cast(T.TimestampType()))
    )


def field_texts() -> list:
    """The six fields as sent, from the marked columns that `wrapped_fields` gives, and `_date_is_number`."""
    return [text_of(STRING + f).alias(f) for f in TRANSACTION_FIELDS] + [
        is_kind(STRING + "transactionDate", NUMBER).alias("_date_is_number")
    ]


def typed_fields() -> dict:
    """Typed transaction fields from the columns of `field_texts`.

    Returns the six typed columns and `bad_amount`, true when an amount is present but
    not a number that fits DECIMAL(10,2). Digits in quotes are no date: only a JSON number
    is epoch milliseconds.
    """
    date = F.col("transactionDate")
    amount = amount_from_text("amount")
    return {f: F.col(f) for f in TRANSACTION_FIELDS} | {
        "amount": amount,
        "transactionDate": F.when(F.col("_date_is_number") | ~date.rlike(EPOCH_MILLIS), timestamp_from_text(date)),
        "bad_amount": F.col("amount").isNotNull() & amount.isNull(),
    }


def encode_transaction(
    transactionId="transactionId",
    fromAccountId="fromAccountId",
    toAccountId="toAccountId",
    amount="amount",
    transactionDate="transactionDate",
    transactionType="transactionType",
) -> Column:
    """One producer-style JSON message: six fields, NULLs written as null, date in epoch ms."""
    body = F.struct(
        _col(transactionId).alias("transactionId"),
        _col(fromAccountId).alias("fromAccountId"),
        _col(toAccountId).alias("toAccountId"),
        _col(amount).alias("amount"),
        F.unix_millis(_col(transactionDate)).alias("transactionDate"),
        _col(transactionType).alias("transactionType"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


# ---- requests ------------------------------------------------------------------------


def request_reason(ok) -> Column:
    """First failed check of a request, or NULL when it is accepted.

    `ok` tells whether the body is one strict JSON object; its fields are the marked
    columns of `wrapped_fields`. Missing and null fields pass.
    """
    amount, date, kind = (F.col(STRING + f) for f in ("amount", "transactionDate", "transactionType"))

    def fails(field, passes):
        return field.isNotNull() & ~F.coalesce(passes, F.lit(False))

    iso = text_of(date).rlike(ISO_DATE_TIME) & timestamp_from_text(text_of(date)).isNotNull()
    return (
        F.when(~_col(ok), F.lit("malformed_json"))
        .when(fails(amount, is_kind(amount, NUMBER) | (is_kind(amount, STRING) & text_of(amount).rlike(PLAIN_DECIMAL))), F.lit("bad_amount"))
        .when(fails(date, F.when(is_kind(date, NUMBER), text_of(date).rlike(INTEGER)).otherwise(is_kind(date, STRING) & iso)), F.lit("bad_date"))
        .when(fails(kind, is_kind(kind, STRING) & text_of(kind).isin(*VALID_TYPES)), F.lit("bad_type"))
    )


def request_message() -> Column:
    """The message that an accepted request publishes, from its marked columns.

    The amount is written with the digits sent, whatever their number.
    """
    text = {f: text_of(STRING + f) for f in TRANSACTION_FIELDS}
    options = {"ignoreNullFields": "false"}
    names = F.to_json(F.struct(*[text[f].alias(f) for f in ("transactionId", "fromAccountId", "toAccountId")]), options)
    # Leading zeros are not valid in a JSON number; a string amount "007.50" is sent as 7.50.
    amount = F.regexp_replace(text["amount"], r"^(-?)0+(\d)", "$1$2")
    rest = F.to_json(F.struct(F.unix_millis(timestamp_from_text(text["transactionDate"])).alias("transactionDate"), text["transactionType"].alias("transactionType")), options)
    return F.concat(F.regexp_replace(names, r"\}$", ',"amount":'), F.coalesce(amount, F.lit("null")), F.regexp_replace(rest, r"^\{", ","))


def in_double_quotes(body) -> Column:
    """JSON text whose single-quoted strings are written in double quotes; nothing else changes.

    Inside single quotes a double quote needs no escape and an apostrophe has one.
    """
    body = _col(body)
    tokens = F.regexp_extract_all(body, F.lit(rf"""(?s)"{_REST['"']}|'{_REST["'"]}|[^"']++|["']"""), F.lit(0))

    def rewritten(token):
        inner = F.regexp_replace(F.regexp_replace(token, "(?s)^.|.$", ""), r"""(?s)(\\[^'])|\\(')|(")""", "$1$2\x01$3")
        inner = F.replace(F.replace(inner, F.lit('\x01"'), F.lit('\\"')), F.lit("\x01"), F.lit(""))
        return F.concat(F.lit('"'), inner, F.lit('"'))

    whole = F.transform(tokens, lambda t: F.when(F.startswith(t, F.lit("'")) & (F.length(t) > 1), rewritten(t)).otherwise(t))
    return F.when(~_has_control(body), F.array_join(whole, ""))
