"""Property tests of the amount and date decoders against Python's Decimal and datetime."""

import datetime as dt
from decimal import Decimal

from helpers import UTC, parse_amount, parse_date
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paywatch.functions import jsoncols

amount_texts = st.one_of(
    st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), allow_nan=False, allow_infinity=False, places=3).map(str),
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
    st.sampled_from(["", "lots", "1,500.00", "12.5.0", " 12.5", "NaN", "1e3", "-0.005", ".5", "5.", "+7"]),
)

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)).map(lambda d: d.replace(tzinfo=UTC))


def date_text(d, form):
    zone = {"z": "Z", "utc": "", "plus": "+03:00", "minus": "-05:30"}[form[1]]
    local = d.astimezone(dt.timezone(dt.timedelta(hours=3))) if zone == "+03:00" else d
    local = d.astimezone(dt.timezone(-dt.timedelta(hours=5, minutes=30))) if zone == "-05:30" else local
    sep = "T" if form[0] else " "
    return local.strftime(f"%Y-%m-%d{sep}%H:%M:%S.%f") + zone


date_texts = st.one_of(
    st.tuples(instants, st.tuples(st.booleans(), st.sampled_from(["z", "utc", "plus", "minus"]))).map(lambda p: date_text(*p)),
    instants.map(lambda d: str(int(d.timestamp() * 1000))),
    st.sampled_from(["soon", "21/07/2024 14:20", "2026-02-30T00:00:00", "2026-03-02", "", "17726"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=60))
def test_amount_decoding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(jsoncols.amount_from_text("raw")).collect()]
    assert got == [parse_amount(t)[0] for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_date_decoding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(F.unix_micros(jsoncols.timestamp_from_text("raw"))).collect()]
    expected = [None if (d := parse_date(t)) is None else int(round(d.timestamp() * 1_000_000)) for t in texts]
    assert got == expected
