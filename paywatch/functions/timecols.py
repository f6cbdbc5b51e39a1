"""Time arithmetic on timestamp columns, independent of the session time zone.

Buckets are computed on microseconds since the epoch, so a 10-second batch or an
hour is aligned to UTC whatever `spark.sql.session.timeZone` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the `seconds`-long bucket holding `ts`, aligned to the epoch."""
    us = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, width))


def bucket_end(ts, seconds: int) -> Column:
    """Exclusive end of the `seconds`-long bucket holding `ts`: the bucket is [start, end)."""
    us = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, width) + width)


def ceil_to(ts, seconds: int) -> Column:
    """Smallest multiple of `seconds` since the epoch at or after `ts`."""
    us = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS)
    rem = F.pmod(us, width)
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + width))


def shift(ts, seconds) -> Column:
    """`ts` moved by `seconds` (may be negative or fractional)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(round(seconds * MICROS))))


def seconds_between(later, earlier) -> Column:
    """`later - earlier` in seconds, microseconds included, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def day_of(ts) -> Column:
    """Whole days since the epoch, a coarse monotone bucket of `ts`."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400 * MICROS)).cast("long")
