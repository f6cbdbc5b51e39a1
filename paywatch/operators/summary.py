"""The summary series: recent totals per micro-batch, their ids, history and gaps.

The consumer cuts the topic into 10-second arrival batches [start, end) aligned to the
epoch. Each non-empty batch writes one row: the exact sum of the amounts dated strictly
after `as_of - lookback`, with no upper bound, NULL when no amount qualifies. Replaying
stored arrivals takes each window as a batch and its end as `as_of`; the time test sits
inside the sum so that windows without a recent amount still give their NULL row.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.timecols import bucket_end, ceil_to, day_of, seconds_between, shift
from paywatch.schema import BATCH_SECONDS, LOOKBACK_SECONDS, TOTAL_TYPE


def _as_column(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.datetime, dt.date)):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).try_cast("timestamp")


def number_in_time_order(df: DataFrame, ts_col: str, ties: tuple = (), name: str = "id", start=0) -> DataFrame:
    """Add `name` = start + 1, 2, 3, ... in order of (`ts_col`, *`ties`), without gaps.

    A single global window would sort every row in one task. Instead rows are counted
    per day of `ts_col`; the running count of earlier days (one row per day) offsets a
    row number computed within each day. The rows are shuffled by day for that window
    anyway, so joining the offsets on the day adds no shuffle of its own, and AQE
    broadcasts the small offsets table after measuring it. `start` may be an int or a
    Column (for example a scalar subquery).
    """
    staged = df.withColumn("_day", day_of(ts_col))
    per_day = staged.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within_day = Window.partitionBy("_day").orderBy(ts_col, *ties)
    start_col = start if isinstance(start, Column) else F.lit(start)
    # A left join (days are never NULL): an inner one would infer a NULL filter on the day
    # and push it into this branch's scan only, so the scan could not be shared.
    return (
        staged.join(offsets, "_day", "left")
        .withColumn(name, (start_col + F.col("_before") + F.row_number().over(within_day)).cast("long"))
        .drop("_day", "_before")
    )


def recent_rows(parsed: DataFrame, as_of=None, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Records dated strictly after `as_of - lookback`, with no upper bound.

    `as_of` defaults to the current time, as in production. NULL dates are out; NULL
    amounts, corrupt and repeated records stay.
    """
    cutoff = shift(_as_column(as_of), -lookback_seconds)
    return parsed.where(F.col("transactionDate") > cutoff).select(
        "topic", "partition", "offset", "transactionId", "amount", "transactionDate"
    )


def recent_total(parsed: DataFrame, as_of=None, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Exactly one row: `as_of` and the exact sum of recent amounts (NULL when none)."""
    as_of_col = _as_column(as_of)
    return recent_rows(parsed, as_of_col, lookback_seconds).agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
    ).select(as_of_col.alias("as_of"), "total_amount")


def window_totals(rows: DataFrame, counted: Column, batch_seconds: int, lookback_seconds: float) -> DataFrame:
    """Per arrival window (`timestamp` = its end), the total of recent amounts of `counted` rows."""
    end = bucket_end("arrival_ts", batch_seconds)
    staged = rows.select(end.alias("timestamp"), "amount", "transactionDate", counted.alias("_counted"))
    recent = F.col("_counted") & (F.col("transactionDate") > shift("timestamp", -lookback_seconds))
    return staged.groupBy("timestamp").agg(
        F.sum(F.when(recent, F.col("amount"))).cast(TOTAL_TYPE).alias("total_amount")
    )


def summary_replay(parsed: DataFrame, batch_seconds: int = BATCH_SECONDS, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """The summary series each arrival window would have written, ids 1, 2, 3 by window end.

    Every window holding a record gives a row, corrupt and NULL values included.
    """
    # One row per window is kept, so that numbering them doesn't decode the topic again.
    totals = window_totals(parsed, F.lit(True), batch_seconds, lookback_seconds).checkpoint()
    return number_in_time_order(totals, "timestamp").select("id", "total_amount", "timestamp")


def summary_replay_deduped(outcomes: DataFrame, batch_seconds: int = BATCH_SECONDS, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """As `summary_replay`, but summing only records the ledger accepts.

    `outcomes` is `ledger.ledger_outcomes`: every record with its `reason`.
    """
    totals = window_totals(outcomes, F.col("reason").isNull(), batch_seconds, lookback_seconds).checkpoint()
    return number_in_time_order(totals, "timestamp").select("id", "total_amount", "timestamp")


def summary_ids(summary: DataFrame) -> DataFrame:
    """Number stored summaries 1, 2, 3 in insert order: timestamp, then id."""
    return number_in_time_order(summary.select("id", "timestamp"), "timestamp", ("id",), name="seq").select("id", "seq")


def summary_gaps(summary: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Neighbouring summaries (by timestamp, then id) more than `max_gap_seconds` apart.

    Neighbours are found by joining each row's sequence number to the next one, an
    equi-join on a unique key rather than a window over the whole series.
    """
    seq = number_in_time_order(summary.select("id", "timestamp"), "timestamp", ("id",), name="seq")
    prev = seq.select(F.col("seq").alias("_seq"), F.col("id").alias("prev_id"), F.col("timestamp").alias("gap_start"))
    nxt = seq.select((F.col("seq") - 1).alias("_seq"), F.col("id").alias("next_id"), F.col("timestamp").alias("gap_end"))
    return (
        prev.join(nxt, "_seq")
        .select("prev_id", "next_id", "gap_start", "gap_end", seconds_between("gap_end", "gap_start").alias("gap_seconds"))
        .where(F.col("gap_seconds") > F.lit(float(max_gap_seconds)))
    )


def summary_history(summary: DataFrame) -> DataFrame:
    """Every stored summary as the admin API returns it: newest first, id breaking ties.

    Columns are id, totalAmount (NULL kept) and timestamp.
    """
    return summary.select("id", F.col("total_amount").alias("totalAmount"), "timestamp").orderBy(
        F.col("timestamp").desc(), F.col("id").desc()
    )


def sliding_minute_totals(parsed: DataFrame, width_seconds: int = LOOKBACK_SECONDS, slide_seconds: int = BATCH_SECONDS) -> DataFrame:
    """True one-minute totals by transaction date, sliding every 10 seconds.

    The window ending at t holds dates in (t - width, t]. Records are first summed per
    slide-sized bucket (keyed by the first window end that holds them), then each bucket
    is added to the width/slide window ends that cover it: both steps combine
    map-side, and the fan-out multiplies buckets, not records.
    """
    steps = width_seconds // slide_seconds
    first_end = ceil_to("transactionDate", slide_seconds)
    buckets = (
        parsed.where(F.col("transactionDate").isNotNull())
        .groupBy(first_end.alias("_first_end"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    )
    ends = buckets.select(
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k"), "_first_end", "_n", "_sum"
    ).select(
        F.timestamp_micros(F.unix_micros("_first_end") + F.col("_k") * F.lit(slide_seconds * 1_000_000)).alias("window_end"),
        "_n",
        "_sum",
    )
    return ends.groupBy("window_end").agg(
        F.sum("_n").alias("records"), F.sum("_sum").cast(TOTAL_TYPE).alias("total_amount")
    )


# The same result in plain SQL (DuckDB, over a view `txn_summary`) for the tests: the same results with
# global window functions, which a single machine can afford.
SUMMARY_IDS_SQL = """
SELECT id, row_number() OVER (ORDER BY timestamp, id) AS seq FROM txn_summary
"""

SUMMARY_GAPS_SQL = """
WITH s AS (
  SELECT id, timestamp, lead(id) OVER (ORDER BY timestamp, id) AS next_id,
         lead(timestamp) OVER (ORDER BY timestamp, id) AS next_ts
  FROM txn_summary
)
SELECT id AS prev_id, next_id, timestamp AS gap_start, next_ts AS gap_end,
       (epoch_us(next_ts) - epoch_us(timestamp)) / 1e6 AS gap_seconds
FROM s
WHERE next_id IS NOT NULL AND (epoch_us(next_ts) - epoch_us(timestamp)) / 1e6 > 60
"""

SUMMARY_HISTORY_SQL = """
SELECT id, total_amount AS totalAmount, timestamp FROM txn_summary ORDER BY timestamp DESC, id DESC
"""
