"""Per-batch views of the topic: what each 10-second arrival batch held and produced."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.timecols import MICROS, bucket_end, bucket_start, seconds_between, shift
from paywatch.operators.alerts import amount_limit
from paywatch.schema import BATCH_SECONDS, HIGH_VALUE_THRESHOLD, LOOKBACK_SECONDS, TOTAL_TYPE


def _window_end(batch_seconds: int = BATCH_SECONDS) -> F.Column:
    return bucket_end("arrival_ts", batch_seconds)


def alerts_per_batch(parsed: DataFrame, threshold=HIGH_VALUE_THRESHOLD, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per arrival window: all its records and how many are high-value alerts."""
    return parsed.groupBy(_window_end(batch_seconds).alias("window_end")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("amount") > amount_limit(threshold)).alias("alerts"),
    )


def batch_preview(parsed: DataFrame, n: int = 20, threshold=HIGH_VALUE_THRESHOLD, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per arrival window, the first `n` high-value alerts in arrival order, ranked from 1.

    The console preview of each batch. The top `n` is taken first per (window, topic
    partition) and then per window over those few rows, so a busy window is split over
    its partitions before any task sees it whole.
    """
    order = ("arrival_ts", "partition", "offset")
    alerts = parsed.where(F.col("amount") > amount_limit(threshold)).select(
        _window_end(batch_seconds).alias("window_end"), "topic", "partition", "offset", "arrival_ts",
        "transactionId", "amount",
    )
    local = Window.partitionBy("window_end", "topic", "partition").orderBy(*order)
    overall = Window.partitionBy("window_end").orderBy(*order)
    return (
        alerts.withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= n)
        .withColumn("rank", F.row_number().over(overall).cast("int"))
        .where(F.col("rank") <= n)
        .select("window_end", "rank", "topic", "partition", "offset", "transactionId", "amount")
    )


def batch_report(outcomes: DataFrame, threshold=HIGH_VALUE_THRESHOLD, batch_seconds: int = BATCH_SECONDS, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Per arrival window: records, corrupt, accepted, rejected, alerts, late rows and the total.

    `outcomes` is `ledger.ledger_outcomes` (parsed records with their ledger `reason`).
    """
    end = _window_end(batch_seconds)
    staged = outcomes.select(end.alias("window_end"), "amount", "transactionDate", "corrupt", "reason")
    cutoff = shift("window_end", -lookback_seconds)
    recent = F.col("transactionDate") > cutoff
    late = F.col("transactionDate").isNotNull() & (F.col("transactionDate") <= cutoff)
    return (
        staged.groupBy("window_end")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("corrupt")).alias("corrupt"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("amount") > amount_limit(threshold)).alias("alerts"),
            F.count_if(late).alias("late"),
            F.sum(F.when(recent, F.col("amount"))).cast(TOTAL_TYPE).alias("total_amount"),
        )
        .select(
            "window_end", "records", "corrupt", (F.col("records") - F.col("rejected")).alias("accepted"),
            "rejected", "alerts", "late", "total_amount",
        )
    )


def late_rows(parsed: DataFrame, batch_seconds: int = BATCH_SECONDS, lookback_seconds: float = LOOKBACK_SECONDS) -> DataFrame:
    """Records too old for their batch's recent total: dated at or before window end - lookback."""
    cutoff = shift(_window_end(batch_seconds), -lookback_seconds)
    return parsed.where(F.col("transactionDate") <= cutoff).select(
        "topic", "partition", "offset", "transactionId", "transactionDate", "arrival_ts",
        seconds_between("arrival_ts", "transactionDate").alias("lag_seconds"),
    )


def future_dated_rows(parsed: DataFrame, skew_seconds: float = 1) -> DataFrame:
    """Records dated more than `skew_seconds` after their own arrival.

    Every recent total counts them, since the total has no upper time bound.
    """
    return parsed.where(F.col("transactionDate") > shift("arrival_ts", skew_seconds)).select(
        "topic", "partition", "offset", "transactionId", "transactionDate", "arrival_ts",
        seconds_between("transactionDate", "arrival_ts").alias("ahead_seconds"),
    )


def load_report(parsed: DataFrame, percents: tuple[int, ...] = (50, 95, 99), batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per UTC hour of arrival: records, the fullest batch, and exact percentiles of the payments' delay.

    A delay is the arrival minus the payment's date, negative for a date that lies ahead. The
    p-th percentile is the smallest delay that at least p percent of the hour's delays do not
    exceed. An hour without dated payments has no delays.

    Delays are counted per whole second first. The counts tell in which second a percentile
    lies, and only that second's delays are then put in order: a million different ones at
    most, however busy the hour.
    """
    hour = bucket_start("arrival_ts", 3600).alias("hour")
    load = (
        parsed.groupBy(hour, bucket_end("arrival_ts", batch_seconds).alias("window_end")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("hour").agg(F.sum("n").alias("records"), F.max("n").alias("peak_batch"))
    )
    delay = F.unix_micros("arrival_ts") - F.unix_micros("transactionDate")
    delays = parsed.where(F.col("transactionDate").isNotNull()).groupBy(hour, delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    delays = delays.withColumn("second", F.floor(F.col("delay") / F.lit(MICROS))).checkpoint()

    in_hour = Window.partitionBy("hour")
    seconds = delays.groupBy("hour", "second").agg(F.sum("n").alias("n"), F.max("delay").alias("longest")).select(
        "hour", "second", "n",
        (F.sum("n").over(in_hour.orderBy("second")) - F.col("n")).alias("before"),
        F.sum("n").over(in_hour).alias("all"), F.max("longest").over(in_hour).alias("longest"),
    ).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    rank = F.floor((F.col("all") * F.col("percent") + 99) / 100) - F.col("before")
    wanted = seconds.where((rank > 0) & (rank <= F.col("n"))).select("hour", "second", "percent", rank.alias("rank"), "longest")
    up_to = F.sum("n").over(Window.partitionBy("hour", "percent").orderBy("delay"))
    found = (
        delays.join(wanted, ["hour", "second"]).withColumn("up_to", up_to).where("up_to >= rank")
        .groupBy("hour").agg(
            *[(F.min(F.when(F.col("percent") == p, F.col("delay"))) / F.lit(float(MICROS))).alias(f"p{p}_seconds") for p in percents],
            (F.max("longest") / F.lit(float(MICROS))).alias("max_seconds"))
    )
    return load.join(found, "hour", "left").select("hour", "records", "peak_batch", *[f"p{p}_seconds" for p in percents], "max_seconds")

