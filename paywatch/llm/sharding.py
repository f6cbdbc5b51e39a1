"""A reproducible shuffle of documents into equally filled shards.

Every row gets a global row number, and a keyed Feistel permutation sends that number to a
position of the shuffled order. The position alone gives shard and slot, so any row's place
can be computed from its number without sorting the corpus.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Row numbers are given inside buckets of this many hash values, so that no task orders all rows.
NUMBERING_BUCKETS = 4096
ROUNDS = 6


def global_row_numbers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `row_number`, 0 to n - 1 without gaps, the same on every run.

    Rows are numbered by hash bucket, then by `keys`. Rows equal in all keys are
    interchangeable, and which of them gets which number is not fixed.
    """
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_BUCKETS)))
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("bucket").count()
        .select("bucket", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys))
    return (
        bucketed.withColumn("nth", within)
        .join(F.broadcast(offsets), "bucket")  # at most NUMBERING_BUCKETS rows
        .withColumn("row_number", F.col("before") + F.col("nth") - 1)
        .drop("bucket", "nth", "before")
    )


def feistel_position(number, total: int, seed: int):
    """The column `number` (0 to total - 1) permuted within 0 to total - 1.

    A number is written as (left, right) in a grid of a * b cells, the smallest near-square
    grid that holds all numbers. Each round shifts one part by a hash of the other, which
    can be undone, so the grid is permuted. Numbers that leave the range walk on along their
    cycle until they are back in it. Fewer than `a` cells lie outside, so `a` steps always
    suffice; from 64 steps on, the odds of needing more are below 1e-100.
    """
    if total <= 1:
        return F.lit(0).cast("long")
    a = math.isqrt(total - 1) + 1
    b = -(-total // a)

    def once(x):
        cell = F.struct((x / b).cast("long").alias("l"), (x % b).alias("r"))
        for k in range(ROUNDS):
            if k % 2:
                step = lambda c, k=k: F.struct(
                    F.pmod(c["l"] + F.pmod(F.xxhash64(c["r"], F.lit(seed), F.lit(k)), F.lit(a)), F.lit(a)).alias("l"),
                    c["r"].alias("r"))
            else:
                step = lambda c, k=k: F.struct(
                    c["l"].alias("l"),
                    F.pmod(c["r"] + F.pmod(F.xxhash64(c["l"], F.lit(seed), F.lit(k)), F.lit(b)), F.lit(b)).alias("r"))
            cell = F.transform(F.array(cell), step)[0]
        return F.transform(F.array(cell), lambda c: c["l"] * b + c["r"])[0]

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(min(a, 64))), once(number),
        lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.transform(F.array(walked), lambda x: F.when(x < total, x).otherwise(
        F.raise_error(F.lit("a row number did not return to the range")).cast("long")))[0]


def shard_documents(rows: DataFrame, keys: list[str], shards: int = 16, seed: int = 20260302) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0 upwards without gaps in each shard).

    Shard sizes differ by at most one row. No rows give no rows; null keys are values like any other.
    Columns of other names stay as they are.
    """
    total = rows.count()
    place = feistel_position(F.col("row_number"), total, seed)
    # Packed, so that no column of the caller's has the name of one used here.
    numbered = global_row_numbers(rows.select(F.struct("*").alias("row")), [f"row.`{k}`" for k in keys])
    return numbered.withColumn("position", place).select(
        *(f"row.`{c}`" for c in rows.columns if c not in ("shard", "slot")),
        (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"))
