"""Small helpers that the corpus operators share."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.plans.store import shared_folder

#: White space as the word rules of this package define it.
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` alone, with an empty text for null."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """`texts` with `row_key`, which tells rows apart even if they share or lack a doc_id, and `more`.

    Rows that agree in doc_id and text share a key and are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row_key"), "doc_id", text.alias("text"), *more)


def packed(docs: DataFrame) -> DataFrame:
    """`row_key` as in `keyed`, and the whole row as `document`, so that no column's name can clash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row_key"), F.struct("*").alias("document"))


def lowered(text):
    """Lower case for A-Z alone; other letters stay."""
    return F.translate(text, UPPER, LOWER)


def remainder(column: str, n: int):
    """crc32 of the column's text, modulo n: a split that any tool can repeat."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def share_of_cores(frame: DataFrame, per_core: int = 3) -> int:
    """Partitions for small per-document rows, by the session's own setting."""
    return max(per_core, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def kept_table(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared folder and read again: lineage ends there, and it is compressed."""
    path = shared_folder(frame.sparkSession, "paywatch", "llm", uuid.uuid4().hex)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
