"""Find passages of benchmark items in documents, as an exact join of word sequences.

An item's windows are all runs of 10 words in it, or its whole text if it is shorter. A window
occurs in a document only if each of its 5-word shingles does, so it is filed under the rarest
of them alone. Documents give the places of shingles that some window is filed under, with the
words around each place, and Spark joins both sides on the shingle. The shingle's place in the
window fixes where the window would begin and end, which must lie inside the document, and
then the words are compared.

A filter of fixed size holds back nearly all other shingles of the documents. It may let some
through, which the join drops, but never loses one, so documents are read once whatever the
number of items.

A null text has no words. Items without an id mark words but can't be listed; items or rows
that repeat change nothing. Of a very long text, only the places that pass the filter leave the
task that reads it. Columns other than the id and the text are not read.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paywatch.llm.frames import keyed, kept_table

WINDOW, SHINGLE = 10, 5
#: Bits of the filter: 8 MB, in which 5 million shingles let 7% of the others through.
FILTER_BITS = 1 << 26
#: Bits in one row of the filter, as Spark's bitmap functions build it.
ROW_BITS = 1 << 15
#: Rows that a task returns at once.
ROWS = 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that aren't part of a word become spaces, and A-Z lower case. UTF-8's other letters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def word_hashes(text_words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text_words), np.uint64, len(text_words))


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of `n` words, from the words' own hashes."""
    count = max(0, len(hashes) - n + 1)
    found = hashes[:count]
    for k in range(1, n):
        found = found * FACTOR + hashes[k:k + count]
    return found ^ found >> np.uint64(32)


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """item_id, window (its words joined by spaces), n (their number) and shingles (hashes) for every window of every item."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for item, text in zip(rows["item_id"], rows["text"], strict=True):
                if not (w := words(text)):
                    continue
                n = min(size, len(w))
                shingles = shingle_hashes(word_hashes(w), min(n, SHINGLE)).view(np.int64)
                found += [(item, b" ".join(w[k:k + n]).decode(), n, shingles[k:k + max(1, n - SHINGLE + 1)]) for k in range(len(w) - n + 1)]
            yield pd.DataFrame(found, columns=["item_id", "window", "n", "shingles"])

    return items.select(F.col("item_id").cast("string"), "text").mapInPandas(
        cut, "item_id string, window string, n int, shingles array<long>").distinct()


def by_rarest_shingle(windows: DataFrame) -> DataFrame:
    """window, n, shingle and place: the window's shingle that occurs in the fewest windows, and where it begins there.

    Of equally rare ones the smallest hash counts, which neighbouring windows mostly share.
    """
    each = windows.dropDuplicates(["window"]).select("window", "n", F.posexplode("shingles").alias("place", "shingle"))
    counts = each.groupBy("shingle").count()
    return each.join(counts, "shingle").groupBy("window", "n").agg(
        F.min(F.struct("count", "shingle", "place")).alias("rarest")).select("window", "n", "rarest.shingle", "rarest.place")


def shingle_filter(filed: DataFrame, bits: int) -> np.ndarray:
    """`bits` bits, of which those at the filed shingles' hashes are set."""
    slot = F.col("shingle").bitwiseAND(F.lit(bits - 1))
    rows = filed.groupBy(F.shiftright(slot, 15).alias("row")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(ROW_BITS - 1))).alias("bits"))
    whole = np.zeros(max(bits, ROW_BITS) // 8, np.uint8)
    for r in rows.collect():  # bits / ROW_BITS rows at most
        whole[r.row * ROW_BITS // 8:][:ROW_BITS // 8] = np.frombuffer(r.bits, np.uint8)
    return whole


def filed_places(docs: DataFrame, filed: DataFrame, size: int, bits: int) -> DataFrame:
    """row_key, n_words, shingle, at, lead and around for every place of a document whose shingle passes the filter.

    `around` holds the words that a window with this shingle may cover, `lead` of them before
    it. Each document has one more row, with an `at` of -1, which carries its number of words.
    """
    lengths = sorted(r.n for r in filed.select(F.least("n", F.lit(SHINGLE)).alias("n")).distinct().collect())
    known, mask = shingle_filter(filed, bits), np.uint64(bits - 1)

    def places(key: int, text: str) -> Iterator[tuple]:
        text_words = words(text)
        yield key, len(text_words), 0, -1, 0, ""
        hashes = word_hashes(text_words)
        for n in lengths:
            shingles = shingle_hashes(hashes, n)
            slots = (shingles & mask).astype(np.int64)
            margin = size - n if n == SHINGLE else 0  # a shorter shingle is a whole window
            for at in np.flatnonzero(known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).tolist():
                begin = max(0, at - margin)
                yield key, len(text_words), shingles[at].view(np.int64), at, at - begin, b" ".join(text_words[begin:at + n + margin]).decode()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row_key", "n_words", "shingle", "at", "lead", "around"]
        for rows in batches:
            out = []
            for key, text in zip(rows["row_key"], rows["text"], strict=True):
                for place in places(key, text):
                    out.append(place)
                    if len(out) == ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
            yield pd.DataFrame(out, columns=columns)

    return docs.select("row_key", "text").mapInPandas(
        search, "row_key long, n_words long, shingle long, at int, lead int, around string")


def occurrences(places: DataFrame, filed: DataFrame) -> DataFrame:
    """row_key, window, begin and end (in words) for every window in a document."""
    around, first = F.split("around", " "), F.col("lead") - F.col("place")
    inside = (first >= 0) & (first + F.col("n") <= F.size(around))
    same = F.array_join(F.slice(around, F.greatest(first, F.lit(0)) + 1, F.col("n")), " ") == F.col("window")
    begin = F.col("at") - F.col("place")
    return places.where("at >= 0").join(filed, "shingle").where(inside & same).select(
        "row_key", "window", begin.alias("begin"), (begin + F.col("n")).alias("end"))


def covered(spans: DataFrame) -> DataFrame:
    """row_key and n_hit: the words of each document that lie in any of its spans."""
    before = Window.partitionBy("row_key").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0)))
    return spans.select("row_key", F.greatest(new, F.lit(0)).alias("new")).groupBy("row_key").agg(F.sum("new").alias("n_hit"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """row_key, n_words, n_hit, and `items`: the sorted ids of the items found, for every different row.

    `size` is at least SHINGLE, and `filter_bits` a power of two.
    """
    windows = kept_table(item_windows(items, size))
    filed = kept_table(by_rarest_shingle(windows))
    places = kept_table(filed_places(keyed(docs), filed, size, filter_bits))
    found = kept_table(occurrences(places, filed))
    named = (
        found.select("row_key", "window").distinct().join(windows.where("item_id is not null").select("item_id", "window"), "window")
        .groupBy("row_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return (
        places.where("at < 0").select("row_key", "n_words").distinct()
        .join(covered(found.select("row_key", "begin", "end").distinct()), "row_key", "left").join(named, "row_key", "left")
        .select("row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
