"""Remove every byte that lies in a passage occurring more than once in the corpus.

Texts are parsed into phrases by a rolling hash. In each window of 200 bytes, the 32 bytes of
smallest hash are its trigger, and a phrase is a run of windows with the same trigger, up to as
many as one place of the trigger can serve. Phrases overlap, so every window lies in exactly one
phrase; since the trigger depends on the window's bytes alone, equal windows have equal triggers
wherever they stand. A phrase that holds its trigger twice, as periodic text does, may repeat
within itself, and is always looked into.

In the order of all suffixes of the corpus, repeated windows are neighbours. That order comes
from the parse and its dictionary, the different phrases. Phrases that occur twice in the parse
repeat as a whole, which counting them shows. Windows of different phrases are equal only if
the phrases share a trigger, at the edges of repeated passages; the suffix array of those
phrases puts the equal ones side by side. As no window reaches beyond its phrase, suffixes are
ordered by their first 200 bytes, and what follows a phrase in the parse never decides.

A null or short text has no window and keeps all its bytes. Rows that repeat are repeats of
each other.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.frames import keyed, kept_table, share_of_cores

LENGTH, TRIGGER = 200, 32
#: Bytes parsed at once, so that memory doesn't follow the longest text.
BLOCK = 1 << 22
#: Different phrases with one trigger that one task compares.
CROWD = 20_000
#: Phrases whose suffixes are sorted together, if their triggers allow.
SORTED_PHRASES = 300
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of each run of TRIGGER bytes, built from runs of half the length."""
    hashes, n = BYTE_CODES[data], 1
    while n < TRIGGER:
        hashes = hashes[:-n] * np.uint64(pow(BASE, n, 1 << 64)) + hashes[n:]
        n *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def phrases(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each phrase: its first window, its number of windows, its trigger's hash, and whether that occurs twice."""
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        hashes = rolling_hashes(np.frombuffer(data[begin:begin + BLOCK + LENGTH - 1], np.uint8))
        # The upper half of a key is the hash, the lower half its place: of equal hashes, the first wins.
        keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        n, whole = 1, LENGTH - TRIGGER + 1
        while 2 * n <= whole:
            keys = np.minimum(keys[:-n], keys[n:])
            n *= 2
        keys = np.minimum(keys[:len(keys) - (whole - n)], keys[whole - n:])
        # Runs of windows whose trigger stands in one place; places with equal triggers go on the same run.
        moves = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        triggers = hashes[(keys[moves] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        fresh = np.r_[True, triggers[1:] != triggers[:-1]]
        runs_from, lengths = moves[fresh], np.diff(np.r_[moves[fresh], len(keys)])
        pieces = -(-lengths // whole)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(runs_from, pieces) + nth * whole
        windows = np.diff(np.r_[starts, len(keys)])
        folded = np.searchsorted(moves, starts, "right") != np.searchsorted(moves, starts + windows - 1, "right")
        yield begin + starts, windows, np.repeat(triggers[fresh], pieces).view(np.int64), folded


def parsed(docs: DataFrame) -> DataFrame:
    """row_key, start, windows, trigger, folded and phrase (the hash of its bytes) for every phrase of every text."""
    columns = ["row_key", "start", "windows", "trigger", "folded", "phrase"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [[] for _ in columns]
            for key, text in zip(rows["row_key"], rows["text"], strict=True):
                data = text.encode()
                for starts, windows, triggers, folded in phrases(data):
                    whole = [xxhash.xxh3_64_intdigest(data[a:a + n + LENGTH - 1]) for a, n in zip(starts.tolist(), windows.tolist(), strict=True)]
                    found = np.full(len(starts), key), starts, windows, triggers, folded, np.array(whole, np.uint64).view(np.int64)
                    for column, values in zip(out, found, strict=True):
                        column.append(values)
            if out[0]:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, out), strict=True)))

    return docs.mapInPandas(parse, "row_key long, start int, windows int, trigger long, folded boolean, phrase long")


def window_hashes(data: bytes) -> list[int]:
    return [xxhash.xxh3_64_intdigest(data[i:i + LENGTH]) for i in range(len(data) - LENGTH + 1)]


def suffix_ranks(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """The rank of each suffix of `data` by its first `depth` (8 or more) bytes; equal ones share a rank.

    Prefix doubling: suffixes ordered by n bytes are ordered by 2n with the ranks n bytes on.
    Only groups that are still equal are sorted again. Suffixes shorter than `depth` have no
    meaningful rank.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)]
    keys = sum(padded[k:k + len(data)].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8))
    ranks, left, n, step = np.zeros(len(data) + depth, np.int64), np.arange(len(data)), 8, 0
    while True:
        order = np.argsort(keys)
        keys, left = keys[order], left[order]
        place, group = np.arange(len(left)), ranks[left]
        new = np.r_[True, keys[1:] != keys[:-1]][:len(left)]
        # A rank is the place of a group's first suffix in the order of all.
        begin = np.r_[True, group[1:] != group[:-1]][:len(left)]
        ranks[left] = group + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(begin, place, 0))
        left = left[~(new & np.r_[new[1:], True][:len(left)])]
        n += step
        if n == depth or not len(left):
            return ranks[:len(data)]
        step = min(n, depth - n)
        keys = ranks[left] << 32 | ranks[left + step]


def runs(places: np.ndarray) -> list[tuple[int, int]]:
    """Runs of adjacent window starts, as (first byte, byte after the last window)."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.r_[0, cuts + 1]].tolist(), (places[np.r_[cuts, len(places) - 1]] + LENGTH).tolist(), strict=True))


def shared_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For different phrases, sorted by trigger: the bytes covered by windows that two of them hold."""
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["bytes"].str.len().to_numpy()
        ends = np.cumsum(sizes)
        # Windows with different triggers differ, so all triggers can be looked at together.
        ranks = suffix_ranks(np.frombuffer(b"".join(rows["bytes"]), np.uint8))
        inside = np.repeat(ends, sizes) - np.arange(len(ranks)) >= LENGTH  # the others run into the next phrase
        times = np.bincount(ranks[inside])
        found = np.split(inside & (times[np.minimum(ranks, len(times) - 1)] > 1), ends[:-1])
        out = [(key, start + a, start + b) for key, start, twice in zip(rows["row_key"], rows["start"], found, strict=True)
               for a, b in runs(np.flatnonzero(twice))]
        return pd.DataFrame(out, columns=["row_key", "begin", "end"])

    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows])
        triggers = rows["trigger"].to_numpy()
        whole = int(np.searchsorted(triggers, triggers[-1])) if len(triggers) else 0  # the last trigger may go on
        # Few triggers at a time, so that sorting stays in the processor's cache.
        firsts = np.flatnonzero(np.r_[True, triggers[1:] != triggers[:-1]][:len(triggers)])
        cuts = np.unique(np.r_[firsts[np.searchsorted(firsts, np.arange(0, whole, SORTED_PHRASES))], whole]) if whole else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield of(rows.iloc[a:b])
        rest = rows.iloc[whole:]
    if rest is not None and len(rest):
        yield of(rest)


def phrase_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the phrases in `wanted` (row_key, start, windows, trigger, ...), cut from their texts."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for key, text, places in zip(rows["row_key"], rows["text"], rows["places"], strict=True):
                data = text.encode()
                out += [(p["trigger"], p["crowded"], key, p["start"], data[p["start"]:p["start"] + p["windows"] + LENGTH - 1]) for p in places]
            yield pd.DataFrame(out, columns=["trigger", "crowded", "row_key", "start", "bytes"])

    places = wanted.groupBy("row_key").agg(F.collect_list(F.struct("trigger", "crowded", "start", "windows")).alias("places"))
    return docs.select("row_key", "text").join(places, "row_key").mapInPandas(
        cut, "trigger long, crowded boolean, row_key long, start int, bytes binary")


def shared_by_hash(phrases_cut: DataFrame) -> DataFrame:
    """What `shared_windows` finds, for triggers with too many phrases for one task: windows are counted as rows."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, start, data in zip(rows["row_key"], rows["start"], rows["bytes"], strict=True):
                hashes = np.array(window_hashes(bytes(data)), np.uint64).view(np.int64)
                yield pd.DataFrame({"row_key": key, "begin": start + np.arange(len(hashes)), "window": hashes})

    windows = phrases_cut.mapInPandas(explode, "row_key long, begin int, window long")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(twice, "window").select("row_key", "begin", (F.col("begin") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """row_key, begin, end: byte spans, possibly overlapping, whose union is all that repeats.

    `docs` has row_key and text. Triggers with more than `crowd` different phrases are compared
    by another plan with the same result.
    """
    found = parsed(docs)
    again = found.groupBy("trigger").agg(
        F.count("*").alias("n"), ((F.min("phrase") != F.max("phrase")) | F.max("folded")).alias("mixed"))
    # Stored first: a join that follows the aggregate in one stage could not be split at a frequent trigger.
    again = kept_table(again.where("n > 1 or mixed").select("trigger", "mixed"))
    repeated = kept_table(found.join(again, "trigger"))
    mixed = repeated.where("mixed").groupBy("trigger", "phrase").agg(
        F.count("*").alias("copies"), F.max("folded").alias("folded"), F.min(F.struct("row_key", "start", "windows")).alias("first"))
    mixed = kept_table(mixed)
    phrases_of = mixed.groupBy("trigger").agg((F.count("*") > crowd).alias("crowded"), ((F.count("*") > 1) | F.max("folded")).alias("several"))
    wanted = mixed.join(phrases_of.where("several"), "trigger").select("trigger", "crowded", "first.*")
    cut = kept_table(phrase_bytes(docs, wanted))
    edges = (
        cut.where("not crowded").repartition(share_of_cores(docs), "trigger").sortWithinPartitions("trigger")
        .mapInPandas(shared_windows, "row_key long, begin int, end int")
    )
    copied = repeated.where("not mixed").unionByName(
        repeated.where("mixed").join(mixed.where("copies > 1").select("trigger", "phrase"), ["trigger", "phrase"]))
    whole = copied.select("row_key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    return whole.unionAll(edges).unionAll(shared_by_hash(cut.where("crowded")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept` (the bytes that are left) for every row of `docs`."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, spans in zip(rows["text"], rows["spans"], strict=True):
                data, kept, at, removed, merged = text.encode(), [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in (spans if spans is not None else ())):
                    if begin > at or not merged:
                        kept.append(data[at:begin])
                        merged += 1
                        at = begin
                    removed += max(0, end - at)
                    at = max(at, end)
                out.append((len(data), removed, merged, b"".join([*kept, data[at:]])))
            yield pd.concat([rows[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    rows = keyed(docs)
    spans = repeated_spans(rows.select("row_key", "text")).groupBy("row_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (
        rows.join(spans, "row_key", "left").select(F.col("doc_id").cast("string").alias("id"), "text", "spans")
        .mapInPandas(remove, "id string, n_bytes long, n_removed long, n_spans long, kept binary")
        .select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    )
