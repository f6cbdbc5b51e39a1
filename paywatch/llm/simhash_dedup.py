"""Near-duplicate documents by SimHash fingerprints, matched at anchor points.

A fingerprint is 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Two texts are linked when their fingerprints differ in at most 3 bits.

Links are found with a covering code. A pair that differs in 3 bits differs in at most one bit
of its left or of its right half. The code words of the Hamming code of length 31 are anchors:
every half lies within one bit (the covering radius) of exactly one of them. A half is copied
to all anchors within two bits, the radius plus the bit that may differ, so the pair meets at
the anchor next to either of them. Only fingerprints at the same anchor are compared.

Equal fingerprints are one node, however many texts share them. A null or empty text has the
fingerprint zero and is linked like any other.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.frames import keyed, share_of_cores
from paywatch.operators.components import connected_components

SEED = 42
MOST_BITS = 3
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str, size: int) -> int:
    """The SimHash of a text's `size`-word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split()  # on bytes: A-Z alone, and the six ASCII white-space characters
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(n, start + BLOCK) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """row_key, doc_id and fingerprint of every row."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["row_key", "doc_id"]].assign(fingerprint=[fingerprint(t, size) for t in rows["text"]])

    # A null doc_id must not turn the column into fractions on its way through pandas.
    return (
        keyed(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
        .mapInPandas(hashed, "row_key long, doc_id string, fingerprint long")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    )


def anchors(halves: np.ndarray) -> np.ndarray:
    """For each 31-bit number, the 16 code words within two bits; a code word itself 16 times.

    Bits are numbered from 1. The exclusive-or of the numbers of the set bits is zero for code
    words, so flipping the bits i and i ^ syndrome (or the one bit `syndrome`) gives a code word.
    """
    syndrome = np.zeros(len(halves), np.int64)
    for i in range(1, 32):
        syndrome ^= np.where(halves >> (i - 1) & 1, i, 0)
    i = np.arange(32)
    flip = np.where(i, 1 << np.maximum(i - 1, 0), 0)
    found = halves[:, None] ^ flip[i] ^ flip[i ^ syndrome[:, None]]
    # Each pair of bits comes up twice.
    return np.where(syndrome[:, None] == 0, halves[:, None], np.sort(found, axis=1)[:, ::2])


def at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        prints = rows["fingerprint"].to_numpy()
        for side in (0, 1):
            found = anchors(prints >> (32 * side) & 0x7FFFFFFF) | side << 31
            new = np.ones(found.shape, bool)
            new[:, 1:] = found[:, 1:] != found[:, :-1]
            yield pd.DataFrame({"anchor": found[new], "fingerprint": np.repeat(prints, new.sum(axis=1))})


def links_at(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one anchor that chains of close ones connect.

    Every fingerprint is taken once and compared with those not reached yet, so there are fewer
    links than fingerprints, not one for each pair.
    """
    left = prints
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = np.bitwise_count(left ^ front[0]) <= most
            if near.any():
                yield left[near], np.full(near.sum(), front[0])
                front, left = np.concatenate([front, left[near]]), left[~near]
            front = front[1:]


def links_by_anchor(most: int):
    """Links within each anchor, for rows that come sorted by anchor."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of(anchor: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            sizes = np.diff(np.r_[starts, len(anchor)])
            pairs = starts[sizes == 2]
            a, b = [prints[pairs]], [prints[pairs + 1]]
            close = np.bitwise_count(a[0] ^ b[0]) <= most
            a, b = [a[0][close]], [b[0][close]]
            for start, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                for x, y in links_at(prints[start:start + n], most):
                    a.append(x)
                    b.append(y)
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

        rest = pd.DataFrame({"anchor": np.array([], np.int64), "fingerprint": np.array([], np.int64)})
        for rows in batches:
            rows = pd.concat([rest, rows])
            anchor, prints = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy()
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0  # the last anchor may go on
            if whole:
                yield from of(anchor[:whole], prints[:whole])
            rest = rows.iloc[whole:]
        if len(rest):
            yield from of(rest["anchor"].to_numpy(), rest["fingerprint"].to_numpy())

    return links


def near_duplicates(docs: DataFrame, size: int = 3, most: int = MOST_BITS) -> DataFrame:
    """row_key, doc_id, fingerprint, component and component_id: the smallest doc_id that links lead to.

    At most 3 bits may differ. `component` tells components apart; one without any doc_id has a
    null component_id.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError("the anchors find links of at most 3 differing bits")
    prints = fingerprints(docs, size).checkpoint()
    n = share_of_cores(docs)
    edges = (
        prints.select("fingerprint").distinct().mapInPandas(at_anchors, "anchor long, fingerprint long")
        .repartition(n, "anchor").sortWithinPartitions("anchor")
        .mapInPandas(links_by_anchor(most), "a long, b long").distinct()
    )
    groups = connected_components(edges)
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return prints.join(named.drop("doc_id").join(ids, "component"), "fingerprint").select(
        "row_key", "doc_id", "fingerprint", "component", "component_id")
