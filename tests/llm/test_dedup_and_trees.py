"""Exact duplicates, the dataset manifest and shared openings against plain statements of their results."""

import random

import plain
import pytest
from pyspark.sql import functions as F

from paywatch.llm import exact_dedup, merkle_manifest, prefix_trie, queries


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_equal_texts_named_by_words(spark):
    rows = [("b", "x y"), ("a", "xy "), ("é", "xy  z")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string"))
    assert in_order(found.collect()) == in_order(plain.equal_texts(rows))


def test_a_trie_tells_texts_apart_whatever_their_order():
    draw = random.Random(3)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(12))) for _ in range(500)] + [b"a" * 5000, b"a" * 5000 + b"b"]
    trie = exact_dedup.PatriciaTrie()
    for i, text in enumerate(texts):
        trie.add(text, (0, False, -i), 1)
    assert {t: (-best[2], n) for t, best, n in trie} == {t: (len(texts) - 1 - texts[::-1].index(t), texts.count(t)) for t in texts}


def test_rows_with_equal_length_and_hash_are_still_compared():
    import pyarrow as pa

    rows = pa.RecordBatch.from_pylist([{"length": 2, "hash": 7, "text": t, "chars": 2, "doc_id": i, "copies": 1} for i, t in enumerate([b"ab", b"cd", b"ab"])])
    found = [r for b in exact_dedup.owners(iter([rows])) for r in b.to_pylist()]
    assert sorted((r["text"], r["keep_id"], r["group_size"]) for r in found) == [(b"ab", 0, 2), (b"cd", 1, 1)]


def test_registered_query_of_equal_texts(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert in_order(queries.equal_documents(spark, folder).collect()) == in_order(plain.equal_texts(rows))


@pytest.mark.parametrize("sizes", [(1,), (2, 1, 16, 17, 40), (4096,), (4097, 3, 300)])
def test_manifest(spark, sizes):
    names = [None, "", "b", "é", "a"]
    rows = [(names[g], i * 7 % 9973, plain.sha(f"{g}/{i}")) for g, n in enumerate(sizes) for i in range(n)]
    rows = [(*r, plain.sha(r[2]) if r[1] % 5 == 0 else r[2]) for r in rows]
    frame = spark.createDataFrame(rows, "name string, id long, leaf string, now string").repartition(3)
    found = merkle_manifest.manifest(frame, F.col("name"), F.col("id"), F.col("leaf"), F.col("now")).collect()
    assert in_order(r[:6] for r in found) == in_order(plain.manifest(rows))
    assert all(r.verified == (r.row_id % 5 != 0) for r in found)


def test_row_digest(spark):
    found = spark.range(1).select(merkle_manifest.row_digest(F.lit(12), F.lit("é"), F.lit(None), F.lit("")).alias("d")).first().d
    assert found == plain.sha("2:122:é-0:")


def turns_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_shared_openings(spark):
    # Made-up conversations: few different turns, so that many beginnings meet, and one very long conversation.
    draw = random.Random(8)
    made = {c: [(draw.choice(["user", "system", ""]), draw.choice(["hello there", "a b  c", ""])) for _ in range(draw.randrange(1, 6))] for c in range(3, 300, 2)}
    made |= {c: [("user", f"turn {i}") for i in range(500)] for c in (1000, 1001)} | {c: [("user", f"first {c}")] for c in range(2000, 2300)}
    frame = spark.createDataFrame(turns_of(made), "conv_id long, turn long, role string, text string, depth string").repartition(5)
    assert in_order(prefix_trie.prefix_nodes(prefix_trie.ordered_turns(frame)).collect()) == in_order(plain.beginnings(made))


def test_shared_openings_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 0, "user", "hi you"), (2, 1, "user", "hi you"), (2, 0, "", ""), (None, 0, "user", "lost")]
    found = prefix_trie.prefix_nodes(prefix_trie.ordered_turns(spark.createDataFrame(rows, schema))).collect()
    same = [("", ""), ("user", "hi you")]
    assert in_order(found) == in_order(plain.beginnings({1: same, 2: same}))
    assert prefix_trie.prefix_nodes(prefix_trie.ordered_turns(spark.createDataFrame([], schema))).count() == 0
    silent = spark.createDataFrame([(5, []), (4, [])], "conv_id long, turns array<string>")
    assert in_order(prefix_trie.prefix_nodes(silent).collect()) == in_order(plain.beginnings({4: [], 5: []}))


def test_branches_grow_through_every_layout():
    branches = prefix_trie.Branches()
    for byte in range(0, 512, 2):
        branches.put(byte % 257 % 256, byte)
    expected = {}
    for byte in range(0, 512, 2):
        expected[byte % 257 % 256] = byte
    assert {b: branches.get(b) for b in range(256)} == {b: expected.get(b) for b in range(256)}
    assert sorted(branches) == sorted(expected.values())
