"""Documents whose texts are equal apart from white space, and the one of each group that stays.

Texts without their white space are byte strings in a Patricia trie: an edge holds a run of bytes,
and the node at which a text ends stores the best of its documents. Each task first puts its own
texts into a trie, so that of many copies only one leaves the task. These go to partitions by
length and content hash, sorted by both. There every length and hash has a subtree of its own;
it is written out and forgotten when the next one begins, and Spark's sort keeps the waiting
texts on disk. Equal hashes of different texts do no harm, as the trie compares all bytes.

A null text is an empty one. White space alone, an empty text and a null are equal. Rows that
share the id of the row that stays count as that row.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.rows import batches_of, opened, rows_of

SPACES = " \t\n\v\f\r"
#: Bytes that the trie of a task holds before it passes on what it has.
HELD = 64 << 20


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many leading bytes agree."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("edge", "below", "rank", "copies")

    def __init__(self, edge: bytes):
        self.edge, self.below, self.rank, self.copies = edge, {}, None, 0


class PatriciaTrie:
    """Byte strings, each with its number of copies and the smallest rank among them."""

    def __init__(self):
        self.root, self.held = Node(b""), 0

    def add(self, text: bytes, rank: tuple, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            after = node.below.get(text[at])
            if after is None:
                after = node.below[text[at]] = Node(text[at:])
                self.held += len(after.edge) + 200
            elif not text.startswith(after.edge, at):
                same = shared_bytes(after.edge, text[at:at + len(after.edge)])
                fork = node.below[text[at]] = Node(after.edge[:same])
                after.edge = after.edge[same:]
                fork.below[after.edge[0]] = after
                after = fork
            node, at = after, at + len(after.edge)
        node.rank = rank if node.copies == 0 else min(node.rank, rank)
        node.copies += copies

    def __iter__(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Every string with its smallest rank and its copies."""
        waiting = [(self.root, b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.edge
            if node.copies:
                yield text, node.rank, node.copies
            waiting.extend((x, text) for x in node.below.values())


def rank(chars: int, doc_id) -> tuple:
    """Sorts the longest original first, then the smallest id; a missing id comes last."""
    return -chars, doc_id is None, doc_id


def one_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of one task, each once for every HELD bytes of different texts."""
    def passed_on(trie):
        return batches_of(((text, -best[0], best[2], n) for text, best, n in trie), schema, weight=0)

    trie, schema = PatriciaTrie(), None
    for batch in batches:
        schema = pa.schema([("text", pa.binary()), ("chars", pa.int64()), ("doc_id", batch.schema.field("doc_id").type), ("copies", pa.int64())])
        for text, chars, doc_id in rows_of([batch]):
            trie.add(text, rank(chars, doc_id), 1)
            if trie.held > HELD:
                yield from passed_on(trie)
                trie = PatriciaTrie()
    if schema:
        yield from passed_on(trie)


def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best document and the number of copies of each text, for rows sorted by length and hash."""
    def found(batches):
        for _, rows in groupby(rows_of(batches), lambda row: row[:2]):
            trie = PatriciaTrie()
            for _, _, text, chars, doc_id, copies in rows:
                trie.add(text, rank(chars, doc_id), copies)
            for text, best, n in trie:
                yield text, best[2], n

    given, batches = opened(batches)
    if given:
        schema = pa.schema([("text", pa.binary()), ("keep_id", given.field("doc_id").type), ("group_size", pa.int64())])
        yield from batches_of(found(batches), schema, weight=0)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    keep_id is the document that stays of those with an equal text: the one with the most code
    points in its original text, then the smallest id. Rows find their group by the SHA-256 of the
    text without white space, so a group with very many rows can be split over tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    original = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(original, SPACES, "").cast("binary")
    once = docs.select(bare.alias("text"), F.char_length(original).cast("long").alias("chars"), "doc_id").mapInArrow(
        one_per_text, f"text binary, chars long, doc_id {kind}, copies long")
    groups = (
        once.select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"), "text", "chars", "doc_id", "copies")
        .repartition("length", "hash").sortWithinPartitions("length", "hash")
        .mapInArrow(owners, f"text binary, keep_id {kind}, group_size long")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return docs.select("doc_id", F.sha2(bare, 256).alias("text_sha256")).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
