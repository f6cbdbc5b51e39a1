"""Openings that conversations share, found with adaptive radix trees.

A turn is known by 20 bytes: the first 16 of the SHA-256 of its role and text, and the number of
its words. A conversation is the string of its turns' bytes. A radix tree joins equal beginnings:
an edge holds all bytes up to the next fork, and a fork keeps its branches in a layout that grows
with their number. Only depths at which a turn ends are nodes of the result.

Each task builds the tree of its own conversations, and Spark adds up what tasks say of the same
beginning. A common opening or conversation therefore costs one row for each task, not one for
each conversation. The first pass finds the smallest conversation of every node, its owner. Owning
a node means owning all that follows on the same way, so one depth for each conversation tells
which of its nodes are its own. With it the second pass adds up whole subtrees.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.exact_dedup import shared_bytes
from paywatch.llm.rows import batches_of, rows_of

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of a turn, and where its number of words begins in them.
TURN, WORDS_AT = 20, 16
#: Bytes that the tree of a task holds before it passes on its nodes.
HELD = 32 << 20


class Branches:
    """Branches by their first byte: a short list of bytes, then an index into a list, then one place for each byte."""

    __slots__ = ("first", "below")

    def __init__(self):
        self.first, self.below = bytearray(), []

    def get(self, byte: int):
        if len(self.below) == 256:
            return self.below[byte]
        if len(self.first) == 256:
            at = self.first[byte]
            return self.below[at - 1] if at else None
        at = self.first.find(byte)
        return self.below[at] if at >= 0 else None

    def put(self, byte: int, node) -> None:
        """Add a branch, or replace the one of the same byte."""
        if len(self.below) == 256:
            self.below[byte] = node
        elif len(self.first) == 256:
            if self.first[byte]:
                self.below[self.first[byte] - 1] = node
            elif len(self.below) < 48:
                self.below.append(node)
                self.first[byte] = len(self.below)
            else:
                self.below, self.first = [self.below[at - 1] if at else None for at in self.first], bytearray()
                self.below[byte] = node
        elif (at := self.first.find(byte)) >= 0:
            self.below[at] = node
        elif len(self.first) < 16:
            self.first.append(byte)
            self.below.append(node)
        else:
            index = bytearray(256)
            for at, known in enumerate(self.first):
                index[known] = at + 1
            self.first = index
            self.put(byte, node)

    def __iter__(self):
        return (node for node in self.below if node is not None)


class Node:
    """The end of an edge, with what is said of the conversations that end there."""

    __slots__ = ("edge", "branches", "said")

    def __init__(self, edge: bytes):
        self.edge, self.branches, self.said = edge, Branches(), None


class RadixTree:
    """Conversations by their turns; `join` combines what is said of two of them."""

    def __init__(self, join: Callable[[tuple, tuple], tuple]):
        self.root, self.join, self.held = Node(b""), join, 0

    def add(self, turns: bytes, said: tuple) -> None:
        node, at = self.root, 0
        while at < len(turns):
            after = node.branches.get(turns[at])
            if after is None:
                after = Node(turns[at:])
                node.branches.put(turns[at], after)
                self.held += len(after.edge) + 300
            elif not turns.startswith(after.edge, at):
                same = shared_bytes(after.edge, turns[at:at + len(after.edge)])
                fork = Node(after.edge[:same])
                after.edge = after.edge[same:]
                fork.branches.put(after.edge[0], after)
                node.branches.put(turns[at], fork)
                after = fork
            node, at = after, at + len(after.edge)
        node.said = said if node.said is None else self.join(node.said, said)

    def nodes(self, seen: Callable[[tuple, int, int], tuple[tuple, tuple]]) -> Iterator[tuple]:
        """(digest, the parent's digest, depth, words of the last turn, *what is said) at each depth where a turn ends.

        `seen(said, depth, words)` gives what is said of a node and what it tells its parent.
        """
        walk, told, waiting = [], [], [(self.root, 0, 0, sha256(), b"")]
        while waiting:
            node, parent, depth, state, part = waiting.pop()
            edge, turns = part + node.edge, [(state.digest(), 0)]
            for at in range(0, len(edge) - TURN + 1, TURN):
                state = state.copy()
                state.update(edge[at:at + TURN])
                turns.append((state.digest(), int.from_bytes(edge[at + WORDS_AT:at + TURN])))
            part = edge[len(edge) - len(edge) % TURN:]
            waiting.extend((below, len(walk), depth + len(turns) - 1, state, part) for below in node.branches)
            walk.append((parent, depth, turns))
            told.append(node.said)
        for i in range(len(walk) - 1, -1, -1):  # branches before the fork that they leave
            (parent, depth, turns), said = walk[i], told[i]
            for k in range(len(turns) - 1, 0, -1):
                here, said = seen(said, depth + k, turns[k][1])
                yield turns[k][0], turns[k - 1][0], depth + k, turns[k][1], *here
            if i:
                told[parent] = said if told[parent] is None else self.join(told[parent], said)
            else:
                yield turns[0][0], None, 0, 0, *seen(said, 0, 0)[0]


def in_trees(names: tuple[str, ...], join, seen):
    """The nodes of each task's conversations, given as (turns, *what is said)."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in ("depth", "words", *names))])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for turns, *said in rows_of(batches):
            tree = tree or RadixTree(join)
            tree.add(turns, tuple(said))
            if tree.held > HELD:
                yield from batches_of(tree.nodes(seen), schema)
                tree = None
        if tree:
            yield from batches_of(tree.nodes(seen), schema)

    return nodes, "node binary, parent binary, " + ", ".join(f"{name} long" for name in ("depth", "words", *names))


def digests_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, for rows sorted by node and id; one id is held at a time."""
    def digests():
        for node, rows in groupby(rows_of(batches), lambda row: row[0]):
            state = sha256(str(next(rows)[1]).encode())
            for _, conv_id in rows:
                state.update(b",%d" % conv_id)
            yield node, state.hexdigest()

    return batches_of(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def turn_key(role: Column, text: Column) -> Column:
    """The bytes of a turn in hexadecimal digits; a null role or text is an empty one."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(WORD))
    return F.concat(F.left(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), F.lit(2 * WORDS_AT)), F.lpad(F.hex(words), 8, "0"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id and `turns`, the keys of its turns in order, from rows (conv_id, turn, role, text).

    A null turn comes first, and turns that share a number are ordered by their key. Rows without
    a conv_id belong to no conversation and are left out.
    """
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("turn"))
    return keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every different beginning of the conversations (conv_id, turns: see `ordered_turns`), the empty one included.

    conv_id is the smallest conversation that begins so, depth its number of turns, parent_conv_id
    the smallest one with a turn less, n_convs all that begin so, n_children the different turns
    that follow, n_leaves the beginnings below that nothing follows, saved_tokens the words below
    that need not be read again if each beginning is read once, and ends_sha256 the digest of the
    conversations that end here. A conversation may have no turns; no conversations give no rows.
    """
    ways = conversations.select("conv_id", F.unhex(F.array_join("turns", "")).alias("way")).checkpoint()
    one = F.lit(1).cast("long")

    # First pass: the smallest conversation of a node, all of them, and those that end there.
    task, schema = in_trees(("conv_id", "n_convs", "n_ends"), lambda a, b: (min(a[0], b[0]), a[1] + b[1], a[2] + b[2]), lambda said, depth, words: (said, (*said[:2], 0)))
    nodes = ways.select("way", "conv_id", one.alias("n_convs"), one.alias("n_ends")).mapInArrow(task, schema).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")).checkpoint()
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"))

    # Second pass: (conversations, depth from which one owns its nodes, children, leaves, words saved).
    def seen(said, depth, words):
        n, own_from, children, leaves, saved = said
        owned = own_from <= depth
        saved += words * (n - owned)
        return (children, leaves, saved), (n, own_from, int(owned), leaves, saved)

    task, schema = in_trees(("n_children", "n_leaves", "saved_tokens"), lambda a, b: (a[0] + b[0], min(a[1], b[1]), a[2] + b[2], a[3] + b[3], a[4] + b[4]), seen)
    zero = F.lit(0).cast("long")
    sums = ways.join(own, "conv_id", "left").select(
        "way", one.alias("n"), F.coalesce("own_from", F.lit((1 << 63) - 1)).alias("own_from"),
        zero.alias("children"), F.coalesce("leaf", zero).alias("leaves"), zero.alias("saved"),
    ).mapInArrow(task, schema).groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    ends = ways.select(F.unhex(F.sha2("way", 256)).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        digests_of_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
