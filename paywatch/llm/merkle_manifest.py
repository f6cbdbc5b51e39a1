"""A Merkle tree over a dataset: one digest for all rows, and for each row the proof that it belongs.

Rows are grouped into trees, each sorted by the rows' order. Up to 16 consecutive digests are
hashed into their parent until one root is left, and the roots of all trees form one more tree.
A parent keeps a copy of its hash state before each child. To fold a changed row into the tree,
the state before it is taken up again and only the new digest and those to its right are hashed.

Work is cut into blocks of three levels, 4,096 neighbours at most, so no task holds a whole tree.
Blocks are hashed first, then the blocks of blocks. What stands beside the way from a block to the
root is handed down again, and every row is folded within its own block.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.rows import batches_of, opened, rows_of

FAN, LEVELS = 16, 3
BLOCK = FAN ** LEVELS
#: For each level upwards, the joined digests before and after a node among its parent's children.
BESIDE = "array<struct<before:string,after:string>>"
NODE = "tree string, place long, size long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is a dash."""
    def part(column):
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def state_after(digests: str):
    state = sha256()
    state.update(digests.encode())
    return state


class Parent:
    """The hash of some digests, with the state before each of them kept."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def beside(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


def resumed(state, digest: str, after: str) -> str:
    """The parent's digest when `digest` follows the kept state."""
    state = state.copy()
    state.update((digest + after).encode())
    return state.hexdigest()


def block_levels(digests: list[str], size: int) -> list[list[Parent]]:
    """Parents of one block, level by level: three levels, or up to the root of a tree that fits in the block."""
    levels = []
    while len(digests) > 1 or (size > BLOCK and len(levels) < LEVELS):
        levels.append([Parent(digests[i:i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each block its key, what `in_blocks` joined to it or None, its nodes and its levels."""
    for key, rows in groupby(rows_of(batches), lambda row: row[:2]):
        rows = list(rows)  # BLOCK and one at most
        above = rows.pop(0) if rows[0][2] < 0 else None
        yield key, above, rows, block_levels([row[4] for row in rows], rows[0][3])


def climbed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block as one node of the next level."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
    return batches_of((
        (tree, block, -(-rows[0][3] // BLOCK), levels[-1][0].digest if levels else rows[0][4])
        for (tree, block), _, rows, levels in blocks_of(batches)), schema)


def handed_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root of each node's tree, and what stands beside the way there."""
    def ways():
        for (tree, _), above, rows, levels in blocks_of(batches):
            for i, row in enumerate(rows):
                own = [parents[i // FAN ** (k + 1)].beside(i // FAN ** k % FAN) for k, parents in enumerate(levels)]
                yield tree, row[2], above[4], [{"before": b, "after": a} for b, a in own] + above[5]

    beside = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return batches_of(ways(), pa.schema([("tree", pa.string()), ("place", pa.int64()), ("root", pa.string()), ("beside", beside)]))


def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of each row, and the root that its present digest leads to."""
    def proofs():
        for _, above, rows, levels in blocks_of(batches):
            higher = [(state_after(x["before"]), x["after"]) for x in above[5]]
            beside_higher = "".join(x["before"] + x["after"] for x in above[5]).encode()
            for i, (_, _, _, _, leaf, _, row_id, present, _) in enumerate(rows):
                proof, node = sha256(), present
                for k, parents in enumerate(levels):
                    parent, slot = parents[i // FAN ** (k + 1)], i // FAN ** k % FAN
                    before, after = parent.beside(slot)
                    proof.update((before + after).encode())
                    node = resumed(parent.states[slot], node, after)
                proof.update(beside_higher)
                for state, after in higher:
                    node = resumed(state, node, after)
                yield row_id, leaf, above[-1], above[4], proof.hexdigest(), node

    given, batches = opened(batches)
    if given:
        names = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
        yield from batches_of(proofs(), pa.schema([("row_id", given.field("row_id").type), *((name, pa.string()) for name in names)]))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add `place`, from 0 without gaps in each `tree`, and `size`, the number of its nodes.

    Rows are sorted over all partitions and written once, so that their places stay the same
    if a task runs again. A tree may span many partitions; only their counts are added up.
    """
    ranked = (
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    )
    pieces = ranked.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranked.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def in_blocks(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Nodes by block and place; a row of `above` precedes the nodes of the block that it is about.

    Columns: tree, block, place, size, digest, beside, then the others of `nodes` and those of `above`.
    """
    own = ["tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "digest"]
    if above is None:
        rows = nodes.select(*own)
    else:
        rows = nodes.select(*own, F.lit(None).cast(BESIDE).alias("beside"), *[c for c in nodes.columns if c not in ("tree", "place", "size", "digest")]).unionByName(
            above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("size"),
                         F.col("root").alias("digest"), "beside", *[c for c in above.columns if c not in ("tree", "place", "root", "beside")]),
            allowMissingColumns=True)
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def ways_up(nodes: DataFrame, largest: int) -> DataFrame:
    """tree, place, root and beside of every node; no tree has more than `largest` nodes."""
    if largest <= 1:
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.array().cast(BESIDE).alias("beside"))
    above = ways_up(in_blocks(nodes).mapInArrow(climbed, NODE).checkpoint(), -(-largest // BLOCK))
    return in_blocks(nodes, above).mapInArrow(handed_down, f"tree string, place long, root string, beside {BESIDE}")


def manifest(rows: DataFrame, group: Column, row_id: Column, leaf: Column, present: Column | None = None) -> DataFrame:
    """row_id, leaf, subroot, root, proof_sha256, folded_root and verified of every row.

    Each `group` is a tree of its own, with its rows in the order of `row_id`; a null group or id
    comes first, and rows that share an id follow each other by digest. `leaf` is a row's digest at
    the time of the manifest and `present` that of the row as it is now, by default the same.
    subroot is the root of the row's group and root that of all groups. proof_sha256 is the digest
    of all that stands beside the way from the row to the root. A row is verified if its present
    digest still leads to the root. No rows give no rows.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"),
        row_id.alias("row_id"), leaf.alias("digest"), (leaf if present is None else present).alias("present"))
    leaves = placed(leaves, "row_id", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    blocks = ways_up(in_blocks(leaves).mapInArrow(climbed, NODE).checkpoint(), -(-largest // BLOCK)).checkpoint()
    groups = placed(blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), "name")
    tops = ways_up(groups.drop("name"), groups.count()).select("place", F.col("root").alias("top"), F.col("beside").alias("beside_top"))
    above = blocks.join(groups.select(F.col("name").alias("tree"), F.col("place").alias("nth")), "tree").join(tops.withColumnRenamed("place", "nth"), "nth").select(
        "tree", "place", F.col("top").alias("root"), F.concat("beside", "beside_top").alias("beside"), F.col("root").alias("subroot"))
    kind = leaves.schema["row_id"].dataType.simpleString()
    proofs = in_blocks(leaves, above).mapInArrow(
        folded, f"row_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
