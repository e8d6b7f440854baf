"""Merkle trees over the rows of a table, with a proof for every row.

Rows of a group are the leaves of a tree; the groups' roots are the leaves of one more
tree, whose root stands for the whole table.  Digests travel up and proofs travel down
in the order of nodes: a node's number names its parent, and Spark's sorted shuffle is the
queue that delivers all messages for the same block of nodes together, from disk if need be.
A block spans several levels, so a trillion rows take few deliveries.  On the way up a
block sends its root's digest on, on the way back each block gets the end of the proof that
its nodes have in common and adds their own siblings.

A digest is the lowercase hex SHA-256 of its children's digests, put together as text.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.storage import stored

#: Children of a node, and levels that one block spans.
RUN, LEVELS = 8, 4

PROOF = "array<struct<before:string,after:string>>"
STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(columns: list[Column]) -> Column:
    """A digest of a row: each value as its count of UTF-8 bytes, a colon and the value; ``-`` if null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's siblings on, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def levels_above(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of a block and of each level above them."""
    out = [digests]
    for _ in range(levels):
        out.append([sha256("".join(out[-1][i:i + RUN]).encode()).hexdigest() for i in range(0, len(out[-1]), RUN)])
    return out


def _height(count: Column) -> Column:
    """Levels above ``count`` nodes, as far as one block reaches."""
    out = F.lit(LEVELS)
    for level in range(LEVELS - 1, -1, -1):
        out = F.when(count <= RUN ** level, level).otherwise(out)
    return out


def block_root(block: pa.Table) -> pa.Table:
    """One row for a block of nodes: the node that stands for it in the next level of blocks."""
    block = block.sort_by("node")
    height = block["height"][0].as_py()
    top = levels_above(block["digest"].to_pylist(), height)[-1][0]
    return pa.table({"tree": block["tree"][:1], "node": pa.array([block["block"][0].as_py()], pa.int64()),
                     "nodes": pa.array([-(-block["nodes"][0].as_py() // RUN ** height)], pa.int64()), "digest": [top]})


def block_proofs(block: pa.Table) -> pa.Table:
    """A block's nodes with their proofs: siblings inside the block, then the block's own proof."""
    block = block.sort_by("node")
    levels = levels_above(block["digest"].to_pylist(), block["height"][0].as_py())
    above, proofs = block["above"][0].as_py(), []
    for place in range(block.num_rows):
        proof = []
        for level in levels[:-1]:
            start = place - place % RUN
            proof.append({"before": "".join(level[start:place]), "after": "".join(level[place + 1:start + RUN])})
            place //= RUN
        proofs.append(proof + above)
    return block.drop_columns(["block", "height", "above"]).append_column("proof", pa.array(proofs, STEP))


def numbered(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves(tree, digest, ...)`` with their place ``node`` in the tree, from 0, and the tree's count ``nodes``.

    Rows are sorted across the cluster; only the counts of each partition are added up.
    """
    at = F.monotonically_increasing_id()
    spread = leaves.repartitionByRange("tree", *order, "digest").sortWithinPartitions("tree", *order, "digest")
    placed = stored(spread.withColumns({"part": F.shiftright(at, 33), "nth": at.bitwiseAND((1 << 33) - 1)}), "leaf-order")
    parts = placed.groupBy("tree", "part").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(whole).alias("nodes"),
                         (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn("node", F.col("nth") + F.col("shift")).drop("part", "nth", "shift")


def upwards(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, then the nodes above each level of blocks; the last table has the roots alone."""
    blocked = lambda df: df.withColumns({"block": F.floor(F.col("node") / RUN ** LEVELS), "height": _height(F.col("nodes"))})
    steps = [blocked(leaves)]
    while steps[-1].where("nodes > 1").take(1):
        nodes = steps[-1].select("tree", "block", "node", "nodes", "height", "digest")
        above = nodes.groupBy("tree", "block").applyInArrow(block_root, nodes.select("tree", "node", "nodes", "digest").schema)
        steps.append(blocked(stored(above, "block-roots")))
    return steps


def downwards(steps: list[DataFrame], found: DataFrame) -> DataFrame:
    """The leaves with ``proof``, given the proofs ``above`` of all roots; other columns of ``found`` go down unchanged."""
    for nodes in reversed(steps):
        joined = nodes.join(found, ["tree", "block"])
        schema = joined.drop("block", "height", "above").withColumn("proof", F.array().cast(PROOF)).schema
        proved = joined.groupBy("tree", "block").applyInArrow(block_proofs, schema)
        if nodes is not steps[0]:
            kept = [c for c in found.columns if c not in ("tree", "block", "above")]
            found = stored(proved.select("tree", F.col("node").alias("block"), F.col("proof").alias("above"), *kept), "block-proofs")
    return proved


def manifest(rows: DataFrame, digest: str, group: str, key: str) -> DataFrame:
    """Every row with its proof that it belongs to the table.

    Column ``digest`` holds the rows' digests.  Rows of one ``group`` form a tree in the order
    of ``key``, nulls first and rows with equal keys by digest; trees follow in the order of
    ``group``, nulls first.  Every run of eight nodes, and what is left at the end, has one parent,
    until one node remains; a single row is its own root.  Repeated rows are leaves of
    their own.  An empty table gives an empty result.

    Returns ``row``, all columns of the row, ``subroot``, the root of its group, ``root``, and
    ``proof``, which starts with the row's siblings and ends with those of its group.
    """
    leaves = rows.select(F.struct(F.col(group)).alias("tree"), F.col(digest).alias("digest"), F.struct(*map(F.col, rows.columns)).alias("row"))
    steps = upwards(numbered(leaves, [F.col("row")[key]]))
    groups = steps[-1].select(F.struct(F.lit(0)).alias("tree"), "digest", F.col("tree").alias("name"))
    top = upwards(numbered(groups, [F.col("name")]))
    root = top[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PROOF).alias("above"), F.col("digest").alias("root"))
    proved = downwards(top, root)
    found = stored(proved.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("proof").alias("above"),
                                 F.col("digest").alias("subroot"), "root"), "group-proofs")
    return downwards(steps, found).select("row", "subroot", "root", "proof")
