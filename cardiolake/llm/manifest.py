"""Merkle manifest of a dataset: one digest that stands for every row, and a proof for each of them.

The rows of a group are the leaves of a binary tree in key order, and the
groups' roots are the leaves of one more tree. A tree is cut into superblocks of
neighbouring leaves. Going up, each superblock is reduced on its own, and the
superblocks' roots form the next, far smaller tier. Going down, the rows of a
superblock are cogrouped with the few nodes that lie outside it, and one step
reduces them again, joins their proofs and folds the digests to verify. No task
holds more than one superblock, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import store

#: A superblock is a subtree of so many levels: up to 2,048 leaves.
BLOCK_LEVELS = 11
#: Marks of a proof's steps: the sibling stands to the left or the right, or there is none.
LEFT, RIGHT, ALONE = "<", ">", ""


def row_digest(fields: Sequence[Column | str]) -> Column:
    """Lowercase hex SHA-256 of a row's fields: each its length in bytes, a colon and its text, or `-` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(*digests: str) -> str:
    """The node above one or two neighbouring nodes, all as lowercase hex."""
    return sha256("".join(digests).encode()).hexdigest()


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        side, sibling = step[:1], step[1:]
        leaf = parent(sibling, leaf) if side == LEFT else parent(leaf, sibling) if side == RIGHT else parent(leaf)
    return leaf


def _levels(size: int, most: int) -> int:
    """Levels of a superblock in a tree of `size` nodes: fewer than `most` where the whole tree is lower."""
    return min(most, (int(size) - 1).bit_length())


def _parents(nodes: list[str]) -> list[str]:
    return [parent(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def _steps(nodes: list[str]) -> list[str]:
    """The proof step of each node of a level."""
    return [LEFT + nodes[i - 1] if i % 2 else RIGHT + nodes[i + 1] if i + 1 < len(nodes) else ALONE
            for i in range(len(nodes))]


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's `position` in its `tree` under `order`, and the tree's `size`.

    Rows are sorted over the whole cluster by tree and order, so a tree that
    holds most rows spreads over many tasks; only a count per task and tree is
    needed to number them through.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = store(ranged.withColumns({"task": F.spark_partition_id(),
                                       "line": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "ordered")
    counts = placed.groupBy("task", "tree").agg(F.count("*").alias("rows"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    shifts = counts.select("task", "tree", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return (placed.join(shifts, ["task", "tree"]).withColumn("position", F.col("line") + F.col("shift"))
            .drop("task", "line", "shift"))


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", levels))


def _tier_above(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all superblocks, numbered as nodes of the next tier."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("position"), block["size"].iloc[0]
        nodes = block["digest"].tolist()
        for _ in range(_levels(size, levels)):
            nodes = _parents(nodes)
        return pd.DataFrame({"tree": block["tree"].iloc[0], "position": block["block"].iloc[0],
                             "size": -(-size >> levels), "digest": nodes})

    return (_in_blocks(nodes.select("tree", "position", "size", "digest"), levels).groupBy("tree", "block")
            .applyInPandas(reduce, "tree string, position bigint, size bigint, digest string"))


def _tiers(leaves: DataFrame, name: str, levels: int) -> list[DataFrame]:
    """The leaves and all tiers of superblock roots above them, up to one node for each tree."""
    tiers = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        tiers.append(store(_tier_above(tiers[-1], levels), name))
        size = -(-size >> levels)
    return tiers


def _exchange(nodes: DataFrame, outer: DataFrame, levels: int, kept: Sequence[str] = (),
              claimed: str | None = None) -> DataFrame:
    """Cogroup each superblock's nodes with the proof of its root; complete the nodes' proofs in one step.

    `outer` has a row for each superblock: `tree`, `position`, `proof` (from its
    root up), `subroot` and `root`. The same columns come back for every node,
    with the columns `kept` and, if a column `claimed` is named, the root that
    its digest folds to.
    """
    columns = [*kept, "tree", "position", "proof", "subroot", "root", *(["folded"] if claimed else [])]

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("position"), above.iloc[0]
        nodes, steps, outside = block["digest"].tolist(), [], list(above["proof"])
        for _ in range(_levels(block["size"].iloc[0], levels)):
            steps.append(_steps(nodes))
            nodes = _parents(nodes)
        proofs = [[level[i >> k] for k, level in enumerate(steps)] + outside for i in range(len(block))]
        block = block.assign(proof=proofs, subroot=above["subroot"], root=above["root"])
        if claimed:
            block["folded"] = [fold(digest, proof) for digest, proof in zip(block[claimed], proofs, strict=True)]
        return block[columns]

    types = {**{f.name: f.dataType.simpleString() for f in nodes.schema}, "proof": "array<string>"}
    return (_in_blocks(nodes, levels).groupBy("tree", "block")
            .cogroup(outer.withColumnRenamed("position", "block").groupBy("tree", "block"))
            .applyInPandas(join, ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)))


def _down(tiers: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """Proofs of all superblocks of the lowest tier, from those of the trees' single top nodes."""
    for nodes in reversed(tiers[1:-1]):
        outer = _exchange(nodes, outer, levels)
    return outer


def manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang",
             claimed: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Merkle tree over all rows, with a proof for each.

    A leaf is the digest of the row's `fields` (see `row_digest`). In each value
    of `group`, leaves ascend by `key`, and every two neighbours form a node, a
    last one alone its own, until one is left: the `subroot`. Subroots in the
    order of their groups (null first, then by bytes) form `root` alike.

    Returns a row for each row: `key`, `leaf`, `subroot`, `root`, `proof` (one
    step for each level from the leaf to the root: `<` or `>` and the digest of
    the sibling on that side, empty where there is none) and `folded_root`: the
    root that the digest `claimed` leads to, by default the leaf itself. Any
    change to a row shows as a `folded_root` other than `root`. `levels` sets the
    size of a superblock, not the result.

    A null key comes first in its group; rows of equal keys are ordered by their
    digests, and repeated rows are leaves of their own. An empty table gives an
    empty result. Columns besides those named have no influence.
    """
    leaf = row_digest(fields)
    rows = store(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf.alias("digest"), (leaf if claimed is None else F.coalesce(claimed, leaf)).alias("claimed"),
        F.monotonically_increasing_id().alias("copy")), "leaves")
    # keys travel through pandas as text, which holds null beside any number
    leaves = _numbered(rows, ["key", "digest", "copy"]).withColumn("key", F.col("key").cast("string")).drop("copy")
    tiers = _tiers(leaves, "subtrees", levels)
    # a group of one row has its subroot as a leaf already
    tops = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = _tiers(_numbered(tops, ["of"]), "roots", levels)
    crown = store(upper[-1].select("tree", "position", F.array().cast("array<string>").alias("proof"),
                                   F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")), "crown")
    groups = _exchange(upper[0].withColumn("own", F.col("digest")), _down(upper, crown, levels), levels, ["of", "own"])
    outer = store(groups.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "proof",
                                F.col("own").alias("subroot"), "root"), "proofs")
    proven = _exchange(leaves.withColumn("leaf", F.col("digest")), _down(tiers, outer, levels), levels,
                       ["key", "leaf"], "claimed")
    return proven.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "leaf", "subroot", "root", "proof",
                         F.col("folded").alias("folded_root"))
