"""A Merkle manifest of a document table, and proofs that rows are unchanged.

Every row is a leaf.  The leaves of a source, in ascending order of doc_id, form
a tree in which runs of three nodes have one parent; the roots of all sources
form another such tree, whose root stands for the whole table.  With its
siblings on the way up, any row can be checked against that root alone.

A tree is worked on in superblocks, subtrees of at most 3**LEVELS leaves, so no
task holds more of a source than that.  On the way up each superblock becomes
one outer node; outer nodes are superblocks of the next layer in turn.  On the
way down each superblock is cogrouped with the proof of its outer node, and one
function reduces it, joins both parts of each proof and folds the proofs.

Defined results: rows without a source form a source of their own, ordered
first; rows with equal doc_ids are ordered by their leaves, and null ids come
first.  An empty table has no rows in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Nodes with one parent.
RUN = 3
#: Levels of a superblock.
LEVELS = 6

PROOF = "left array<string>, right array<string>, subroot string, root string"


def leaf_digest(*values: Column | str) -> Column:
    """The sha256 of some columns: each - if null, else its length in UTF-8
    bytes, a colon and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above a row of nodes until one remains."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def subtree(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and all levels above them."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([joined(*below[k:k + RUN]) for k in range(0, len(below), RUN)])
    return rows


def siblings(rows: list[list[str]], k: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node k in its run, level by level."""
    left, right = [], []
    for row in rows[:-1]:
        first = k - k % RUN
        left.append("".join(row[first:k]))
        right.append("".join(row[k + 1:first + RUN]))
        k //= RUN
    return left, right


def fold(node: str, left: list[str], right: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for a, b in zip(left, right):
        node = joined(a, node, b)
    return node


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's position in its tree, by the given order, and the size
    of the tree.

    Nodes are dealt out by range, so a large tree spreads over many tasks; only
    the number of rows that each tree has in each task is gathered."""
    dealt = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
             .withColumn("id", F.monotonically_increasing_id())
             .withColumn("part", F.shiftright("id", 33)))
    counts = dealt.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = counts.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return (dealt.join(before, ["tree", "part"])
            .withColumn("position", F.col("id") + F.col("shift")).drop("id", "part", "shift"))


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / RUN ** levels).alias("block")


def outer_nodes(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock: tree, position, size and digest."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size = int(block["size"].iloc[0])
        top = subtree(block["digest"].tolist(), min(levels, height(size)))[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "position": block["position"].iloc[:1] // RUN ** levels,
                             "size": -(-size // RUN ** levels), "digest": top})

    return (nodes.select("tree", "position", "size", "digest").groupBy("tree", _block(levels))
            .applyInPandas(reduce, "tree string, position bigint, size bigint, digest string"))


def with_proofs(nodes: DataFrame, outer: DataFrame, levels: int,
                result: Callable[[pd.DataFrame, list, pd.Series], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Cogroups the superblocks of nodes with the proofs of their outer nodes.
    result takes the nodes in order, their siblings inside the superblock and
    the proof of the outer node."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        rows = subtree(block["digest"].tolist(), min(levels, height(int(block["size"].iloc[0]))))
        return result(block, [siblings(rows, k) for k in range(len(block))], above.iloc[0])

    return (nodes.groupBy("tree", _block(levels))
            .cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(finish, schema))


def _longer_proofs(block: pd.DataFrame, inner: list, above: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "tree": block["tree"].tolist(), "position": block["position"].tolist(),
        "left": [[*left, *above["left"]] for left, _ in inner], "right": [[*right, *above["right"]] for _, right in inner],
        "subroot": above["subroot"], "root": above["root"]})


def layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their outer nodes, and so on until each tree has one."""
    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1 or len(found) == 1:
        found.append(outer_nodes(found[-1], levels).checkpoint())
        largest = -(-largest // RUN ** levels)
    return found


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Checks every row of leaves (doc_id, source, leaf and presented) against
    the manifest of all.

    leaf is the row's digest when the manifest is made and presented the one of
    the copy to check.  Returns doc_id, leaf, the subroot of its source, the
    root, a sha256 of the proof (proof_sha256), the root that presented leads to
    (folded_root) and whether that is the root (verified)."""
    rows = placed(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        "doc_id", F.col("leaf").alias("digest"), "presented"), "doc_id", "digest", "presented")
    inner = layers(rows, levels)
    # The sources' roots are the leaves of one more tree.
    subroots = placed(inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    above = layers(subroots, levels)
    proofs = above[-1].select("tree", "position", F.array().cast("array<string>").alias("left"),
                              F.array().cast("array<string>").alias("right"),
                              F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    schema = f"tree string, position bigint, {PROOF}"
    for nodes in reversed(above[:-1]):
        proofs = with_proofs(nodes, proofs, levels, _longer_proofs, schema)
    proofs = (subroots.select("position", F.col("name").alias("tree"), "digest").join(proofs.drop("tree"), "position")
              .select("tree", F.lit(0).cast("long").alias("position"), "left", "right", F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(inner[1:-1]):
        proofs = with_proofs(nodes, proofs, levels, _longer_proofs, schema)

    def checked(block: pd.DataFrame, found: list, outer: pd.Series) -> pd.DataFrame:
        rest = "".join(a + b for a, b in zip(outer["left"], outer["right"]))
        folded = [fold(fold(node, *own), outer["left"], outer["right"]) for node, own in zip(block["presented"], found)]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": outer["subroot"], "root": outer["root"],
            "proof_sha256": [joined(*(a + b for a, b in zip(*own)), rest) for own in found],
            "folded_root": folded, "verified": [root == outer["root"] for root in folded]})

    result = T.StructType([T.StructField("doc_id", leaves.schema["doc_id"].dataType),
                           *[T.StructField(c, T.StringType()) for c in
                             ["leaf", "subroot", "root", "proof_sha256", "folded_root"]],
                           T.StructField("verified", T.BooleanType())])
    return with_proofs(rows, proofs, levels, checked, result)
