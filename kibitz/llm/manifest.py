"""A Merkle manifest of a table: every row gets a short proof that it belongs to one digest.

Each row is a leaf of its group's tree, whose nodes are digests of up to eight nodes below.
The groups' roots are the leaves of one more tree, whose root stands for the whole table.
Whoever holds the root can check a row with its proof alone.

Leaves lie in aligned partitions of a fixed number, which hash the lower levels on their own.
For the upper levels the partitions meet as in a butterfly network: in each round, eight
groups of partitions swap the roots of their subtrees, member by member, and every partition
hashes the next ancestor for itself. After the last round each one holds all upper siblings,
with no pass back down the tree, and no partition ever hears from more than eight others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import stored

FANOUT = 8
#: Levels that a partition hashes on its own: it holds up to FANOUT ** LEVELS leaves.
LEVELS = 4
PROOF = "array<struct<left string, right string>>"


def digest(*columns: str) -> Column:
    """Lowercase hex SHA-256 of a row's values: '-' for null, otherwise the number of UTF-8
    bytes, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings give: the table's root if the leaf belongs to it."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 by ``order`` within the group, and the group's ``size``.

    Rows are sorted over the whole cluster, so that a group of any size is spread out.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    parts = Window.partitionBy(group)
    runs = ordered.groupBy("part", group).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "part", group, (F.sum("n").over(parts.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(parts).alias("size"))
    return ordered.join(runs, ["part", group]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def exchange(nodes: DataFrame) -> DataFrame:
    """tree, node, digest (now the tree's root) and path (the siblings on every level up to it)
    for ``nodes``: tree, node (from 0), width (the tree's nodes) and digest."""
    state = nodes.select("tree", "node", "width", "digest", F.array().cast(PROOF).alias("path"))
    widest, step = nodes.agg(F.max("width")).first()[0] or 0, 1
    while step < widest:
        state, step = _swap(state, step), step * FANOUT
    return state.drop("width")


def _swap(state: DataFrame, step: int) -> DataFrame:
    """One round: subtrees of ``step`` nodes, eight side by side, swap their roots."""
    own = F.expr(f"node div {step}")
    first, last = own - own % FANOUT, F.expr(f"(width - 1) div {step}")
    held = F.least(F.lit(step), F.col("width") - own * step)
    # A member speaks to those at its own place in the other subtrees. In a tree's last subtree,
    # which may be smaller, members also speak to the places that it lacks.
    sent = state.withColumn("own", own).withColumn("to_place", F.explode(F.sequence(
        F.col("node") % step, F.lit(step - 1).cast("long"), held))).withColumn(
        "to_subtree", F.explode(F.sequence(first, F.least(first + FANOUT - 1, last))))
    sent = sent.withColumn("to", F.col("to_subtree") * step + F.col("to_place")).where("to < width")
    heard = sent.groupBy("tree", F.col("to").alias("node")).agg(
        F.max("width").alias("width"), F.array_sort(F.collect_list(F.struct("own", "digest"))).alias("roots"),
        F.first(F.when(F.col("to") == F.col("node"), F.col("path")), ignorenulls=True).alias("path"))

    def joined(which) -> Column:
        return F.array_join(F.transform(F.filter("roots", which), lambda r: r["digest"]), "")

    heard = heard.withColumn("left", joined(lambda r: r["own"] < own)).withColumn(
        "mine", joined(lambda r: r["own"] == own)).withColumn("right", joined(lambda r: r["own"] > own))
    grows = F.col("width") > step  # a tree with one node left is complete
    return heard.select(
        "tree", "node", "width", F.when(grows, F.sha2(F.concat("left", "mine", "right"), 256)).otherwise(F.col("mine")).alias("digest"),
        F.when(grows, F.concat("path", F.array(F.struct("left", "right")))).otherwise(F.col("path")).alias("path"))


def subtree(leaves: list[str], size: int, levels: int) -> list[list[str]]:
    """A partition's nodes level by level, leaves first, in a tree of ``size`` leaves."""
    nodes = [leaves]
    while len(nodes) <= levels and FANOUT ** (len(nodes) - 1) < size:
        below = nodes[-1]
        nodes.append([hashlib.sha256("".join(below[k:k + FANOUT]).encode()).hexdigest() for k in range(0, len(below), FANOUT)])
    return nodes


def _partition_nodes(table: pa.Table, levels: int) -> list[list[str]]:
    return subtree(table.column("leaf").to_pylist(), table.column("size")[0].as_py(), levels)


def proofs(leaves: DataFrame, group: Column, order: list[str], levels: int = LEVELS) -> DataFrame:
    """``leaves`` (leaf, any others) with subroot (of the row's group), root and proof.

    A group's leaves ascend by ``order``, then by leaf; null comes first. Groups ascend by
    ``group``, a string, bytewise. A proof lists the siblings to the left and right on every
    level, joined, from the leaf up; ``folded_root`` gives the root from it. Repeated rows are
    leaves of their own. An empty table gives no rows. Columns named subroot, root or proof are
    replaced. ``levels`` sets the size of partitions and doesn't change the result.
    """
    given = leaves.drop("subroot", "root", "proof")
    keys = [f"key{k}" for k in range(len(order))]
    # The null group comes before all others, the one of the empty string among them.
    rows = stored(given.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), "leaf",
                        *[F.col(c).alias(k) for c, k in zip(order, keys)], F.struct("*").alias("row")), "manifest-leaves")
    rows = placed(rows, "tree", [*keys, "leaf"]).select(
        "tree", F.expr(f"place div {FANOUT ** levels}").alias("node"), "place", "size", "leaf", "row")

    def partition_root(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        nodes = _partition_nodes(table.sort_by("place"), levels)
        width = -(-table.column("size")[0].as_py() // FANOUT ** levels)
        return pa.table({"tree": [key[0].as_py()], "node": [key[1].as_py()], "width": [width], "digest": nodes[-1]})

    lower = rows.select("tree", "node", "place", "size", "leaf").groupBy("tree", "node").applyInArrow(
        partition_root, "tree string, node long, width long, digest string")
    trees = stored(exchange(stored(lower, "manifest-partitions")), "manifest-trees")

    groups = placed(trees.where("node = 0").select(F.lit("").alias("table"), "tree", "digest"), "table", ["tree"])
    tops = exchange(groups.select("tree", F.col("place").alias("node"), F.col("size").alias("width"), "digest")
                    .withColumnRenamed("tree", "name").withColumn("tree", F.lit("")).select("tree", "node", "width", "digest"))
    tops = groups.select("tree", F.col("place").alias("node")).join(tops.drop("tree"), "node").select(
        "tree", F.col("digest").alias("root"), F.col("path").alias("top"))
    upper = trees.join(tops, "tree").select("tree", "node", F.col("digest").alias("subroot"), "root", F.concat("path", "top").alias("path"))

    schema = f"row {given.schema.simpleString()}, subroot string, root string, proof {PROOF}"

    def prove(own: pa.Table, above: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        nodes, path = _partition_nodes(own, levels), above.column("path")[0].as_py()
        left, right = [], []
        for k in range(len(own)):
            for level in nodes[:-1]:
                start = k - k % FANOUT
                left.append("".join(level[start:k]))
                right.append("".join(level[k + 1:start + FANOUT]))
                k //= FANOUT
            left += [p["left"] for p in path]
            right += [p["right"] for p in path]
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        ends = np.arange(len(own) + 1, dtype=np.int32) * (len(nodes) - 1 + len(path))
        same = {c: pa.array([above.column(c)[0].as_py()] * len(own), pa.string()) for c in ("subroot", "root")}
        return pa.table({"row": own.column("row"), **same, "proof": pa.ListArray.from_arrays(pa.array(ends), steps)})

    proven = rows.groupBy("tree", "node").cogroup(upper.groupBy("tree", "node")).applyInArrow(prove, schema)
    return proven.select("row.*", "subroot", "root", "proof")


def check_copies(docs: DataFrame) -> DataFrame:
    """Whether a copy's texts still belong to the manifest of ``docs``.

    ``docs`` has doc_id, source, lang, n_chars, text, and copied_text, the text as the copy
    holds it. Trees are by lang. Returns doc_id, leaf, subroot, root, proof_sha256, folded_root
    (from the copy's row and the original's siblings) and verified. Nulls are values like all
    others; other columns are ignored.
    """
    leaves = docs.select("doc_id", "lang", digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         digest("doc_id", "source", "lang", "n_chars", "copied_text").alias("found"))
    proven = proofs(leaves, F.col("lang"), ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.col("found"), F.col("proof")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
