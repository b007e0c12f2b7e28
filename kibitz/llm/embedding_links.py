"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again, at each depth along a random direction.
Vectors close to a split go to both sides. Vectors are compared only within leaves; a pair
that one tree parts lies together in others. The upper splits are placed at the medians of
a bounded sample, the lower ones at the centre of the branch above them, so trees grow as
deep as the data need while what every task has to know stays bounded.

A group of n near copies has n * n links, so links are never written out one by one. Every
comparison returns one row per vector: how many new links it has and one of them, such that
these rows connect all that the links connect. A link is new in the first leaf that both
vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.storage import stored
from kibitz.operators.graph import components_of

#: Vectors of a leaf that are compared in one task; larger leaves are cut into blocks.
BLOCK = 1024


@dataclass
class ProjectionTree:
    directions: np.ndarray  # one for each depth
    medians: list[np.ndarray]  # by depth and branch
    centres: np.ndarray  # of the branches below the fitted depths
    spill: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector goes to."""
        rows, leaf = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
        branch = leaf
        for depth, direction in enumerate(self.directions):
            at = (units @ direction)[rows]
            if depth < len(self.medians):
                cut = self.medians[depth][branch]
            else:
                cut = (self.centres @ direction)[branch]
            low, high = at < cut + self.spill, at >= cut - self.spill
            if depth < len(self.medians):
                branch = np.concatenate([2 * branch[low], 2 * branch[high] + 1])
            else:
                branch = np.concatenate([branch[low], branch[high]])
            leaf = np.concatenate([2 * leaf[low], 2 * leaf[high] + 1])
            rows = np.concatenate([rows[low], rows[high]])
        return rows, leaf


def grow_tree(sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator, smallest: int = 16) -> ProjectionTree:
    """A tree of ``depth`` splits, fitted to a sample of unit vectors."""
    directions = rng.normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    medians, branch = [], np.zeros(len(sample), dtype=np.int64)
    for level in range(min(depth, max(0, int(np.log2(max(1, len(sample)) / smallest))))):
        at = sample @ directions[level]
        cuts = np.array([np.median(at[branch == b]) if (branch == b).any() else 0.0 for b in range(1 << level)])
        medians.append(cuts)
        branch = 2 * branch + (at >= cuts[branch])
    centres = np.zeros((1 << len(medians), sample.shape[1]))
    np.add.at(centres, branch, sample)
    centres /= np.maximum(1, np.bincount(branch, minlength=len(centres)))[:, None]
    return ProjectionTree(directions, medians, centres, spill)


def forest_size(trees: int, depth: int) -> int:
    """How many trees of ``depth`` splits find about as many links as ``trees`` shallow ones:
    every further split parts some pairs, which other trees have to bring together."""
    return trees + 2 * max(0, depth - 6)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def met_before(leaves: list[list[int]], leaf: int) -> np.ndarray:
    """For every pair of vectors, whether they share a leaf with a lower number than ``leaf``."""
    owner = np.repeat(np.arange(len(leaves)), [len(own) for own in leaves])
    numbers = np.concatenate([np.asarray(own, dtype=np.int64) for own in leaves])
    owner, numbers = owner[numbers < leaf], numbers[numbers < leaf]
    order = np.argsort(numbers, kind="stable")
    met = np.zeros((len(leaves), len(leaves)), dtype=bool)
    for members in np.split(owner[order], np.flatnonzero(np.diff(numbers[order])) + 1):
        if len(members) > 1:
            met[np.ix_(members, members)] = True
    return met


def parents(linked: np.ndarray) -> np.ndarray:
    """The parent of every vector in a forest that spans the graph ``linked``; a root is its own."""
    parent, seen = np.arange(len(linked)), np.zeros(len(linked), dtype=bool)
    for root in range(len(linked)):
        queue = [] if seen[root] else [root]
        seen[root] = True
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new], parent[new] = True, at
            queue += new.tolist()
    return parent


def similar_embeddings(vectors: DataFrame, cosine: float = 0.93, trees: int = 8, leaf_size: int = 1024,
                       spill: float = 0.02, sample_size: int = 20_000, seed: int = 11) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``. Returns vec_id, n_links, component_id (smallest vec_id
    reachable by links) and kept (whether that is the row's own). Vectors that are null,
    empty or zero or hold a null or non-finite component have no links, nor do vectors of
    different length. Equal vectors are compared once and counted each. ``trees`` are grown for
    up to six splits, and more for deeper trees. At most
    ``sample_size`` vectors, chosen by a seeded hash, place the splits; all are indexed.
    """
    spark = vectors.sparkSession

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for values in batch.column(1).to_pylist():
                own = np.array([np.nan if v is None else v for v in values or []], dtype=np.float64)
                largest = np.abs(own).max(initial=0.0)
                good = np.isfinite(largest) and largest > 0
                # Scaled by a power of two, which changes no cosine, so that squares stay finite.
                raw.append((own / 2.0 ** np.floor(np.log2(largest))).tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary()), batch.column(2)],
                                             names=["vec_id", "vector", "label"])

    label_type = vectors.schema["label"].dataType.simpleString()
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").mapInArrow(
        check, f"vec_id long, vector binary, label {label_type}"), "vectors")
    valid = rows.where("vector IS NOT NULL AND label IS NOT NULL")
    same = ["label", "vector"]
    classes = stored(valid.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct")
    sizes = {r.size: r.n for r in classes.groupBy(F.octet_length("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    forests = {}
    for size, n in sizes.items():
        sample = classes.where(F.octet_length("vector") == size).orderBy(F.xxhash64(F.lit(seed), "first")) \
            .limit(sample_size).select("vector").toPandas()["vector"]
        units = _unit(np.stack([np.frombuffer(v) for v in sample]))
        depth = max(0, int(np.ceil(np.log2(n / leaf_size))))
        forests[size] = [grow_tree(units, depth, spill, np.random.default_rng([seed, size, t]))
                         for t in range(forest_size(trees, depth))]
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(3).to_pylist()
            lengths = np.array([len(v) for v in raw])
            for size in np.unique(lengths).tolist():
                chosen, forest = np.flatnonzero(lengths == size), shared.value[size]
                units = _unit(np.stack([np.frombuffer(raw[i]) for i in chosen]))
                # Without splits, all trees are one leaf.
                found = [tree.leaves(units) for tree in (forest if len(forest[0].directions) else forest[:1])]
                at = np.concatenate([rows for rows, _ in found])
                leaf = np.concatenate([(number << 48) + leaf for number, (_, leaf) in enumerate(found)])
                order = np.lexsort((leaf, at))
                at, leaf = at[order], leaf[order]
                ends = np.searchsorted(at, np.arange(len(chosen) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(chosen)).columns, pa.array(np.full(len(chosen), size)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))],
                    names=["label", "first", "copies", "vector", "size", "leaves"])

    key = ["label", "size", "leaf"]
    placed = stored(classes.select("label", "first", "copies", "vector").mapInArrow(
        place, f"label {label_type}, first long, copies long, vector binary, size long, leaves array<long>"), "leaves")
    each = placed.withColumn("leaf", F.explode("leaves"))
    counts = each.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = (each.join(counts, key).withColumn("own", F.pmod(F.xxhash64("first"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        units = _unit(np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()]))
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        if table.column("a")[0] != table.column("b")[0]:
            own = table.column("own").to_numpy()
            linked &= own[:, None] != own
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        if len(some):
            leaves = table.column("leaves").take(pa.array(some)).to_pylist()
            linked &= ~met_before(leaves, table.column("leaf")[0].as_py())
        ids, copies = table.column("first").to_numpy()[some], table.column("copies").to_numpy()[some]
        others, parent = linked @ copies, ids[parents(linked)]
        new = others > 0
        return pa.table({"first": ids[new], "parent": parent[new], "others": others[new].astype(np.int64)})

    links = stored(blocks.select(*key, "a", "b", "own", "first", "copies", "vector", "leaves").groupBy(*key, "a", "b")
                   .applyInArrow(compare, "first long, parent long, others long"), "links")
    linked = links.groupBy("first").agg(F.sum("others").alias("others"))
    edges = links.where("first != parent").select(F.least("first", "parent").alias("u"), F.greatest("first", "parent").alias("v"))
    groups = components_of(edges.distinct(), linked.select(F.col("first").alias("node"))).select(
        F.col("player").alias("first"), "component")
    known = classes.join(linked, "first", "left").join(groups, "first", "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
