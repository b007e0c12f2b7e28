"""Iterative jobs over the who-played-whom graph.

They keep their per-player state in a DataFrame and update it with joins and
aggregations each round; only a convergence number reaches the Spark driver. The
state is checkpointed every round, so plans stay short and a lost executor costs one
round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.session import materialize


def player_edges(games: DataFrame) -> DataFrame:
    """Distinct undirected edges (u < v) between the two players of every game."""
    u = F.least("white", "black")
    v = F.greatest("white", "black")
    return games.select(u.alias("u"), v.alias("v")).where(F.col("u") != F.col("v")).distinct()


def connected_components(games: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """player, component (least name in the player's component), component_size."""
    nodes = games.select(F.explode(F.array("white", "black")).alias("node")).distinct()
    labels = components_of(player_edges(games), nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("player", "component", "component_size")


#: Rows of the state in one file, and edges that a task joins up at once.
ROWS_PER_FILE = 1 << 17


def _least_reachable(u: np.ndarray, v: np.ndarray, size: int) -> np.ndarray:
    """For each of the nodes 0 to ``size`` - 1 the least one that the edges (u, v) connect it with."""
    labels = np.arange(size)
    while True:
        lowest, updated = np.minimum(labels[u], labels[v]), labels.copy()
        for side in (u, v):
            np.minimum.at(updated, labels[side], lowest)
            np.minimum.at(updated, side, lowest)
        updated = updated[updated]
        if (updated == labels).all():
            return labels
        labels = updated


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (u, v) that connect the same nodes as those given, v being tied to the least node
    u of its group. Every ``ROWS_PER_FILE`` edges are joined up by themselves."""
    def joined(edges: pa.Table) -> pa.RecordBatch:
        ends = pa.chunked_array([*edges.column(0).chunks, *edges.column(1).chunks]).combine_chunks()
        coded = ends.dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        names, rank = coded.dictionary.take(order), np.argsort(order.to_numpy())
        u, v = rank[coded.indices.to_numpy()].reshape(2, -1)
        least = _least_reachable(u, v, len(names))
        tied = np.flatnonzero(least != np.arange(len(names)))
        return pa.RecordBatch.from_arrays([names.take(pa.array(least[tied])), names.take(pa.array(tied))], names=["u", "v"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= ROWS_PER_FILE:
            yield joined(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size:
        yield joined(pa.Table.from_batches(waiting))


def components_of(edges: DataFrame, nodes: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """player and component (its least node) for the graph with ``nodes`` (node) and
    ``edges`` (u, v).

    Tasks first join up the edges that they hold. That settles a graph whose edges fit in one
    task, without the many small queries that rounds take, all of which the Spark driver has to
    plan and keep track of. In a larger graph it shortens the paths.

    Each round every node takes the least label among itself and its neighbours, then
    jumps to its label's label; the number of rounds grows with the logarithm of the
    longest path rather than with the path itself. The labels are stored before the jump, so
    that its join reads plain tables and Spark can split the rows of a label that very many
    nodes share.
    """
    edges = materialize(edges.select("u", "v").where("u IS NOT NULL AND v IS NOT NULL"))
    tasks = 1 + edges.count() // ROWS_PER_FILE
    edges = materialize(edges.coalesce(tasks).mapInArrow(_stars, edges.schema))
    if tasks == 1:
        roots = edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        return materialize(nodes.select("node").distinct().join(roots, "node", "left")
                           .select(F.col("node").alias("player"), F.coalesce("root", "node").alias("component")))

    labels = materialize(nodes.select("node", F.col("node").alias("label")))
    files = 1 + labels.count() // ROWS_PER_FILE
    both_ways = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b")))
    for _ in range(max_rounds):
        offers = both_ways.join(labels.select(F.col("node").alias("b"), "label"), "b") \
            .select(F.col("a").alias("node"), "label", F.lit(None).alias("old")) \
            .unionByName(labels.withColumn("old", F.col("label")))
        lowest = materialize(offers.groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old")).coalesce(files))
        jumps = lowest.where("node != label").select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = materialize(lowest.join(jumps, "label", "left").select(
            "node", F.coalesce("next", "label").alias("label"), "old").coalesce(files))
        labels = updated.select("node", "label")
        if updated.where("label != old").isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return labels.select(F.col("node").alias("player"), F.col("label").alias("component"))
