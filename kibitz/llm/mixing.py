"""Mixing the sources of a corpus to target weights.

The corpus' words are divided into equal blocks. Sainte-Lague apportionment gives each
block to the source with the highest quotient target / (2 k + 1), k being the blocks it
already has, and divides a source's blocks over its shards in the same way. A source whose
target is less than a block gets its words one by one. A shard then
takes its quota from its documents, laid end to end in a seeded random order: whole passes
first, then the rest as one run of blocks from a seeded start. A source of any size is
spread over shards of bounded size, and only sizes per source and shard reach the driver.
"""

from __future__ import annotations

import heapq
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Lague: whole seats by highest quotient; ties go to the earlier party."""
    total = sum(votes)
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    got = [math.floor(v * seats / total + 0.5) for v in votes]
    short = seats - sum(got)
    if short > 0:
        heap = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, got))]
        heapq.heapify(heap)
        for _ in range(short):
            i = heap[0][1]
            got[i] += 1
            heapq.heapreplace(heap, (-votes[i] / (2 * got[i] + 1), i))
    elif short < 0:
        heap = [(v / (2 * n - 1), -i) for i, (v, n) in enumerate(zip(votes, got)) if n]
        heapq.heapify(heap)
        for _ in range(-short):
            _, i = heapq.heappop(heap)
            got[-i] -= 1
            if got[-i]:
                heapq.heappush(heap, (votes[-i] / (2 * got[-i] - 1), i))
    return got


def source_targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Words wanted of each source: all words shared by weight, none above ``max_repeats``
    times its size; what a full source can't take is shared again among the others."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 128, shard_words: int = 250_000, max_shards: int = 100_000,
                seed: int = 17) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (its source's), taken (words
    taken, repeats counted) and copies (whole copies for a mix of whole documents).
    Sources in code point order, null last, have the ``weights`` in turn, repeating. A null
    or empty text has size 0 and is never taken; repeated rows count as separate documents;
    other columns are ignored. The same rows and seed always give the same mix.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    found = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((n for n in found if n is not None)) + [None] * (None in found)
    sizes = [found[n] for n in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], max_repeats)
    shard_words = max(shard_words, sum(sizes) // max_shards)
    known = spark.createDataFrame(
        [(n, s, t, 1 + s // shard_words) for n, s, t in zip(names, sizes, targets)],
        "source string, source_size long, target double, shards long")
    same_source = sized.source.eqNullSafe(known.source)
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (sized.join(known, same_source).drop(known.source)
              .withColumn("spot", order)
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "shards")))

    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("size")).collect()
    units = [block_words if t >= block_words else 1 for t in targets]
    single = [round(t) if unit < block_words else 0 for t, unit in zip(targets, units)]
    shared = apportion([0.0 if unit < block_words else t for t, unit in zip(targets, units)],
                       max(1, (sum(sizes) - sum(single)) // block_words))
    by_source: dict = {}
    for cell in sorted(cells, key=lambda c: c.shard):
        by_source.setdefault(cell.source, []).append(cell)
    plan = []
    for name, unit, quota in zip(names, units, map(sum, zip(single, shared))):
        own = by_source.get(name, [])
        for cell, blocks in zip(own, apportion([c.size for c in own], quota)):
            words = min(blocks * unit, max_repeats * cell.size)
            passes, rest = divmod(words, cell.size) if cell.size else (0, 0)
            start = random.Random(f"{seed}/{name}/{cell.shard}").randrange(max(1, cell.size))
            plan.append((name, cell.shard, cell.size, passes, rest, start - start % unit))
    quota_rows = spark.createDataFrame(
        plan, "q_source string, q_shard long, cell_size long, passes long, rest long, start long")

    before = Window.partitionBy("source", "shard").orderBy("spot", "doc_id", "size")
    laid = (placed.withColumn("at", F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("at", F.coalesce("at", F.lit(0)))
            .join(quota_rows, F.col("source").eqNullSafe(F.col("q_source"))
                  & (F.col("shard") == F.col("q_shard"))))
    # The run of `rest` words from `start` may wrap around the shard's end.
    def inside(lo, hi):
        return F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), hi) - F.greatest(F.col("at"), lo))

    stop = F.col("start") + F.col("rest")
    partial = inside(F.col("start"), stop) + inside(F.lit(0), stop - F.col("cell_size"))
    begins = F.pmod(F.col("at") - F.col("start"), F.greatest("cell_size", F.lit(1))) < F.col("rest")
    return laid.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + partial).alias("taken"),
        F.when(F.col("size") > 0, F.col("passes") + begins.cast("long")).otherwise(0).alias("copies"))
