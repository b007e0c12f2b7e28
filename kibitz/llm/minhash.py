"""Near-duplicate texts by min-max hashing.

A text is the set of its word shingles. Every hash function gives two signature values, the
smallest and the largest hash of the set, so half as many functions are evaluated as with
minima alone; both agree between two sets with a chance equal to their similarity. Bands of
signature values bring similar sets together. A pair is dropped if its signatures show that
the sets are far less similar than asked for; the links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.llm.hashing import mix, sequence_hashes, text_bytes, word_hashes
from kibitz.llm.storage import stored
from kibitz.operators.graph import components_of

BANDS, BAND_VALUES = 40, 5
_rng = np.random.Generator(np.random.PCG64(99))
_FACTORS = _rng.integers(1, 2**63, size=BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, size=BANDS * BAND_VALUES // 2, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles of a text, without regard to the case of
    A-Z. A text with fewer words than a shingle is one shingle; without words it has none."""
    found = word_hashes(text_bytes(text), lower=True)
    return np.unique(sequence_hashes(found, min(words, max(1, len(found)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest values of a non-empty set under every hash function, one row each."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        hashes = shingles[start:start + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    return np.stack([low, high])


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in signed.reshape(BAND_VALUES, BANDS):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + values)
    return keys


#: Numbers in a sketch; each holds four bits of 16 signature values.
SKETCH_LONGS = 4
_NIBBLES = np.arange(0, 64, 4, dtype=np.uint64)


def sketch(signed: np.ndarray) -> np.ndarray:
    """Four bits of every one of 64 signature values, to estimate similarities from."""
    bits = (signed[:, :SKETCH_LONGS * 8] >> np.uint64(20)) & np.uint64(15)
    return np.bitwise_or.reduce(bits.reshape(SKETCH_LONGS, 16) << _NIBBLES, axis=1)


def _may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches agree in at least two thirds of the values that are expected for
    ``percent``. At 80% that leaves out a similar pair about once in ten million."""
    differing = F.lit(0)
    for i in range(SKETCH_LONGS):
        x = a[i].bitwiseXOR(b[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return 150 * (16 * SKETCH_LONGS - differing) >= percent * 16 * SKETCH_LONGS


#: Documents of a candidate cluster that one task compares at once.
CHUNK = 256


def _pack(shingles: np.ndarray) -> bytes:
    """Six bytes of each fingerprint; within one pair of texts that is still unique."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(which, kind="stable")
    owner, which = np.repeat(np.arange(n), sizes)[order], which[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for start in range(0, len(values), 4096):
        lo, hi = np.searchsorted(which, [start, start + 4096])
        present = np.zeros((n, min(4096, len(values) - start)), dtype=np.float32)
        present[owner[lo:hi], which[lo:hi] - start] = 1
        shared += present @ present.T
    shared = shared.astype(np.int64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    links, seen = [], np.zeros(n, dtype=bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root], queue = True, [root]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(similar[at] & ~seen)
            seen[new] = True
            links += [(at, int(k)) for k in new]
            queue += new.tolist()
    return links


def _links(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Spanning links (u, v) between the ``members`` (doc_id, shingles) of each group."""
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        found = spanning_links([_unpack(s) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"u": pa.array([min(ids[a], ids[b]) for a, b in found], pa.int64()),
                         "v": pa.array([max(ids[a], ids[b]) for a, b in found], pa.int64())})

    return members.select(*keys, "doc_id", "shingles").groupBy(*keys).applyInArrow(compare, "u long, v long")


def _components(links: DataFrame) -> DataFrame:
    """doc_id and component (its smallest doc_id) of every document with a link."""
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return components_of(links, nodes).select(F.col("player").alias("doc_id"), "component")


def sign_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set, band keys and sketch of ``texts``
    (doc_id, text). Texts without words have no keys and no sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys, sketches, done = [], [], [], [], {}
            for text in batch.column(1).to_pylist():
                if text not in done:
                    shingles = shingle_set(text, shingle_words)
                    signed = signature(shingles) if len(shingles) else None
                    done[text] = (len(shingles), hashlib.sha256(shingles.tobytes()).digest()[:16],
                                  *(np.empty(0, np.int64) if signed is None else made(signed).view(np.int64)
                                    for made in (band_keys, sketch)))
                for column, value in zip((sizes, prints, keys, sketches), done[text]):
                    column.append(value)
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(k) for k in found]).astype(np.int32)),
                                              pa.array(np.concatenate(found or [np.empty(0, np.int64)])))
                     for found in (keys, sketches)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), *lists],
                names=["doc_id", "n_shingles", "print", "bands", "sketch"])

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, print binary, bands array<long>, sketch array<long>")


def candidate_edges(signed: DataFrame, percent: int) -> DataFrame:
    """Edges (u, v) that connect texts which may be similar, from their band keys and sketches.

    Every text is held against the first one of each band it shares, so the number of pairs
    grows with the number of texts. A similar pair is connected by any of the bands that it
    shares with no earlier, unrelated text. Of 40 bands a pair at 80% shares 13 on average.
    """
    banded = signed.select("doc_id", F.explode("bands").alias("band")).distinct()
    sketches = signed.groupBy("doc_id").agg(F.min("sketch").alias("sketch"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("u"), F.count(F.lit(1)).alias("n")).where("n > 1")
    leaders = shared.join(sketches.select(F.col("doc_id").alias("u"), F.col("sketch").alias("of_u")), "u").select("band", "u", "of_u")
    met = banded.join(leaders, "band").where("doc_id > u").groupBy("doc_id").agg(F.collect_set(F.struct("u", "of_u")).alias("met"))
    # Near copies share bands with many first texts. Each copy is tied to the least of these
    # only, and that one to the others, which are the same for most copies.
    firsts = met.join(sketches, "doc_id").select("doc_id", F.transform(
        F.filter("met", lambda m: _may_be_similar(m["of_u"], F.col("sketch"), percent)), lambda m: m["u"]).alias("firsts"))
    return (firsts.where(F.size("firsts") > 0)
            .select(F.array_min("firsts").alias("u"), F.explode(F.array_append("firsts", F.col("doc_id"))).alias("v"))
            .where("u < v").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar texts among ``docs`` (doc_id long, text).

    Two texts are linked if their shingle sets' intersection is at least ``percent`` hundredths
    of the union. Returns doc_id, n_shingles, component_id (smallest doc_id reachable by
    links) and kept (the one document that stays of each group). Null, empty and blank texts
    have no shingles and no links; repeated rows are returned each; other columns are ignored.

    Texts with equal sets are represented by one of them. Representatives that may be similar
    by their signatures form clusters, which are compared in two steps: every chunk of a cluster is
    compared within itself and with the cluster's first document; then documents that are
    still apart are compared across chunks. Chunks whose documents are all linked already
    need no comparison, so a large group of near copies costs about as much as its size.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(sign_texts(texts, shingle_words), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    firsts = filled.join(classes.select("print", F.col("first").alias("doc_id")), ["print", "doc_id"], "left_semi")
    star = stored(candidate_edges(firsts, percent), "candidates")

    clusters = stored(_components(star).withColumnRenamed("component", "cluster"), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [_pack(shingle_set(t, shingle_words)) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())],
                                             names=["doc_id", "cluster", "size", "shingles"])

    # Clusters grow with the corpus, so they are never broadcast to meet the texts.
    members = stored(texts.join(clusters.join(sizes, "cluster").hint("merge"), "doc_id").dropDuplicates(["doc_id"])
                     .select("doc_id", "cluster", "size", "text")
                     .mapInArrow(pack, "doc_id long, cluster long, size long, shingles binary"), "members")
    chunks = F.ceil(F.col("size") / CHUNK)
    own_chunk = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), chunks)))
    links = stored(_links(members.withColumn("chunk", F.explode(own_chunk)), ["cluster", "chunk"], percent), "links")
    large = members.where(F.col("size") > CHUNK)
    if not large.isEmpty():
        links = stored(links.unionByName(_links_across(large, links, percent)), "all-links")
    groups = _components(links)
    found = (filled.select("doc_id", "print", "n_shingles").join(classes.select("print", "first"), "print")
             .join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _links_across(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between documents of large clusters that ``links`` don't connect yet."""
    placed = (members.join(_components(links), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    # Large components get chunks of their own; all others of a cluster share some (-1).
    parts = sizes.withColumn("part", F.when(F.col("n") >= CHUNK, F.col("component")).otherwise(-1))
    wide = parts.groupBy("cluster", "part").agg(F.ceil(F.sum("n") / CHUNK).alias("chunks"))
    chunked = stored(placed.join(parts.select("cluster", "component", "part"), ["cluster", "component"])
                     .join(wide, ["cluster", "part"])
                     .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks"))
                     .select("cluster", "part", "chunk", "doc_id", "shingles"), "chunks")
    each = wide.select("cluster", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    left = each.select("cluster", F.struct("part", "chunk").alias("a"))
    right = each.select("cluster", F.struct("part", "chunk").alias("b"))
    pairs = left.join(right, "cluster").where((F.col("a") <= F.col("b")) & (
        (F.col("a.part") != F.col("b.part")) | (F.col("a.part") == -1)))
    sides = pairs.select("cluster", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("side")).select(
        "cluster", "a", "b", F.col("side.part").alias("part"), F.col("side.chunk").alias("chunk"))
    return _links(chunked.join(sides, ["cluster", "part", "chunk"]), ["cluster", "a", "b"], percent)
