"""Removal of long passages that occur earlier in a corpus.

Every byte string of ``length`` bytes that also starts earlier is removed. Suffixes are
indexed at anchor positions only: each string's anchor is its least-hashed short gram, so
equal strings have the same anchor, wherever they lie. Neighbouring strings with one anchor
form a run, and a run stands in the suffix array under its anchor's fingerprint, then its
own. A suffix array is kept in slices by fingerprint, each sorted.

New batches of documents get suffix arrays of their own and are merge-scanned with the
arrays that exist already. Arrays of equal size are merged, so that after n batches there
are at most log2(n) + 1 of them. A run that equals an earlier one is removed whole. Where
only the anchors are equal, the texts decide: the strings of these runs are compared one by
one in a second scan. Most chance matches of an anchor need none: equal strings also agree in
half of what lies beside it, of which each run keeps short fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.llm.hashing import RangeHashes, mix, text_bytes
from kibitz.llm.storage import stored

GRAM = 24
_PART = 1 << 21
_POSITION = np.uint64(_PART * 2 - 1)
BLOCK_RUNS = 1 << 18
ROW = "kind int, slice int, state int, rows binary"
#: Flipped in packed ids, so that unsigned order is the order of signed ids.
_SIGN = np.uint64(1 << 63)
#: A run's number of strings is in the low half of its column, the fingerprints of what lies
#: beside its anchor are in the high half.
_COUNT = np.uint64((1 << 32) - 1)
_BEFORE, _AFTER = np.uint64(32), np.uint64(48)
RUNS, SPANS, UNSURE = 0, 1, 2
FRESH, MERGED, LEFT = 0, 1, 2


def _beside(hashes: RangeHashes, anchors: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """16 bits each for the bytes before and after the anchors of runs, not 0 where a run has a
    string that holds them. Every string holds one of the two ranges."""
    before = (length - GRAM) // 2
    found = np.zeros(len(anchors), np.uint64)
    for place, has, low, high in ((_BEFORE, anchors - starts >= before, anchors - before, anchors + GRAM),
                                  (_AFTER, anchors - (starts + counts - 1) < before, anchors, anchors + length - before + 1)):
        found[has] |= np.maximum(mix(hashes.of(low[has], high[has])) >> np.uint64(48), np.uint64(1)) << place
    return found


def anchored_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Runs of a text's strings with the same anchor, as columns: anchor fingerprint, run
    fingerprint, start, number of strings with what ``_beside`` gives."""
    found = []
    for begin in range(0, max(0, len(data) - length + 1), _PART):
        part = data[begin:begin + _PART + length - 1]
        hashes = RangeHashes(part)
        grams = mix(hashes.grams(GRAM))
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, length - GRAM + 1
        while 2 * reach <= wanted:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < wanted:
            least = np.minimum(least[:len(least) - (wanted - reach)], least[wanted - reach:])
        anchors = (least & _POSITION).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        counts = np.diff(np.append(starts, len(anchors)))
        own = hashes.of(starts, starts + counts + length - 1)
        run = mix(own + (anchors[starts] - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                  + counts.astype(np.uint64))
        # Anchors are small hashes by choice; mixed again, they spread over the whole range.
        found.append(np.stack([mix(grams[anchors[starts]]), run, (starts + begin).astype(np.uint64),
                               counts.astype(np.uint64) | _beside(hashes, anchors[starts], starts, counts, length)]))
    return np.concatenate(found, axis=1) if found else np.empty((4, 0), np.uint64)


def pack(rows: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, the first one as differences, byte by byte: the many zero
    bytes then lie together and compress away."""
    rows = rows.copy()
    rows[0, 1:] -= rows[0, :-1].copy()
    return np.ascontiguousarray(rows.astype("<u8")).view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes()


def unpack(raw: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(columns, 8, -1)
    rows = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8").reshape(columns, -1)
    return np.concatenate([np.cumsum(rows[:1], axis=1, dtype=np.uint64), rows[1:]])


def first_seen(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts rows (anchor, run, doc, start, ...) and marks the first of each run."""
    rows = rows[:, np.lexsort(rows[3::-1])]
    same = np.zeros(rows.shape[1], dtype=bool)
    same[1:] = (rows[:4, 1:] == rows[:4, :-1]).all(axis=0)
    rows = rows[:, ~same]
    first = np.ones(rows.shape[1], dtype=bool)
    first[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return rows, first


def _slices(kind: int, keys: np.ndarray, rows: np.ndarray, slices: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Packed rows for each slice of the key range; ``keys`` are sorted."""
    owner = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for lo, hi in zip(cuts, np.append(cuts[1:], len(owner))):
        yield kind, int(owner[lo]), FRESH, pack(rows[:, lo:hi])


def _by_document(kind: int, rows: np.ndarray, slices: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Rows (doc, ...) dealt to slices of documents, which hold far less than those of runs."""
    slices = max(1, slices // 4)
    keys = mix(rows[0])
    order = np.lexsort((rows[1], keys))
    yield from _slices(kind, keys[order], rows[:, order], slices)


def _spans(rows: np.ndarray, length: int) -> np.ndarray:
    return np.stack([rows[2], rows[3], (rows[4] & _COUNT) + np.uint64(length - 1)])


def _may_share(rows: np.ndarray) -> np.ndarray:
    """Marks runs (sorted by anchor) that may have a string in common with another run, one of
    the two being new."""
    anchor = np.cumsum(np.diff(rows[0], prepend=rows[0][:1] + np.uint64(1)) != 0).astype(np.uint64)
    marked = np.zeros(rows.shape[1], dtype=bool)
    for place in (_BEFORE, _AFTER):
        beside = rows[4] >> place & np.uint64(0xFFFF)
        at = np.flatnonzero(beside)
        _, group = np.unique(anchor[at] << np.uint64(16) | beside[at], return_inverse=True)
        marked[at] |= ((np.bincount(group) > 1) & (np.bincount(group, weights=rows[5, at] == FRESH) > 0))[group]
    return marked


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
        names=["kind", "slice", "state", "rows"])


def _suffix_arrays(runs_of: Callable, length: int, slices: int) -> Callable:
    """Sorted arrays of the runs that ``runs_of`` finds in each row of a batch. What repeats
    within one block of texts is settled there."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush():
            rows, first = first_seen(np.concatenate(waiting, axis=1))
            out = list(_slices(RUNS, rows[0, first], rows[:, first], slices))
            if not first.all():
                out += _by_document(SPANS, _spans(rows[:, ~first], length), slices)
            return _batch(out)

        for part in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            for row in zip(*(c.to_pylist() for c in part.columns)):
                anchors, runs, starts, counts = runs_of(*row[1:])
                if len(anchors):
                    waiting.append(np.stack([anchors, runs, np.full(len(anchors), row[0], np.int64).view(np.uint64) ^ _SIGN, starts, counts]))
                    size += len(anchors)
                if size >= BLOCK_RUNS:
                    yield flush()
                    waiting, size = [], 0
        if waiting:
            yield flush()
    return build


def _merge_scan(length: int, slices: int, keep: bool, look_closer: bool) -> Callable:
    """Scans all arrays of a slice in one order: what repeats, what needs a closer look, and
    the new array."""
    def scan(table: pa.Table) -> pa.Table:
        packed = table.column("rows").to_pylist()
        if table.column("kind")[0].as_py() == SPANS:
            spans = np.concatenate([unpack(p, 3) for p in packed], axis=1)
            return pa.Table.from_batches([_batch([(SPANS, table.column("slice")[0].as_py(), FRESH,
                                                   pack(spans[:, np.lexsort(spans[1::-1])]))])])
        rows = np.concatenate([
            np.concatenate([own := unpack(p, 5), np.full((1, own.shape[1]), state, np.uint64)])
            for p, state in zip(packed, table.column("state").to_pylist())], axis=1)
        rows, first = first_seen(rows)
        out = []
        again = ~first & (rows[5] == FRESH)
        if again.any():
            out += _by_document(SPANS, _spans(rows[:, again], length), slices)
        rows = rows[:, first]
        if look_closer and (close := _may_share(rows)).any():
            out += _by_document(UNSURE, np.stack([rows[2], rows[3], rows[4] & _COUNT, rows[0]])[:, close], slices)
        if keep and (stays := rows[5] != LEFT).any():
            out += _slices(RUNS, rows[0, stays], rows[:5, stays], slices)
        return pa.Table.from_batches([_batch(out)])
    return scan


class SuffixIndex:
    """Suffix arrays of the batches of documents added so far."""

    def __init__(self, spark: SparkSession, length: int, slices: int):
        self.spark, self.length, self.slices = spark, length, slices
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, keep: bool = True) -> DataFrame:
        """Scans ``docs`` (doc_id, text) with all that was added before, which must have
        smaller ids. Returns found rows: spans to remove and runs to look at closer.
        Without ``keep``, the batch is scanned but not added."""
        length = self.length
        arrays = docs.select("doc_id", "text").mapInArrow(
            _suffix_arrays(lambda text: anchored_runs(text_bytes(text), length), length, self.slices), ROW)
        size, merged = 1, 0
        while keep and merged < len(self.levels) and self.levels[-1 - merged][0] == size:
            size, merged = 2 * size, merged + 1
        for i, (_, level) in enumerate(self.levels):
            state = MERGED if i >= len(self.levels) - merged else LEFT
            arrays = arrays.unionByName(level.withColumn("state", F.lit(state)))
        found = stored(arrays.groupBy("kind", "slice").applyInArrow(
            _merge_scan(length, self.slices, keep, True), ROW), "suffix-arrays")
        if keep:
            self.levels = self.levels[:len(self.levels) - merged] + [(size, found.where(F.col("kind") == RUNS))]
        return found.where(F.col("kind") != RUNS)


def _per_document(found: DataFrame, columns: int) -> DataFrame:
    """doc_id and packed rows (start, ...) of each document in ``found``."""
    def merge(table: pa.Table) -> pa.Table:
        rows = np.concatenate([unpack(p, columns) for p in table.column("rows").to_pylist()], axis=1)
        rows = rows[:, np.lexsort(rows[1::-1])]
        cuts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return pa.table({"id": pa.array((rows[0, cuts] ^ _SIGN).view(np.int64)), "found": pa.array(
            [pack(rows[1:, lo:hi]) for lo, hi in zip(cuts, np.append(cuts[1:], rows.shape[1]))], pa.binary())})
    return found.select("slice", "rows").groupBy("slice").applyInArrow(merge, "id long, found binary")


def repeated_spans(docs: DataFrame, length: int = 100, batches: int = 3) -> DataFrame:
    """id and packed spans (start, size) to remove from each document with repeats."""
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    cuts = sorted({int(c) for c in cuts})
    index, found = SuffixIndex(spark, length, slices), None
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        new = index.add(batch, keep=i < len(cuts))
        found = new if found is None else found.unionByName(new)

    def strings(text, packed):
        starts, counts, anchors = unpack(packed, 3)
        starts, first = np.unique(starts, return_index=True)
        counts, anchors = counts[first].astype(np.int64), anchors[first]
        before = np.cumsum(counts) - counts
        at = np.repeat(starts.astype(np.int64) - before, counts) + np.arange(counts.sum())
        own = np.concatenate([mix(RangeHashes(data[lo:lo + _PART + length - 1]).of(
            at[(at >= lo) & (at < lo + _PART)] - lo, at[(at >= lo) & (at < lo + _PART)] - lo + length))
            for data in [text_bytes(text)] for lo in range(0, len(data), _PART)])
        # Two bytes of the anchor beside the string's own fingerprint tell strings apart well enough.
        return own, np.repeat(anchors >> np.uint64(48), counts), at.astype(np.uint64), np.ones(len(at), np.uint64)

    closer = (docs.join(_per_document(found.where(F.col("kind") == UNSURE), 4), F.col("doc_id") == F.col("id"))
              .select("doc_id", "text", "found").mapInArrow(_suffix_arrays(strings, length, slices), ROW)
              .groupBy("kind", "slice").applyInArrow(_merge_scan(length, slices, False, False), ROW))
    return _per_document(found.where(F.col("kind") == SPANS).unionByName(closer), 3)


def merged_spans(packed: bytes | None) -> np.ndarray:
    """Disjoint (start, end) pairs of the bytes that packed spans cover."""
    if packed is None:
        return np.empty((0, 2), dtype=np.int64)
    starts, sizes = unpack(packed, 2).astype(np.int64)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[new], ends[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]], axis=1)


def _cut(data: bytes, gone: np.ndarray) -> bytes:
    kept, at = [], 0
    for start, end in gone.tolist():
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def without_repeats(docs: DataFrame, length: int = 100, batches: int = 3) -> DataFrame:
    """The rows of ``docs`` (doc_id long, text, any others), their texts without what
    ``remove_repeats`` removes. Rows without a doc_id keep their texts."""
    # Stored, so that the search's own shuffles are gone when all columns are shuffled here.
    spans = stored(repeated_spans(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), length, batches), "passages")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if packed is None else _cut(text.encode("utf-8"), merged_spans(packed)).decode("utf-8", "ignore")
                          for text, packed in zip(texts, found)], dtype=object)

    # Only texts with something to remove go to Python.
    left = cut(F.when(F.col("found").isNotNull(), F.col("text")), "found")
    return (docs.join(spans, F.col("doc_id") == F.col("id"), "left")
            .withColumn("text", F.coalesce(left, "text")).select(docs.columns))


def remove_repeats(docs: DataFrame, length: int = 100, batches: int = 3, text_out: bool = False) -> DataFrame:
    """What stays of each row of ``docs`` (doc_id long, text) without strings of ``length``
    bytes that also start earlier, by doc_id and then by place.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs of bytes) and kept_sha256, and
    with ``text_out`` also the remaining text, in which characters cut in half are left out.
    Null texts are empty. Rows with the same doc_id are copies of one document and get the
    same result; rows without a doc_id are left out. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    spans = repeated_spans(texts, length, batches)

    def cut(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches_ for at in range(0, b.num_rows, 1000)):
            rows = []
            for doc, text, packed in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode("utf-8")
                gone = merged_spans(packed)
                left = _cut(data, gone)
                rows.append((doc, len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest(),
                             (left.decode("utf-8", "ignore") if len(gone) else text) if text_out else None))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 4, pa.string(), pa.string()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    done = texts.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    return done if text_out else done.drop("text")
