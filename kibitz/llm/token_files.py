"""Token ids of a corpus in compact files.

Ids are coded with one canonical Huffman code, fitted to the counts of all ids and limited
in length so that a single table decodes it. The files are Parquet tables of coded
documents in ascending doc_id order, beside the table of code lengths, which is all that a
reader needs. Every document's bits are cut into blocks of ``BLOCK_IDS`` ids, whose bit
offsets are stored, so that any block decodes on its own and many blocks decode at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kibitz.llm.pieces import worker_encoder
from kibitz.llm.storage import shared_folder, stored

BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best prefix code with no code longer than ``longest`` bits
    (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    is_leaf, items = [], np.empty(0)
    for _ in range(longest):
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < len(leaves))
        items = merged[rank]
    take, depth = 2 * len(leaves) - 2, np.zeros(len(leaves), dtype=np.uint8)
    for flags in reversed(is_leaf):
        taken_leaves = int(flags[:take].sum())
        depth[:taken_leaves] += 1
        take = 2 * (take - taken_leaves)
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; a code's bits stand at the low end."""
    codes = np.zeros(len(lengths), dtype=np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        sizes = lengths[order].astype(np.uint32)
        longest = int(sizes[-1])
        starts = np.cumsum(np.uint64(1) << (longest - sizes).astype(np.uint64)) - (np.uint64(1) << (longest - sizes).astype(np.uint64))
        codes[order] = (starts >> (longest - sizes).astype(np.uint64)).astype(np.uint32)
    return codes


class HuffmanCoder:
    """Codes and decodes arrays of ids with the code that ``lengths`` defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = max(1, int(lengths.max(initial=0)))
        self._width = 16 if self.longest <= 16 else 32
        self._left = canonical_codes(lengths).astype(np.uint64) << (self._width - lengths.astype(np.uint64))
        self._table = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, and the bit offset of every block of ``BLOCK_IDS`` ids."""
        sizes = self.lengths[ids]
        kind = ">u2" if self._width == 16 else ">u4"
        bits = np.unpackbits(self._left[ids].astype(kind).view(np.uint8)).reshape(-1, self._width)
        packed = np.packbits(bits[np.arange(self._width, dtype=np.uint8) < sizes[:, None]])
        ends = np.cumsum(sizes, dtype=np.int64)
        return packed.tobytes(), (ends - sizes)[::BLOCK_IDS].astype(np.uint32)

    def decode(self, bits: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that start at ``offsets`` (in bits) and hold ``counts`` ids each,
        one after another. All blocks advance together, one id a step."""
        if self._table is None:
            used = np.lexsort((np.arange(len(self.lengths)), self.lengths))
            used = used[self.lengths[used] > 0]
            self._table = np.zeros(1 << self.longest, dtype=np.uint32)
            filled = np.repeat(used, 1 << (self.longest - self.lengths[used].astype(np.int64)))
            self._table[:len(filled)] = filled
        data = np.concatenate([bits, np.zeros(8, dtype=np.uint8)])
        order = np.argsort(-counts, kind="stable")
        at, left = offsets[order].astype(np.int64), counts[order]
        first = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, side="left"))
            at, first = at[:live], first[:live]
            byte = at >> 3
            window = np.zeros(live, dtype=np.int64)
            for k in range(5):
                window = (window << 8) | data[byte + k]
            found = self._table[(window >> (40 - self.longest - (at & 7))) & ((1 << self.longest) - 1)]
            out[first + step] = found
            at = at + self.lengths[found]
        return out


def _id_type(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0,
                      longest_code: int = 16) -> None:
    """Encodes every text of ``docs`` (doc_id, text) and writes its ids, ``end_id`` last.

    A null text is an empty one; repeated rows are written each; other columns are ignored.
    ``path`` gets ``documents`` (part, at, doc_id, n_tokens, bits, offsets), where ``at`` counts
    the ids before the document in its part; ``codes`` (id, length); and ``parts`` (part,
    start), the ids before each part.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    kind = _id_type(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            ids = [np.append(x, end_id).astype(kind).tobytes() for x in encoder.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    ids = stored(docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    found = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[found["id"]] = found["n"]
    lengths = code_lengths(counts, max(longest_code, int(np.count_nonzero(counts)).bit_length()))
    shared = spark.sparkContext.broadcast(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        coder, part, at = HuffmanCoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(raw, dtype=kind)
                bits, offsets = coder.encode(own)
                rows.append((part, at, doc, len(own), bits, offsets.tobytes()))
                at += len(own)
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), batch.column(0).type, pa.int64(),
                                                          pa.binary(), pa.binary()))],
                names=["part", "at", "doc_id", "n_tokens", "bits", "offsets"])

    parts = max(1, ids.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
     .mapInArrow(code, f"part long, at long, doc_id {id_type}, n_tokens long, bits binary, offsets binary")
     .write.option("compression", "none").parquet(f"{path}/documents"))
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)] or [(end_id, 1)],
                          "id long, length int").coalesce(1).write.parquet(f"{path}/codes")
    sizes = (spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .orderBy("part").collect())
    starts = np.cumsum([0] + [r.n for r in sizes]).tolist()
    spark.createDataFrame([(r.part, s) for r, s in zip(sizes, starts)], "part long, start long") \
        .coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, describe=None, schema: str = "ids binary") -> DataFrame:
    """Every document of token files: doc_id, start (ids of all documents before it),
    n_tokens and, by default, ids (four bytes each, little-endian). ``describe`` may turn the
    ids of a document into another value, of the one column that ``schema`` names."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1, dtype=np.uint8)
    lengths[codes["id"]] = codes["length"]
    shared = spark.sparkContext.broadcast(lengths)
    rows = spark.read.parquet(f"{path}/documents")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    placed = rows.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part").select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "bits", "offsets")
    value = StructType.fromDDL(schema)[0]
    value_type = to_arrow_type(value.dataType)
    out_schema = f"doc_id {id_type}, start long, n_tokens long, {schema}"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCoder(shared.value)
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            bits = batch.column(3).to_pylist()
            offsets = [np.frombuffer(x, dtype=np.uint32).astype(np.int64) for x in batch.column(4).to_pylist()]
            base = np.cumsum([0] + [8 * len(b) for b in bits])
            blocks = [np.minimum(BLOCK_IDS, n - np.arange(0, n, BLOCK_IDS)) for n in sizes.tolist()]
            ids = coder.decode(np.frombuffer(b"".join(bits), dtype=np.uint8),
                               np.concatenate([o + b for o, b in zip(offsets, base)] or [np.empty(0, np.int64)]),
                               np.concatenate(blocks or [np.empty(0, np.int64)])).astype("<u4")
            each = np.split(ids, np.cumsum(sizes)[:-1]) if len(sizes) else []
            made = [describe(x) if describe else x.tobytes() for x in each]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(made, value_type)],
                                             names=["doc_id", "start", "n_tokens", value.name])

    return placed.mapInArrow(decode, out_schema)


def token_file_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes token files of ``docs`` to the shared folder and returns, from what reads back,
    doc_id, start, n_tokens and ids_crc32 of every document."""
    path = shared_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_path, path)
    return read_token_files(docs.sparkSession, path, lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32 long")
