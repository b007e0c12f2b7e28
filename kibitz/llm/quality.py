"""Quality of texts: plain rules, then a likelihood ratio of hashed n-grams.

The ratio compares two bags of hashed words and word pairs: one counted over trusted texts,
one over the whole corpus. A document's score is the mean log ratio of its own n-grams, so
that texts of any length compare, and every document at or above the threshold is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.hashing import IS_SPACE, sequence_hashes, text_bytes, word_hashes

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def _buckets(words: np.ndarray, bits: int) -> np.ndarray:
    grams = np.concatenate([words, sequence_hashes(words, 2)])
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame, bits: int = 16, max_trusted: int = 200_000,
                   seed: int = 3) -> np.ndarray:
    """log(trusted share / corpus share) of every n-gram bucket.

    All rows of ``docs`` (doc_id, text) are counted. Those in ``trusted_ids`` (doc_id) also count
    as trusted; of more than ``max_trusted`` such ids, a seeded hash chooses that many.
    """
    ids = (trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
           .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_trusted))
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in batches:
            for text, trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = _buckets(word_hashes(text_bytes(text)), bits)
                np.add.at(totals[0], grams, 1)
                if trusted:
                    np.add.at(totals[1], grams, 1)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], names=["bucket", "corpus", "trusted"])

    found = (marked.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, trusted long")
             .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.ones((2, 1 << bits))
    counts[0, found["bucket"]] += found["corpus"]
    counts[1, found["bucket"]] += found["trusted"]
    if counts[1].sum() == counts.shape[1]:
        return np.zeros(1 << bits)
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def judge_quality(docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.05) -> DataFrame:
    """Rule counts, score and verdict for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in three-word runs that occur again), kept and
    score. A null or empty text has no words, so it fails; other columns are ignored.
    """
    bits = len(log_ratios).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = [], []
            for text in batch.column(1).to_pylist():
                data = text_bytes(text)
                words = word_hashes(data)
                grams = _buckets(words, bits)
                scores.append(float(shared.value[grams].mean()) if len(grams) else 0.0)
                counts.append((len(words), int((~IS_SPACE[data] & ((data & 0xC0) != 0x80)).sum()),
                               int(_IS_SYMBOL[data].sum()), repeated_lines(text or ""), repeated_words(words)))
            n_words, chars, symbols, lines, repeats = np.array(counts, dtype=np.int64).reshape(-1, 5).T
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            scores = np.array(scores, dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_words, chars, symbols, lines, repeats, failed,
                                                  ~failed & (scores >= threshold), scores))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, (
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, score double"))


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of three words found at least twice in the text."""
    runs = sequence_hashes(words, 3)
    if not len(runs):
        return 0
    _, which, seen = np.unique(runs, return_inverse=True, return_counts=True)
    again = seen[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:k + len(runs)] |= again
    return int(covered.sum())
