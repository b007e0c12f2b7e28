"""Token counts of whole texts, without moving any pre-token between tasks.

A first pass finds the corpus' frequent pre-tokens: every task keeps a bounded summary of
its own, and only the summaries are added up. Their lengths in tokens are broadcast as a
compact table of at most ``table_size`` fingerprints. The second pass looks every pre-token
up there; what is missing is encoded once per worker and kept in the worker's own cache.
The table only saves time: counts are the tokenizer's for every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.pieces import PieceEncoder, worker_encoder

SUMMARY_SIZE = 2_000


def _heaviest(keys: np.ndarray, counts: np.ndarray, lengths: np.ndarray, n: int):
    order = np.argsort(counts)[::-1][:n]
    return keys[order], counts[order], lengths[order]


def frequent_lengths(texts: DataFrame, tokenizer_path: str, table_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (sorted) and token counts of the most frequent pre-tokens of ``texts``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        samples: dict[int, str] = {}
        for batch in batches:
            for _, _, prints, piece in encoder.blocks(batch.column(0).to_pylist()):
                new, first, n = np.unique(prints, return_index=True, return_counts=True)
                top = np.argsort(n)[::-1][:2 * SUMMARY_SIZE]
                for k in top.tolist():
                    if int(new[k]) not in samples:
                        samples[int(new[k])] = piece(first[k])
                keys, where = np.unique(np.concatenate([keys, new[top]]), return_inverse=True)
                counts = np.bincount(where, weights=np.concatenate([counts, n[top]]), minlength=len(keys)).astype(np.int64)
                if len(keys) > 8 * SUMMARY_SIZE:
                    keep = np.sort(np.argsort(counts)[::-1][:4 * SUMMARY_SIZE])
                    keys, counts = keys[keep], counts[keep]
                    samples = {k: samples[k] for k in keys.tolist()}
        top = np.argsort(counts)[::-1][:SUMMARY_SIZE]
        lengths = [len(encoder.encode_piece(samples[k])) // 4 for k in keys[top].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[top].view(np.int64)), pa.array(lengths, pa.int64()), pa.array(counts[top])],
            names=["piece", "tokens", "seen"])

    found = (texts.select("text").mapInArrow(summarise, "piece long, tokens long, seen long")
             .groupBy("piece").agg(F.first("tokens").alias("tokens"), F.sum("seen").alias("seen"))
             .orderBy(F.desc("seen"), "piece").limit(table_size).toPandas())
    keys = found["piece"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["tokens"].to_numpy(np.int64)[order]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 table_size: int = 65_536) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every
    row of ``docs`` (doc_id, text).

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece, both used without added tokens. A null or empty text has no tokens;
    repeated rows are counted each; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    if tokenizer_path.endswith(".model"):
        def lengths(batch_texts: list, state: dict) -> np.ndarray:
            import sentencepiece
            model = state.setdefault("model", None) or sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
            state["model"] = model
            return np.array([len(ids) for ids in model.encode([t or "" for t in batch_texts], num_threads=1)], np.int64)
    else:
        table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(texts, tokenizer_path, table_size))

        def lengths(batch_texts: list, state: dict) -> np.ndarray:
            return _count_batch(batch_texts, worker_encoder(tokenizer_path), *table.value)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            column = batch.column(1).to_pylist()
            n = lengths(column, state)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len((t or "").encode("utf-8")) for t in column], pa.int64()),
                 pa.array(n, pa.int64()), pa.array(n > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def _count_batch(texts: list[str | None], encoder: PieceEncoder, keys: np.ndarray,
                 lengths: np.ndarray) -> np.ndarray:
    totals, missed = np.full(len(texts), -1, dtype=np.int64), encoder.lengths
    for chosen, owner, prints, piece in encoder.blocks(texts):
        size = np.zeros(len(prints), dtype=np.int64)
        absent = np.ones(len(prints), dtype=bool)
        if len(keys):
            spot = np.minimum(np.searchsorted(keys, prints), len(keys) - 1)
            absent = keys[spot] != prints
            size[~absent] = lengths[spot[~absent]]
        rest = np.flatnonzero(absent)
        if len(rest):
            new, first, which = np.unique(prints[rest], return_index=True, return_inverse=True)
            if len(missed) > encoder.capacity:
                missed.clear()
            found = [missed.get(k) for k in new.tolist()]
            for k, n in enumerate(found):
                if n is None:
                    found[k] = missed[int(new[k])] = len(encoder.encode_piece(piece(rest[first[k]]))) // 4
            size[rest] = np.array(found, dtype=np.int64)[which]
        totals[chosen] = np.bincount(owner, weights=size, minlength=len(chosen)).astype(np.int64)
    for i in np.flatnonzero(totals < 0).tolist():
        totals[i] = len(encoder.encode_whole(texts[i])) if texts[i] else 0
    return totals
