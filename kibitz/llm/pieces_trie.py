"""SentencePiece encoding and decoding with a model of the BPE kind.

White space in a text becomes a mark, and no piece runs over the start of a marked word, so
every distinct word is encoded once. Words are sorted, which lays out their trie, and the
trie is walked depth first: the forward table of a prefix is kept while all words with that
prefix are encoded.

For merge-based pieces the table holds, for each position, the last piece of the prefix'
encoding. A piece may follow another only if the two, encoded together, stay as they are;
exactly one piece that ends at a position fits what stands before it. This gives the
library's own result, which a sum of piece scores would not.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"


class MarkedWordEncoder:
    """Encodes and decodes whole texts as ``SentencePieceProcessor`` does by default."""

    def __init__(self, model_path: str, capacity: int = 400_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.scores = {i: model.get_score(i) for i in plain}
        self.names = {i: p for p, i in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in p.lstrip(MARK) for p in self.pieces) or model.unk_id() in self.bytes:
            raise ValueError("the model needs pieces within marked words and a piece for every byte")
        if model.encode(f" a{MARK}  b ") != model.encode(" a   b ") or model.encode("")[:1]:
            raise ValueError("the model changes white space or adds pieces")
        joining = "".join(sorted({c for p in self.pieces if len(p) > 1 for c in p} - {MARK}))
        self.word = re.compile(f"{MARK}*[{re.escape(joining)}]+|{MARK}+|[^{MARK}{re.escape(joining)}]")
        self.capacity = capacity
        self.words: dict[str, bytes] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._text = {i: p.replace(MARK, " ").encode() for p, i in self.pieces.items()}
        self._text |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self._text |= {i: b"" for i in range(model.get_piece_size()) if i not in self._text}

    def _merge(self, text: str) -> list[str]:
        """Joins the neighbours that make the best piece, leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.scores[i], k) for k in range(len(parts) - 1)
                      if (i := self.pieces.get(parts[k] + parts[k + 1])) is not None]
            if not joined:
                break
            k = min(joined)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        known = self._fits.get((left, right))
        if known is None:
            a, b = self.names[left], self.names[right]
            if len(self._fits) > self.capacity:
                self._fits.clear()
            known = self._fits[left, right] = self._merge(a + b) == [a, b]
        return known

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids (four bytes each)."""
        pieces, longest = self.pieces, self.longest
        last, before, previous = [-1], [0], ""  # by position: last piece, where it starts
        for word in sorted(words):
            common = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                common += 1
            del last[common + 1:], before[common + 1:]
            for end in range(common + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is None:
                        continue
                    left = last[start]
                    if left < 0 or self._fit(left, piece):
                        last.append(piece)
                        before.append(start)
                        break
                else:
                    last.append(-2)  # a character without a piece: its bytes stand for it
                    before.append(end - 1)
            ids, at = [], len(word)
            while at:
                if last[at] >= 0:
                    ids.append(last[at])
                else:
                    ids += [self.bytes[b] for b in reversed(word[before[at]:at].encode("utf-8"))]
                at = before[at]
            previous = word
            yield word, array("I", reversed(ids)).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null or empty text has none."""
        split = [self.word.findall((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
        if len(self.words) > self.capacity:
            self.words = {}
        known = self.words
        known.update(self.encode_words(list({w for words in split for w in words if w not in known})))
        return [np.frombuffer(b"".join([known[w] for w in words]), dtype=np.uint32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts first."""
        table = self._text
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def worker_encoder(model_path: str) -> MarkedWordEncoder:
    """One encoder for all tasks of a Python worker, so that its words stay known."""
    return MarkedWordEncoder(model_path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, ids and restored (whether decoding gives the text back) of every row
    of ``docs`` (doc_id, text).

    A null or empty text has no ids; a null one counts as empty when it is compared. Texts
    that hold the mark itself decode with spaces in its place, so they aren't restored.
    Repeated rows are encoded each; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), 1000):
                part = texts[at:at + 1000]
                ids = encoder.encode(part)
                sizes = np.array([len(x) for x in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                    pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(sizes, pa.int64()), lists,
                     pa.array([encoder.decode(x) == (t or "") for x, t in zip(ids, part)], pa.bool_())],
                    names=["doc_id", "n_tokens", "ids", "restored"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_tokens long, ids array<int>, restored boolean")
