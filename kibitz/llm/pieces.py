"""Fast exact encoding with a byte-level BPE tokenizer file.

Such a tokenizer first splits a text by a pattern and then encodes every piece on its own,
so a piece needs encoding only once. The split is done here with whole-array operations
on many texts at once; the tokenizers library encodes each new piece, and the result is
kept by the piece's fingerprint. Texts with characters outside the known ranges or with
the tokenizer's special strings go through the library whole, as does every text if the
file describes another kind of tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from kibitz.llm.hashing import RangeHashes, mix

LETTER, NUMBER, OTHER, SPACE, BREAK, UNKNOWN = range(6)
_LIMIT = 0x2070


def _kinds() -> np.ndarray:
    """The kind of every character up to Cyrillic and in General Punctuation. Beyond
    these, Unicode versions disagree on some."""
    kinds = np.full(_LIMIT + 1, UNKNOWN, dtype=np.uint8)
    for code in (*range(0x530), *range(0x2000, _LIMIT)):
        category = unicodedata.category(chr(code))
        kinds[code] = {"L": LETTER, "N": NUMBER, "Z": SPACE}.get(category[0], OTHER)
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


_KINDS = _kinds()
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, size=_LIMIT, dtype=np.uint64)


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """True where a piece of the split pattern starts: a contraction ('s 't 're 've 'm 'll
    'd), letters, digits or other signs with at most one space before them, or white space."""
    n = len(codes)
    start = np.ones(n, dtype=bool)
    start[1:] = kinds[1:] != kinds[:-1]
    # The last white space before a word starts a piece, and a plain space takes the word in.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero((codes[:-1] == 39) & start[:-1] & (kinds[1:] == LETTER))
    if len(quotes):
        first = codes[quotes + 1]
        second = codes[np.minimum(quotes + 2, n - 1)]
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
        start[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        start[after[after < n]] = True
    return start


class PieceEncoder:
    """Token ids of whole texts, as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    #: Characters of text that are split at once.
    BLOCK = 1 << 20

    def __init__(self, path: str, capacity: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self._splits = (spec["model"]["type"] == "BPE" and spec.get("normalizer") is None
                        and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space"))
        added = [t["content"] for t in spec.get("added_tokens") or []]
        self._special = re.compile("|".join(map(re.escape, added))) if added else None
        self.capacity = capacity
        self.ids: dict[int, bytes] = {}
        self.lengths: dict[int, int] = {}
        self._symbols = _byte_symbols()

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece of the split pattern, four bytes each."""
        written = piece.encode("utf-8").decode("latin-1").translate(self._symbols)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()

    def blocks(self, texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, Callable]]:
        """The pieces of the texts that can be split here, some texts at a time: the texts'
        numbers, each piece's place among them, its fingerprint, and a function that gives
        the string of a piece by number. What isn't yielded needs ``encode_whole``."""
        chosen, size = [], 0
        for i, text in enumerate(texts):
            if text and self._splits and not (self._special and self._special.search(text)):
                chosen.append(i)
                size += len(text)
                if size >= self.BLOCK:
                    yield from self._split(texts, chosen)
                    chosen, size = [], 0
        if chosen:
            yield from self._split(texts, chosen)

    def _split(self, texts, chosen):
        joined = "\n".join([texts[i] for i in chosen] + [""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        ends = np.cumsum([len(texts[i]) + 1 for i in chosen]) - 1
        codes = np.minimum(codes, _LIMIT)
        kinds = _KINDS[codes]
        kinds[ends] = BREAK
        unknown = np.flatnonzero(kinds == UNKNOWN)
        if len(unknown):
            whole = set(np.searchsorted(ends, unknown).tolist())
            rest = [i for k, i in enumerate(chosen) if k not in whole]
            if rest:
                yield from self._split(texts, rest)
            return
        starts = np.flatnonzero(piece_starts(codes, kinds))
        stops = np.append(starts[1:], len(codes))
        real = kinds[starts] != BREAK
        starts, stops = starts[real], stops[real]
        prints = mix(RangeHashes(codes, _VALUES).of(starts, stops))
        yield chosen, np.searchsorted(ends, starts), prints, lambda k: joined[starts[k]:stops[k]]

    def encode_whole(self, text: str | None) -> np.ndarray:
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, dtype=np.uint32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        found: list[np.ndarray | None] = [None] * len(texts)
        for chosen, owner, prints, piece in self.blocks(texts):
            keys, first, which = np.unique(prints, return_index=True, return_inverse=True)
            known = self.ids
            parts = [known.get(k) for k in keys.tolist()]
            if len(known) > self.capacity:
                self.ids = known = {}
            for k, part in enumerate(parts):
                if part is None:
                    parts[k] = known[int(keys[k])] = self.encode_piece(piece(first[k]))
            sizes = np.array([len(p) for p in parts], dtype=np.int64) // 4
            pool = np.frombuffer(b"".join(parts), dtype=np.uint32)
            offsets = np.cumsum(sizes) - sizes
            counts = sizes[which]
            before = np.cumsum(counts) - counts
            ids = pool[np.repeat(offsets[which] - before, counts) + np.arange(counts.sum())]
            per_text = np.bincount(owner, weights=counts, minlength=len(chosen)).astype(np.int64)
            for i, own in zip(chosen, np.split(ids, np.cumsum(per_text)[:-1])):
                found[i] = own
        return [self.encode_whole(t) if ids is None else ids for t, ids in zip(texts, found)]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that its pieces stay known."""
    return PieceEncoder(path)
