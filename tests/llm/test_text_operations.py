"""Corpus operations against brute force, exact round trips and held-out labels. All texts
are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from kibitz.llm import (chat, minhash, mixing, pieces, pieces_trie, quality, suffix_index,
                        token_counts, token_files, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka to mi ré su lo ne ña be shi".split()


def _text(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with exact and near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(4)
    shared = _text(rng, 40)
    found = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "one"), (5, "\n" * 300), (6, "=" * 5000)]
    for i in range(7, 60):
        found.append((i, _text(rng, rng.randint(3, 200))))
    base = found[20][1].split()
    for i in range(60, 90):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "new"
        found.append((i, " ".join(copy)))
    found += [(i, f"{_text(rng, 20)}\n{shared}\n{_text(rng, 9)}") for i in range(90, 100)]
    return found + [(100, _text(rng, 60_000)), (101, "<|endoftext|> 漢字 don't  <s> ▁")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that clash with the operations' own names are ignored.
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 7 else None, "x", 1) for i, t in rows],
                                 "doc_id long, text string, source string, size string, band int").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_apportionment_gives_seats_by_highest_quotient():
    votes, seats = [53, 24, 23, 0], [0, 0, 0, 0]
    for n in range(1, 60):
        best = max(range(4), key=lambda i: votes[i] / (2 * seats[i] + 1))
        seats[best] += 1
        assert mixing.apportion(votes, n) == seats


def test_mix_reaches_targets_and_repeats_itself(docs, rows, nothing):
    mixed = mixing.mix_sources(docs, block_words=16, shard_words=5_000)
    found = {r.doc_id: r for r in mixed.collect()}
    taken, targets = collections.Counter(), {}
    for i, text in rows:
        r = found[i]
        assert r["size"] == len(WORD.findall(text or "")) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
    assert all(t <= 3 * size for t, size in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    assert all(abs(taken[s] - t) <= 16 * 8 for s, (t, _) in targets.items())
    assert {r.doc_id: r for r in mixing.mix_sources(docs.repartition(3), block_words=16, shard_words=5_000).collect()} == found
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_takes_sources_smaller_than_a_block(spark):
    sizes = {"a": 20, "b": 3_000, "c": 5, "d": 2_000}
    table = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    found = {r.source: r for r in mixing.mix_sources(table).collect()}
    assert [(found[s].target, found[s].taken, found[s].copies) for s in "ac"] == [(60, 60, 3), (15, 15, 3)]
    assert all(abs(found[s].taken - found[s].target) <= 128 for s in "bd")
    tiny = {r.source: r for r in mixing.mix_sources(table.where("source IN ('a', 'c')")).collect()}
    assert all(abs(r.taken - r.target) <= 0.5 for r in tiny.values())


def test_token_files_and_counts_equal_the_library(docs, rows, nothing):
    from tokenizers import Tokenizer
    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    files = {r.doc_id: r for r in token_files.token_file_digests(docs, path).collect()}
    at = 0
    for i, text in rows:
        assert counts[i].n_tokens == len(ids[i]) and counts[i].over_limit == (len(ids[i]) > 1024)
        assert counts[i].n_bytes == len((text or "").encode())
        own = np.array([*ids[i], 0], "<u4")
        assert (files[i].start, files[i].n_tokens, files[i].ids_crc32) == (at, len(own), zlib.crc32(own.tobytes()))
        at += len(own)
    assert token_counts.count_tokens(nothing, path).count() == token_files.token_file_digests(nothing, path).count() == 0


def test_counts_of_very_long_pretokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = _tokenizer("byte_bpe_50k.json")
    texts = ["\n" * 300_000, "one"]
    expected = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for t in texts]
    assert expected[0] > 1 << 16
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.over_limit) for r in token_counts.count_tokens(table, path).collect()}
    assert found == {0: (expected[0], True), 1: (expected[1], False)}


def test_split_knows_the_same_characters_as_the_library():
    encoder = pieces.PieceEncoder(_tokenizer("byte_bpe_50k.json"))
    rng = random.Random(1)
    signs = ["'s", "'t", "'re", "'ll", "''", " ", "  ", "\n", "\t", " \n", "a", "é", "Ж", "1", "!", "’", "\x85", "\x1c", "re", "½"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"a{chr(c)}1{chr(c)} {chr(c)}b" for c in range(0x2100)]
    found = encoder.encode(texts)
    assert all(x.tolist() == encoder.encode_whole(t).tolist() for t, x in zip(texts, found))


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2 ** k for k in range(30)] + [0, 5])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and lengths[30] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1
    coder = token_files.HuffmanCoder(lengths)
    ids = np.random.default_rng(0).choice([k for k in range(32) if k != 30], 5000).astype(np.uint32)
    bits, offsets = coder.encode(ids)
    sizes = np.minimum(token_files.BLOCK_IDS, len(ids) - np.arange(0, len(ids), token_files.BLOCK_IDS))
    assert (coder.decode(np.frombuffer(bits, np.uint8), offsets, sizes) == ids).all()


def test_sentencepiece_ids_equal_the_library(docs, rows, nothing):
    import sentencepiece
    path = _tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in pieces_trie.encode_texts(docs, path).collect()}
    for i, text in rows:
        assert found[i].ids == library.encode(text or "")
        assert found[i].restored == ("▁" not in (text or ""))
    assert pieces_trie.encode_texts(nothing, path).count() == 0


def _groups(rows, words):
    sets = {}
    for i, text in rows:
        found = WORD.findall((text or "").lower())
        n = min(words, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if found else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("chunk", [256, 4])
def test_near_duplicates_equal_all_pairs(docs, rows, nothing, monkeypatch, chunk):
    monkeypatch.setattr(minhash, "CHUNK", chunk)
    expected = _groups(rows, 2)
    found = minhash.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("first_id", [0, -95])
@pytest.mark.parametrize("batches", [1, 4])
def test_removed_passages_equal_brute_force(docs, rows, nothing, batches, first_id):
    seen, expected = set(), {}
    docs = docs.withColumn("doc_id", docs.doc_id + first_id)
    rows = [(i + first_id, text) for i, text in rows]
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for p in range(len(data) - 99):
            own = data[p:p + 100]
            if own in seen:
                gone[p:p + 100] = True
            seen.add(own)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        expected[i] = (i, len(data), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()),
                       hashlib.sha256(kept).hexdigest())
    found = suffix_index.remove_repeats(docs, batches=batches).collect()
    assert {r.doc_id: tuple(r) for r in found} == expected
    assert suffix_index.remove_repeats(nothing).count() == 0


def test_quality_counts_and_verdicts(docs, rows, nothing):
    ratios = quality.fit_log_ratios(docs, docs.where("doc_id BETWEEN 7 AND 59"))
    found = {r.doc_id: r for r in quality.judge_quality(docs, ratios).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(runs)
        again = {k + d for k, run in enumerate(runs) if seen[run] > 1 for d in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.repeated_lines("a\n\na\n \nb\na") == 2
    assert quality.judge_quality(nothing, quality.fit_log_ratios(nothing, nothing)).count() == 0


def test_toxicity_generalises_to_misspellings(spark, nothing):
    rng = random.Random(8)
    insults = ["blorgwit", "snarkfoul", "grubbish"]  # invented words stand for insults

    def row(i):
        words, toxic = _text(rng, rng.randint(5, 150)).split(), i % 3 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "ly", "x"] if i < 400 else ["ness", "y"]))
        return i, " ".join(words), int(toxic)

    data = spark.createDataFrame([row(i) for i in range(500)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data.where("doc_id < 400"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(data, model).collect()}
    assert np.mean([scored[i].predicted == (i % 3 == 0) for i in range(400, 500)]) > 0.95
    assert toxicity.without_toxic(data, model).count() == sum(r.predicted == 0 for r in scored.values())
    untrained = toxicity.fit_toxicity(data, data.where("false"))
    assert {r.score for r in toxicity.score_toxicity(data, untrained).collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks, escaped and not.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|> <\\\\/s>", "plain", "", None, "a\n<|im_"]
    turns = [(c, k, role, t) for c in range(2) for k, (role, t) in enumerate(zip(["user", "assistant", "a%\n<b", None] * 2, texts))]
    turns += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(table)).collect()}
    assert len(read) == 3
    for conv in (0, 1):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in read[conv].turns] == own
        assert read[conv].trained_text == "".join(t for r, t in own if r == "assistant")
    assert read[None].trained_text == "xx"
    assert chat.conversation_digests(table.where("false")).count() == 0
