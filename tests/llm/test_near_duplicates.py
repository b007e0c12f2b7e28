"""Candidates of the near-duplicate search: similar pairs, and not texts that share a common part."""

import random

from kibitz.llm import minhash


def test_texts_with_a_common_part_are_not_compared(spark):
    rng = random.Random(8)
    common = " ".join(f"common{i}" for i in range(31))
    rows = [(i, f"{common} " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(69))) for i in range(4000)]
    # Every twentieth text has a copy with three of its words replaced.
    for i in range(0, 4000, 20):
        words = rows[i][1].split()
        for at in (40, 60, 80):
            words[at] = "other"
        rows.append((4000 + i, " ".join(words)))
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    edges = {tuple(r) for r in minhash.candidate_edges(minhash.sign_texts(texts, 2), 80).collect()}
    assert edges >= {(i, 4000 + i) for i in range(0, 4000, 20)}
    assert len(edges) <= 210
    found = minhash.near_duplicates(texts, shingle_words=2).where("not kept").collect()
    assert {(r.component_id, r.doc_id) for r in found} == {(i, 4000 + i) for i in range(0, 4000, 20)}
