"""Proofs of a table's manifest against trees built in plain Python. All rows are made up."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from kibitz.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root, and each leaf's siblings as one text."""
    nodes, place, siblings = list(leaves), list(range(len(leaves))), [""] * len(leaves)
    while len(nodes) > 1:
        for k, at in enumerate(place):
            start = at - at % 8
            siblings[k] += "".join(nodes[start:at] + nodes[at + 1:start + 8])
            place[k] = at // 8
        nodes = [_hash("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], siblings


def _row(i, text, lang, copy=None):
    return {"doc_id": i, "source": None if i and i % 5 == 0 else "s", "lang": lang, "n_chars": len(text or "") or None,
            "text": text, "copied_text": text if copy is None else copy, "root": "clash", "tree": 1, "row": 2}


def _leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


SCHEMA = ("doc_id long, source string, lang string, n_chars int, text string, copied_text string, root string, "
          "tree int, row int")


@pytest.fixture(scope="module")
def rows():
    """One group of 600 rows, one of 65, one of a single row, and small ones, one of them without a lang."""
    made = [_row(i, f"Text {i} é", "en", f"text {i} é" if i % 3 == 0 else None) for i in range(600)]
    made += [_row(1000 + i, None if i % 2 else "", "de") for i in range(65)] + [_row(2000, "x" * 300_000, "ça")]
    made += [_row(3000 + i, "same", None) for i in range(8)] + [_row(4000 + i, "same", "") for i in range(9)]
    return made + [_row(5000 + i, "a", f"z{i}") for i in range(9)]


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_equal_trees_built_in_one_piece(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest.proofs, "__defaults__", (levels,))
    found = {r.doc_id: r.asDict() for r in manifest.check_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([_leaf(r, r["text"]) for r in groups[g]]) for g in names]
    root, above = _tree([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for name, (subroot, siblings), top in zip(names, trees, above):
        for row, own in zip(groups[name], siblings):
            same = row["text"] == row["copied_text"]
            got = found[row["doc_id"]]
            assert got["verified"] == same and (got["folded_root"] == root) == same
            assert (got["leaf"], got["subroot"], got["root"]) == (_leaf(row, row["text"]), subroot, root)
            assert got["proof_sha256"] == _hash(own + top)


def test_rows_without_ids_and_repeated_rows_are_leaves_of_their_own(spark):
    made = [_row(None, "a", "en")] * 20 + [_row(7, "b", "en")] * 20
    found = manifest.check_copies(spark.createDataFrame(made, SCHEMA)).collect()
    root, _ = _tree([_tree([_leaf(r, r["text"]) for r in made])[0]])
    assert len(found) == 40 and {(r.root, r.verified) for r in found} == {(root, True)}


def test_single_and_no_rows(spark):
    one = spark.createDataFrame([_row(1, "a", "en")], SCHEMA)
    (found,) = manifest.check_copies(one).collect()
    assert found.leaf == found.subroot == found.root == found.folded_root and found.proof_sha256 == _hash("")
    assert manifest.check_copies(one.where("false")).count() == 0


def test_proofs_keep_the_given_columns(spark):
    leaves = spark.range(100).select(F.col("id").alias("place"), F.lit("g").alias("tree"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.proofs(leaves, F.col("tree"), ["place"])
    assert found.columns == ["place", "tree", "leaf", "subroot", "root", "proof"]
    assert found.where(manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 100
