"""Stages of the corpus pipeline on rows without an id, repeated rows and rows that share an
id. All texts are made up for the tests."""

import collections
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long"


def _text(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows], COLUMNS).repartition(3)


def _counts(table):
    return collections.Counter((r.doc_id, r.text, r.source, r.n_chars) for r in table.collect())


@pytest.fixture(scope="module")
def rows():
    """Three documents without an id, one row five times, and two documents with one id."""
    return ([(None, _text(k), "b") for k in range(3)] + [(7, _text(7), "b")] * 5
            + [(8, _text(8), "a"), (8, _text(9), "b"), (9, _text(10), "b"), (10, None, "a")])


def test_near_copies_go_but_every_document_stays_once(spark, rows):
    near = _text(10).rsplit(" ", 1)[0]
    found = _counts(corpus_pipeline.drop_near_copies(spark, _table(spark, [*rows, (None, near, "a"), (11, near, "b")]), ""))
    assert found == collections.Counter({(i, t, s, len(t or "")): 1 for i, t, s in rows})


def test_passages_are_cut_and_every_row_stays(spark, rows):
    shared = _text(10)
    found = _counts(corpus_pipeline.cut_repeated_passages(
        spark, _table(spark, [*rows, (None, f"é-{shared}", "a"), *[(12, f"ü {shared}", "b")] * 3]), ""))
    expected = collections.Counter((i, t, s, len(t or "")) for i, t, s in rows)
    assert found == expected + collections.Counter({(None, "é-", "a", 2): 1, (12, "ü ", "b", 2): 3})


def test_mix_takes_rows_as_often_as_the_targets_ask(spark, rows):
    # Sources a and b have weights 1 and 2 and get a third and two thirds of all words.
    own = [*rows, *[(k, _text(k), "a") for k in range(20, 60)], *[(k, _text(k), "b") for k in range(60, 90)]]
    found = _counts(corpus_pipeline.mix_to_weights(spark, _table(spark, own), ""))
    given = collections.Counter((i, t, s, len(t or "")) for i, t, s in own)
    assert all(n <= 3 * given[row] for row, n in found.items())
    words = collections.Counter()
    for (_, text, source, _), n in found.items():
        words[source] += n * len(text.split())
    total = sum(len((t or "").split()) for _, t, _ in own)
    assert words["a"] == pytest.approx(total / 3, abs=300) and words["b"] == pytest.approx(total * 2 / 3, abs=300)
    # Source b is smaller than its target, so each of its rows is taken at least once.
    assert all(found[row] >= n for row, n in given.items() if row[2] == "b")


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages,
                                   corpus_pipeline.mix_to_weights])
def test_further_columns_stay_whatever_their_names(spark, rows, stage):
    docs = _table(spark, rows)
    names = ["given_id", "id", "found", "times_taken", "is_shared", "others", "print"]
    wide = docs.select("*", *[docs.n_chars.alias(name) for name in names])
    found = stage(spark, wide, "")
    assert found.columns == wide.columns
    assert {(r.doc_id, r.text) for r in found.collect() if all(r[n] == len(r.text or "") for n in names)} >= {
        (i, t) for i, t, s in rows if s == "b"}
