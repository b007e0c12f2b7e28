"""What filters remove in every order, against plain Python. All texts are made up."""

import itertools
import random
import re

import pytest

from kibitz.llm.filter_audit import FilterCounts, audit_files, filter_steps

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, part string, n int"


def _failures(doc_id, text, least):
    words, text = WORD.findall(text or ""), text or ""
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
             "E": doc_id is not None and least[text] < doc_id}
    return {letter for letter, failed in tests.items() if failed}


def _expected(rows, labels):
    least = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    judged = [(lang or "", _failures(i, text, least), *labels.get(i, (None, None))) for i, text, lang in rows]
    found = {}
    for part in {j[0] for j in judged}:
        own, removed_by = [j[1:] for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                removed_by[letter] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(letter in d[0] for d in own) - len(gone), sum(d[0] == {letter} for d in own),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


@pytest.fixture(scope="module")
def rows():
    """Texts that fail every set of filters, repeated by ids that come in any order."""
    rng = random.Random(2)
    texts = [None, "", "é ö", "A B C", "\x1c one\x85two"]
    for words, distinct, capital, symbol in itertools.product((50, 250), (5, 10**6), ("a", "Q"), ("", " #", " |")):
        texts.append(" ".join(f"{capital}{rng.randrange(distinct)}" for _ in range(words)) + symbol)
    ids = rng.sample(range(10_000), 300)
    made = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in ids]
    return made + [(None, "é ö", "en"), made[0], made[0], (made[1][0], made[1][1], "fr"), (10**6, "é" * 200_000, "en")]


@pytest.mark.parametrize("files, batches", [(1, 4), (9, 9), (9, 2)])
def test_every_order_equals_a_run_of_the_filters(spark, rows, scratch, files, batches):
    path, per_file = f"{scratch}/filter-audit-{files}-{batches}", -(-len(rows) // files)
    table = [(i, t, lang, "clash", 1) for i, t, lang in rows]
    for k in range(0, len(table), per_file):
        spark.createDataFrame(table[k:k + per_file], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    labels = {i: (i % 2, i % 3) for i, _, _ in rows[:200] if i is not None}
    known = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(5 * 10**6, 1, None)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_files(spark, path, known, batches).collect()}
    assert found == _expected(rows, labels)


def test_a_batch_given_again_replaces_itself(spark, rows, scratch):
    table = spark.createDataFrame([(i, t, lang, "", 1) for i, t, lang in rows], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    store = FilterCounts(spark, f"{scratch}/filter-counts")
    for version, part in ((0, "doc_id > 5000"), (1, "doc_id <= 5000 OR doc_id IS NULL"), (1, "doc_id <= 5000 OR doc_id IS NULL")):
        store.apply(version, table.where(part), labels)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in filter_steps(store.counts()).collect()} == _expected(rows, {})


def test_no_documents_give_no_rows(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/no-documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_files(spark, f"{scratch}/no-documents", labels).count() == 0
