"""Embedding links against all pairs."""

import numpy as np

from kibitz.llm.embedding_links import forest_size, grow_tree, similar_embeddings


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 32))
    vectors = np.repeat(centres, 8, axis=0) + rng.normal(size=(2400, 32)) * rng.choice([0.0, 0.2, 0.3], size=(2400, 1))
    rows = [(i, v.tolist(), int(i // 8 % 3)) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [None] + [1.0] * 31, 1), (5003, [float("inf")] * 32, 1),
             (5004, rows[0][1], None), (5005, [1.0, 2.0], 1), (5006, (vectors[0] * 1e30).tolist(), 0), (5007, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    good = [r for r in rows if r[0] < 5000 or r[0] == 5006]
    units = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in good])
    labels = np.array([r[2] for r in good])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = np.array([r[0] for r in good])
    while (new := np.minimum(least, np.where(linked, least, 10_000).min(axis=1))).tolist() != least.tolist():
        least = new
    expected = {r[0]: (int(n), int(c)) for r, n, c in zip(good, linked.sum(axis=1), least)}
    assert linked.sum() > 1000
    found = similar_embeddings(table, leaf_size=200).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))
    assert similar_embeddings(table.where("false")).count() == 0


def test_large_groups_are_counted_in_one_row_each(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=32) + rng.normal(size=(2500, 32)) * 0.05
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    found = similar_embeddings(table, leaf_size=300).collect()
    assert len(found) == 2500
    assert {(r.n_links, r.component_id) for r in found} == {(2499, 0)}


def test_deep_trees_still_bring_near_copies_together():
    rng, depth = np.random.default_rng(0), 10
    centre = rng.normal(size=64)
    centre /= np.linalg.norm(centre)

    def near(n):
        found = centre + rng.normal(size=(n, 64)) * 0.029
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    others = rng.normal(size=(4000, 64))
    sample = np.concatenate([near(2000), others / np.linalg.norm(others, axis=1, keepdims=True)])
    a, b = near(3000), near(3000)
    linked = (a * b).sum(axis=1) >= 0.93
    a, b = a[linked], b[linked]
    met, shares = np.zeros(len(a), dtype=bool), []
    for t in range(forest_size(8, depth)):
        rows, leaf = grow_tree(sample, depth, 0.02, np.random.default_rng([11, t])).leaves(np.concatenate([a, b]))
        places = (rows % len(a) << depth) + leaf
        met[np.intersect1d(places[rows < len(a)], places[rows >= len(a)]) >> depth] = True
        shares.append(met.mean())
    assert shares[7] < 0.995 < 0.998 < shares[-1]
