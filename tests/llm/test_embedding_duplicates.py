"""Links between embeddings against comparing all pairs."""

import numpy as np

from clickcredit.llm import embedding_duplicates
from clickcredit.llm.embedding_duplicates import near_embeddings, rotated

SCHEMA = "vec_id bigint, embedding array<float>, label int, copies string"


def expected(rows, cosine=0.93):
    good = [(i, np.array(v, dtype=float), g) for i, v, g in rows if g is not None and v and None not in v]
    good = [(i, v / np.linalg.norm(v), g) for i, v, g in good if np.isfinite(v).all() and v.any()]
    links = {i: set() for i, *_ in rows}
    for i, v, g in good:
        for j, w, h in good:
            if i != j and g == h and len(v) == len(w) and v @ w >= cosine:
                links[i].add(j)
    component = {i: i for i in links}
    while True:
        lower = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
        if lower == component:
            return {i: (len(links[i]), component[i]) for i in links}
        component = lower


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = near_embeddings(table).collect()
    assert len(got) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


def families(seed, sizes, noise, width=24):
    rng, vectors = np.random.default_rng(seed), []
    for size in sizes:
        middle = rng.normal(size=width)
        vectors += [(middle + noise * rng.normal(size=width)).astype(np.float32) for _ in range(size)]
    order = rng.permutation(len(vectors))
    return [(int(i), vectors[k].tolist(), int(rng.integers(0, 2))) for i, k in enumerate(order)]


def test_near_copies_match_all_pairs(spark):
    rows = families(1, [1] * 200 + [2, 3, 5, 8] * 10 + [60], 0.1)
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(30)]
    assert found(spark, rows) == expected(rows)


def test_large_regions_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 20)
    monkeypatch.setattr(embedding_duplicates, "CHUNK", 50)
    rows = families(2, [1] * 50 + [3] * 10 + [150], 0.12) + [(900 + r[0], r[1], r[2]) for r in families(3, [200], 0.25)]
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(9)]
    got, want = found(spark, rows), expected(rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    tight = [i for i in want if i < 900]
    assert [got[i] for i in tight] == [want[i] for i in tight]


def test_odd_vectors_have_no_links(spark):
    one, nan, inf = [1.0, 0.0, 2.0], float("nan"), float("inf")
    rows = [(1, one, 1), (2, one, 1), (3, one, None), (4, one, 2), (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1)]
    rows += [(8, [1.0, None, 2.0], 1), (9, [nan, 0.0, 2.0], 1), (10, [inf, 0.0, 2.0], 1), (11, [2.0, 0.0, 4.0], 1), (12, [1.0, 0.0], 1)]
    rows += [(13, [3e38, 0.0, 0.0], 1), (14, [1e-44, 0.0, 0.0], 1)]
    got = found(spark, rows)
    assert [got[i] for i in (1, 2, 11)] == [(2, 1)] * 3 and [got[i] for i in (13, 14)] == [(1, 13)] * 2
    assert all(got[i] == (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12))
    assert found(spark, []) == {}


def test_rotation_keeps_angles():
    rng = np.random.default_rng(4)
    vectors, signs = rng.normal(size=(10, 16)), rng.choice([-1.0, 1.0], size=(3, 16))
    assert np.allclose(rotated(vectors, signs) @ rotated(vectors, signs).T, vectors @ vectors.T)
