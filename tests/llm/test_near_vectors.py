import numpy as np
import pytest

from sightline.llm.near_vectors import near_vector_groups

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_groups(rows, similarity):
    """n_links and component of each id, by comparing all pairs."""
    links = {i: 0 for i, _, _ in rows}
    root = {i: i for i in links}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    sound = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), k) for i, v, k in rows
             if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    for a, (i, v, k) in enumerate(sound):
        for j, w, m in sound[:a]:
            if k == m and len(v) == len(w) and v @ w >= similarity:
                links[i] += 1
                links[j] += 1
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {i: (links[i], top(i)) for i in links}


@pytest.fixture(scope="module")
def rows():
    """Groups of near vectors along arcs, one large group of equal ones, and single ones."""
    draw = np.random.default_rng(8)
    out = []
    for label in range(2):
        for _ in range(30):
            centre = draw.normal(size=6)
            out += [(centre + draw.normal(size=6) * 0.12, label) for _ in range(draw.integers(1, 9))]
        out += [(np.ones(6), label)] * 20 + [(np.ones(6) * 3, label)] * 5
    return [(i, [float(np.float32(x)) for x in v], k) for i, (v, k) in enumerate(out[j] for j in draw.permutation(len(out)))]


@pytest.mark.parametrize("cell,block", [(2048, 2048), (40, 30), (7, 10)])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, cell, block):
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = {r.vec_id: r for r in near_vector_groups(vectors, reach=1.0, cell=cell, block=block).collect()}
    want = plain_groups(rows, 0.98)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_default_reach_finds_nearly_every_link(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(1500, 48))
    near = base[:700] + draw.normal(size=(700, 48)) * 0.13
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([base, near]).astype(np.float32).astype(float))]
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = int((units @ units.T >= 0.98).sum()) - len(rows)
    assert links > 500
    found = near_vector_groups(spark.createDataFrame(rows, VECTORS), cell=150).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * links <= found <= links


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, None], 0), (4, [1.0, nan], 0), (5, [inf, 1.0], 0), (6, [1.0, 1.0], None),
            (7, [], 0), (8, [1.0, 1.0], 0), (9, [1.0, 1.0, 0.0], 0), (None, [1.0, 1.0], 0), (10, [2.0, 2.0], 0), (10, [2.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS id", "2 AS cell", "3 AS n")
    got = near_vector_groups(vectors).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
        *[(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 9)], (8, 2, 8, True), (10, 2, 8, False), (None, 0, None, True)}
    assert near_vector_groups(vectors.limit(0)).count() == 0
