import numpy as np
import pytest

from tradelake.llm.neighbours import Codes, nearest

SCHEMA = "vec_id long, embedding array<float>, label string"


def brute_force(rows, queries, k):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    out = []
    for query in queries:
        scores = (vectors * vectors[np.flatnonzero(ids == query)[0]]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        out += [(query, rank, int(ids[i]), scores[i]) for rank, i in enumerate(order, 1)]
    return out


@pytest.mark.parametrize("block", [64, 100_000])
def test_neighbours_are_exact(spark, block):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(700, 24)) * random.choice([1e-3, 1, 50], size=(700, 1))
    vectors[100:400] = vectors[100]  # many copies, so that most ranks are ties
    vectors[400:500] = vectors[400] + 1e-6 * random.normal(size=(100, 24))  # closer than codes can tell
    rows = [(i, v.astype(np.float32).tolist(), "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest(table, table.where("vec_id % 10 = 0"), 20, block).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == brute_force(rows, range(0, 700, 10), 20)


def test_codes_bound_every_product():
    random = np.random.default_rng(1)
    a, b = random.normal(size=(60, 33)).astype(np.float32), (random.normal(size=(90, 33)) ** 5).astype(np.float32)
    exact, one, two = a.astype(float) @ b.astype(float).T, Codes(a), Codes(b)
    scale = one.scale[:, None] * two.scale
    above, below = (one.of_queries(np.zeros(60), sign) @ two.of_candidates().T * scale for sign in (1, -1))
    assert (below <= exact).all() and (exact <= above).all()
    assert np.median(above - below) < np.median(np.abs(exact)) / 2  # narrow enough to tell pairs apart


def test_odd_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 1.0], ""), (2, None, ""), (3, [], ""), (4, [0.0, 0.0], ""), (5, [nan, 1.0], ""), (6, [inf, 1.0], ""),
            (7, [None, 1.0], ""), (8, [1.0, 1.0, 1.0], ""), (None, [1.0, 1.0], ""), (9, [2.0, 0.0], ""), (9, [1.5, 0.0], ""), (0, [1.0, 0.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest(table, table).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 9, 1.5), (0, 2, 1, 0.5), (1, 1, 9, 0.75), (1, 2, 0, 0.5), (9, 1, 0, 1.5), (9, 2, 1, 0.75)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
