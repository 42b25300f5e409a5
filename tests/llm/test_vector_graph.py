"""Graph search against distances to every row."""

import numpy as np
import pytest

from streamlake.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, rank string"


@pytest.mark.parametrize("shard, block", [(10_000, 100_000), (300, 7)])
def test_nearest_of_all_rows(spark, shard, block):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 16)).astype(np.float32)
    points[100:140] = points[7]                              # a crowd of copies
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(1000, None, "x"), (1100, [0.0] * 16, "x"), (1200, [float("nan")] * 16, "x"), (1300, [None] + [1.0] * 15, "x"),
           (1400, [float("inf")] * 16, "x"), (1500, [], "x"), (None, [1.0] * 16, "x"), (1600, [1.0, 2.0], "x"), (1601, [1.0, 3.0], "x")]
    table = spark.createDataFrame(rows + odd + rows[:50], SCHEMA).repartition(5)
    index = vector_graph.build(spark, table, 10, shard=shard)
    got = {}
    for r in vector_graph.search(index, table.where("vec_id % 50 = 0"), 10, block=block).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == {*range(0, 900, 50), 1600}
    assert got.pop(1600) == {1: (1601, 1.0)}
    right = 0
    for q, found in got.items():
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(900), far))[:10]
        assert sorted(found) == list(range(1, 11))
        assert all(s == pytest.approx(far[i], rel=1e-12) for i, s in found.values())
        right += len({i for i, _ in found.values()} & set(best.tolist()))
    assert [i for i, _ in (got[100][r] for r in range(1, 11))] == [7, *range(101, 110)]
    assert right >= 0.95 * 10 * len(got)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_graph.search(vector_graph.build(spark, none, 10), none, 10).count() == 0
