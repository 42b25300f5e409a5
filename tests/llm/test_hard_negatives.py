"""Mined negatives against scores of every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, tile int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 57), (17, 64, 130), (100, 5, 3)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2 ** 27, 2 ** 27, shape[:2]), rng.integers(-2 ** 27, 2 ** 27, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def expected(rows, anchors, k=5):
    whole = {i: (np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int), label) for i, v, label, *_ in rows}
    out = []
    for a in anchors:
        scores = {i: int(v @ whole[a][0]) for i, (v, _) in whole.items() if i != a and len(v) == len(whole[a][0])}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:k]:
            near = [i for i in ranked if whole[i][1] != whole[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:k]
            out += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("tiles", [(1024, 2048), (3, 40)])
def test_negatives_of_all_rows(spark, tiles):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 20)).astype(np.float32) + 0.5
    points[100:150] = points[20]                                 # a crowd of copies
    rows = [(i, p.tolist(), i % 4 if i < 590 else 9, "x", 1) for i, p in enumerate(points)]
    rows += [(1000, [1.0, 2.0], 1, "x", 1), (1001, [1.5, 2.0], 1, "x", 1), (1002, [1.4, 2.0], 2, "x", 1)]
    odd = [(1100, None, 1, "x", 1), (1200, [float("nan")] * 20, 1, "x", 1), (1300, [None] + [9.0] * 19, 1, "x", 1), (1500, [1.0] * 20, None, "x", 1),
           (1400, [float("inf")] * 20, 2, "x", 1), (None, [9.0] * 20, 1, "x", 1), (1600, [1e30] * 20, 2, "x", 1)]
    table = spark.createDataFrame(rows + odd + rows[:50], SCHEMA).repartition(5)
    got = hard_negatives.mine(spark, table, F.col("vec_id") % 20 == 0, anchors_tile=tiles[0], candidates_tile=tiles[1])
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, [r[0] for r in rows if r[0] % 20 == 0])


def test_no_vectors(spark):
    assert hard_negatives.mine(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
