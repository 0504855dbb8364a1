"""Hard negatives against scoring every pair. Vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfeeds.llm import strassen_negatives as negatives
from riskfeeds.llm import vector_tiles


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 200), (67, 65, 131), (128, 40, 33), (0, 5, 7)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(sum(shape))
    for most in (300, 2**28):
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert (negatives.strassen(a, b) == a @ b).all()


def test_best_takes_the_first_of_equal_scores():
    rng = np.random.default_rng(3)
    for dtype in (np.int64, np.float64):
        scores, allowed = rng.integers(-3, 3, (40, 30)).astype(dtype), rng.random((40, 30)) < 0.5
        for k in (1, 5, 30, 40):
            row, column = vector_tiles.best(scores, allowed, k)
            for r in range(40):
                expected = sorted(np.flatnonzero(allowed[r]), key=lambda c: (-scores[r, c], c))[:k]
                assert sorted(column[row == r].tolist()) == sorted(expected)


def plain(rows, anchors, positives=5, count=10):
    kept = {v: (label, [math.floor(256 * c) for c in x]) for v, x, label in rows if label is not None and x and all(c is not None and math.isfinite(c) for c in x)}
    for a in filter(kept.__contains__, anchors):
        label, own = kept[a]
        score = {v: sum(p * q for p, q in zip(own, x)) for v, (_, x) in kept.items() if v != a and len(x) == len(own)}
        order = sorted(score, key=lambda v: (-score[v], v))
        for p in [v for v in order if kept[v][0] == label][:positives]:
            near = [v for v in order if kept[v][0] != label and 30 * score[p] <= 100 * score[v] <= 90 * score[p]]
            yield from ((a, p, k, v, score[p], score[v]) for k, v in enumerate(near[:count], 1))


def test_mined_rows_equal_scoring_every_pair(spark, scratch, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(30, 12))[rng.integers(0, 30, 900)] + 0.4 * rng.normal(size=(900, 12)), 1).astype(np.float32)
    x[100:160] = x[7]  # copies tie
    rows = [(k, own.tolist(), int(rng.integers(0, 4))) for k, own in enumerate(x)]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [1.0, None], 1), (1030, [float("nan")] * 12, 1), (1040, [float("inf")] * 12, 1),
           (1050, x[3].tolist(), None), (1060, [1.0, 2.0], 1), (1061, [1.0, 1.5], 1), (1062, [1.0, 0.5], 2), (None, x[3].tolist(), 1)]
    columns = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame(rows + odd + rows[:40], columns).withColumns({"vector": F.lit("clash"), "tile": F.lit(9)})
    expected = sorted(plain([r for r in rows + odd if r[0] is not None], range(0, 1100, 10)))
    for name, size in (("one", 2**21), ("many", 1200)):
        monkeypatch.setattr(vector_tiles, "TILE_COMPONENTS", size)
        got = negatives.mine(table, table.filter("vec_id % 10 = 0"), f"{scratch}/{name}")
        assert sorted(map(tuple, got.collect())) == expected
    assert (1060, 1061, 1, 1062) in {row[:4] for row in expected} and len(expected) > 1000
    assert negatives.mine(table.limit(0), table, f"{scratch}/none").count() == 0
