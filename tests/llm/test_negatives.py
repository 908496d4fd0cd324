import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattice.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score double, rank string"


def brute_force(rows, step, scale=256):
    usable = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            one = (label, [math.floor(scale * x) for x in vector])
            usable[key] = min(usable.get(key, one), one)
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % step:
            continue
        scored = [
            (-sum(a * b for a, b in zip(vector, v)), key, own)
            for key, (own, v) in usable.items()
            if key != anchor and len(v) == len(vector)
        ]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(anchor, positive, i + 1, key, -p, -n) for i, (n, key, _) in enumerate(hard)]
    return sorted(out)


def check(spark, rows, step=10, **options):
    table = spark.createDataFrame([(*r, 0.5, "x") for r in rows], SCHEMA).repartition(3)
    got = hard_negatives(table, F.col("row_id") % step == 0, **options)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = sorted(tuple(r) for r in got.collect())
    assert found == brute_force(rows, step)
    return found


def vectors(seed, n, size, labels=3):
    draw = np.random.default_rng(seed)
    return [(i, int(draw.integers(labels)), (draw.normal(size=size) / 4).tolist()) for i in range(n)]


@pytest.mark.parametrize("size", [3, 20, 64])
def test_equal_to_brute_force(spark, size):
    assert check(spark, vectors(size, 400, size))


def test_chunks_of_anchors(spark):
    assert check(spark, vectors(5, 300, 12), step=5, chunk=20)


def test_ties_and_repeated_vectors(spark):
    rows = [(i, i % 2, [1.0, 0.5 * (i % 3)]) for i in range(120)]
    assert check(spark, rows + rows[:30])


def test_odd_rows(spark):
    rows = vectors(7, 60, 6)
    rows += [(100, None, [1.0] * 6), (110, 1, None), (120, 1, []), (130, 1, [1.0, None, 1.0]), (None, 1, [1.0] * 6)]
    rows += [(140, 1, [math.nan] * 6), (150, 1, [math.inf] * 6), (160, 1, [1.0] * 5), (161, 1, [1.0] * 5), (162, 2, [0.9] * 5)]
    rows += [(10, 0, [0.1] * 6), (170, 9, [-1.0] * 6), (180, 1, [0.0] * 6)]
    assert check(spark, rows)
    assert check(spark, []) == []
    assert check(spark, [(0, 1, [1.0, 2.0])]) == []
