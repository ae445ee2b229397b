import numpy as np
import pytest

from pricetide.llm import hard_negatives
from pricetide.llm.hard_negatives import mine_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, row string, v int"


def one_by_one(rows, every, positives=5, negatives=3, low=50, high=95):
    rows = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v], label) for i, v, label in rows]
    out = []
    for k, (anchor, vector, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for j, (i, v, other) in enumerate(rows) if j != k and len(v) == len(vector))
        for positive, i, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [r for r in scored if r[2] != label and low * -positive <= 100 * -r[0] <= high * -positive][:negatives]
            out += [(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(hard, 1)]
    return sorted(out)


def found(vectors, **options):
    return sorted(tuple(r) for r in mine_negatives(vectors, **options).collect())


@pytest.mark.parametrize("largest", [3, 200, 9_000, 10 ** 6, 2 ** 28])
def test_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (7, 33)), draw.integers(-largest, largest + 1, (45, 33))
    a[0], b[0] = largest, largest
    a[1], b[1] = -largest, -largest
    scores = packed_scores(a.astype(float), b.astype(float))
    assert (scores == a.astype(object) @ b.T.astype(object)).all()
    assert (packed_scores(0.0 * a, 0.0 * b) == 0).all()


def test_same_as_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each task had enough to do
    draw = np.random.default_rng(11)
    centres = draw.normal(size=(6, 16))
    vectors = [(k, (centres[k % 6] + draw.normal(size=16)).astype(np.float32).tolist(), int(draw.integers(0, 4)) if k % 5 else k % 4) for k in range(500)]
    vectors += [(600 + k, vectors[10][1], k % 2) for k in range(90)]  # copies tie
    vectors += [(1000, [0.0] * 16, 1), (1010, [1.0, 2.0], 1), (1011, [1.5, 2.0], 1), (1012, [1.0, 1.0], 2), (1020, [-1.0] * 16, 7), (1021, [900.0] + [0.0] * 15, 2)]
    odd = [(2000, None, 1), (2010, [float("nan")] * 16, 1), (2020, [None] * 16, 1), (2030, vectors[0][1], None), (2040, [float("inf")] * 16, 1), (2050, [], 1), (2060, [3e30] * 16, 1), (None, vectors[0][1], 1)]
    frame = spark.createDataFrame([(i, v, label, "x", 3) for i, v, label in vectors + odd], SCHEMA)
    assert found(frame, anchors="vec_id % 10 = 0") == one_by_one(vectors, 10)
    assert found(frame, anchors="vec_id % 30 = 0", positives=2, negatives=7, low=10, high=120) == one_by_one(vectors, 30, 2, 7, 10, 120)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repeated_rows_and_no_rows(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (2, [0.9, 0.9], 2), (2, [0.9, 0.9], 2)]
    frame = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    assert found(frame) == one_by_one(rows, 50)
    assert found(frame.limit(0)) == [] and found(frame.where("label = 2")) == []
