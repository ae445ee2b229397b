import numpy as np

from pricetide.llm.embeddings import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row int"


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(300, 32))
    # One crowd of more vectors than a block holds, small groups, and loners.
    of = np.concatenate([np.zeros(1300, int), draw.integers(1, 100, 400), np.arange(100, 300)])
    vectors = (centres[of] + draw.normal(size=(len(of), 32)) * draw.choice([0.05, 0.2, 0.27], len(of))[:, None]).astype(np.float32)
    labels = of % 3
    rows = [(k, vectors[k].tolist(), int(labels[k]), 0) for k in range(len(of))]
    same = vectors[1400].tolist()
    rows += [(9000, None, 1, 0), (9001, [0.0] * 32, 1, 0), (9002, [float("nan")] + same[1:], 1, 0), (9003, same, None, 0), (9004, [None] + same[1:], 1, 0), (9005, same[:5], 1, 0), (9006, [float("inf")] + same[1:], 1, 0)]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k and found[k]["kept"] for k in range(9000, 9007))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    number = np.array([found[k]["n_links"] for k in range(len(of))])
    assert (number <= linked.sum(axis=1)).all() and number.sum() >= 0.97 * linked.sum()
    for k in range(len(of)):
        assert found[k]["component_id"] <= k and of[found[k]["component_id"]] == of[k]


def test_copies_and_no_rows(spark):
    rows = [(k, [1.0, 2.0, 3.0e30, 4.0], 1, 0) for k in (5, 3, 4)] + [(7, [-1.0, 1.0, 0.0, 0.0], 1, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in similar_vectors(vectors).collect()} == {(3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False), (7, 0, 7, True)}
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_every_length_and_repeated_ids(spark):
    # Two lengths of which one is rare, one vector of a length of its own, and an id that repeats.
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=5).tolist(), 1, 0) for k in range(100, 140)]
    rows += [(1, [1.0, 2.0, 3.0], 1, 0), (2, [2.0, 4.0, 6.0], 1, 0), (3, [1.0, 2.0, 3.0], 2, 0), (4, [1.0, 2.0], 1, 0), (5, [5.0], 3, 0), (5, [6.0], 3, 0)]
    found = [tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect() if r["vec_id"] < 100]
    assert sorted(found) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 1, 5, True), (5, 1, 5, True)]
