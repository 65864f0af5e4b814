"""Hard negatives against a comparison of all pairs, on small made-up vectors with odd ones among them."""

import numpy as np
from pyspark.sql import functions as F

from tideline.llm import hard_negatives
from tideline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def made_up_vectors(size=9, count=300):
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.2, (4, size))
    vectors = [(i, (centres[i % 4] + random.normal(0, 0.15, size)).astype(np.float32).tolist(), i % 4 if i % 11 else (i + 1) % 4, "x")
               for i in range(count)]
    vectors += [(count + i, vectors[0][1], i % 2, "x") for i in range(40)]  # one vector many times
    return vectors


ODD = [(1000, None, 1, "x"), (1010, [float("nan")] * 9, 1, "x"), (1020, [1.0] * 8 + [None], 1, "x"), (1030, [0.5] * 9, None, "x"),
       (1040, [1.0, 2.0], 1, "x"), (None, [0.5] * 9, 1, "x"), (1050, [float("inf")] * 9, 2, "x")]


def all_pairs(rows, every, positives=5, negatives=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    values = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    for at in np.flatnonzero(ids % every == 0):
        scores = values @ values[at]
        order = np.lexsort((ids, -scores))
        for near in [i for i in order if labels[i] == labels[at] and i != at][:positives]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * scores[near] <= 100 * scores[i] <= 90 * scores[near]]
            for rank, far in enumerate(fits[:negatives], 1):
                yield int(ids[at]), int(ids[near]), rank, int(ids[far]), int(scores[near]), int(scores[far])


def test_equal_to_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    rows = made_up_vectors() + [(2000, [0.0] * 9, 1, "x")]
    vectors = spark.createDataFrame(rows + ODD, SCHEMA).repartition(4)
    got = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(all_pairs(rows, 10)) and got


def test_tables_without_pairs(spark):
    for rows in ([], ODD[:3], [(0, [1.0, 0.0], 1, "x")]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0


def test_intervals_hold_every_score():
    random = np.random.default_rng(4)
    for size in (1, 63, 64, 200):
        values = random.integers(-300, 300, (200, size)).astype(np.int32)
        values[:5] = 0
        block = hard_negatives.Block(np.arange(200), np.zeros(200), values, *hard_negatives.encode(values))
        estimate, reach = hard_negatives.intervals(values[:40], block)
        assert (np.abs(values[:40].astype(np.int64) @ values.T.astype(np.int64) - estimate) <= reach).all()
