"""Hard negatives against scoring every row."""

import numpy as np
import pytest

from cellflow.llm import hard_negatives
from cellflow.llm.hard_negatives import labelled_vectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id int"


def by_scoring_all(rows, anchors, positives, negatives, low, high):
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and low * -p <= 100 * -s[0] <= high * -p]
            out += [(i, j, r + 1, n, -p, -s) for r, (s, n, _) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread,low,high", [(0.15, 80, 100), (2.0, 50, 95)])
def test_equals_scoring_all(spark, monkeypatch, spread, low, high):
    monkeypatch.setattr(hard_negatives, "BUCKET", 50)
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(6, 20))
    rows = [(i, ((centres[i % 6] + rnd.normal(size=20) * spread) * rnd.choice([0.1, 1, 4])).tolist(), int(rnd.integers(3)))
            for i in range(400)]
    rows += [(500 + i, rows[0][1], i % 3) for i in range(30)]  # ties
    rows += [(700, [0.0] * 20, 1), (701, [1.0], 1), (702, [-9.0] * 20, 2)]
    odd = [(800, None, 1), (801, [None] * 20, 1), (802, [float("nan")] * 20, 1), (803, rows[0][1], None), (None, rows[0][1], 1)]
    found = labelled_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(3))
    anchors = found.where("id % 5 = 0 OR id > 699")
    got = mine_hard_negatives(found, anchors, positives=4, negatives=3, low=low, high=high)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows]
    want = by_scoring_all(whole, {i for i, *_ in rows if i % 5 == 0 or i > 699}, 4, 3, low, high)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    none = labelled_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert mine_hard_negatives(none, none).collect() == []
    one = labelled_vectors(spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA))
    assert mine_hard_negatives(one, one).collect() == []


def test_scores_beyond_the_reach_of_floats(spark):
    big = 2.0 ** 20
    rows = [(0, [big, 1.0], 1), (1, [big, 1.0], 1), (2, [big, 0.0], 2), (3, [big, 0.5], 2), (4, [big, -1.0], 2)]
    found = labelled_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), scale=1024)
    got = mine_hard_negatives(found, found.where("id = 0"), negatives=2).orderBy("rank").collect()
    assert [(r.negative_id, r.negative_score) for r in got] == [(3, 2 ** 60 + 512 * 1024), (2, 2 ** 60)]
