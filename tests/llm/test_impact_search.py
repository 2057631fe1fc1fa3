"""Best inner products against scoring every pair."""

import math
import random

import numpy as np
import pytest

from cellflow.llm import impact_search
from cellflow.llm.impact_search import build_index, integer_vectors, search

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.mark.parametrize("spread", [0.12, 3000.0])
def test_equals_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(impact_search, "BLOCK", 100)
    monkeypatch.setattr(impact_search, "QUERY_BLOCK", 7)
    rnd = random.Random(8)
    same = [rnd.gauss(0, spread) for _ in range(16)]
    rows = [(i, same if i % 3 == 0 else [rnd.gauss(0, spread) for _ in range(16)], 0) for i in range(700)]
    rows += [(900, None, 0), (901, [1.0, None] * 8, 0), (902, [math.nan] * 16, 0), (903, [math.inf] * 16, 0), (904, [0.0] * 16, 0),
             (905, [], 0), (906, [1.0, -1.0], 0)]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = search(build_index(vectors), vectors.where("id % 50 = 0 or id > 900"), 5).collect()
    whole = {i: np.floor(256 * np.array([*v, *[0] * (16 - len(v))], np.float32).astype(float)).astype(np.int64)
             for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in whole:
        if q % 50 == 0 or q > 900:
            best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_small_and_empty_tables(spark):
    few = integer_vectors(spark.createDataFrame([(0, [1.0], 0), (50, [2.0], 0)], SCHEMA))
    assert sorted(map(tuple, search(build_index(few), few).collect())) == [(0, 1, 50, 131072), (50, 1, 0, 131072)]
    none = few.where("id < 0")
    assert search(build_index(none), none).collect() == []
