"""Vector groups against a comparison of all pairs."""

import math

import numpy as np
import pytest

from cellflow.llm import embedding_dedup
from cellflow.llm.embedding_dedup import bucket_codes, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id string, class int"


def all_pairs(rows, threshold):
    """{row number: (links, component)} by comparing every pair."""
    def usable(i, v):
        return i is not None and v is not None and None not in v and all(map(math.isfinite, v)) and any(v)
    good = [k for k, (i, v) in enumerate(rows) if usable(i, v)]
    links = {k: set() for k in range(len(rows))}
    for a in good:
        for b in good:
            x, y = np.array(rows[a][1], np.float32).astype(float), np.array(rows[b][1], np.float32).astype(float)
            if a != b and len(x) == len(y) and x @ y >= threshold * np.linalg.norm(x) * np.linalg.norm(y):
                links[a].add(b)
    out = {}
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            for other in links[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        out[k] = (len(links[k]), None if rows[k][0] is None else min(rows[j][0] for j in seen))
    return out


@pytest.mark.parametrize("block,crowd", [(512, 64), (16, 8)])
def test_equals_all_pairs(spark, monkeypatch, block, crowd):
    # Small enough for the few rows here to fill several blocks and crowds.
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "CROWD", crowd)
    rnd = np.random.default_rng(4)
    rows = [(i, rnd.normal(size=48).tolist()) for i in range(60)]
    for i in range(60, 130):  # a crowd of near copies, and chains that drift away from their start
        rows.append((i, (np.array(rows[7][1]) + rnd.normal(size=48) * 0.12).tolist()))
    for i in range(130, 170):
        rows.append((i, (np.array(rows[i - 1 if i > 130 else 9][1]) + rnd.normal(size=48) * 0.15).tolist()))
    rows += [(500 + i, (np.array(rows[11][1]) * (i + 1)).tolist()) for i in range(5)] + [(400 + i, rows[3][1]) for i in range(20)]
    rows += [(900, None), (901, []), (902, [None] * 48), (903, [float("nan")] * 48), (904, [0.0] * 48), (None, rows[3][1]),
             (905, [float("inf")] + [1.0] * 47), (906, [1.0]), (907, [2.0]), (908, [-1.0]), (3, rows[3][1]), (909, [1e-30, 2e-30])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    want = all_pairs(rows, 0.95)
    got = near_duplicate_vectors(vectors).collect()

    def order(r):
        return tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(((rows[k][0], *want[k]) for k in want), key=order)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).collect() == []
    assert near_duplicate_vectors(spark.createDataFrame([(1, None, None, 1)], SCHEMA)).collect() == [(1, 0, 1)]


def test_pairs_at_the_threshold_share_a_bucket():
    rnd = np.random.default_rng(8)
    a = rnd.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rnd.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + math.sqrt(1 - 0.95 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = bucket_codes(a), bucket_codes(b)
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.999
