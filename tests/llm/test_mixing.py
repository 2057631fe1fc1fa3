"""Targets against a plain share-out, and the balance of the sample."""

import random

import pytest

from cellflow.llm import mixing
from cellflow.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in rest if target[s] > most * sizes[s]}
        if not over:
            return target | full
        full |= over


def invented_docs(seed, n):
    """Documents of made-up words; one source holds a third of them."""
    rnd = random.Random(seed)
    sources = ["hot"] * 5 + ["a", "b", "É", "Z", None, "tiny", "z", "𝄞", "￮", "c"]
    rows = []
    for i in range(n):
        source = rnd.choice(sources)
        if source != "tiny" or i < 40:
            rows.append((i, " ".join(["w"] * rnd.choice([0, 1, 5, 30, 80, 300])) or None, source, "x"))
    return rows


def test_each_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_GROUP", 50)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = invented_docs(1, 3000)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs.repartition(7)).collect()
    assert len(got) == len(rows)
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    sizes, taken, target = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        assert r.size == len((text[r.doc_id] or "").split())
        assert 0 <= r.copies <= 3
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.size * r.copies
        target[s] = r.target
    want = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 5 + want[s] / 1000  # independent draws miss by some hundredths
    again = mix_sources(docs.repartition(3)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_documents_keep_their_chance(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3], "") for i in range(60)], SCHEMA)
    total = {}
    for seed in range(12):
        for r in mix_sources(docs, seed=seed).collect():
            total[r.doc_id] = total.get(r.doc_id, 0) + r.copies
    # With equal sources the weights 1, 2, 3 take 0.5, 1 and 1.5 copies on average.
    for s, mean in ((0, 0.5), (1, 1.0), (2, 1.5)):
        assert sum(total[i] for i in range(s, 60, 3)) / 20 / 12 == pytest.approx(mean, abs=0.08)


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, None, None, ""), (None, "a b", None, ""), (2, "", "s", ""), (3, "x y", "s", ""), (3, "x y", "s", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == 5 and all(r.copies == 0 for r in got if r.size == 0)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
