"""Segment search against a quadratic search, and accuracy on documents held out from training."""

import random
import time

import pytest
from pyspark.sql import functions as F

from cellflow.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity, toxicity_column
from cellflow.sources.tables import read_table


def by_definition(scores, low=0, high=None):
    """The best segment (leftmost, shortest), then the same in what is left on either side."""
    high = len(scores) if high is None else high
    best = None
    for a in range(low, high):
        for b in range(a + 1, high + 1):
            if (total := sum(scores[a:b])) > 0 and (best is None or total > best[2]):
                best = (a, b, total)
    if best is None:
        return []
    return by_definition(scores, low, best[0]) + [best] + by_definition(scores, best[1], high)


def test_segments_equal_the_recursive_definition():
    rnd = random.Random(5)
    for _ in range(300):
        # Distinct powers make sums unique, so there are no ties to break.
        scores = [rnd.choice([-1, 1]) * rnd.random() for _ in range(rnd.randrange(0, 14))]
        got = maximal_segments(scores)
        want = by_definition(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_segment_search_is_linear():
    """Falling sums once made every segment look at all earlier ones."""
    def seconds(n):
        start = time.perf_counter()
        assert len(maximal_segments([1.0, -1.5] * n)) == n
        return time.perf_counter() - start
    assert min(seconds(80_000) for _ in range(3)) < 20 * min(seconds(10_000) for _ in range(3))


def test_slice_without_words(spark):
    """All texts of one task are null, empty or blank."""
    rows = [(i, "tea and ships" if i % 2 else "grumbo zilch", "x") for i in range(20)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)] + [(50, 0), (51, 1)], "doc_id long, toxic int")
    blank = spark.createDataFrame([(50, None, "x"), (51, "", "x"), (52, " \n\t", "x")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame(rows, blank.schema).coalesce(1).unionByName(blank.coalesce(1))
    model = fit_toxicity(docs, labels)
    assert len({r.score for r in score_toxicity(blank.coalesce(1), model).collect()}) == 1
    assert blank.coalesce(1).where(toxicity_column("text", spark, model) < 0.5).count() == 3
    none = fit_toxicity(blank.coalesce(1), labels)
    assert len({r.score for r in score_toxicity(docs, none).collect()}) == 1


def test_held_out_documents(spark, sf_large):
    docs, labels = read_table(spark, sf_large, "documents"), read_table(spark, sf_large, "labels")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    model = fit_toxicity(docs, labels.where(part != 0))
    rows = score_toxicity(docs, model).join(labels.where(part == 0), "doc_id").collect()
    hits = sum((r.score >= 0.5) == (r.toxic == 1) for r in rows)
    assert len(rows) > 500 and hits / len(rows) >= 0.97
    toxic, harmless = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in harmless)
    assert wins / (len(toxic) * len(harmless)) >= 0.93


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    # Made-up insults and filler.
    rows = [(i, "plain words about ships " * 3 + ("grumbo zilch" if i % 2 else "and tea"), "x") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, schema), labels)
    odd = [(1, None, None), (2, "", ""), (3, "grumbo zilch", ""), (3, "grumbo zilch", ""), (None, "ships " * 50000, "")]
    got = score_toxicity(spark.createDataFrame(odd, schema), model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].score == by_id[2].score < 0.5 < by_id[3].score
    assert [(p.first, p.end) for p in by_id[3].passages] == [(0, 2)]
    assert score_toxicity(spark.createDataFrame([], schema), model).collect() == []
    silent = fit_toxicity(spark.createDataFrame(rows, schema), labels.where("toxic = 0"))
    assert len({r.score for r in score_toxicity(spark.createDataFrame(odd, schema), silent).collect()}) == 1
