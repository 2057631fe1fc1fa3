"""Phrase counts and scores against a plain count of every word run."""

import random
import re
from collections import Counter

import pytest

from cellflow.llm.phrases import best_per_language, collocations


def by_counting(rows, longest, min_count, cover=100):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    found = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    out = []
    for (lang, words), a in found.items():
        if any(o == lang and len(w) > len(words) and 100 * b >= cover * a
               and any(w[i:i + len(words)] == words for i in range(len(w))) for (o, w), b in found.items()):
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                              counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        out.append((lang, " ".join(words), a, l, r, totals[lang], score))
    return sorted(out)


@pytest.mark.parametrize("part_rows,longest,cover", [(400_000, 5, 100), (20, 5, 100), (60, 3, 70)])
def test_equals_plain_counts(spark, part_rows, longest, cover):
    rnd = random.Random(part_rows)
    # Texts made up for the test: few words, so that phrases repeat and parts must be cut.
    rows = [(rnd.choice(["en", "de", None]), " ".join(rnd.choices(
        ["New", "york", "é", "a\x01", "a", "the", "the", "of", "x.", ",", "\t", "b\nc", "rare%d" % i], k=60)))
        for i in range(80)]
    rows += [("en", None), ("en", ""), ("fr", " .,\n"), ("en", "the of " * 3000), ("de", "same words again here now")] * 3
    docs = spark.createDataFrame([(*r, "z", 5) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = collocations(docs, longest=longest, min_count=12, cover=cover, part_rows=part_rows)
    assert sorted(tuple(r) for r in found.collect()) == by_counting(rows, longest, 12, cover)


def test_ranks_and_empty_tables(spark):
    rows = [("en", "b c. a b. d e")] * 5 + [("en", "d e")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    best = best_per_language(collocations(docs, min_count=2), 2).orderBy("rank").collect()
    assert [(r["rank"], r.phrase) for r in best] == [(1, "d e"), (2, "a b")]
    assert collocations(docs.limit(0)).collect() == []
    assert collocations(docs.selectExpr("lang", "CAST(NULL AS STRING) AS text")).collect() == []


def test_products_beyond_64_bits(spark):
    from cellflow.llm.phrases import _scored
    phrases = spark.createDataFrame([("en", "a b", 2, 10 ** 12)], "lang string, phrase string, words int, n long")
    words = spark.createDataFrame([("en", "a", 1, 10 ** 12 + 1), ("en", "b", 1, 10 ** 13 + 7)], phrases.schema)
    totals = spark.createDataFrame([("en", 10 ** 15 + 3)], "lang string, total long")
    assert _scored(phrases, words, totals).first().score == 1000 * 10 ** 12 * (10 ** 15 + 3) // ((10 ** 12 + 1) * (10 ** 13 + 7))
