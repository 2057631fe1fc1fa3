"""Exact counts against a plain computation, and agreement with quality labels that the rules never see."""

import random
import re

from pyspark.sql import functions as F

from cellflow.llm.quality import judge_quality
from cellflow.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_counts_of_odd_texts(spark):
    rnd = random.Random(3)
    # Texts made up for the test.
    texts = [None, "", " \n\t\x0b", "a", "é\x1cü b\x85c", "a b c d e a b c d e", "x " * 400, "a\n\na\n a\n\nb c\r\nb c\r",
             "#*$%&|<> <|x|>", "𝄞𝄞 word", *(" ".join(rnd.choices("abcd\n", k=60)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1)],
                                 "doc_id long, text string, n_words int")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert 0 <= r.p_good <= 1
    assert judge_quality(docs.limit(0)).collect() == []


def test_slice_without_words(spark):
    """All texts of one task are null, empty or blank."""
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string").coalesce(1)
    assert {r.n_words for r in judge_quality(docs).collect()} == {0}


def test_agrees_with_labels(spark, sf_mid):
    judged = judge_quality(read_table(spark, sf_mid, "documents")).join(read_table(spark, sf_mid, "labels"), "doc_id")
    right = (F.col("p_good") >= 0.5) == (F.col("quality") == 1)
    assert judged.agg(F.avg(right.cast("int"))).first()[0] > 0.95
