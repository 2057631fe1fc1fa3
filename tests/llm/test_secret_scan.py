"""Candidates are found at their places, and the forest tells secrets from words on documents held out."""

import random
import re

from pyspark.sql import functions as F

from cellflow.llm.secret_scan import CANDIDATE, common_words, find_candidates, judge, train_filter

SCHEMA = "doc_id long, text string, source string, start int"


def test_places_of_candidates(spark):
    key = "AbCd0123456789xyzQ"  # made up
    texts = [None, "", "none here", key, f"{key} and {key}", f"é𝄞 {key}==,{key}\n", "a" * 70000, f"x={key}/"]
    rows = [(i, t, None, 0) for i, t in enumerate(texts)]
    got = find_candidates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {(i, m.start(), m[0], t[max(0, m.start() - 40):m.start()], t[m.end():m.end() + 40])
            for i, t in enumerate(texts) if t for m in re.finditer(CANDIDATE, t)}
    assert {(r.id, r.start, r.candidate, r.before, r.after) for r in got} == want and len(got) == len(want)


def test_short_assigned_values(spark):
    # Passwords made up for the test.
    texts = ['password=Tr0ub4dor&3 and more', 'db_admin_main_password = "x9!k"', "the password is short", "Token: 'ab'",
             'API-KEY:\t"Zz-91$q"', "secret=AbCd0123456789xyzQ#tail", "pwd=one1 pwd=two2"]
    docs = spark.createDataFrame([(i, t, "notes", 0) for i, t in enumerate(texts)], SCHEMA)
    got = find_candidates(docs).collect()
    assert sorted((r.id, r.candidate) for r in got) == [
        (0, "Tr0ub4dor&3"), (1, "db_admin_main_password"), (1, "x9!k"), (4, "Zz-91$q"), (5, "AbCd0123456789xyzQ"),
        (6, "one1"), (6, "two2")]
    assert all(texts[r.id][r.start:].startswith(r.candidate) and texts[r.id][:r.start].endswith(r.before) for r in got)


def test_many_candidates_in_one_text(spark):
    text = "x" * 20 + " token=ab12 "
    docs = spark.createDataFrame([(1, text * 60_000, None, 0)], SCHEMA)
    assert find_candidates(docs).count() == 120_000


def test_forest_on_held_out_findings(spark):
    rnd = random.Random(6)
    words = ["harbour", "window", "silver", "engine", "market", "winter", "garden", "letter"]
    rows = []
    for i in range(400):
        # Credentials and long identifiers made up for the test.
        secret = i % 2
        value = "".join(rnd.choices("0123456789abcdefABCDEF", k=rnd.choice([20, 32]))) if secret else "_".join(rnd.choices(words, k=3))
        rows.append((i, f"{' '.join(rnd.choices(words, k=6))} {rnd.choice(['key', 'see'])} {value} {rnd.choice(words)}", "src/a.py", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    dictionary = common_words(docs)
    assert set(words) <= set(dictionary)
    found = find_candidates(docs).withColumn("label", (F.col("id") % 2).cast("int"))
    model = train_filter(found.where("id < 300"), dictionary)
    judged = judge(found.where("id >= 300"), model, dictionary).collect()
    assert len(judged) == 100
    assert sum((r.p_secret >= 0.5) == (r.label == 1) for r in judged) >= 97
    assert judge(found.limit(0), model, dictionary).collect() == []
