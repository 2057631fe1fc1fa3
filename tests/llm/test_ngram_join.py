"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from cellflow.llm import ngram_join
from cellflow.llm.components import connected_components
from cellflow.llm.ngram_join import one_per_group, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def all_pairs(rows, width, percent):
    """Expected result by comparing every pair of rows."""
    sets = {i: shingles(t, width) for i, t in rows}
    links = {i: set() for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    return {i: (len(sets[i]), group[i], len(links[i])) for i in sets}


def invented_rows(seed, n_groups=12):
    """Texts made up for the test: families of edited copies, exact copies, shared passages, short and odd texts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "And", "é", "a.b"]
    passage = rnd.choices(vocabulary, k=40)
    texts = []
    for _ in range(n_groups):
        base = rnd.choices(vocabulary, k=rnd.choice([5, 12, 40, 90, 150]))
        if rnd.random() < 0.3:
            base = base[:20] + passage
        for _ in range(rnd.choice([1, 2, 5, 14])):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 6])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(rnd.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "One  two", "x" * 5000, "word " * 3000, "word " * 2000]
    rnd.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent,seed", [(3, 90, 1), (5, 80, 2), (2, 60, 3)])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, width, percent, seed):
    # Small limits send part of the rows through the paths for crowded groups.
    monkeypatch.setattr(ngram_join, "PAIR_LIMIT", 6)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 5)
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(i, t, "src", 7) for i, t in rows], "doc_id long, text string, rep string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
           for r in near_duplicates(docs.repartition(3), width=width, percent=percent).collect()}
    assert got == all_pairs(rows, width, percent)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g"
    rows = near_duplicates(spark.createDataFrame([(4, text), (4, text), (2, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (2, 2), (4, 2), (4, 2)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    edges = spark.createDataFrame(chain + star + [(3, 3), (5, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}


def test_one_per_group_tells_rows_apart(spark):
    """Different texts stay although they share an id or have none; of copies the smallest id stays."""
    a, b, c = ("one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black brown")
    rows = [(7, a, 0), (7, b, 1), (None, c, 2), (None, b, 3), (4, a, 4), (7, a, 5), (None, None, 6), (7, "", 7)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(r.key for r in kept.collect()) == [1, 2, 4, 6, 7]


def test_pages_with_common_boilerplate_do_not_meet(spark, monkeypatch):
    """Pages that are 70 % alike stay apart at a threshold of 80 %; their number doesn't multiply the comparisons."""
    met = []
    verify = ngram_join._verify

    def counted(source, groups, *rest):
        met.append(groups.count())
        return verify(source, groups, *rest)
    monkeypatch.setattr(ngram_join, "_verify", counted)
    boilerplate = " ".join(f"menu{i}" for i in range(60))
    rows = [(i, boilerplate + "".join(f" page{i}word{j}" for j in range(12))) for i in range(300)]
    rows.append((300, rows[7][1] + " end"))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("n_links > 0").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(7, 7), (300, 7)]
    assert met == [2]
