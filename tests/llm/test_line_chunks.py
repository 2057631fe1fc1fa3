"""Repeated passages are found wherever they stand; everything else stays as it was."""

import random

from cellflow.llm.line_chunks import drop_repeated_chunks

SCHEMA = "doc_id long, text string, start string"


def result(docs, **options):
    return {r.doc_id: r for r in drop_repeated_chunks(docs, **options).collect()}


def test_shared_passages_go_and_single_lines_stay(spark):
    rnd = random.Random(4)
    # Lines made up for the test: unique ones, a common one, and a passage that is inserted at various places.
    passage = [f"shared line {k} of the passage" for k in range(30)]
    rows = []
    for i in range(40):
        own = [f"document {i} says {rnd.random()}" for _ in range(rnd.randint(2, 9))]
        at = rnd.randint(0, len(own))
        lines = own[:at] + (passage if i % 2 else ["All rights reserved."]) + own[at:]
        rows.append((i, "\n".join(lines), "x"))
    got = result(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got[1].text == rows[1][1]
    for i, text, _ in rows:
        if i % 2 == 0 or i == 1:
            assert got[i].text == text and got[i].removed_lines == []
        else:
            assert [x for x in got[i].text.split("\n") if x not in passage] == [x for x in text.split("\n") if x not in passage]
            assert sum(x in passage for x in got[i].text.split("\n")) <= 2
            gone = {k for r in got[i].removed_lines for k in range(r.start, r.end)}
            assert got[i].text == "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)


def test_odd_rows(spark):
    long_line = "word " * 60
    rows = [(1, None, ""), (2, "", ""), (3, "a\nb", ""), (4, "a\nb", ""), (4, "a\nb", ""), (5, long_line, ""),
            (6, "x\n" + long_line, ""), (7, "\n\n\n", ""), (8, "\n\n\n", ""), (9, "same\n" * 3000, ""), (None, "a\nb", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    every = drop_repeated_chunks(docs)
    assert every.columns == ["doc_id", "text", "start", "removed_lines"] and every.count() == len(rows)
    got = {r.doc_id: r.text for r in every.collect()}
    # The row without an id sorts first and so keeps the lines it shares.
    assert got[None] == "a\nb" and got[3] == got[4] == "" and got[1] is None and got[2] == ""
    assert got[5] == long_line and got[6] == "x" and got[7] == got[8] == "\n\n\n"
    copies = result(docs, keep_copies=0.8)
    assert copies[3].text == copies[4].text == "a\nb" and copies[6].text == rows[6][1]
    assert drop_repeated_chunks(docs.limit(0)).collect() == []


def left_of(passage, got):
    """Documents that still hold each line of the passage."""
    return [sum(line in r.text.split("\n") for r in got.values()) for line in passage]


def test_short_passages_go_whole_wherever_they_are_cut(spark):
    rnd = random.Random(7)
    rows, passages = [], []
    # Made up for the test: two long lines each, once in a document with a near copy and once among lines of its own.
    for k in range(40):
        passage = [" ".join(f"p{k}w{rnd.randrange(10 ** 6)}" for _ in range(30)) for _ in range(2)]
        around = [f"neighbour {k} {i}" for i in range(8)]
        for copy in range(5):
            own = around if copy in (1, 2) else [f"only {k} {copy} {i}" for i in range(8)]
            rows.append((len(rows), "\n".join(own[:4] + passage + own[4:] + [f"end {k} {copy}"]), ""))
        passages.append(passage)
    got = result(spark.createDataFrame(rows, SCHEMA))
    assert [left_of(p, got) for p in passages] == [[1, 1]] * len(passages)


def test_passages_in_long_documents_go_whole(spark):
    # Made up for the test: lines of a long document that has a copy, with a passage across line 512.
    body = [f"chapter line {i}" for i in range(1200)]
    passage = [f"passage {i} " + "word " * 20 for i in range(3)]
    texts = [["first", *passage, "last"], body[:511] + passage + body[511:], ["own", *body[:511], *passage, *body[511:]]]
    got = result(spark.createDataFrame([(i, "\n".join(t), "") for i, t in enumerate(texts)], SCHEMA))
    assert left_of(passage, got) == [1, 1, 1] and got[2].text == "own"


def test_only_copies_of_one_document_stay_whole(spark):
    # Made up for the test: ten short documents with a common passage, and a document with a near copy.
    passage = [" ".join(f"common{i}x{k}" for k in range(20)) for i in range(3)]
    rows = [(i, "\n".join([" ".join(f"own{i}x{k}" for k in range(12)), *passage]), "") for i in range(10)]
    body = [" ".join(f"body{i}x{k}" for k in range(10)) for i in range(40)]
    rows += [(10, "\n".join(body), ""), (11, "\n".join([*body, "one more line"]), "")]
    got = result(spark.createDataFrame(rows, SCHEMA), keep_copies=0.8)
    assert left_of(passage, got) == [1, 1, 1]
    assert got[10].text == rows[10][1] and got[11].text == rows[11][1] and got[11].removed_lines == []
