"""Packed sequences against the plain tokenizer, and their number against the least possible."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellflow.llm import packing
from cellflow.llm.packing import best_fit, pack_documents
from cellflow.session import stored
from cellflow.sources.tables import read_table


def check_packing(rows, texts, tokenizer_path, capacity):
    """Every document whole and in order, every sequence gapless from 0."""
    plain = Tokenizer.from_file(tokenizer_path)
    sequences, documents = {}, {}
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert documents.keys() == texts.keys()
    for i, pieces in documents.items():
        want = plain.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert [p[2] for p in sorted(pieces)] == [want[k:k + capacity] for k in range(0, len(want), capacity)]
        assert [p[:2] for p in sorted(pieces)] == [(k, k * capacity) for k in range(len(pieces))]
    return len(sequences)


def test_documents_round_trip(spark, sf_small, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 4)
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = read_table(spark, sf_small, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs.repartition(5), path).collect()
    n = check_packing(rows, texts, path, 2048)
    least = -(-sum(r.length for r in rows) // 2048)
    assert n <= least * 1.03 + 1


def test_odd_texts(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = {1: None, 2: "", 3: " \n ", 4: "don't  STOP\x1cnow", 5: "ÉCOLE école Σίγμας ΣΣ", 6: "<|endoftext|>x <|END|>",
             7: "long " * 9000, 8: "🙂🙂 ½ x²", 9: "a b c"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, offset int")
    check_packing(pack_documents(docs, path, capacity=64).collect(), texts, path, 64)
    assert pack_documents(docs.limit(0), path).collect() == []
    twice = pack_documents(docs.where("doc_id = 4").union(docs.where("doc_id = 4")), path).collect()
    assert len(twice) == 2 and len({(r.sequence_id, r.offset) for r in twice}) == 2


def test_best_fit_leaves_the_least_room():
    rnd = random.Random(2)
    for _ in range(50):
        sizes = [rnd.randint(1, 100) for _ in range(60)]
        got = best_fit(sizes, 100)
        assert sorted(i for b in got for i in b) == list(range(60))
        room = []
        for s in sorted(sizes, reverse=True):
            fitting = [k for k, r in enumerate(room) if r >= s]
            if fitting:
                room[min(fitting, key=lambda k: room[k])] -= s
            else:
                room.append(100 - s)
        assert len(got) == len(room) and all(sum(sizes[i] for i in b) <= 100 for b in got)


def test_sequences_without_partners_never_meet_in_one_task(spark, monkeypatch):
    """Sequences over half full can't be joined, however many there are."""
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 200)
    largest = []

    def watched(df, name):
        out = stored(df, name)
        largest.append(out.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(packing, "stored", watched)
    bins = spark.range(4000).select(F.col("id").alias("bin"), (1100 + F.col("id") % 900).cast("int").alias("fill"))
    moves = packing._merge_underfull(bins, 2048).collect()
    assert sorted(r.bin for r in moves) == list(range(4000)) and {r.shift for r in moves} == {0}
    assert max(largest[1:]) < 400
