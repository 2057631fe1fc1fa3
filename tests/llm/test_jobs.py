"""Each job's whole result on small tables, against a plain Python version of what it promises."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cellflow.llm import jobs
from tests.llm.test_ngram_join import all_pairs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


def rows(data_dir, name, *columns):
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns)))


def result(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def whole_numbers(vector):
    """Components times 256, rounded down; None for vectors that take no part."""
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    return np.floor(256 * np.array(vector, np.float64)).astype(np.int64)


def test_packed_sequences(spark, tables, tokenizer_dir):
    encode = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json")).encode
    want = []
    for doc, text in rows(tables, "documents", "doc_id", "text"):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(doc, i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes()))
                 for i in range(0, len(ids), 2048)]
    packed = jobs.packed_sequences(spark, tables).toPandas()
    assert sorted(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert ends.iloc[-1] <= 2048 and (sequence["offset"] == ends - sequence["length"]).all()
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 2048 + 1


def test_quality_verdicts(spark, tables):
    want = []
    for doc, text in rows(tables, "documents", "doc_id", "text"):
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        seen, copies = set(), 0
        for line in lines:
            copies += bool(WORD.search(line)) and line in seen
            seen.add(line)
        want.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, repeated,
                     len(words) < 10 or 100 * repeated > 20 * len(words)))
    got = jobs.quality_verdicts(spark, tables)
    assert result(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want)
    assert got.where("base_failed and kept or kept is null").isEmpty()


def test_source_mix(spark, tables):
    docs = [(d, s, len(WORD.findall(t or ""))) for d, t, s in rows(tables, "documents", "doc_id", "text", "source")]
    size = collections.Counter()
    for _, source, n in docs:
        size[source] += n
    order = sorted(size, key=lambda s: (s is None, s or ""))
    open_, target, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, float(sum(size.values()))
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > 3 * size[s]]
        for s in full or list(open_):
            target[s] = 3.0 * size[s] if full else open_[s] * unit
            left -= target[s]
            del open_[s]
    got = {r.doc_id: r for r in jobs.source_mix(spark, tables).collect()}
    assert len(got) == len(docs)
    taken = collections.Counter()
    for doc, source, n in docs:
        row = got[doc]
        assert (row["size"], row.source_size) == (n, size[source]) and row.target == pytest.approx(target[source])
        assert 0 <= row.taken <= 3 * n
        taken[source] += row.taken
    for source in order:
        assert abs(taken[source] - target[source]) <= max(n for _, s, n in docs if s == source)


def test_similar_documents(spark, tables):
    want = all_pairs(rows(tables, "documents", "doc_id", "text"), 3, 90)
    got = result(jobs.similar_documents(spark, tables), "doc_id", "n_shingles", "component_id", "n_links")
    assert got == sorted((doc, *values) for doc, values in want.items())


def test_archived_pages(spark, tables):
    pages = [(p, (h or "").encode()) for p, h in rows(tables, "pages", "page_id", "html")]
    last = {}
    for page, data in sorted(pages):
        last[data] = page
    want = []
    for page, data in pages:
        first = last[data] if len(data) >= 1000 else page
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "response" if first == page else "revisit",
                     -1 if first == page else first))
    got = jobs.archived_pages(spark, tables).fillna(-1, ["refers_to"])
    assert result(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want)


def test_nearest_vectors(spark, tables):
    vectors = {i: whole_numbers(v) for i, v in rows(tables, "embeddings", "vec_id", "embedding")}
    vectors = {i: v for i, v in vectors.items() if v is not None}
    want = []
    for query in (i for i in vectors if i % 50 == 0):
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert result(jobs.nearest_vectors(spark, tables), "query_id", "rank", "vec_id", "score") == sorted(want)


def test_similar_vectors(spark, tables):
    given = dict(rows(tables, "embeddings", "vec_id", "embedding"))
    ids = sorted(i for i, v in given.items() if whole_numbers(v) is not None and any(v))
    unit = np.array([given[i] for i in ids], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    for _ in ids:
        lower = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    want = {i: (0, i) for i in given} | {i: (int(n), int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    got = result(jobs.similar_vectors(spark, tables), "vec_id", "n_links", "component_id", "kept")
    assert got == sorted((i, n, g, i == g) for i, (n, g) in want.items())


def test_strongest_phrases(spark, tables):
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows(tables, "documents", "text", "lang"):
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 100}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                 for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:2000], 1)]
    got = result(jobs.strongest_phrases(spark, tables), "lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert got == sorted(want)
