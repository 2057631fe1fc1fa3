"""Find secrets in documents, with a random forest that removes false alarms.

Wide patterns propose candidates: long runs of letters, digits and the signs that
keys are made of, and shorter values assigned to names such as ``password``.  Most are ordinary words, names or hashes.  A random forest,
trained on findings that people or exact rules have labelled, judges each by its
length, the kinds of character that follow one another, how much of it common words
cover, where the document comes from, and the words beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.words import Words, hash_strings, scramble, text_slices
from cellflow.session import stored

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
#: A value of at least four characters given to a name that announces a secret.
ASSIGNED = r"""(?:password|passwd|pwd|passphrase|secret|token|api[_-]?key)["']?[ \t]{0,3}[:=][ \t]{0,3}["']?(?P<value>[^\s"'<>]{4,})"""
#: Characters shown before and after a finding.
CONTEXT = 40
WORD_BINS, PATH_BINS = 32, 8
DICTIONARY_WORDS = 20_000
#: Labelled findings that the forest is fitted on; more are sampled down to about this many.
TRAINING_ROWS = 50_000


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every whole text: ``id, path, start, candidate, before, after``.

    Candidates are long runs of key characters, and values of any length that are
    assigned to a name such as ``password``.  ``start`` counts characters from 0.
    Null texts have none; a null path is empty.  One pass finds them all, so the time
    for a text grows with its length, however many it holds.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_search, f"id {kind}, path string, start int, candidate string, before string, after string")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run, assigned = re.compile(CANDIDATE), re.compile(ASSIGNED, re.IGNORECASE)
    for part in text_slices(batches):
        # Arrow's search skips the texts without any candidate.
        texts = part.column("text")
        long = pc.fill_null(pc.match_substring_regex(texts, CANDIDATE), False)
        named = pc.fill_null(pc.match_substring_regex(texts, ASSIGNED, ignore_case=True), False)
        hits = part.filter(pc.or_(long, named))
        rows, found = [], []
        for i, text in enumerate(hits.column("text").to_pylist()):
            for start, end in spans(text, run, assigned):
                rows.append(i)
                found.append((start, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]))
        start, *strings = list(zip(*found)) or [()] * 4
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [hits.column("id").take(rows), hits.column("path").take(rows), pa.array(start, pa.int32()),
             *(pa.array(c, pa.string()) for c in strings)], ["id", "path", "start", "candidate", "before", "after"])


def spans(text: str, run: re.Pattern, assigned: re.Pattern) -> list[tuple[int, int]]:
    """Places of the runs, and of the assigned values that overlap none of them, in order."""
    out = [m.span() for m in run.finditer(text)]
    at, extra = 0, []
    for m in assigned.finditer(text):
        start, end = m.span("value")
        while at < len(out) and out[at][1] <= start:
            at += 1
        if at == len(out) or end <= out[at][0]:
            extra.append((start, end))
    return sorted(out + extra)


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words of 3 to 12 ASCII letters, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), fold_case=True)
            plain = pc.match_substring_regex(words.distinct, "^[a-z]{3,12}$")
            n = np.bincount(words.code, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct.filter(plain), pa.array(n, pa.int64()).filter(plain)], ["word", "n"])
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS)
    return [r.word for r in top.collect()]


def features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's inputs as a vector column ``features``."""
    shared = findings.sparkSession.sparkContext.broadcast(frozenset(dictionary))

    @F.pandas_udf("array<double>")
    def describe(candidate: pd.Series, path: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        last = before.str.split().str[-1].fillna("").str.lower()
        first = after.str.split().str[0].fillna("").str.lower()
        bins = [_bins(last, WORD_BINS), _bins(first, WORD_BINS), _bins(path, PATH_BINS)]
        rows = []
        for i, text in enumerate(candidate):
            marks = np.zeros(2 * WORD_BINS + PATH_BINS)
            marks[bins[0][i]] = marks[WORD_BINS + bins[1][i]] = marks[2 * WORD_BINS + bins[2][i]] = 1
            rows.append([*shape(text), coverage(text, shared.value), *marks])
        return pd.Series(rows)

    return findings.withColumn("features", array_to_vector(describe("candidate", "path", "before", "after")))


def _bins(values, n: int) -> np.ndarray:
    return (scramble(hash_strings(pa.array(values, pa.string()))) % np.uint64(n)).astype(np.int64)


def shape(text: str) -> list[float]:
    """Length, shares of the 16 transitions between lower case, capitals, digits and signs, and distinct characters."""
    kinds = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in text])
    moves = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(1, len(text) - 1)
    return [float(len(text)), len(set(text)) / len(text), *moves.tolist()]


def coverage(text: str, dictionary: frozenset[str]) -> float:
    """Largest share of the characters that non-overlapping dictionary words cover."""
    low = text.lower()
    best = [0] * (len(low) + 1)
    for end in range(1, len(low) + 1):
        best[end] = max([best[end - 1], *(best[end - n] + n for n in range(3, min(12, end) + 1) if low[end - n:end] in dictionary)])
    return best[-1] / len(low)


def train_filter(labelled: DataFrame, dictionary: list[str], seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on findings with a ``label`` (1 secret, 0 false alarm; others are ignored)."""
    rows = labelled.where("label in (0, 1)")
    total = rows.count()
    if total > TRAINING_ROWS:
        rows = rows.where(F.pmod(F.xxhash64("id", "start"), F.lit(1_000_000)) < F.lit(1e6 * TRAINING_ROWS / total))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=seed)
    return forest.fit(stored(features(rows, dictionary).select("features", F.col("label").cast("double")), "labelled-findings"))


def judge(findings: DataFrame, model: RandomForestClassificationModel, dictionary: list[str]) -> DataFrame:
    """Add ``p_secret``, the forest's share of votes for a secret."""
    scored = model.transform(features(findings, dictionary))
    return scored.select(*findings.columns, F.element_at(vector_to_array("probability"), 2).alias("p_secret"))


def scan_documents(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   path_col: str = "source", findings: DataFrame | None = None) -> DataFrame:
    """All candidates of all documents with ``p_secret``.

    ``labelled`` holds findings as :func:`find_candidates` returns them, with their ``label``.
    ``findings`` are the candidates of ``docs`` where they are known already.
    """
    dictionary = common_words(docs, text_col)
    model = train_filter(labelled, dictionary)
    if findings is None:
        findings = find_candidates(docs, id_col, text_col, path_col)
    return judge(findings, model, dictionary)
