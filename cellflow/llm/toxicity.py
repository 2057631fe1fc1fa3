"""Toxic passages as maximum-scoring segments of token log-odds.

*Token scores.*  Labelled documents are counted by label for every word and for
its 3 to 6 letter beginnings.  The toxic share of a word has a Dirichlet prior
centred on the share of its longest beginning, which in turn has one centred on
the next shorter, down to the share of all documents.  Rare and unseen words so
borrow from their word family, and the log-odds of the share, less a constant,
score the word.  The table of counts grows with the vocabulary of the labelled
documents: 16 bytes for each word or beginning that at least ``MIN_DOCS`` of them have.

*Segments.*  One linear pass over a document finds all its maximal scoring
segments: passages whose score no extension or cut can raise.

*Calibration.*  The best segment of a harmless text grows with the log of its
length and follows an extreme-value distribution, which is fitted to harmless
labelled documents.  A segment's significance is its score in those units; the
document's evidence sums that of its significant segments, and a logistic curve
over binned evidence turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import Words, hash_strings, scramble, text_slices
from cellflow.session import stored

#: Labelled documents that must have a word or beginning for it to count by itself.
MIN_DOCS = 2
BEGINNINGS = (3, 4, 5, 6)
PRIOR_STRENGTH = 5.0
#: Taken from every word's log-odds, so that words of no or faint colour end a segment.
WORD_COST = 1.0
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"
#: Significance that the best segment of one harmless text in twenty reaches.
SIGNIFICANT = -math.log(-math.log(0.95))
EVIDENCE_BINS = 4000
BIN_WIDTH = 0.05


@dataclass
class ToxicityModel:
    """``toxic`` and ``harmless`` hold document counts of the words and beginnings whose sorted hashes are ``keys``."""

    keys: np.ndarray
    toxic: np.ndarray
    harmless: np.ndarray
    share: float
    location: float = 0.0
    growth: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, words: pa.Array, without: int | None = None) -> np.ndarray:
        """Log-odds less the word cost; ``without`` takes one document of that label, holding all words, back out."""
        share = np.full(len(words), self.share)
        for key in _keys(words):
            place = np.searchsorted(self.keys, key)
            known = self.keys[place] == key
            toxic = np.where(known, self.toxic[place], 0) - (without == 1)
            harmless = np.where(known, self.harmless[place], 0) - (without == 0)
            toxic, all_ = np.maximum(toxic, 0), np.maximum(toxic, 0) + np.maximum(harmless, 0)
            share = (toxic + PRIOR_STRENGTH * share) / (all_ + PRIOR_STRENGTH)
        return np.log(share / (1 - share)) - math.log(self.share / (1 - self.share)) - WORD_COST

    def significance(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (score - self.location - self.growth * np.log1p(n_words)) / self.scale

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -40, 40)))


def _keys(words: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each word's beginnings, shortest first, and of the word itself."""
    plain = pc.utf8_trim(pc.utf8_lower(words), EDGES)
    for n in (*BEGINNINGS, None):
        part = plain if n is None else pc.utf8_slice_codeunits(plain, 0, n)
        yield scramble(hash_strings(part) + np.uint64(n or 0)) >> np.uint64(1)  # fits a signed long


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` in one pass (Ruzzo and Tompa's linear-time scan)."""
    # Start, end, sum before, sum after, and the nearest earlier segment that starts from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left, k = i, before, len(found) - 1
        while True:
            # A segment joins the new one if it starts lower and ends no higher; higher starts can never join.
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            start, left, lower = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = lower
        found.append((start, i + 1, left, total, k))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _runs(scores: np.ndarray, start: int, end: int) -> tuple[list[float], np.ndarray]:
    """Scores with neighbours of one sign summed, and where each run begins: segments only end where signs change."""
    part = scores[start:end]
    begins = np.flatnonzero(np.r_[True, (part[1:] > 0) != (part[:-1] > 0)])
    return np.add.reduceat(part, begins).tolist(), np.r_[begins, len(part)]


def _segments(words: Words, model: ToxicityModel,
              labels: np.ndarray | None = None) -> Iterator[list[tuple[int, int, float]]]:
    """Segments of each text.  Training documents give their labels, so that their own counts don't speak for them."""
    if labels is None:
        scores = model.word_scores(words.distinct)[words.code]
    else:
        scores = np.stack([model.word_scores(words.distinct, k) for k in (0, 1)])[labels[words.row], words.code]
    # A word that repeats its neighbour says nothing new.
    again = words.stutters()
    scores[again] = np.minimum(scores[again], -WORD_COST)
    positive = np.concatenate([[0], np.cumsum(scores > 0)])
    for start, end in zip(words.starts.tolist(), words.ends.tolist()):
        if positive[end] == positive[start]:
            yield []
            continue
        sums, begins = _runs(scores, start, end)
        yield [(int(begins[a]), int(begins[b]), s) for a, b, s in maximal_segments(sums)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 on: str = "doc_id") -> ToxicityModel:
    """Learn from every labelled document (labels 0 and 1; others are ignored).

    The driver receives the table of counts, which grows with the vocabulary, and a histogram of fixed size.
    Without labels of both kinds, every text gets the same score.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(on).alias("key")).agg(
        F.max(label_col).cast("int").alias("label"))
    marked = stored(docs.select(F.col(on).alias("key"), F.col(text_col).alias("text")).join(marks.hint("merge"), "key")
                    .select("text", "label"), "toxicity-training")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"))
            label = part.column("label").to_numpy()
            size = max(1, len(words.distinct))
            row, code = np.divmod(np.unique(words.row * size + words.code), size)
            for key in _keys(words.distinct):
                different, number = np.unique(key, return_inverse=True)
                size = max(1, len(different))
                doc, entry = np.divmod(np.unique(row * size + number[code]), size)
                toxic = np.bincount(entry, label[doc], len(different)).astype(np.int32)
                every = np.bincount(entry, minlength=len(different)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(different.view(np.int64)), pa.array(toxic), pa.array(every - toxic)], ["entry", "toxic", "harmless"])

    counts = marked.mapInArrow(count, "entry long, toxic int, harmless int").groupBy("entry").agg(
        F.sum("toxic").cast("float").alias("toxic"), F.sum("harmless").cast("float").alias("harmless")) \
        .where(F.col("toxic") + F.col("harmless") >= MIN_DOCS).toArrow()
    keys, toxic, harmless = (counts.column(i).to_numpy() for i in range(3))
    order = np.argsort(keys)
    number = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    totals = number.get(1, 0), number.get(0, 0)
    share = (totals[0] + 1) / (sum(totals) + 2)
    # The last key is larger than any hash: a search for one always ends at an entry.
    model = ToxicityModel(np.append(keys[order].view(np.uint64), np.uint64(2 ** 64 - 1)), np.append(toxic[order], 0),
                          np.append(harmless[order], 0), share, offset=math.log(share / (1 - share)))
    if 0 in totals:
        model.slope = 0.0
        return model
    _fit_extremes(model, marked)
    _fit_curve(model, marked)
    return model


def _fit_extremes(model: ToxicityModel, marked: DataFrame) -> None:
    """Gumbel location, growth with log length and scale, from sums over harmless documents."""
    shared = marked.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"))
            found = _segments(words, shared.value, part.column("label").to_numpy())
            top = [max((s for *_, s in segments), default=0.0) for segments in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.log1p(words.count)), pa.array(top, pa.float64())], ["x", "y"])

    s = marked.where("label = 0").mapInArrow(best, "x double, y double").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.covar_pop("x", "y").alias("xy"),
        F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy")).first()
    model.growth = max(0.0, s.xy / s.xx) if s.xx else 0.0
    spread = math.sqrt(max(s.yy - model.growth ** 2 * s.xx, 0.0))
    model.scale = max(spread * math.sqrt(6) / math.pi, 0.1)
    model.location = s.y - model.growth * s.x - 0.5772 * model.scale


def _evidence(found: list[tuple[int, int, float]], n_words: int, model: ToxicityModel) -> float:
    """Summed significance of the significant segments, or else that of the best one."""
    if not found:
        found = [(0, 0, 0.0)]
    marks = model.significance(np.array([s for *_, s in found]), np.array(n_words))
    return float(marks[marks > SIGNIFICANT].sum() or marks.max())


def _fit_curve(model: ToxicityModel, marked: DataFrame) -> None:
    """Logistic regression of the label on evidence, over a histogram of all labelled documents."""
    shared = marked.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"))
            found = _segments(words, shared.value, part.column("label").to_numpy())
            x = [_evidence(segments, n, shared.value) for segments, n in zip(found, words.count.tolist())]
            bins = np.clip(np.round(np.array(x) / BIN_WIDTH), -EVIDENCE_BINS, EVIDENCE_BINS)
            yield pa.RecordBatch.from_arrays([pa.array(bins, pa.int32(), safe=False), part.column("label")],
                                             ["bin", "label"])

    rows = marked.mapInArrow(weigh, "bin int, label int").groupBy("bin").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("total")).orderBy("bin").collect()
    x = np.array([r.bin for r in rows]) * BIN_WIDTH
    y, n = np.array([r.toxic for r in rows], float), np.array([r.total for r in rows], float)
    beta = np.array([0.0, model.offset])
    design = np.stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -40, 40)))
        hessian = (design * (n * p * (1 - p))) @ design.T + np.eye(2) * 1e-2
        step = np.linalg.solve(hessian, design @ (y - n * p) - 1e-2 * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.offset = max(float(beta[0]), 0.0), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col, score, passages``, one row per input row.

    ``score`` is the probability of the toxic label; texts without words, null
    texts included, get the score of a text without any suspicious word.
    ``passages`` lists the significant segments as first word, end word
    (exclusive) and significance.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            words = Words(part.column("text"))
            evidence, passages = [], []
            for found, n in zip(_segments(words, model), words.count.tolist()):
                evidence.append(_evidence(found, n, model))
                marks = model.significance(np.array([s for *_, s in found]), np.array(n)).tolist() if found else []
                passages.append([{"first": a, "end": b, "significance": m}
                                 for (a, b, _), m in zip(found, marks) if m > SIGNIFICANT])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(model.probability(np.array(evidence)), pa.float64()),
                pa.array(passages, pa.list_(pa.struct(
                    [("first", pa.int32()), ("end", pa.int32()), ("significance", pa.float64())])))],
                ["id", "score", "passages"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, score double, passages array<struct<first: int, end: int, significance: double>>") \
        .withColumnRenamed("id", id_col)


def toxicity_column(text: str, spark: SparkSession, model: ToxicityModel) -> Column:
    """``score`` of :func:`score_toxicity` as a column, to filter rows without a join."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words = Words(part.column("text"))
            out.append(shared.value.probability(np.array([
                _evidence(found, n, shared.value)
                for found, n in zip(_segments(words, shared.value), words.count.tolist())])))
        return pa.array(np.concatenate(out), pa.float64())

    return score(F.col(text))
