"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Scores are inner products of integer vectors.  The index follows LEMP: vectors are
sorted by length and cut into buckets, and each bucket keeps, for every coordinate, its
normalised vectors in the order of that coordinate.

A search asks for scores above a bound.  In a bucket whose longest vector is ``m``, the
angle to the anchor must then have a cosine of at least ``bound / (|anchor| * m)``; if
that is above 1, the bucket is skipped.  Otherwise each of the anchor's largest
coordinates, its focus, leaves a range in which a vector's same coordinate must lie.
The shortest range is read from its sorted list and the other ranges are intersected
with it; what remains is scored exactly.  Where no range is short, the whole bucket is
scored in one product.  Results found in earlier buckets raise the bound for later ones.

Every block of anchors meets every bucket, so the work grows with anchors times rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.llm.impact_search import to_matrix
from cellflow.session import stored

BUCKET = 4096
ANCHOR_BLOCK = 1024
#: Coordinates whose ranges are intersected.
FOCUS = 4
#: Ranges longer than this share of a bucket cost more than scoring all of it at once.
SHORT = 0.05
LOWEST, HIGHEST = -(1 << 62), 1 << 62
WINDOWS = "array<struct<tag: long, low: long, high: long>>"


def labelled_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     scale: int = 256) -> DataFrame:
    """``(id, label, vector)`` with components ``floor(scale * x)``; rows with a null or a non-finite component are left out."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(F.lit(scale) * v)).alias("vector"))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score ``low`` to ``high`` percent of it.

    ``rows`` and ``anchors`` hold integer vectors as ``(id, label, vector)``, without
    nulls; shorter vectors count as filled up with zeros.  Positives are the anchor's
    ``positives`` highest-scoring rows of its label with another id.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; ties
    go to the smaller id, and fewer matches give fewer rows.  Scores must fit 64 bits.
    """
    index = stored(build_buckets(rows), "length-buckets")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("tag"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    found = stored(search_buckets(index, anchors.withColumn("windows", everything), positives, same_label=True), "positives")
    window = F.struct(F.col("id").alias("tag"), F.ceil(_percent(low)).cast("long").alias("low"),
                      F.floor(_percent(high)).cast("long").alias("high"))
    wanted = found.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "windows")
    hard = search_buckets(index, asked, negatives, same_label=False)
    scores = found.select("anchor_id", F.col("id").alias("tag"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _percent(share: int) -> Column:
    """That share of ``score``, exactly: the product can pass 64 bits."""
    return F.col("score").cast("decimal(20,0)") * F.lit(share).cast("decimal(5,0)") / F.lit(100).cast("decimal(3,0)")


# --- index -----------------------------------------------------------------------

def build_buckets(rows: DataFrame) -> DataFrame:
    """One row per bucket: vectors of about one label and length, with a sorted list for each coordinate."""
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    order = ["label", F.desc("length"), "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            whole = len(table) // BUCKET * BUCKET
            for start in range(0, whole, BUCKET):
                yield _bucket(table.slice(start, BUCKET))
            held = table.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield _bucket(pa.Table.from_batches(held))
    return rows.withColumn("length", length).repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("id", "label", "vector").mapInArrow(run, "ids binary, labels binary, dims int, vectors binary, lists binary")


def _bucket(table: pa.Table) -> pa.RecordBatch:
    x = to_matrix(table.column("vector").to_pylist())
    lists = np.argsort(_normalised(x)[0], axis=0, kind="stable").T
    return pa.RecordBatch.from_pylist([{
        "ids": table.column("id").to_numpy().astype("<i8").tobytes(),
        "labels": table.column("label").to_numpy().astype("<i8").tobytes(), "dims": x.shape[1],
        "vectors": x.astype("<i8").tobytes(), "lists": lists.astype("<u2").tobytes()}],
        pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("dims", pa.int32()), ("vectors", pa.binary()),
                   ("lists", pa.binary())]))


def _normalised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 (zero rows stay), and their lengths."""
    lengths = np.linalg.norm(x.astype(float), axis=1)
    return x / np.where(lengths > 0, lengths, 1)[:, None], lengths


# --- search ----------------------------------------------------------------------

def search_buckets(index: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of scores: ``anchor_id, tag, rank, id, score``.

    ``anchors`` holds ``(id, label, vector, windows)``.  Rows with the anchor's id take no
    part, and only rows of its label, or only those of other labels, do.
    """
    packed = stored(_anchor_blocks(anchors), "anchor-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds: dict[bytes, np.ndarray] = {}  # what each anchor block's results so far rule out, one number a window
        for batch in batches:
            for row in batch.to_pylist():
                bucket, block = Bucket(row), AnchorBlock(row)
                low = bounds.setdefault(row["anchor_ids"], block.low.copy())
                for found in best_in_bucket(bucket, block, low, k, same_label):
                    yield found
    # Every anchor block meets every bucket; single vectors are never paired by Spark.
    found = index.crossJoin(packed).mapInArrow(run, "anchor_id long, tag long, id long, score long")
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("anchor_id", "tag", "rank", "id", "score")


def _anchor_blocks(anchors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHOR_BLOCK):
                part = batch.slice(start, ANCHOR_BLOCK)
                x = to_matrix(part.column("vector").to_pylist())
                windows = part.column("windows").to_pylist()
                table = np.full((3, max(map(len, windows)), len(windows)), [[[0]], [[HIGHEST]], [[LOWEST]]], np.int64)
                for i, row in enumerate(windows):
                    for j, w in enumerate(row):
                        table[:, j, i] = w["tag"], w["low"], w["high"]
                yield pa.RecordBatch.from_pylist([{
                    "anchor_ids": part.column("id").to_numpy().astype("<i8").tobytes(),
                    "anchor_labels": part.column("label").to_numpy().astype("<i8").tobytes(),
                    "anchor_dims": x.shape[1], "anchors": x.astype("<i8").tobytes(), "windows": table.tobytes()}],
                    pa.schema([("anchor_ids", pa.binary()), ("anchor_labels", pa.binary()), ("anchor_dims", pa.int32()),
                               ("anchors", pa.binary()), ("windows", pa.binary())]))
    return anchors.select("id", "label", "vector", "windows").sortWithinPartitions("label").mapInArrow(
        run, "anchor_ids binary, anchor_labels binary, anchor_dims int, anchors binary, windows binary")


class Bucket:
    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(self.ids), row["dims"])
        self.lists = np.frombuffer(row["lists"], "<u2").reshape(row["dims"], len(self.ids))
        self.unit, lengths = _normalised(self.vectors)
        self.longest = lengths.max(initial=0)


class AnchorBlock:
    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[c], "<i8") for c in ("anchor_ids", "anchor_labels"))
        self.vectors = np.frombuffer(row["anchors"], "<i8").reshape(len(self.ids), row["anchor_dims"])
        self.tag, self.low, self.high = np.frombuffer(row["windows"], np.int64).reshape(3, -1, len(self.ids))
        self.unit, self.lengths = _normalised(self.vectors)


def best_in_bucket(bucket: Bucket, block: AnchorBlock, low: np.ndarray, k: int,
                   same_label: bool) -> Iterator[pa.RecordBatch]:
    """Each window's best ``k`` of one bucket; raises ``low`` to the ``k``-th best score found."""
    if same_label and not np.isin(block.labels, bucket.labels).any():
        return
    bound = low.min(axis=0)
    reach = block.lengths * bucket.longest
    cosine = (bound - 0.5) / np.where(reach > 0, reach, 1)
    asked = np.flatnonzero((cosine <= 1) & (low <= block.high).any(axis=0))
    first, last, ranges = feasible_ranges(bucket, block, asked, np.clip(cosine[asked], -1, 1))
    size = last - first
    shortest = size.argmin(axis=0) if len(size) else np.zeros(len(asked), np.int64)
    short = size[shortest, np.arange(len(asked))] <= SHORT * len(bucket.ids) if len(size) else np.zeros(len(asked), bool)
    parts = [_from_lists(bucket, block, asked, np.flatnonzero(short), shortest, first, last, ranges),
             _from_products(bucket, block, asked[~short], bound, k, same_label)]
    a, b, score = (np.concatenate(c) for c in zip(*parts))
    keep = (block.ids[a] != bucket.ids[b]) & ((block.labels[a] == bucket.labels[b]) == same_label) & (score >= bound[a])
    a, b, score = a[keep], b[keep], score[keep]
    order = np.lexsort((bucket.ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    for window in range(len(low)):
        inside = np.flatnonzero((score >= low[window, a]) & (score <= block.high[window, a]))
        place = np.arange(len(inside)) - np.searchsorted(a[inside], a[inside])
        full = inside[place == k - 1]
        low[window, a[full]] = np.maximum(low[window, a[full]], score[full])
        best = inside[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
            block.ids[a[best]], block.tag[window, a[best]], bucket.ids[b[best]], score[best])],
            ["anchor_id", "tag", "id", "score"])


def feasible_ranges(bucket: Bucket, block: AnchorBlock, asked: np.ndarray,
                    cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Per focus coordinate and asked anchor, the places of the sorted list that a close enough vector can take.

    A unit vector at most ``acos(cosine)`` away from the anchor has its coordinate between
    the cosines of the anchor's angle to that axis, plus and less this distance.
    """
    dims = min(bucket.vectors.shape[1], block.vectors.shape[1])
    unit = block.unit[asked, :dims]
    focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS].T
    first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
    distance = np.arccos(cosine)
    ranges = []
    for j, coordinate in enumerate(focus):
        angle = np.arccos(np.clip(unit[np.arange(len(asked)), coordinate], -1, 1))
        lowest = np.cos(np.minimum(angle + distance, np.pi)) - 1e-9
        highest = np.cos(np.maximum(angle - distance, 0)) + 1e-9
        for c in np.unique(coordinate):
            at = coordinate == c
            values = bucket.unit[bucket.lists[c], c]
            first[j, at] = np.searchsorted(values, lowest[at], side="left")
            last[j, at] = np.searchsorted(values, highest[at], side="right")
        ranges.append((coordinate, lowest, highest))
    return first, last, ranges


def _from_lists(bucket, block, asked, chosen, shortest, first, last, ranges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of the vectors in the intersection of all ranges of the ``chosen`` anchors."""
    start, size = first[shortest[chosen], chosen], (last - first)[shortest[chosen], chosen]
    q = np.repeat(chosen, size)
    place = np.arange(len(q)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
    focus = np.array([r[0] for r in ranges]) if ranges else np.zeros((1, len(asked)), np.int64)
    b = bucket.lists[focus[shortest[q], q], place].astype(np.int64)
    for coordinate, lowest, highest in ranges:
        value = bucket.unit[b, coordinate[q]]
        near = (value >= lowest[q]) & (value <= highest[q])
        q, b = q[near], b[near]
    a, dims = asked[q], min(bucket.vectors.shape[1], block.vectors.shape[1])
    score = [np.einsum("ij,ij->i", block.vectors[a[s:s + 100_000], :dims], bucket.vectors[b[s:s + 100_000], :dims])
             for s in range(0, len(a), 100_000)]
    return a, b, np.concatenate([np.zeros(0, np.int64), *score])


def _from_products(bucket, block, asked, bound, k, same_label) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of all vectors of the bucket that reach the bound."""
    dims = min(bucket.vectors.shape[1], block.vectors.shape[1])
    x, y = block.vectors[asked, :dims], bucket.vectors[:, :dims]
    # Products of floats are exact as long as every sum stays below 2**53.
    exact = block.lengths.max(initial=0) * bucket.longest < 2 ** 53
    score = (x.astype(float) @ y.T.astype(float)) if exact else x @ y.T
    bar = bound[asked].astype(score.dtype)
    open_ = np.flatnonzero(bound[asked] == LOWEST)
    if len(open_) and score.shape[1] > k:  # nothing found yet: the bucket's own k-th best is a bound
        rows = score[open_].astype(float)
        out = (block.labels[asked[open_], None] == bucket.labels) != same_label
        rows[out | (block.ids[asked[open_], None] == bucket.ids)] = -np.inf
        # Half a step lower, since a float may round a long up.
        bar = bar.astype(float)
        bar[open_] = -np.partition(-rows, k - 1, axis=1)[:, k - 1] * (1 if exact else 1 - 1e-15) - 0.5
    a, b = np.nonzero(score >= bar[:, None])
    return asked[a], b, score[a, b].astype(np.int64)
