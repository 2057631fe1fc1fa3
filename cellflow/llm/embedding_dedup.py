"""Near-duplicate vectors by cross-polytope hashing.

*Hashing.*  A vector is turned by three rounds of random sign flips and a fast
Hadamard transform.  Its hash is the axis, with sign, that it then lies closest to;
``FUNCTIONS`` such hashes form a bucket.  Similar vectors mostly agree.

*Multiprobe.*  Where a vector lies nearly as close to a second axis, a similar one may
have fallen there.  Each vector therefore enters its ``PROBES`` likeliest buckets in
each of ``TABLES`` tables.  At a cosine of 0.95 and 64 dimensions this misses fewer than
one pair in 1000.

*Verification.*  Vectors that share a bucket are compared exactly, in blocks of bounded
size that Spark deals out.  A pair that shares several buckets counts in the first only.

*Copies.*  Equal vectors are one class, however many there are.  So are vectors within
half the linking angle of a common centre: by the triangle inequality all of them link,
and they are never compared with each other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.components import connected_components, lowest_linked
from cellflow.llm.words import scramble
from cellflow.session import stored

FUNCTIONS = 4
TABLES = 8
PROBES = 6
#: Axes of one function that a probe may take, nearest first.
AXES = 3
BLOCK = 512
#: Buckets with more classes than this get a centre.
CROWD = 64
_SEED = 20_011


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``: ``id_col, n_links, component_id``, one row per input row.

    ``n_links`` counts the other rows a row links with directly, ``component_id`` is the
    smallest id reachable by links, its own included.  Null and zero vectors and those
    with a null or non-finite component link with nothing; neither do rows without an
    id, whose component is null.  Only vectors of equal length are compared.  Rows that
    share an id are separate vectors of one component.  Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    v = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    text = F.concat_ws(",", F.transform("vector", lambda x: x.cast("string")))
    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"),
                       F.when(F.coalesce(sound, F.lit(False)) & F.col(id_col).isNotNull(), v).alias("vector"))
        .withColumn("digest", F.when(F.col("vector").isNotNull(), F.unhex(F.md5(text)))), "vectors")
    # Equal vectors are one class: however many copies there are, they are one row from here on.
    classes = rows.where("vector is not null").groupBy("digest").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = stored(stored(classes.withColumn("class", F.monotonically_increasing_id()), "vector-classes")
                     .mapInArrow(_hash, "class long, digest binary, rep long, copies long, vector array<double>, "
                                        "buckets array<long>"), "hashed-vectors")
    buckets = stored(_shared_buckets(classes), "vector-buckets")
    balls = stored(_balls(buckets, classes, threshold), "vector-balls")
    links = stored(_verified(buckets, classes, balls, threshold), "vector-links")

    crowds = balls.groupBy("ball").agg(F.sum("copies").alias("crowd"))
    inside = balls.join(crowds, "ball").select("class", F.col("ball").alias("root"),
                                               (F.col("crowd") - F.col("copies")).alias("links"))
    every = links.unionByName(inside)
    found = connected_components(every, "class", "root").withColumnRenamed("node", "class")
    named = classes.select("class", "digest", "rep", "copies").join(found, "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    lowest = named.groupBy("component").agg(F.min("rep").alias("component_id"))
    degree = every.groupBy("class").agg(F.sum("links").alias("links"))
    labels = named.join(lowest, "component").join(degree, "class", "left").select(
        "digest", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    # The null-safe comparison makes Spark shuffle both sides anew, so it can split a class that holds many rows.
    return rows.alias("r").join(labels.alias("l"), F.col("r.digest").eqNullSafe(F.col("l.digest")), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


# --- hashing ---------------------------------------------------------------------

def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return x / math.sqrt(size)


def bucket_codes(x: np.ndarray) -> np.ndarray:
    """``[vector, table, probe]``: numbers of the likeliest buckets; rows have length 1."""
    size = max(4, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(_SEED)
    steps = np.array([s for s in itertools.product(range(AXES), repeat=FUNCTIONS) if sum(s) <= AXES])
    out = []
    for _ in range(TABLES):
        axes, loss = [], []
        for _ in range(FUNCTIONS):
            turned = x
            for flip in signs.choice([-1.0, 1.0], (3, size)):
                turned = hadamard(turned * flip)
            nearest = np.argpartition(-np.abs(turned), AXES, axis=1)[:, :AXES]
            value = np.take_along_axis(turned, nearest, 1)
            order = np.argsort(-np.abs(value), axis=1)
            nearest, value = np.take_along_axis(nearest, order, 1), np.take_along_axis(value, order, 1)
            axes.append(2 * nearest + (value > 0))
            loss.append(value[:, :1] ** 2 - value ** 2)
        code = sum(a[:, steps[:, i]].astype(np.int64) * (2 * size) ** i for i, a in enumerate(axes))
        cost = sum(c[:, steps[:, i]] for i, c in enumerate(loss))
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        out.append(np.take_along_axis(code, best, 1))
    return np.stack(out, axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very small or large numbers would not be exact
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their bucket numbers; the table is in the top bits, so the smallest shared bucket is the first."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        lengths = np.array([len(v) for v in vectors])
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            x = unit_rows(np.array([vectors[i] for i in at], float))
            number = scramble(bucket_codes(x).astype(np.uint64) + scramble(np.array([size], np.uint64)))
            number = number >> np.uint64(4) | np.arange(TABLES, dtype=np.uint64)[None, :, None] << np.uint64(60)
            part = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("class", "digest", "rep", "copies")), _lists(x),
                 _lists(number.view(np.int64).reshape(len(at), -1))],
                ["class", "digest", "rep", "copies", "vector", "buckets"])


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``(bucket, class, members, centre)`` of all buckets with several classes."""
    full = classes.select(F.explode("buckets").alias("bucket"), "class")
    # Counting combines on the map side, so a crowded bucket is no single task's work.
    shared = full.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("class").alias("centre"))
    return full.join(shared.where("members > 1"), "bucket")


# --- verification ----------------------------------------------------------------

def _balls(buckets: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """``(class, ball, copies)``: classes within half the linking angle of the centre of a crowded bucket."""
    near = math.cos(math.acos(threshold) / 2) + 1e-9
    asked = buckets.where(F.col("members") > CROWD).groupBy("class").agg(F.min("centre").alias("ball"))
    centre = classes.select(F.col("class").alias("ball"), F.col("vector").alias("middle"))
    cosine = F.aggregate(F.zip_with("vector", "middle", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    # One vector may be the centre of very many: the null-safe comparison lets Spark split that join.
    with_vector = asked.join(classes.select("class", "vector", "copies"), "class").alias("a")
    return with_vector.join(centre.alias("c"), F.col("a.ball").eqNullSafe(F.col("c.ball"))) \
        .where((F.size("vector") == F.size("middle")) & (cosine >= near)).select("class", "a.ball", "copies")


def _verified(buckets: DataFrame, classes: DataFrame, balls: DataFrame, threshold: float) -> DataFrame:
    """``(class, root, links)`` per class and block, from exact comparisons of all pairs that aren't of one ball."""
    placed = buckets.join(balls.select("class", "ball"), "class", "left").withColumn("ball", F.coalesce("ball", F.lit(-1)))
    # Small buckets are one block. In larger ones each ball, and what is in none, is dealt into parts.
    small = F.col("members") <= BLOCK
    placed = placed.withColumn("heap", F.when(small, F.lit(-1)).otherwise(F.col("ball")))
    heaps = placed.groupBy("bucket", "heap").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    heaps_of = heaps.groupBy("bucket").agg(F.collect_list(F.struct("heap", "parts")).alias("heaps"))
    placed = placed.join(heaps, ["bucket", "heap"]).join(heaps_of, "bucket").withColumn(
        "own", F.struct("heap", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int").alias("part")))
    others = F.flatten(F.transform("heaps", lambda h: F.transform(
        F.sequence(F.lit(0), h["parts"] - 1), lambda p: F.struct(h["heap"].alias("heap"), p.alias("part")))))
    needed = F.filter(others, lambda o: (o["heap"] != F.col("heap")) | (o["heap"] == -1))
    tasks = placed.select("bucket", "class", "ball", "own", F.explode(needed).alias("other")).select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "class", "ball")
    # The plan grows with the corpus, so it is never broadcast, whatever its size here.
    work = classes.select("class", "copies", "vector", "buckets").join(tasks.hint("merge"), "class").select(
        "bucket", "low.heap", "low.part", F.col("high.heap").alias("heap2"), F.col("high.part").alias("part2"),
        "side", "class", "ball", "copies", "vector", "buckets")
    key = ["bucket", "heap", "part", "heap2", "part2"]
    return work.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _compare(threshold), "class long, root long, links long")


def _compare(threshold: float):
    key = ("bucket", "heap", "part", "heap2", "part2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in key], axis=1)
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            found = []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if held and any(held[0].column(c)[0].as_py() != k for c, k in zip(key, keys[start].tolist())):
                    found.append(link_vectors(held, threshold))
                    held = []
                held.append(batch.slice(start, end - start))
            yield _links(found)
        if held:
            yield _links([link_vectors(held, threshold)])
    return run


def _links(found: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["class", "root", "links"])


def link_vectors(batches: list[pa.RecordBatch], threshold: float) -> np.ndarray:
    """Links of one block, or between its two sides: ``[class, root, links]`` of each linked class."""
    block = pa.Table.from_batches(batches)
    number, side, ball, copies = (block.column(c).to_numpy() for c in ("class", "side", "ball", "copies"))
    if len(number) < 2:
        return np.zeros((3, 0), np.int64)
    bucket = block.column("bucket")[0].as_py()
    x = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(number), -1)
    linked = x @ x.T >= threshold
    np.fill_diagonal(linked, False)
    linked &= (ball[:, None] != ball[None, :]) | (ball[:, None] < 0)
    if any(block.column(c)[0] != block.column(c + "2")[0] for c in ("heap", "part")):
        linked &= side[:, None] != side[None, :]  # pairs within each part are another block's
    a, b = np.nonzero(np.triu(linked))
    codes = block.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(number), TABLES, PROBES)
    for start in range(0, len(a), 20_000):  # a pair counts in the first bucket it shares
        i, j = a[start:start + 20_000], b[start:start + 20_000]
        common = (codes[i][:, :, :, None] == codes[j][:, :, None, :]).any(axis=3)
        first = np.where(common, codes[i], np.iinfo(np.int64).max).min(axis=(1, 2))
        later = first != bucket
        linked[i[later], j[later]] = linked[j[later], i[later]] = False
    weight = linked @ copies
    at = np.flatnonzero(weight)
    return np.stack([number[at], lowest_linked(number, linked)[at], weight[at]])
