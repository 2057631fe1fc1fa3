"""Exact top-k search by inner product over an impact-ordered index.

Vectors become integers.  The index stores each block of vectors as posting
segments: the components of all its vectors whose impact (magnitude) lies between
two powers of two, highest first.  A search adds up one segment after the other,
score at a time.  What the later segments can still add to a vector's score is at
most the product of the query's length and that of the vector's remaining part.
Once that proves that no more than a few vectors can be among the best, the search
stops and scores these exactly.

Queries are dealt out in blocks too: each pair of a query block and an index block
is one unit of work, and only the best ``k`` of each block travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.session import stored

BLOCK = 4096
QUERY_BLOCK = 1024
#: The search stops once at most this share of a block's scores is undecided.
FEW = 0.02
SEGMENT = "array<struct<impact: long, places: binary, values: binary>>"


def integer_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.transform(vector_col, lambda v: F.floor(F.lit(scale) * v.cast("double")))
    bad = F.exists(vector_col, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~F.coalesce(bad, F.lit(True))) \
        .select(F.col(id_col).cast("long").alias("id"), x.alias("vector"))


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per block of integer vectors: ids, dimensions and posting segments by falling impact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            matrix = to_matrix(rows)
            segments = [{"impact": i, "places": p.astype("<u4").tobytes(), "values": v.astype("<i8").tobytes()}
                        for i, p, v in posting_segments(matrix)]
            return pa.RecordBatch.from_pylist(
                [{"ids": np.array(ids, "<i8").tobytes(), "dims": matrix.shape[1], "segments": segments}], schema)

        schema = pa.schema([("ids", pa.binary()), ("dims", pa.int32()), ("segments", pa.list_(pa.struct(
            [("impact", pa.int64()), ("places", pa.binary()), ("values", pa.binary())])))])
        for batch in batches:
            for number, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
                ids.append(number)
                rows.append(vector)
                if len(ids) == BLOCK:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()
    return vectors.where("id is not null").mapInArrow(run, f"ids binary, dims int, segments {SEGMENT}")


def to_matrix(rows: list[list[int]]) -> np.ndarray:
    """Vectors of unequal length are filled up with zeros."""
    sizes = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate([np.array(r, np.int64) for r in rows])
    return out


def posting_segments(matrix: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(smallest impact, places, values)`` per power of two, highest first; zeros are in none."""
    flat = matrix.ravel()
    level = np.frexp(np.abs(flat).astype(float))[1]
    return [(1 << int(k) - 1, np.flatnonzero(level == k), flat[level == k])
            for k in sorted(set(level[flat != 0].tolist()), reverse=True)]


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores of each query, ties to the smaller id: ``query_id, rank, id, score``.

    ``queries`` holds integer vectors as ``(id, vector)``.  Index vectors with the
    query's own id take no part; fewer than ``k`` others give fewer rows.
    """
    packed = stored(_query_blocks(queries), "query-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                query_ids = np.frombuffer(row["query_ids"], "<i8")
                asked = np.frombuffer(row["queries"], "<i8").reshape(len(query_ids), row["query_dims"])
                segments = [(s["impact"], np.frombuffer(s["places"], "<u4"), np.frombuffer(s["values"], "<i8"))
                            for s in row["segments"]]
                q, found, scores = best_of_block(ids, row["dims"], segments, query_ids, asked, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (q, found, scores)],
                                                 ["query_id", "id", "score"])

    # Every query block meets every index block; single vectors are never paired by Spark.
    found = index.crossJoin(packed).mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")


def _query_blocks(queries: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(start, QUERY_BLOCK)
                matrix = to_matrix(part.column("vector").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary()),
                    pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.tobytes()], pa.binary())],
                    ["query_ids", "query_dims", "queries"])
    return queries.where("id is not null").mapInArrow(run, "query_ids binary, query_dims int, queries binary")


def best_of_block(ids: np.ndarray, dims: int, segments: list[tuple[int, np.ndarray, np.ndarray]], query_ids: np.ndarray,
                  queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` of one index block, as query ids, ids and scores."""
    n, width = len(ids), max(dims, queries.shape[1])
    vectors = np.zeros((n, width), np.int64)
    for _, places, values in segments:
        vectors[places // dims, places % dims] = values
    asked = np.zeros((len(queries), width), np.int64)
    asked[:, :queries.shape[1]] = queries
    lengths = np.linalg.norm(asked.astype(float), axis=1)
    rest = (vectors.astype(float) ** 2).sum(axis=1)
    top = lengths.max(initial=0) * np.sqrt(rest.max(initial=0))
    own = query_ids[:, None] == ids[None, :]
    open_ = ~own
    if top < 2 ** 53:
        kind = np.float32 if top < 2 ** 24 else np.float64  # either holds every sum exactly
        scores = np.zeros((len(queries), n), kind)
        for _, places, values in segments:
            part = np.zeros((n, width), kind)
            part[places // dims, places % dims] = values
            scores += asked.astype(kind) @ part.T
            rest -= np.bincount(places // dims, values.astype(float) ** 2, minlength=n)
            slack = np.outer(lengths, np.sqrt(np.maximum(rest, 0))) * (1 + 1e-6) + 1e-3
            if n > k:
                lowest = np.where(own, -np.inf, scores - slack)
                bar = -np.partition(-lowest, k - 1, axis=1)[:, k - 1]
                open_ = ~own & (scores + slack >= bar[:, None])
            if open_.mean() <= FEW:
                break
    row, column = np.nonzero(open_)
    exact = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", asked[row[a:a + 100_000]], vectors[column[a:a + 100_000]])
        for a in range(0, len(row), 100_000))])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < k
    return query_ids[row[keep]], ids[column[keep]], exact[keep]
