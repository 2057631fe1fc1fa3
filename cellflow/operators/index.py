"""Secondary index over one column of a cell table, and statistics through it.

The index is a DataFrame of ``(index_value, row_key)`` pairs, one row per
entry, so a common value (a fifth of all rows may share a birthplace) is
many small rows and never one huge row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.bytes import decode_utf8
from cellflow.functions.text import parse_decimal
from cellflow.operators.cells import column_values

INDEX_COLUMNS = ["index_value", "row_key"]
STATISTICS = ("max", "min", "avg")


def index_build(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Invert one column: the current value (decoded as UTF-8, unchanged) -> row key.

    Rows without the column are skipped; older versions are never indexed.
    """
    return column_values(cells, family, qualifier).select(
        decode_utf8("value").alias("index_value"), "row_key"
    )


def index_update(index: DataFrame, changes: DataFrame, family: str, qualifier: str,
                 keep_stale: bool = False) -> DataFrame:
    """Apply puts of the indexed column to an index.

    ``changes`` holds distinct puts ``(seq, row_key, family, qualifier, value)``.
    Per row the put with the largest ``seq`` gives the new value; the row's old
    entry is removed (unless ``keep_stale``) and the new one added.
    """
    puts = (
        changes.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                      & F.col("row_key").isNotNull() & F.col("value").isNotNull())
        .groupBy("row_key")
        .agg(F.max_by("value", "seq").alias("value"))
        .select(decode_utf8("value").alias("index_value"), "row_key")
    )
    if keep_stale:
        return index.select(*INDEX_COLUMNS).unionByName(puts).distinct()
    # Kept entries and new entries have disjoint row keys, so no de-duplication is needed.
    kept = index.join(puts.select("row_key"), "row_key", "left_anti")
    return kept.select(*INDEX_COLUMNS).unionByName(puts)


def index_lookup(index: DataFrame, cells: DataFrame, values: Iterable[str]) -> DataFrame:
    """Current cells of every row indexed under one of ``values`` (compared exactly)."""
    values = list(values)
    hits = index.where(F.col("index_value").isin(values))
    # Only the rows named by the index are aggregated: raw versions are joined
    # with the hits on row_key, then the newest version is picked per cell.
    rows = hits.select("index_value", "row_key").join(cells, "row_key")
    return rows.groupBy("index_value", "row_key", "family", "qualifier").agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    ).select("index_value", "row_key", "family", "qualifier", "ts", "value")


def scores_through_index(index: DataFrame, cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(index_value, row_key, score)``: each indexed row's score, null when missing or unreadable.

    Score cells are reached from the index's row keys: the index is joined to
    the raw score versions on ``row_key`` and the newest version is picked
    after the join, so the grouping reuses the join's partitioning and only
    indexed rows are ever aggregated.
    """
    raw = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_key", "ts", "value"
    )
    newest = (
        index.select(*INDEX_COLUMNS)
        .join(raw, "row_key", "left")
        .groupBy("index_value", "row_key")
        .agg(F.max_by("value", "ts").alias("value"))
    )
    return newest.select(
        "index_value", "row_key",
        parse_decimal(F.btrim(decode_utf8("value"), F.lit(" "))).alias("score"),
    )


def indexed_stats(index: DataFrame, cells: DataFrame, family: str, qualifier: str,
                  floor: float | None = None) -> DataFrame:
    """Per index value: rows indexed, scores used, highest, lowest and mean score.

    Missing or unreadable scores are skipped.  ``floor`` reproduces a maximum
    that starts from a fixed value instead of the true maximum.
    """
    s = scores_through_index(index, cells, family, qualifier)
    max_col = F.max("score")
    if floor is not None:
        max_col = F.greatest(F.coalesce(max_col, F.lit(floor)), F.lit(floor))
    return s.groupBy(F.col("index_value").alias("birthplace")).agg(
        F.count("row_key").alias("students"),
        F.count("score").alias("scored"),
        max_col.cast("double").alias("max_score"),
        F.min("score").cast("double").alias("min_score"),
        F.avg("score").cast("double").alias("avg_score"),
    )


def indexed_stat(index: DataFrame, cells: DataFrame, place: str, stat: str,
                 family: str, qualifier: str) -> DataFrame:
    """One statistic of one index value's scores; no row when the value is not indexed."""
    if stat not in STATISTICS:
        raise ValueError(f"unknown statistic {stat!r}; expected one of {', '.join(STATISTICS)}")
    agg = {"max": F.max, "min": F.min, "avg": F.avg}[stat]
    s = scores_through_index(index.where(F.col("index_value") == place), cells, family, qualifier)
    return s.groupBy("index_value").agg(agg("score").cast("double").alias("value")).select(
        F.col("index_value").alias("place"), F.lit(stat).alias("stat"), "value"
    )
