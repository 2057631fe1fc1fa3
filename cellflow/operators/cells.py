"""Reads over a versioned wide-column table held as cells.

A cell is ``(row_key, family, qualifier, ts, value)``; a cell may have
several versions (``ts``) and exact copies of a version may appear.  The
*current* cell is the version with the largest ``ts``.  Every read picks
the current version before any value test, so an overwritten value can
never match.

Picking the current version is a grouped ``max_by`` rather than a window:
it aggregates partially on the map side, so a row or cell with very many
versions does not end up sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.functions.bytes import decode_utf8, flexible_long

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell: one row per (row_key, family, qualifier)."""
    return (
        cells.groupBy(*CELL_KEY)
        .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
        .select(*CELL_COLUMNS)
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Drop exact copies of a version (copies share row_key, family, qualifier and ts)."""
    return cells.dropDuplicates(["row_key", "family", "qualifier", "ts"]).select(*CELL_COLUMNS)


def retain_versions(cells: DataFrame, max_versions: Mapping[str, int], default: int = 1) -> DataFrame:
    """Keep the newest ``n`` distinct versions of each cell, ``n`` given per family.

    Each family is ranked with its own literal limit, so Spark computes a
    partial top-n per task before the shuffle (a cell with very many versions
    never sends them all).  ``dense_rank`` gives exact copies of a version the
    same rank; they are dropped afterwards within the window's partitioning.
    """
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc())

    def newest(part: DataFrame, n: int) -> DataFrame:
        return part.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")

    named = list(max_versions)
    parts = [newest(cells.where(F.col("family") == fam), n) for fam, n in max_versions.items()]
    others = cells.where(~F.col("family").isin(named)) if named else cells
    parts.append(newest(others, default))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["row_key", "family", "qualifier", "ts"]).select(*CELL_COLUMNS)


def get_row(cells: DataFrame, key: str) -> DataFrame:
    """Current cells of one row (the key test reaches the Parquet scan)."""
    return current_cells(cells.where(F.col("row_key") == key))


def get_family(cells: DataFrame, key: str, family: str) -> DataFrame:
    """Current cells of one family of one row."""
    return current_cells(cells.where((F.col("row_key") == key) & (F.col("family") == family)))


def get_columns(cells: DataFrame, key: str, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Current cells of the listed (family, qualifier) columns of one row."""
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return current_cells(cells.where((F.col("row_key") == key) & cond))


def range_scan(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Current cells of rows with ``start <= row_key < stop`` in byte order.

    Spark compares strings as unsigned UTF-8 bytes, the order of the store.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return current_cells(cells.where(cond))


def key_only_scan(cells: DataFrame) -> DataFrame:
    """Coordinates of every cell, without values; each cell once."""
    return cells.select(*CELL_KEY).distinct()


def row_count(cells: DataFrame) -> DataFrame:
    """Number of rows (distinct row keys), not cells."""
    return cells.agg(F.count_distinct("row_key").alias("rows"))


def multi_get(cells: DataFrame, keys: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Current cells of the rows whose key is listed in ``keys``.

    A left-semi join: a key listed many times still yields each cell once.
    Adaptive execution broadcasts the key list when its measured size is small.
    """
    # Distinct keys (combined on the map side): a key listed very often costs one row per task.
    k = keys.select(F.col(key_col).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()
    return current_cells(cells.join(k, "row_key", "left_semi"))


def column_values(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Current value of one column per row: ``(row_key, value)``.

    The filter pins family and qualifier, so the newest version is picked per
    ``row_key`` alone; the result stays hash partitioned by ``row_key`` and a
    following join on ``row_key`` shuffles only its other side.
    """
    return (
        cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
        .groupBy("row_key")
        .agg(F.max_by("value", "ts").alias("value"))
    )


def records_to_cells(records: DataFrame, key: str, column_map: Mapping[str, tuple[str, str]],
                     ts: Column | int | None = None, encoder=None) -> DataFrame:
    """Unpivot records into cells: one cell per non-null mapped field.

    ``column_map`` maps a field to ``(family, qualifier)``.  ``encoder`` turns a
    field column into the stored value: one function for every field, or a
    mapping from field name to function (default: the value unchanged).
    """
    def enc(name: str) -> Column:
        fn = encoder.get(name) if isinstance(encoder, Mapping) else encoder
        return fn(F.col(name)) if fn else F.col(name)

    parts = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), enc(name).alias("value"))
        for name, (fam, qual) in column_map.items()
    ]
    ts_col = F.lit(ts).cast("long") if (ts is None or isinstance(ts, int)) else ts.cast("long")
    return (
        records.select(F.col(key).alias("row_key"), ts_col.alias("ts"), F.explode(F.array(*parts)).alias("c"))
        .where(F.col("c.value").isNotNull())
        .select("row_key", "c.family", "c.qualifier", "ts", "c.value")
    )


def row_columns(cells: DataFrame, columns: Mapping[str, tuple[str, str]],
                extra_aggs: Iterable[Column] = ()) -> DataFrame:
    """Current raw value of several columns per row, in a single aggregation.

    For each output name the value with the largest ``ts`` among that column's
    versions is kept (``max_by`` ignores rows whose ordering is null), so the
    rows are shuffled once, by ``row_key``, with map-side partial aggregation.
    Only rows having at least one of the columns are returned unless
    ``extra_aggs`` widen the input.
    """
    def match(fam: str, qual: str) -> Column:
        return (F.col("family") == fam) & (F.col("qualifier") == qual)

    aggs = [
        F.max_by(F.col("value"), F.when(match(f, q), F.col("ts"))).alias(name)
        for name, (f, q) in columns.items()
    ]
    return cells.groupBy("row_key").agg(*aggs, *extra_aggs)


def cells_to_records(cells: DataFrame, text_columns: Mapping[str, tuple[str, str]],
                     long_columns: Mapping[str, tuple[str, str]] | None = None,
                     tag_family: str | None = None, tag_prefix: str = "tag_") -> DataFrame:
    """Pivot current cells into one typed record per row (every row with any cell).

    Text columns decode UTF-8; long columns read 8 big-endian bytes or
    decimal text.  Qualifiers of ``tag_family`` starting with ``tag_prefix``
    are gathered into a sorted array.
    """
    long_columns = long_columns or {}
    extra = []
    if tag_family is not None:
        is_tag = (F.col("family") == tag_family) & F.col("qualifier").startswith(tag_prefix)
        extra.append(F.array_sort(F.collect_set(F.when(is_tag, F.col("qualifier")))).alias("tags"))
    raw = row_columns(cells, {**text_columns, **long_columns}, extra)
    out = [F.col("row_key")]
    out += [decode_utf8(name).alias(name) for name in text_columns]
    out += [flexible_long(name).alias(name) for name in long_columns]
    if tag_family is not None:
        out.append(F.col("tags"))
    return raw.select(*out)


def family_as_map(cells: DataFrame, family: str) -> DataFrame:
    """``(row_key, cells map<qualifier, value>)``: one family of every row read as a map of current values."""
    cur = current_cells(cells.where(F.col("family") == family))
    return cur.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))
