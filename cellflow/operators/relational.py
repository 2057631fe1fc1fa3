"""Joins and set operations on keyed collections.

Joins are plain equi-joins: Catalyst picks a broadcast hash join when a
side's measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and a
sort-merge join otherwise, and adaptive execution splits skewed partitions.
Set operations keep bag or set semantics as documented per function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inner_join(a: DataFrame, b: DataFrame, on: str | list[str]) -> DataFrame:
    """Every pair of rows with equal keys; repeated keys multiply, null keys match nothing.

    Keys are compared null-safe after nulls are gone.  That gives the same rows,
    but both sides are shuffled for this join even if one is already grouped by
    the key, and only then can adaptive execution split a hot key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    known = a.dropna(subset=keys)
    other = b.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = [known[k].eqNullSafe(other[f"_other_{k}"]) for k in keys]
    return known.join(other, same, "inner").drop(*(f"_other_{k}" for k in keys))


def left_join_skewed_right(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """``a LEFT JOIN b`` when ``b`` has hot keys.

    Adaptive execution splits skewed partitions of both sides of an inner
    join but only of the left side of a left outer join, so the result is
    built as the inner join plus the rows of ``a`` without a match (an anti
    join against ``b``'s distinct keys, which are combined before the shuffle).
    """
    matched = inner_join(a, b, on)
    unmatched = a.join(b.select(*on).distinct(), on, "left_anti")
    for f in b.schema.fields:
        if f.name not in on:
            unmatched = unmatched.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(unmatched)


def right_join(a: DataFrame, b: DataFrame, a_key: str, b_key: str) -> DataFrame:
    """Every row of ``b`` with its match in ``a``; ``a_key`` must not hold nulls.

    The null-safe comparison lets a hot key of ``b`` be split, as in ``inner_join``.
    """
    return a.join(b, a[a_key].eqNullSafe(b[b_key]), "right")


def cross_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pair of rows: meant for reference lists, as the result has the product of both sizes."""
    return a.crossJoin(b)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both bags, duplicates kept."""
    return a.unionByName(b)


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Values present in both, each once.

    Both sides are de-duplicated first (combined on the map side), so a hot
    value costs one row per task on either side of the semi join.
    """
    on = a.columns
    cond = None
    da, db = a.distinct(), b.distinct()
    for c in on:
        t = da[c].eqNullSafe(db[c])
        cond = t if cond is None else cond & t
    return da.join(db, cond, "left_semi")


def subtract(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``a`` whose key never occurs in ``b``; ``a``'s duplicates are kept.

    A null-safe left anti join (neither ``DataFrame.subtract``, which drops
    duplicates, nor ``exceptAll``, which removes one copy per match).  ``b``
    is reduced to its distinct keys first: combined on the map side, and the
    shuffle it needs is the one the join needs anyway.
    """
    keys = b.select(*on).distinct()
    cond = None
    for c in on:
        t = a[c].eqNullSafe(keys[c])
        cond = t if cond is None else cond & t
    return a.join(keys, cond, "left_anti")


def inline_table(spark, rows, schema: str) -> DataFrame:
    """A table from literal rows (values or pairs)."""
    return spark.createDataFrame(list(rows), schema)


def lookup(df: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Left join ``df`` to a lookup table; Spark broadcasts it if its size allows."""
    return df.join(table, df[key] == table[table_key], "left").drop(table[table_key])
