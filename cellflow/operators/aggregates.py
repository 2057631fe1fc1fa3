"""Aggregations over keyed records and plain collections.

All of them are Spark aggregate expressions, so partial aggregation runs on
the map side and a hot key (a year holding a tenth of the readings, a
student with thousands of loans) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(value: str, rest: str | None) -> Column:
    """Sum as a double; ``rest`` is a second column whose values belong to the same sum."""
    total = F.sum(value).cast("double")
    return total if rest is None else F.coalesce(total + F.sum(rest), total, F.sum(rest))


def _count(value: str, rest: str | None) -> Column:
    return F.count(value) if rest is None else F.count(value) + F.count(rest)


def reduce_sum(df: DataFrame, value: str, alias: str = "total", rest: str | None = None) -> DataFrame:
    """Sum of a column; null on empty input."""
    return df.agg(_total(value, rest).alias(alias))


def fold_sum(df: DataFrame, value: str, zero: float = 0.0, alias: str = "total", rest: str | None = None) -> DataFrame:
    """``zero`` plus the sum of a column; ``zero`` is applied exactly once."""
    return df.agg((F.lit(zero).cast("double") + F.coalesce(_total(value, rest), F.lit(0.0))).alias(alias))


def global_mean(df: DataFrame, value: str, rest: str | None = None) -> DataFrame:
    """Sum, count and mean in one pass; sum and mean null when there are no values."""
    return df.agg(
        _total(value, rest).alias("total"),
        _count(value, rest).alias("n"),
    ).select("total", "n", (F.col("total") / F.col("n")).alias("mean"))


def mean_by_key(df: DataFrame, key: str, value: str, count_alias: str = "n",
                mean_alias: str = "mean") -> DataFrame:
    return df.groupBy(key).agg(F.count(value).alias(count_alias), F.avg(value).alias(mean_alias))


def _ordered_values(order: Sequence[str], value: str) -> Column:
    """Values of a group as an array sorted by ``order`` columns (ties broken by value)."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(value).alias("_v")]
    return F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda s: s["_v"])


def group_by_key(df: DataFrame, key: str, value: str, order: Sequence[str],
                 alias: str = "values") -> DataFrame:
    """Each key's values as an array in ``order``, duplicates kept."""
    return df.groupBy(key).agg(_ordered_values(order, value).alias(alias))


def concat_by_key(df: DataFrame, key: str, value: str, order: Sequence[str], sep: str,
                  alias: str = "text", count_alias: str | None = None) -> DataFrame:
    """Each key's values joined with ``sep`` in ``order``."""
    aggs = [F.array_join(_ordered_values(order, value), sep).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def combine_by_key(df: DataFrame, source: str, key: str, value: str, rest: str | None = None) -> DataFrame:
    """Partial (sum, count) per source and key, merged across sources into totals and means."""
    partial = df.groupBy(source, key).agg(F.sum(value).alias("_s"), _count(value, rest).alias("_n"),
                                          (F.lit(None).cast("double") if rest is None else F.sum(rest)).alias("_r"))
    return partial.groupBy(key).agg(
        _total("_s", None if rest is None else "_r").alias("total"), F.sum("_n").cast("long").alias("n")
    ).select(key, "total", "n", (F.col("total") / F.col("n")).alias("mean"))


def max_by_key(df: DataFrame, key: str, value: str, alias: str = "max",
               floor: float | None = None) -> DataFrame:
    """Largest value per key.  ``floor`` makes the maximum start from a fixed value."""
    m = F.max(value)
    if floor is not None:
        m = F.greatest(m, F.lit(floor))
    return df.groupBy(key).agg(m.cast("double").alias(alias))


def category_matrix(df: DataFrame, series: str, category: str, categories: Iterable[str],
                    prefix: str = "", value: str | None = None) -> DataFrame:
    """Series x category table: counts (or sums of ``value``), 0 where none.

    Conditional aggregates over a fixed category list give the pivot in one
    pass; rows with another category are dropped before the shuffle.
    """
    categories = list(categories)
    src = df.where(F.col(category).isin(categories))
    aggs = []
    for c in categories:
        hit = F.col(category) == c
        if value is None:
            aggs.append(F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias(f"{prefix}{c}"))
        else:
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col(value))), F.lit(0)).alias(f"{prefix}{c}"))
    return src.groupBy(series).agg(*aggs)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).distinct()
