"""Running totals and as-of lookups along time, for keys that may hold a large part of all rows.

A window over one key's whole history sorts it in one task.  Here time is cut
into buckets: each key's buckets are summed up first (combined on the map side),
one small row per bucket carries what came before into it, and only then is each
bucket sorted by itself.  A hot key thus spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 86_400_000_000


def running_sum(df: DataFrame, keys: Sequence[str], time: str, value: str, alias: str = "total",
                width: int = DAY) -> DataFrame:
    """``(keys, time, alias)``: the sum of ``value`` over a key's rows up to and including each time.

    ``time`` is a long and ``width`` the length of a bucket in its unit.  Rows of a
    key at the same time count as one; the result has one row for them.
    """
    steps = df.groupBy(*keys, time).agg(F.sum(value).alias("_step")).withColumn("_bucket", F.floor(F.col(time) / width))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*keys, F.floor(F.col(time) / width).alias("_bucket")).agg(F.sum(value).alias("_sum")).select(
        *keys, "_bucket", F.lit(None).cast("long").alias(time), F.sum("_sum").over(before).alias("_step"))
    # The carried row has no time and therefore comes first in its bucket.
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col(time).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return steps.unionByName(carried).withColumn(alias, F.sum("_step").over(inside)).where(
        F.col(time).isNotNull()).select(*keys, time, alias)


def as_of(rows: DataFrame, time: str, versions: DataFrame, start: str, key: str, value: str,
          tiebreak: Sequence[str] = (), width: int = DAY) -> DataFrame:
    """``rows`` with ``value`` of the key's version that starts last, but not after the row's ``time``.

    ``time`` and ``start`` are longs in one unit.  Of versions with the same start the
    largest ``tiebreak`` wins.  Rows without a key, a time or a fitting version get null.
    """
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(usable).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    known = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("_key"), F.col(start).alias("_at"), F.lit(0).alias("_kind"),
        F.struct(F.col(start).alias("at"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(tiebreak)],
                 F.col(value).alias("value")).alias("_version"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_at") / width))
    # The last version of every bucket reaches all later ones, also those that only hold rows.
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_bucket").agg(F.max("_version").alias("_newest")).select(
        "_key", "_bucket", F.lit(0).alias("_kind"), F.last("_newest", ignorenulls=True).over(before).alias("_version"))
    inside = Window.partitionBy("_key", "_bucket").orderBy(
        F.col("_at").asc_nulls_first(), "_kind", "_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.unionByName(carried, allowMissingColumns=True).withColumn(
        "_found", F.last("_version", ignorenulls=True).over(inside)).where(F.col("_kind") == 1)
    kind = versions.schema[value].dataType
    return found.select("_row.*", F.col("_found.value").alias(value)).unionByName(
        rows.where(~usable).withColumn(value, F.lit(None).cast(kind)))
