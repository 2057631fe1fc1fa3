"""Sorting, positions, first-n and explicit partitioning.

``with_position`` numbers rows 1..n in a total order without a window over
the whole table (which would pull every row into one task): rows are range
partitioned and sorted, each partition numbers its rows locally, and a
per-partition offset (one row per partition, a bounded table) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sorted_range(df: DataFrame, order: Sequence, num_partitions: int | None = None) -> DataFrame:
    """Range partition and sort so that partition ``i`` holds keys before partition ``i+1``."""
    cols = _cols(order)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)


def with_position(df: DataFrame, order: Sequence, alias: str = "pos",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (a list of columns/Columns).

    The sorted rows are checkpointed to the session's checkpoint folder so
    the local numbering and the per-partition counts see the same layout.
    """
    ranged = sorted_range(df, order, num_partitions).withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    )
    # One row per partition: a table bounded by the partition count, safe to broadcast.
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    out = local.join(F.broadcast(offsets), "_pid").withColumn(
        alias, (F.col("_off") + F.col("_local") + 1).cast("long")
    )
    return out.drop("_mid", "_pid", "_local", "_off")


def take_first(df: DataFrame, n: int, order: Sequence, alias: str = "pos") -> DataFrame:
    """First ``n`` rows in ``order`` (a top-n per partition, then one merge of n rows each)."""
    cols = _cols(order)
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(alias, F.row_number().over(Window.orderBy(*cols)))


def priority_rank(c: Column, priority: Sequence[str]) -> Column:
    """Rank by a priority list in **reverse** order; unlisted values rank last."""
    rank = F.lit(len(priority))
    for i, v in enumerate(reversed(list(priority))):
        rank = F.when(c == v, F.lit(i)).otherwise(rank)
    return rank


def sort_by_priority(df: DataFrame, key: str, priority: Sequence[str], tiebreak: Sequence[str] = (),
                     alias: str = "pos") -> DataFrame:
    """Global positions ordered by the reversed priority list, then ``tiebreak``."""
    df2 = df.withColumn("_prio", priority_rank(F.col(key), priority))
    return with_position(df2, ["_prio", *tiebreak], alias).drop("_prio")


def partition_by_bounds(df: DataFrame, key: str, bounds: Sequence, alias: str = "partition") -> DataFrame:
    """Partition ``i`` holds keys in ``[bounds[i-1], bounds[i])``; rows are moved there physically."""
    pid = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        pid = F.when(F.col(key) < b, F.lit(i)).otherwise(pid)
    out = df.withColumn(alias, pid.cast("int"))
    return out.repartitionById(len(bounds) + 1, F.col(alias))


def utf16_first_unit(c: Column) -> Column:
    """UTF-16 code unit of the first character (high surrogate for supplementary characters)."""
    cp = F.ascii(c)
    return F.when(cp > 0xFFFF, F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)).otherwise(cp)


def partition_by_first_char(df: DataFrame, key: str, n: int, alias: str = "partition") -> DataFrame:
    """Partition = first character's UTF-16 code unit modulo ``n``; rows are moved there physically."""
    out = df.withColumn(alias, F.pmod(utf16_first_unit(F.col(key)), F.lit(n)).cast("int"))
    return out.repartitionById(n, F.col(alias))


def partition_profile(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Rows, smallest and largest key of every non-empty physical partition."""
    n = num_partitions if num_partitions is not None else df.rdd.getNumPartitions()
    return (
        df.withColumn("_pid", F.spark_partition_id())
        .groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
        .select(F.col("_pid").cast("int").alias("partition"), "rows", "min_key", "max_key",
                F.lit(n).cast("int").alias("partitions"))
    )
