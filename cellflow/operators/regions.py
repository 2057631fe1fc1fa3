"""Cutting a sorted table into key ranges of about equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.operators.ordering import sorted_range
from cellflow.session import stored


def split_ranges(sizes: DataFrame, key: str, size: str, regions: int) -> DataFrame:
    """``(region, start_key, keys, size)``: ``regions`` consecutive ranges of keys, none of them empty.

    ``sizes`` has one row per key.  A key belongs to the range in which its first
    byte falls when all sizes are laid end to end.  Where one key is larger than
    several ranges, the keys after it get a range each until the plan has caught up,
    so a range exceeds the average by less than its largest key.  With fewer keys
    than ``regions`` each has its own.

    Positions are found without sorting everything in one task: each sorted partition
    is measured, and one row per partition carries the totals before it.
    """
    rows = stored(sorted_range(sizes.select(key, size), [key]).withColumn("_part", F.spark_partition_id()), "key-sizes")
    inside = Window.partitionBy("_part").orderBy(key)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    # One row per partition of the sort: a table bounded by the partition count.
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_s")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_keys_before"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_size_before"),
        F.sum("_n").over(everything).alias("_all_keys"), F.sum("_s").over(everything).alias("_all"))
    count = F.least(F.lit(regions), F.col("_all_keys"))
    placed = rows.join(F.broadcast(parts), "_part").select(
        "_part", key, size, "_all_keys", count.alias("_count"),
        (F.col("_keys_before") + F.row_number().over(inside) - 1).alias("_rank"),
        (F.col("_size_before") + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)).alias("_start"),
        "_all")
    # Exact in decimals: size times regions may pass 64 bits.
    share = F.floor(F.col("_start").cast("decimal(38,0)") * F.col("_count") / F.greatest("_all", F.lit(1))).cast("long")
    placed = placed.withColumn("_lead", F.least(share, F.col("_count") - 1) - F.col("_rank"))

    # A range number rises by one at most from key to key: the smallest lead so far limits it.
    limits = placed.groupBy("_part").agg(F.min("_lead").alias("_least")).select(
        "_part", F.min("_least").over(earlier).alias("_limit"))
    lead = F.least("_limit", F.min("_lead").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    region = F.greatest(lead, F.col("_count") - F.col("_all_keys")) + F.col("_rank") + 1
    return placed.join(F.broadcast(limits), "_part").withColumn("region", region.cast("int")).groupBy("region").agg(
        F.min(key).alias("start_key"), F.count(F.lit(1)).alias("keys"), F.sum(size).alias("size"))
