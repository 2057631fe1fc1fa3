"""Deliveries of the mutation log: loading them one after another, and telling repeated ones.

The versioned table is published together with a ledger of the deliveries it holds.
Each version of a cell keeps the ``seq`` that wrote it, so a late delivery takes its
place among the versions, and one that comes again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.operators.cells import CELL_KEY
from cellflow.plans.table_admin import VERSION_LIMITS
from cellflow.session import stored, work_dir
from cellflow.sources.sinks import publish_folder, read_published, write_part
from cellflow.sources.tables import read_table

TABLE, LEDGER = "table", "ledger"
VERSION_COLUMNS = [*CELL_KEY, "value", "seq", "ts"]
#: Table versions that the query writes; how deliveries are divided among them doesn't change the result.
WRITES = 4


def newest_versions(versions: DataFrame, limits: Mapping[str, int], default: int = 1) -> DataFrame:
    """Each cell's newest versions, numbered from 1: puts by ``seq`` before stored ones by ``ts``; copies count once."""
    order = Window.partitionBy(*CELL_KEY).orderBy(F.col("seq").desc_nulls_last(), F.col("ts").desc_nulls_last())
    limit = F.when(~F.col("family").isin(*limits), default)
    for name, count in limits.items():
        limit = limit.when(F.col("family") == name, count)
    version_no = F.col("version_no")
    # The largest limit is a literal, so each task drops what can't be among the newest before rows are shuffled.
    most = max(default, *limits.values())
    return versions.withColumn("version_no", F.dense_rank().over(order)).where(
        (version_no <= most) & (version_no <= limit)).dropDuplicates([*CELL_KEY, "version_no"])


def start_table(spark: SparkSession, cells: DataFrame, root: str, limits: Mapping[str, int] = VERSION_LIMITS) -> None:
    """Publish stored cells as a versioned table without any delivery."""
    versions = cells.select(*CELL_KEY, "value", F.lit(None).cast("long").alias("seq"), "ts")
    _publish(spark, root, newest_versions(versions, limits), spark.createDataFrame([], "delivery_id long"))


def _publish(spark: SparkSession, root: str, versions: DataFrame, ledger: DataFrame) -> None:
    def write(version: str) -> None:
        write_part(versions.select(*VERSION_COLUMNS, "version_no"), f"{version}/{TABLE}", partition_by=["family"])
        write_part(ledger.coalesce(1), f"{version}/{LEDGER}")
    publish_folder(spark, root, write)


def load_deliveries(spark: SparkSession, root: str, changes: DataFrame, deliveries: DataFrame,
                    limits: Mapping[str, int] = VERSION_LIMITS) -> int:
    """Add the puts of new ``deliveries`` ``(delivery_id, seq)`` and publish; returns how many deliveries were new.

    Those in the ledger are skipped, so a job that failed halfway is simply run again.
    """
    ledger = read_published(spark, root, LEDGER)
    fresh = deliveries.join(ledger, "delivery_id", "left_anti")
    ids = stored(fresh.select("delivery_id").distinct(), "new-deliveries")
    if ids.isEmpty():
        return 0
    puts = changes.where((F.col("op") == "put") & F.col("qualifier").isNotNull() & F.col("value").isNotNull())
    puts = puts.join(fresh.select("seq").distinct(), "seq", "left_semi").select(
        *CELL_KEY, "value", "seq", F.lit(None).cast("long").alias("ts"))
    table = read_published(spark, root, TABLE).select(*VERSION_COLUMNS)
    _publish(spark, root, newest_versions(table.unionByName(puts), limits), ledger.unionByName(ids))
    return ids.count()


VERSIONED_DELIVERY_LOAD_SQL = """WITH v AS (
  SELECT DISTINCT row_key, family, qualifier, value, NULL::BIGINT AS seq, ts FROM student_cells
  UNION ALL
  SELECT DISTINCT row_key, family, qualifier, value, seq, NULL::BIGINT AS ts FROM cell_changes
  WHERE op = 'put' AND qualifier IS NOT NULL AND value IS NOT NULL AND seq IN (SELECT seq FROM change_deliveries)),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY seq DESC NULLS LAST, ts DESC NULLS LAST)::INTEGER AS version_no FROM v)
SELECT row_key, family, qualifier, version_no, value, seq, ts FROM r
WHERE version_no <= CASE family WHEN 'basic_info' THEN 10 ELSE 1 END"""


def versioned_delivery_load(spark: SparkSession, data_dir: str, writes: int = WRITES) -> DataFrame:
    """The student table with its older versions after all deliveries, applied in ascending order."""
    root = work_dir(spark, "versioned-table")
    start_table(spark, read_table(spark, data_dir, "student_cells"), root)
    deliveries = read_table(spark, data_dir, "change_deliveries").select("delivery_id", "seq")
    changes = read_table(spark, data_dir, "cell_changes")
    bounds = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if bounds[0] is not None:
        step = (bounds[1] - bounds[0]) // writes + 1
        for first in range(bounds[0], bounds[1] + 1, step):
            load_deliveries(spark, root, changes, deliveries.where(F.col("delivery_id").between(first, first + step - 1)))
    return read_published(spark, root, TABLE).select(*CELL_KEY, "version_no", "value", "seq", "ts")


DELIVERY_REPLAY_REPORT_SQL = """WITH m AS (SELECT DISTINCT delivery_id, seq FROM change_deliveries),
firsts AS (SELECT min(delivery_id) AS delivery_id, seq FROM m GROUP BY seq),
sets AS (SELECT delivery_id, list(seq ORDER BY seq) AS members FROM m GROUP BY delivery_id)
SELECT d.delivery_id, d.received, len(s.members)::BIGINT AS changes, coalesce(n.new_changes, 0)::BIGINT AS new_changes,
  nullif(min(s.delivery_id) OVER (PARTITION BY s.members), s.delivery_id) AS replay_of
FROM (SELECT delivery_id, count(*)::BIGINT AS received FROM change_deliveries GROUP BY delivery_id) d
JOIN sets s USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS new_changes FROM firsts GROUP BY delivery_id) n USING (delivery_id)"""


def replay_report(deliveries: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct changes, those no earlier one brought, and the earliest delivery of just the same changes.

    Equal sets are found by fingerprints that don't depend on order, and confirmed
    by comparing their members, so no delivery is gathered in one row.
    """
    members = stored(deliveries.groupBy("delivery_id", "seq").agg(F.count(F.lit(1)).alias("copies")), "delivery-members")
    marks = [F.bit_xor(F.xxhash64("seq")).alias("x"), F.bit_xor(F.xxhash64("seq", F.lit(1))).alias("y")]
    totals = members.groupBy("delivery_id").agg(F.sum("copies").alias("received"), F.count(F.lit(1)).alias("changes"), *marks)
    same = totals.groupBy("changes", "x", "y").agg(F.min("delivery_id").alias("first"))
    totals = stored(totals.join(same, ["changes", "x", "y"]), "delivery-fingerprints")
    replays = totals.where(F.col("first") < F.col("delivery_id")).select("delivery_id", "first")
    asked = members.join(replays, "delivery_id").select("delivery_id", F.col("first"), "seq")
    shared = asked.join(members.select(F.col("delivery_id").alias("first"), "seq"), ["first", "seq"]) \
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("shared"))
    new = members.groupBy("seq").agg(F.min("delivery_id").alias("delivery_id")).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("new_changes"))
    differs = F.raise_error(F.lit("two different deliveries have one fingerprint")).cast("long")
    return totals.join(shared, "delivery_id", "left").join(new, "delivery_id", "left").select(
        "delivery_id", "received", "changes", F.coalesce("new_changes", F.lit(0)).alias("new_changes"),
        F.when(F.col("first") == F.col("delivery_id"), None).when(F.col("shared") == F.col("changes"), F.col("first"))
        .otherwise(differs).alias("replay_of"))


def delivery_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each delivery of the mutation log is new, and which earlier one it repeats as a whole."""
    return replay_report(read_table(spark, data_dir, "change_deliveries"))
