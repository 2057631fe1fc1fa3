"""What changed in the student table, and what became of each logged change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import mutations as MU
from cellflow.operators.cells import CELL_KEY
from cellflow.sources.tables import read_table

FROM_TS = 1761955200000  # 2025-11-01 UTC, in ms
TO_TS = 1767225600000  # 2026-01-01 UTC, in ms

TABLE_CHANGES_BETWEEN_SQL = f"""WITH s AS (
  SELECT row_key, family, qualifier, arg_max(value, ts) FILTER (ts <= {FROM_TS}) AS old_value,
    arg_max(value, ts) AS new_value
  FROM student_cells WHERE ts <= {TO_TS} GROUP BY ALL)
SELECT row_key, family, qualifier, CASE WHEN old_value IS NULL THEN 'added' ELSE 'changed' END AS change,
  old_value, new_value
FROM s WHERE old_value IS DISTINCT FROM new_value"""


def changes_between(cells: DataFrame, from_ts: int, to_ts: int) -> DataFrame:
    """Cells that were added or hold another value at ``to_ts`` than at ``from_ts``, from one pass over all versions.

    A cell that changed and changed back gives no row; an empty value is a value.
    """
    before = F.col("ts") <= from_ts
    states = cells.where(F.col("ts") <= to_ts).groupBy(*CELL_KEY).agg(
        F.max_by("value", F.when(before, F.col("ts"))).alias("old_value"), F.max_by("value", "ts").alias("new_value"))
    return states.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *CELL_KEY, F.when(F.col("old_value").isNull(), "added").otherwise("changed").alias("change"),
        "old_value", "new_value")


def table_changes_between(spark: SparkSession, data_dir: str, from_ts: int = FROM_TS, to_ts: int = TO_TS) -> DataFrame:
    """The student table compared at two points in time."""
    return changes_between(read_table(spark, data_dir, "student_cells"), from_ts, to_ts)


def change_outcomes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, row_key, outcome)`` of every change: ``applied``, ``rejected`` or ``skipped``, each seq once.

    Puts and appends always apply.  Whether a conditional put or an increment does
    depends on earlier changes, so only the cells these touch are folded in seq order.
    """
    rejected = MU.rejected_changes(changes).select("seq", "row_key", F.lit("rejected").alias("outcome"))
    valid = MU.valid_changes(changes).checkpoint()
    checks = valid.where(F.col("op") == "check_put").select(
        "row_key", F.col("check_family").alias("family"), F.col("check_qualifier").alias("qualifier"))
    decided = valid.where(F.col("op").isin("check_put", "increment")).select(*CELL_KEY).unionByName(checks).distinct()
    _, flags = MU.ordered_apply(cells, valid.join(decided, CELL_KEY, "left_semi"))
    free = valid.join(decided, CELL_KEY, "left_anti").select("seq", "row_key", F.lit("applied").alias("outcome"))
    return rejected.unionByName(free).unionByName(flags.select(
        "seq", "row_key", F.when(F.col("applied"), "applied").otherwise("skipped").alias("outcome")))


def student_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student in the mutation log: changes applied, rejected and skipped, with the first and last seq."""
    outcomes = change_outcomes(read_table(spark, data_dir, "student_cells"), read_table(spark, data_dir, "cell_changes"))
    return outcomes.groupBy("row_key").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("applied", "rejected", "skipped")],
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
