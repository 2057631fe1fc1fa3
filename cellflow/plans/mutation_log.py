"""Jobs applying the mutation log (``cell_changes``) to the student table (``student_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.bytes import bytes_to_long, long_to_bytes
from cellflow.operators import index as IX
from cellflow.operators import mutations as MU
from cellflow.operators.cells import CELL_KEY
from cellflow.plans.student_table import (
    BIRTHPLACE, BIRTHPLACE_INDEX_CTE, CURRENT_CELLS_CTE, birthplace_index, index_build_job,
)
from cellflow.session import stored, work_dir
from cellflow.sources.sinks import publish, read_published
from cellflow.sources.tables import read_table

# DuckDB: 8 big-endian bytes -> signed 64-bit integer.
def _long_sql(x: str) -> str:
    u = f"('0x' || hex({x}))::UBIGINT"
    return (f"(CASE WHEN {u} >= 9223372036854775808 THEN {u}::HUGEINT - 18446744073709551616 "
            f"ELSE {u}::HUGEINT END)")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_cells")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_changes")


CHANGE_LOG_VALIDATION_SQL = """SELECT DISTINCT seq, op, row_key, reason FROM (
  SELECT seq, op, row_key,
    CASE WHEN op IS NULL OR op NOT IN ('put', 'check_put', 'append', 'increment') THEN 'unknown_op'
         WHEN row_key IS NULL OR family IS NULL OR qualifier IS NULL OR value IS NULL THEN 'missing_field'
         WHEN op = 'increment' AND octet_length(value) <> 8 THEN 'bad_increment'
         WHEN op = 'check_put' AND (check_family IS NULL OR check_qualifier IS NULL OR check_op IS NULL
              OR check_op NOT IN ('equal', 'greater')) THEN 'bad_check' END AS reason
  FROM cell_changes) WHERE reason IS NOT NULL"""


def change_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of changes that cannot be applied, each with the first reason that applies."""
    return stored(MU.rejected_changes(changes(spark, data_dir)), "rejected-changes")


VALID_CHANGE = ("row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL")

UPSERT_CELLS_SQL = f"""WITH {CURRENT_CELLS_CTE},
puts AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value FROM cell_changes
         WHERE op = 'put' AND {VALID_CHANGE} GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, coalesce(p.value, c.value) AS value
FROM cur c FULL OUTER JOIN puts p USING (row_key, family, qualifier)"""


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table after the log's valid puts; the put with the largest seq wins per cell."""
    table = f"{work_dir(spark, 'upsert')}/table"
    upsert_job(spark, cells(spark, data_dir), changes(spark, data_dir), table)
    return read_published(spark, table).select(*CELL_KEY, "value")


CHANGES_CONTAIN_SQL = """SELECT DISTINCT seq, coalesce(family = 'basic_info' AND qualifier = 'birthplace'
  AND value = encode('Varnholm'), false) AS contains FROM cell_changes WHERE op = 'put'"""


def changes_contain(spark: SparkSession, data_dir: str, family: str = "basic_info",
                    qualifier: str = "birthplace", text: str = "Varnholm") -> DataFrame:
    """Per pending put: does it write exactly ``text`` to ``family:qualifier``?"""
    return MU.changes_contain(changes(spark, data_dir), family, qualifier, text.encode("utf-8"))


APPEND_CELLS_SQL = f"""WITH {CURRENT_CELLS_CTE},
apps AS (SELECT DISTINCT seq, row_key, family, qualifier, value FROM cell_changes
         WHERE op = 'append' AND {VALID_CHANGE}),
agg AS (SELECT row_key, family, qualifier, list(value ORDER BY seq) AS l FROM apps GROUP BY ALL)
SELECT row_key, family, qualifier,
  coalesce(c.value, ''::BLOB) || list_reduce(l, lambda a, b: a || b) AS value
FROM agg LEFT JOIN cur c USING (row_key, family, qualifier)"""


def append_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell with at least one append, as the new table version holds it."""
    table = f"{work_dir(spark, 'append')}/table"
    append_job(spark, cells(spark, data_dir), changes(spark, data_dir), table)
    return _changed_cells(spark, data_dir, table, "append").select(*CELL_KEY, "value")


def _changed_cells(spark: SparkSession, data_dir: str, table_root: str, op: str) -> DataFrame:
    """The cells of a published table that valid changes of one kind name."""
    named = MU.valid_changes(changes(spark, data_dir), [op], dedupe=False).select(*CELL_KEY).distinct()
    return read_published(spark, table_root).join(named, CELL_KEY, "left_semi")


INCREMENT_CELLS_SQL = f"""WITH {CURRENT_CELLS_CTE},
incs AS (SELECT DISTINCT seq, row_key, family, qualifier, value FROM cell_changes
         WHERE op = 'increment' AND {VALID_CHANGE} AND octet_length(value) = 8),
d AS (SELECT row_key, family, qualifier, sum({_long_sql('value')}) AS delta FROM incs GROUP BY ALL)
SELECT row_key, family, qualifier,
  CASE WHEN c.value IS NULL THEN delta WHEN octet_length(c.value) = 8 THEN {_long_sql('c.value')} + delta
  END::BIGINT AS value,
  CASE WHEN c.value IS NULL OR octet_length(c.value) = 8 THEN 'ok' ELSE 'not_a_counter' END AS status
FROM d LEFT JOIN cur c USING (row_key, family, qualifier)"""


def increment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of the new table version after the log's increments, with cells that are not counters reported."""
    root = work_dir(spark, "increment")
    increment_job(spark, cells(spark, data_dir), changes(spark, data_dir), f"{root}/table", f"{root}/report")
    report = spark.read.parquet(f"{root}/report").select(*CELL_KEY, "status")
    counters = _changed_cells(spark, data_dir, f"{root}/table", "increment").join(report, CELL_KEY, "left_anti")
    return counters.select(*CELL_KEY, bytes_to_long("value").alias("value"), F.lit("ok").alias("status")).unionByName(
        report.withColumn("value", F.lit(None).cast("long")))


def _conditional(spark: SparkSession, data_dir: str, check_op: str) -> DataFrame:
    root = work_dir(spark, f"put-if-{check_op}")
    conditional_job(spark, cells(spark, data_dir), changes(spark, data_dir), check_op, f"{root}/table", f"{root}/flags")
    return spark.read.parquet(f"{root}/flags")


def put_if_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional puts applied in seq order where the checked cell equals the expected bytes."""
    return _conditional(spark, data_dir, "equal")


def put_if_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional puts applied in seq order where the given bytes exceed the stored ones."""
    return _conditional(spark, data_dir, "greater")


def applied_table(student_cells: DataFrame, cell_changes: DataFrame) -> DataFrame:
    """Current cells after every valid change, applied in seq order; ts = seq of written cells."""
    written = MU.apply_log(student_cells, MU.valid_changes(cell_changes, dedupe=False))
    return MU.write_back(student_cells, written)


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table after applying the mutation log in sequence order, published with its index."""
    root = work_dir(spark, "apply-log")
    apply_change_log_job(spark, cells(spark, data_dir), changes(spark, data_dir), f"{root}/table", f"{root}/index",
                         f"{root}/quarantine")
    return read_published(spark, f"{root}/table").select(*CELL_KEY, "value")


def apply_change_log_job(spark: SparkSession, student_cells: DataFrame, cell_changes: DataFrame,
                         table_root: str, index_root: str, quarantine_path: str) -> str:
    """Quarantine rejects, publish the new table version and a birthplace index consistent with it."""
    MU.rejected_changes(cell_changes).write.mode("append").parquet(quarantine_path)
    new_table = applied_table(student_cells, cell_changes)
    version = publish(spark, new_table, table_root, order=CELL_KEY, partition_by=["family"])
    fresh = spark.read.parquet(version)
    publish(spark, birthplace_index(fresh), index_root, order=["index_value", "row_key"])
    return version


INDEX_UPDATE_SQL = f"""WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE},
bp AS (SELECT row_key, arg_max(value, seq) AS v FROM cell_changes
       WHERE op = 'put' AND family = 'basic_info' AND qualifier = 'birthplace' AND {VALID_CHANGE}
       GROUP BY row_key)
SELECT index_value, row_key FROM idx WHERE row_key NOT IN (SELECT row_key FROM bp)
UNION SELECT try(decode(v)) AS index_value, row_key FROM bp"""


def index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The birthplace index after the log's birthplace puts, stale entries removed."""
    index = f"{work_dir(spark, 'index-update')}/index"
    index_build_job(spark, cells(spark, data_dir), index)
    index_update_job(spark, read_published(spark, index), changes(spark, data_dir), index)
    return read_published(spark, index)


# --- jobs that publish a new table version ------------------------------------------

def publish_cells(spark: SparkSession, student_cells: DataFrame, written: DataFrame, table_root: str) -> str:
    """Publish the table with ``written`` cells replaced (``ts`` = the seq that wrote them)."""
    return publish(spark, MU.write_back(student_cells, written), table_root, order=CELL_KEY,
                   partition_by=["family"])


def upsert_job(spark: SparkSession, student_cells: DataFrame, cell_changes: DataFrame, table_root: str) -> str:
    """Apply the valid puts and publish the new table; each put's seq becomes its cell's version."""
    return publish(spark, MU.upsert(student_cells, cell_changes), table_root, order=CELL_KEY,
                   partition_by=["family"])


def append_job(spark: SparkSession, student_cells: DataFrame, cell_changes: DataFrame, table_root: str) -> str:
    """Apply the appends and publish the new table; untouched cells are kept as they were."""
    return publish_cells(spark, student_cells, MU.append(student_cells, cell_changes), table_root)


def increment_job(spark: SparkSession, student_cells: DataFrame, cell_changes: DataFrame, table_root: str,
                  report_path: str) -> str:
    """Apply the increments, publish the new table and write the cells that are not counters."""
    result = MU.increment(student_cells, cell_changes).persist()
    try:
        result.where(F.col("status") != "ok").select(*CELL_KEY, "status").write.mode("append").parquet(report_path)
        ok = result.where(F.col("status") == "ok").select(
            *CELL_KEY, "ts", long_to_bytes("value").alias("value"))
        return publish_cells(spark, student_cells, ok, table_root)
    finally:
        result.unpersist()


def conditional_job(spark: SparkSession, student_cells: DataFrame, cell_changes: DataFrame, check_op: str,
                    table_root: str, flags_path: str) -> str:
    """Apply the conditional puts of one kind in seq order; publish the table and write the flags."""
    ch = MU.valid_changes(cell_changes, ["check_put"], dedupe=False).where(F.col("check_op") == check_op)
    written, flags = MU.ordered_apply(student_cells, ch)
    flags.write.mode("append").parquet(flags_path)
    return publish_cells(spark, student_cells, written, table_root)


def index_update_job(spark: SparkSession, index: DataFrame, cell_changes: DataFrame, index_root: str) -> str:
    """Apply the birthplace puts to an index and publish it sorted; write errors propagate."""
    puts = MU.valid_changes(cell_changes, ["put"], dedupe=False)
    return publish(spark, IX.index_update(index, puts, *BIRTHPLACE), index_root, order=["index_value", "row_key"])
