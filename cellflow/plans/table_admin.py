"""Jobs that define and maintain the student table: replace, add a family, keep versions, recompress."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.bytes import encode_utf8
from cellflow.operators import cells as C
from cellflow.operators import tables as T
from cellflow.session import work_dir
from cellflow.sources.tables import read_table

FAMILIES = ("basic_info", "more_info")
VERSION_LIMITS = {"basic_info": 10, "more_info": 1}


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_cells")


REPLACE_TABLE_SQL = "SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells"


def replace_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Create the student table from the exported cells, dropping a table of that name first."""
    name = name or f"student_{uuid.uuid4().hex[:12]}"
    return T.replace_table(spark, name, FAMILIES, cells(spark, data_dir), VERSION_LIMITS)


def loan_cells(loans: DataFrame) -> DataFrame:
    """One ``loans`` cell per loan with a student: qualifier = loan id, version = loan time in ms."""
    return loans.where(F.col("stu_num").isNotNull()).select(
        F.col("stu_num").alias("row_key"), F.lit("loans").alias("family"),
        F.col("loan_id").cast("string").alias("qualifier"),
        F.floor(F.unix_micros("loaned_at") / F.lit(1000.0)).cast("long").alias("ts"),
        encode_utf8("book_title").alias("value"))


ADD_FAMILY_SQL = """SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells
UNION ALL
SELECT stu_num AS row_key, 'loans' AS family, CAST(loan_id AS VARCHAR) AS qualifier,
  floor(epoch_us(loaned_at) / 1000)::BIGINT AS ts, encode(book_title) AS value
FROM book_loans WHERE stu_num IS NOT NULL"""


def add_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``loans`` family built from library loans; existing families are left as written."""
    path = f"{work_dir(spark, 'add-family')}/student"
    T.write_table(cells(spark, data_dir), path)
    T.add_family(path, "loans", loan_cells(read_table(spark, data_dir, "book_loans")))
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


RETAIN_VERSIONS_SQL = """WITH d AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM d)
SELECT row_key, family, qualifier, ts, value FROM r
WHERE rn <= CASE family WHEN 'basic_info' THEN 10 WHEN 'more_info' THEN 1 ELSE 1 END"""


def retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the newest versions each family allows (basic_info 10, more_info 1, others 1)."""
    path = f"{work_dir(spark, 'retain-versions')}/student"
    retain_versions_job(spark, cells(spark, data_dir), path)
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


def retain_versions_job(spark: SparkSession, student_cells: DataFrame, path: str,
                        limits=VERSION_LIMITS, default: int = 1) -> None:
    """Write the trimmed table and store the per-family limits with it."""
    T.write_table(C.retain_versions(student_cells, limits, default), path)
    T.save_settings(spark, path, sorted(limits), {**limits, "*": default})


RECOMPRESS_FAMILY_SQL = """SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells
WHERE family = 'more_info'"""


def recompress_family(spark: SparkSession, data_dir: str, family: str = "more_info",
                      codec: str = "gzip") -> DataFrame:
    """Rewrite one family with gzip and read it back; the other families keep their files."""
    root = work_dir(spark, "recompress")
    T.write_table(cells(spark, data_dir), f"{root}/student")
    T.recompress_family(spark, f"{root}/student", family, codec, f"{root}/staging")
    return spark.read.parquet(f"{root}/student").where(F.col("family") == family).select(*C.CELL_COLUMNS)
