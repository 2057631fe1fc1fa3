"""Jobs over student text files (``student_lines``: ``name-->stuNum-->...-->birthplace``).

Valid lines have seven fields and a non-empty student number (the row
key) after one trailing carriage return is removed.  Loads turn each valid
line into ``basic_info`` cells; rejected lines go to a quarantine table
with their reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.functions.bytes import encode_utf8, long_to_bytes
from cellflow.operators import cells as C
from cellflow.operators import loads as LD
from cellflow.operators import ordering as OR
from cellflow.operators import relational as R
from cellflow.session import work_dir
from cellflow.sources import lines as LN
from cellflow.sources.sinks import publish, read_published
from cellflow.sources.tables import read_table

# DuckDB: student lines split into fields.
STUDENT_PARTS_CTE = """sp AS (
  SELECT src_file, line_no, line, regexp_replace(line, '\\r$', '') AS t,
         string_split(regexp_replace(line, '\\r$', ''), '-->') AS p FROM student_lines),
ok AS (SELECT * FROM sp WHERE len(p) = 7 AND p[2] <> '')"""

# DuckDB: the cells a load puts, the latest line winning per cell.
LOADED_CELLS_CTE = (
    "f AS ("
    + " UNION ALL ".join(
        f"SELECT p[2] AS row_key, '{name}' AS qualifier, p[{i + 1}] AS value, src_file, line_no FROM ok"
        for i, name in enumerate(LN.STUDENT_FIELDS)
    )
    + """),
loaded AS (
  SELECT row_key, 'basic_info' AS family, qualifier, value FROM f WHERE value <> ''
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY src_file DESC, line_no DESC) = 1)"""
)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_lines")


def loaded_text_cells(lines: DataFrame, column_map: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Cells (text values) a load of these lines puts."""
    records = LN.parse_students(lines, raw=True)
    return LD.fields_to_cells(records, "stuNum", column_map or LD.DEFAULT_STUDENT_MAP, ["src_file", "line_no"])


TYPED_RECORDS_SELECT = """SELECT src_file, line_no, nullif(p[1], '') AS name, nullif(p[2], '') AS stu_num, nullif(p[3], '') AS gender,
  nullif(p[4], '') AS discipline,
  CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS grade,
  CASE WHEN regexp_full_match(p[6], '-?[0-9]+') THEN TRY_CAST(p[6] AS INTEGER) END AS class_no,
  nullif(p[7], '') AS birthplace
FROM ok"""

DELIMITED_INGEST_SQL = f"WITH {STUDENT_PARTS_CTE}\n{TYPED_RECORDS_SELECT}"


def delimited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as typed records with the fixed seven-field layout; the others go to a quarantine table."""
    root = work_dir(spark, "ingest")
    ingest_job(raw_lines(spark, data_dir), f"{root}/records", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/records")


def ingest_job(lines: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Write typed records of the valid lines and quarantine the rest."""
    LN.student_rejects(lines).write.mode("append").parquet(quarantine_path)
    LN.parse_students(lines).write.mode("append").parquet(records_path)


def ingest_files_job(spark: SparkSession, path: str, records_path: str, quarantine_path: str) -> None:
    """Read student text files with a fixed one-column schema, write typed records and quarantine the rest.

    The source file name and the line position within it identify each line
    (a line's position is its order inside the file, numbered from 1).
    """
    text = spark.read.schema("value string").text(path, wholetext=False)
    lines = text.select(F.col("_metadata.file_path").alias("src_file"),
                        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    lines = lines.withColumn("line_no", F.row_number().over(
        Window.partitionBy("src_file").orderBy("_id")).cast("long")).drop("_id")
    ingest_job(lines, records_path, quarantine_path)


STUDENT_LINE_REJECTS_SQL = f"""WITH {STUDENT_PARTS_CTE}
SELECT src_file, line_no, line,
  CASE WHEN regexp_full_match(t, '[\\x00-\\x20]*') THEN 'blank' WHEN len(p) <> 7 THEN 'field_count'
       ELSE 'empty_key' END AS reason
FROM sp WHERE regexp_full_match(t, '[\\x00-\\x20]*') OR len(p) <> 7 OR p[2] = ''"""


def student_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines a load must reject, with the first reason that applies."""
    return LN.student_rejects(raw_lines(spark, data_dir))


STUDENT_TEXT_LOAD_SQL = f"WITH {STUDENT_PARTS_CTE}, {LOADED_CELLS_CTE} SELECT row_key, family, qualifier, value FROM loaded"


def student_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``basic_info`` cells loaded from the text files into a table, one qualifier per field."""
    root = work_dir(spark, "text-load")
    text_load_job(raw_lines(spark, data_dir), f"{root}/table", f"{root}/quarantine", version=1)
    back = spark.read.parquet(f"{root}/table")
    return back.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"))


def text_load_job(lines: DataFrame, table_path: str, quarantine_path: str, version: int,
                  column_map: Mapping[str, tuple[str, str]] | None = None,
                  batch_size: int | None = None) -> None:
    """Load lines into the cell table: quarantine rejects, write cells partitioned by family.

    Every written cell carries ``version`` as its ``ts``.  A writer holds at most
    ``batch_size`` cells before it writes them out as one row group of its file, so
    the size of a batch doesn't set the number of files.
    """
    LN.student_rejects(lines).write.mode("append").parquet(quarantine_path)
    cells = LD.as_cells(loaded_text_cells(lines, column_map), version)
    w = cells.repartition("family", "row_key").write.mode("append").partitionBy("family")
    if batch_size:
        w = w.option("parquet.block.row.count.limit", int(batch_size))
    w.parquet(table_path)


STUDENT_BATCHED_LOAD_SQL = STUDENT_TEXT_LOAD_SQL


def student_batched_load(spark: SparkSession, data_dir: str, column_map=None,
                         batch_size: int = 1000) -> DataFrame:
    """Load through an explicit field-to-column map, writing at most ``batch_size`` puts at a time.

    The cells are written to a fresh table folder and read back.
    """
    root = work_dir(spark, "batched-load")
    text_load_job(raw_lines(spark, data_dir), f"{root}/table", f"{root}/quarantine", version=1,
                  column_map=column_map, batch_size=batch_size)
    back = spark.read.parquet(f"{root}/table")
    return back.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"))


STUDENT_SORTED_BULK_LOAD_SQL = STUDENT_TEXT_LOAD_SQL


def sorted_bulk_load_job(spark: SparkSession, lines: DataFrame, table_root: str, quarantine_path: str,
                         version: int) -> str:
    """Write the cells globally sorted by (row_key, family, qualifier) and publish them in one step."""
    LN.student_rejects(lines).write.mode("append").parquet(quarantine_path)
    cells = LD.as_cells(loaded_text_cells(lines), version)
    return publish(spark, cells, table_root, order=["row_key", "family", "qualifier"])


def student_sorted_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load written as globally key-sorted files, published, then read back."""
    root = work_dir(spark, "bulk-load")
    sorted_bulk_load_job(spark, raw_lines(spark, data_dir), f"{root}/table", f"{root}/quarantine", 1)
    back = read_published(spark, f"{root}/table")
    return back.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"))


LOADED_BIRTHPLACE_INDEX_SQL = f"""WITH {STUDENT_PARTS_CTE}, {LOADED_CELLS_CTE}
SELECT DISTINCT value AS index_value, row_key FROM loaded WHERE qualifier = 'birthplace'"""


def loaded_birthplace_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birthplace index over the rows a load of the text files puts; cells and index are both published."""
    root = work_dir(spark, "loaded-index")
    loaded_index_job(spark, raw_lines(spark, data_dir), f"{root}/cells", f"{root}/index", f"{root}/quarantine", version=1)
    return read_published(spark, f"{root}/index")


def loaded_index_job(spark: SparkSession, lines: DataFrame, cells_root: str, index_root: str,
                     quarantine_path: str, version: int) -> None:
    """Load lines and build the birthplace index in one job; both written sorted and published."""
    LN.student_rejects(lines).write.mode("append").parquet(quarantine_path)
    text_cells = loaded_text_cells(lines).cache()
    try:
        publish(spark, LD.as_cells(text_cells, version), cells_root, order=["row_key", "family", "qualifier"])
        index = text_cells.where(F.col("qualifier") == "birthplace").select(
            F.col("value").alias("index_value"), "row_key")
        publish(spark, index, index_root, order=["index_value", "row_key"])
    finally:
        text_cells.unpersist()


FIRST_CHAR_CTE = """pc AS (SELECT src_file, line_no, p[2] AS stu_num, p[1] AS name,
  (CASE WHEN unicode(p[2]) > 65535 THEN 55296 + ((unicode(p[2]) - 65536) >> 10) ELSE unicode(p[2]) END) % 2
    AS partition FROM ok)"""

PARTITION_BY_FIRST_CHAR_SQL = f"""WITH {STUDENT_PARTS_CTE}, {FIRST_CHAR_CTE}
SELECT src_file, line_no, stu_num, name, partition::INTEGER AS partition FROM pc"""


def student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = LN.parse_students(raw_lines(spark, data_dir), raw=True)
    return recs.select("src_file", "line_no", F.col("stuNum").alias("stu_num"), "name")


def partition_by_first_char(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Records held physically in partition (first character's UTF-16 code unit mod n)."""
    return OR.partition_by_first_char(student_records(spark, data_dir), "stu_num", n)


PARTITION_PROFILE_SQL = f"""WITH {STUDENT_PARTS_CTE}, {FIRST_CHAR_CTE}
SELECT partition::INTEGER AS partition, count(*)::BIGINT AS rows, min(stu_num) AS min_key,
  max(stu_num) AS max_key, 2 AS partitions FROM pc GROUP BY partition"""


def partition_profile(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Rows and key range of each physical partition of ``partition_by_first_char``."""
    placed = OR.partition_by_first_char(student_records(spark, data_dir), "stu_num", n)
    return OR.partition_profile(placed, "stu_num", n)


RECORD_CELL_MAP = {"name": ("basic_info", "name"), "stu_num": ("basic_info", "stuNum"),
                   "gender": ("basic_info", "gender"), "discipline": ("basic_info", "discipline"),
                   "grade": ("basic_info", "grade"), "class_no": ("basic_info", "_class"),
                   "birthplace": ("basic_info", "birthplace")}
RECORD_ENCODERS = {name: (long_to_bytes if name in ("grade", "class_no") else encode_utf8)
                   for name in RECORD_CELL_MAP}

RECORDS_TO_CELLS_SQL = f"""WITH {STUDENT_PARTS_CTE}, r AS ({TYPED_RECORDS_SELECT})
""" + " UNION ALL ".join(
    f"SELECT stu_num AS row_key, '{fam}' AS family, '{qual}' AS qualifier, 0::BIGINT AS ts, "
    + (f"unhex(lpad(hex({name}::BIGINT), 16, '0'))" if name in ("grade", "class_no") else f"encode({name})")
    + f" AS value FROM r WHERE {name} IS NOT NULL"
    for name, (fam, qual) in RECORD_CELL_MAP.items())


def records_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed student records turned into encoded cells: text as UTF-8, grade and class as 8-byte longs."""
    recs = LN.parse_students(raw_lines(spark, data_dir))
    return C.records_to_cells(recs, "stu_num", RECORD_CELL_MAP, ts=0, encoder=RECORD_ENCODERS)


# Gender codes of the student files and their labels.
GENDER_LABELS = [("M", "male"), ("F", "female")]

INLINE_TABLE_SQL = f"""WITH {STUDENT_PARTS_CTE}, r AS ({TYPED_RECORDS_SELECT})
SELECT src_file, line_no, stu_num, gender,
  CASE gender WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS gender_label FROM r"""


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student records labelled through a literal code table used as a lookup."""
    labels = R.inline_table(spark, GENDER_LABELS, "code string, gender_label string")
    recs = LN.parse_students(raw_lines(spark, data_dir)).select("src_file", "line_no", "stu_num", "gender")
    return R.lookup(recs, "gender", labels, "code").select(
        "src_file", "line_no", "stu_num", "gender", "gender_label")
