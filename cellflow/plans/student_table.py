"""Jobs over the exported ``student`` wide-column table (``student_cells``).

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Where SQL can state the result, the DuckDB statement computing
it sits next to the job (names ending in ``_SQL``); the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.bytes import decode_utf8
from cellflow.operators import cells as C
from cellflow.operators import filters as FL
from cellflow.operators import index as IX
from cellflow.session import work_dir
from cellflow.sources.sinks import publish, read_published
from cellflow.sources.tables import read_table

HOT_KEY = "stu-000000000"
BIRTHPLACE = ("basic_info", "birthplace")
SCORE = ("basic_info", "fractional")

# DuckDB: newest version of every cell.
CURRENT_CELLS_CTE = """cur AS (
  SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
  FROM student_cells GROUP BY row_key, family, qualifier)"""

# DuckDB: the birthplace index over current cells.
BIRTHPLACE_INDEX_CTE = """idx AS (
  SELECT try(decode(value)) AS index_value, row_key FROM cur
  WHERE family = 'basic_info' AND qualifier = 'birthplace')"""


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_cells")


def birthplace_index(student_cells: DataFrame) -> DataFrame:
    return IX.index_build(student_cells, *BIRTHPLACE)


# --- plain reads ---------------------------------------------------------------

TABLE_SCAN_SQL = f"WITH {CURRENT_CELLS_CTE} SELECT row_key, family, qualifier, ts, value FROM cur"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as its current cells: the newest version of every cell."""
    return C.current_cells(cells(spark, data_dir))


STUDENT_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key)::BIGINT AS rows FROM student_cells"


def student_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of students (distinct row keys), not cells."""
    return C.row_count(cells(spark, data_dir))


GET_ROW_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT family, qualifier, ts, value FROM cur WHERE row_key = '{HOT_KEY}'"""


def get_row(spark: SparkSession, data_dir: str, key: str = HOT_KEY) -> DataFrame:
    """Every current cell of one row."""
    return C.get_row(cells(spark, data_dir), key).select("family", "qualifier", "ts", "value")


GET_FAMILY_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT qualifier, ts, value FROM cur WHERE row_key = '{HOT_KEY}' AND family = 'more_info'"""


def get_family(spark: SparkSession, data_dir: str, key: str = HOT_KEY,
               family: str = "more_info") -> DataFrame:
    """Current cells of one family of one row."""
    return C.get_family(cells(spark, data_dir), key, family).select("qualifier", "ts", "value")


DEFAULT_COLUMNS = (("basic_info", "name"), ("basic_info", "gender"), ("more_info", "add"),
                   ("more_info", "visits"))

GET_COLUMNS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT family, qualifier, ts, value FROM cur WHERE row_key = '{HOT_KEY}' AND (
  (family = 'basic_info' AND qualifier = 'name') OR (family = 'basic_info' AND qualifier = 'gender')
  OR (family = 'more_info' AND qualifier = 'add') OR (family = 'more_info' AND qualifier = 'visits'))"""


def get_columns(spark: SparkSession, data_dir: str, key: str = HOT_KEY,
                columns=DEFAULT_COLUMNS) -> DataFrame:
    """Chosen columns of one row; columns the row lacks give nothing."""
    return C.get_columns(cells(spark, data_dir), key, columns).select("family", "qualifier", "ts", "value")


RANGE_SCAN_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur WHERE row_key >= 'a' AND row_key < 'b'"""


def range_scan(spark: SparkSession, data_dir: str, start: str = "a", stop: str = "b") -> DataFrame:
    """Current cells of the rows with ``start <= row_key < stop``."""
    return C.range_scan(cells(spark, data_dir), start, stop)


KEY_ONLY_SCAN_SQL = "SELECT DISTINCT row_key, family, qualifier FROM student_cells"


def key_only_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every current cell, without values."""
    return C.key_only_scan(cells(spark, data_dir))


MULTI_GET_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE row_key IN (SELECT stu_num FROM book_loans WHERE stu_num IS NOT NULL)"""


def multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of every student who appears in the library loans."""
    loans = read_table(spark, data_dir, "book_loans")
    return C.multi_get(cells(spark, data_dir), loans, "stu_num")


# --- filters -------------------------------------------------------------------

VALUE_CONTAINS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE contains(lower(try(decode(value))), 'holm')"""


def value_contains(spark: SparkSession, data_dir: str, text: str = "holm") -> DataFrame:
    """Current cells whose value contains ``text``, ignoring case."""
    return FL.value_contains(cells(spark, data_dir), text)


VALUE_EQUALS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur WHERE value = encode('Lindqvåg')"""


def value_equals(spark: SparkSession, data_dir: str, raw: bytes = "Lindqvåg".encode("utf-8")) -> DataFrame:
    """Current cells whose value equals ``raw`` byte for byte."""
    return FL.value_equals(cells(spark, data_dir), raw)


VALUE_COMPARE_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE family = 'basic_info' AND qualifier = 'age' AND value > '\\x00\\x00\\x00\\x00\\x00\\x00\\x00\\x19'::BLOB"""


def value_compare(spark: SparkSession, data_dir: str, op: str = "greater", given: int = 25) -> DataFrame:
    """Current age cells whose stored bytes compare ``op`` the 8-byte encoding of ``given``."""
    raw = int(given).to_bytes(8, "big", signed=True)
    return FL.value_compare(cells(spark, data_dir), op, raw, "basic_info", "age")


FAMILY_FILTER_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur WHERE contains(lower(family), 'more')"""


def family_filter(spark: SparkSession, data_dir: str, text: str = "MORE") -> DataFrame:
    """Current cells whose family name contains ``text``, ignoring case."""
    return FL.family_filter(cells(spark, data_dir), text)


QUALIFIER_FILTER_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur WHERE contains(lower(qualifier), 'tag_')"""


def qualifier_filter(spark: SparkSession, data_dir: str, text: str = "TAG_") -> DataFrame:
    """Current cells whose qualifier contains ``text``, ignoring case."""
    return FL.qualifier_filter(cells(spark, data_dir), text)


ROW_FILTER_BY_COLUMN_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE row_key NOT IN (
  SELECT row_key FROM cur WHERE family = 'basic_info' AND qualifier = 'name'
  AND NOT coalesce(contains(lower(try(decode(value))), 'ab'), false))"""


def row_filter_by_column(spark: SparkSession, data_dir: str, family: str = "basic_info",
                         qualifier: str = "name", text: str = "ab") -> DataFrame:
    """Whole rows whose name contains ``text`` (ignoring case), plus rows without a name."""
    test = FL.contains_ignore_case(decode_utf8("value"), text)
    return FL.row_filter_by_column(cells(spark, data_dir), family, qualifier, test, keep_missing=True)


FILTER_ALL_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT row_key, family, qualifier, ts, value FROM cur
WHERE contains(lower(family), 'basic') AND contains(lower(qualifier), 'name')
  AND contains(lower(try(decode(value))), 'ab')"""


def filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells meeting a family, a qualifier and a value test together."""
    return FL.filter_all(
        cells(spark, data_dir),
        coordinate_tests=[FL.family_matches("basic"), FL.qualifier_matches("name")],
        value_tests=[FL.value_matches("ab")],
    )


# --- records -------------------------------------------------------------------

RECORD_TEXT_COLUMNS = {
    "stu_num": ("basic_info", "stuNum"),
    "name": ("basic_info", "name"),
    "gender": ("basic_info", "gender"),
    "discipline": ("basic_info", "discipline"),
    "grade": ("basic_info", "grade"),
    "class_no": ("basic_info", "_class"),
    "birthplace": ("basic_info", "birthplace"),
    "fractional": ("basic_info", "fractional"),
    "address": ("more_info", "add"),
    "description": ("more_info", "desc"),
}

CELLS_TO_RECORDS_SQL = f"""WITH {CURRENT_CELLS_CTE},
p AS (
  SELECT row_key,
    max(CASE WHEN family='basic_info' AND qualifier='stuNum' THEN value END) AS stu_num,
    max(CASE WHEN family='basic_info' AND qualifier='name' THEN value END) AS name,
    max(CASE WHEN family='basic_info' AND qualifier='gender' THEN value END) AS gender,
    max(CASE WHEN family='basic_info' AND qualifier='discipline' THEN value END) AS discipline,
    max(CASE WHEN family='basic_info' AND qualifier='grade' THEN value END) AS grade,
    max(CASE WHEN family='basic_info' AND qualifier='_class' THEN value END) AS class_no,
    max(CASE WHEN family='basic_info' AND qualifier='age' THEN value END) AS age,
    max(CASE WHEN family='basic_info' AND qualifier='birthplace' THEN value END) AS birthplace,
    max(CASE WHEN family='basic_info' AND qualifier='fractional' THEN value END) AS fractional,
    max(CASE WHEN family='more_info' AND qualifier='add' THEN value END) AS address,
    max(CASE WHEN family='more_info' AND qualifier='desc' THEN value END) AS description,
    coalesce(list_sort(list(qualifier) FILTER (WHERE family='more_info' AND starts_with(qualifier, 'tag_'))),
             []::VARCHAR[]) AS tags
  FROM cur GROUP BY row_key)
SELECT row_key, try(decode(stu_num)) AS stu_num, try(decode(name)) AS name, try(decode(gender)) AS gender,
  try(decode(discipline)) AS discipline, try(decode(grade)) AS grade, try(decode(class_no)) AS class_no,
  CASE WHEN octet_length(age) = 8 THEN
         (CASE WHEN ('0x' || hex(age))::UBIGINT >= 9223372036854775808
               THEN ('0x' || hex(age))::UBIGINT::HUGEINT - 18446744073709551616
               ELSE ('0x' || hex(age))::UBIGINT::HUGEINT END)::BIGINT
       WHEN regexp_full_match(try(decode(age)), '-?[0-9]+') THEN try_cast(try(decode(age)) AS BIGINT)
  END AS age,
  try(decode(birthplace)) AS birthplace, try(decode(fractional)) AS fractional,
  try(decode(address)) AS address, try(decode(description)) AS description, tags
FROM p"""


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per student row."""
    recs = C.cells_to_records(
        cells(spark, data_dir), RECORD_TEXT_COLUMNS, {"age": ("basic_info", "age")},
        tag_family="more_info", tag_prefix="tag_",
    )
    return recs.select("row_key", "stu_num", "name", "gender", "discipline", "grade", "class_no",
                       "age", "birthplace", "fractional", "address", "description", "tags")


CATEGORY_MATRIX_SQL = f"""WITH {CURRENT_CELLS_CTE},
r0 AS (
  SELECT row_key,
    max(CASE WHEN family='basic_info' AND qualifier='discipline' THEN value END) AS d,
    max(CASE WHEN family='basic_info' AND qualifier='grade' THEN value END) AS g
  FROM cur GROUP BY row_key),
r AS (SELECT row_key, try(decode(d)) AS discipline, try(decode(g)) AS grade FROM r0)
SELECT discipline,
  count(*) FILTER (WHERE grade = '1')::BIGINT AS grade_1, count(*) FILTER (WHERE grade = '2')::BIGINT AS grade_2,
  count(*) FILTER (WHERE grade = '3')::BIGINT AS grade_3, count(*) FILTER (WHERE grade = '4')::BIGINT AS grade_4
FROM r WHERE discipline IS NOT NULL AND grade IN ('1', '2', '3', '4') GROUP BY discipline"""


def category_matrix(spark: SparkSession, data_dir: str,
                    categories=("1", "2", "3", "4")) -> DataFrame:
    """Students per discipline (series) and grade (category): a grouped bar chart's data."""
    from cellflow.operators.aggregates import category_matrix as matrix

    c = cells(spark, data_dir).where(
        (F.col("family") == "basic_info") & F.col("qualifier").isin("discipline", "grade")
    )
    rows = C.row_columns(c, {"discipline": ("basic_info", "discipline"), "grade": ("basic_info", "grade")})
    rows = rows.select(decode_utf8("discipline").alias("discipline"), decode_utf8("grade").alias("grade"))
    return matrix(rows.where(F.col("discipline").isNotNull()), "discipline", "grade", categories, prefix="grade_")


SORT_BY_PRIORITY_SQL = f"""WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE}
SELECT row_number() OVER (ORDER BY CASE index_value WHEN 'Lindqvåg' THEN 0 WHEN 'Ostvik' THEN 1
  WHEN 'Varnholm' THEN 2 ELSE 3 END, row_key)::BIGINT AS pos, row_key, index_value AS birthplace FROM idx"""


def sort_by_priority(spark: SparkSession, data_dir: str,
                     priority=("Varnholm", "Ostvik", "Lindqvåg")) -> DataFrame:
    """Students ordered by birthplace: the list in reverse, then unlisted places; ties by key."""
    from cellflow.operators.ordering import sort_by_priority as order

    recs = birthplace_index(cells(spark, data_dir)).select("row_key", F.col("index_value").alias("birthplace"))
    return order(recs, "birthplace", list(priority), tiebreak=["row_key"]).select("pos", "row_key", "birthplace")


# --- index ---------------------------------------------------------------------

BIRTHPLACE_INDEX_BUILD_SQL = f"WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE} SELECT DISTINCT index_value, row_key FROM idx"


def birthplace_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary index from current birthplace text to row key, published sorted and read back."""
    index = f"{work_dir(spark, 'birthplace-index')}/index"
    index_build_job(spark, cells(spark, data_dir), index)
    return read_published(spark, index)


def index_build_job(spark: SparkSession, student_cells: DataFrame, index_root: str) -> str:
    """Build the birthplace index, write it sorted by (index_value, row_key) and switch to it in one step."""
    return publish(spark, birthplace_index(student_cells), index_root, order=["index_value", "row_key"])


def stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published birthplace index; sorted by birthplace, so that a request reads only its part of the files."""
    return birthplace_index_build(spark, data_dir)


SCORE_CTE = """sc AS (
  SELECT row_key, CASE WHEN regexp_full_match(trim(try(decode(value)), ' '), '-?[0-9]+(\\.[0-9]+)?')
                       THEN trim(try(decode(value)), ' ')::DOUBLE END AS score
  FROM cur WHERE family = 'basic_info' AND qualifier = 'fractional')"""

BIRTHPLACE_SCORE_STATS_SQL = f"""WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE}, {SCORE_CTE}
SELECT index_value AS birthplace, count(*)::BIGINT AS students, count(score)::BIGINT AS scored,
  max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score
FROM idx LEFT JOIN sc USING (row_key) GROUP BY index_value"""


def birthplace_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean score per birthplace, read through the birthplace index."""
    c = cells(spark, data_dir)
    return IX.indexed_stats(stored_index(spark, data_dir), c, *SCORE)


INDEX_LOOKUP_SQL = f"""WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE}
SELECT index_value, row_key, family, qualifier, value FROM idx JOIN cur USING (row_key)
WHERE index_value IN ('Varnholm', 'Lindqvåg')"""


def index_lookup(spark: SparkSession, data_dir: str, places=("Varnholm", "Lindqvåg")) -> DataFrame:
    """Current cells of the students indexed under the given birthplaces."""
    c = cells(spark, data_dir)
    return IX.index_lookup(stored_index(spark, data_dir), c, places).select(
        "index_value", "row_key", "family", "qualifier", "value")


INDEXED_SCORE_REQUEST_SQL = f"""WITH {CURRENT_CELLS_CTE}, {BIRTHPLACE_INDEX_CTE}, {SCORE_CTE}
SELECT index_value AS place, 'max' AS stat, max(score) AS value
FROM idx LEFT JOIN sc USING (row_key) WHERE index_value = 'Varnholm' GROUP BY index_value"""


def indexed_score_request(spark: SparkSession, data_dir: str, place: str = "Varnholm",
                          stat: str = "max") -> DataFrame:
    """One statistic of one birthplace's scores; an unknown statistic name is an error."""
    c = cells(spark, data_dir)
    return IX.indexed_stat(stored_index(spark, data_dir), c, place, stat, *SCORE)


def _stat_sql(stat: str) -> str:
    return INDEXED_SCORE_REQUEST_SQL.replace("'max' AS stat, max(score)", f"'{stat}' AS stat, {stat}(score)")


INDEXED_MAX_SQL = _stat_sql("max")
INDEXED_MIN_SQL = _stat_sql("min")
INDEXED_AVG_SQL = _stat_sql("avg")


def indexed_max(spark: SparkSession, data_dir: str, place: str = "Varnholm") -> DataFrame:
    """Highest score of one birthplace's students, read through the index."""
    return indexed_score_request(spark, data_dir, place, "max")


def indexed_min(spark: SparkSession, data_dir: str, place: str = "Varnholm") -> DataFrame:
    """Lowest score of one birthplace's students, read through the index."""
    return indexed_score_request(spark, data_dir, place, "min")


def indexed_avg(spark: SparkSession, data_dir: str, place: str = "Varnholm") -> DataFrame:
    """Mean score of one birthplace's students, read through the index."""
    return indexed_score_request(spark, data_dir, place, "avg")
