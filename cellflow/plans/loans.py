"""Jobs over library loans (``book_loans``), joined to the student table where needed.

Loans are skewed: a few students borrow very often and a few titles are
very popular.  Aggregates combine on the map side; joins leave the skewed
partitions to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.bytes import decode_utf8
from cellflow.functions.text import trim_control
from cellflow.operators import aggregates as AG
from cellflow.operators import cells as C
from cellflow.operators import ordering as OR
from cellflow.operators import relational as R
from cellflow.sources.tables import read_table

CUTOFF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
MICROS_PER_DAY = 86_400_000_000


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_loans")


def named_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_key, name)`` of every student row with a current name cell."""
    cells = read_table(spark, data_dir, "student_cells")
    return C.column_values(cells, "basic_info", "name").select("row_key", decode_utf8("value").alias("name"))


# DuckDB: students with a current name.
NAMED_STUDENTS_CTE = """st0 AS (
  SELECT row_key, arg_max(value, ts) AS v FROM student_cells
  WHERE family = 'basic_info' AND qualifier = 'name' GROUP BY row_key),
st AS (SELECT row_key, try(decode(v)) AS name FROM st0)"""

# DuckDB: the two borrower collections.
BORROWER_SETS_CTE = """a AS (SELECT stu_num, loan_id FROM book_loans
        WHERE stu_num IS NOT NULL AND loaned_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'),
     b AS (SELECT stu_num, loan_id FROM book_loans WHERE stu_num IS NOT NULL AND returned_at IS NULL)"""


def early_borrowers(df: DataFrame) -> DataFrame:
    return df.where(F.col("stu_num").isNotNull() & (F.col("loaned_at") < F.lit(CUTOFF)))


def open_borrowers(df: DataFrame) -> DataFrame:
    return df.where(F.col("stu_num").isNotNull() & F.col("returned_at").isNull())


MEAN_BY_KEY_SQL = """SELECT book_title, count(*)::BIGINT AS loans,
  avg((epoch_us(returned_at) - epoch_us(loaned_at)) / 86400000000.0) AS mean_days
FROM book_loans WHERE returned_at IS NOT NULL GROUP BY book_title"""


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loan duration in days per exact book title, over returned loans."""
    d = loans(spark, data_dir).where(F.col("returned_at").isNotNull()).select(
        "book_title",
        ((F.unix_micros("returned_at") - F.unix_micros("loaned_at")) / F.lit(float(MICROS_PER_DAY)))
        .alias("days"),
    )
    return AG.mean_by_key(d, "book_title", "days", "loans", "mean_days")


TAKE_FIRST_SQL = """SELECT row_number() OVER (ORDER BY loaned_at, loan_id)::INT AS pos,
  loan_id, stu_num, book_title, loaned_at FROM book_loans ORDER BY loaned_at, loan_id LIMIT 10"""


def take_first(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` loans by loan time, then loan id."""
    top = OR.take_first(loans(spark, data_dir), n, ["loaned_at", "loan_id"])
    return top.select(F.col("pos").cast("int"), "loan_id", "stu_num", "book_title", "loaned_at")


FILTER_PREFIX_SQL = """SELECT loan_id, book_title FROM book_loans
WHERE starts_with(lower(regexp_replace(book_title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), 'h')
   OR starts_with(lower(regexp_replace(book_title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), 'm')"""


def filter_prefix(spark: SparkSession, data_dir: str, prefixes=("h", "m")) -> DataFrame:
    """Loans whose trimmed, lower-cased title starts with a prefix; the stored title is returned."""
    probe = F.lower(trim_control("book_title"))
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | probe.startswith(p.lower())
    return loans(spark, data_dir).where(cond).select("loan_id", "book_title")


INNER_JOIN_SQL = f"""WITH {NAMED_STUDENTS_CTE}
SELECT l.loan_id, st.row_key, st.name, l.book_title FROM st JOIN book_loans l ON l.stu_num = st.row_key"""


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named student paired with each of their loans."""
    s = named_students(spark, data_dir)
    lo = loans(spark, data_dir).select("loan_id", F.col("stu_num").alias("row_key"), "book_title")
    return R.inner_join(s, lo, "row_key").select("loan_id", "row_key", "name", "book_title")


LEFT_JOIN_SQL = f"""WITH {NAMED_STUDENTS_CTE}
SELECT st.row_key, st.name, l.loan_id, l.book_title FROM st LEFT JOIN book_loans l ON l.stu_num = st.row_key"""


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named student with each loan, students without loans kept once."""
    s = named_students(spark, data_dir)
    lo = loans(spark, data_dir).select("loan_id", F.col("stu_num").alias("row_key"), "book_title")
    # A few students borrow very often: the loans side carries the hot keys.
    return R.left_join_skewed_right(s, lo, ["row_key"]).select("row_key", "name", "loan_id", "book_title")


RIGHT_JOIN_SQL = f"""WITH {NAMED_STUDENTS_CTE}
SELECT l.loan_id, l.stu_num, l.book_title, st.row_key, st.name
FROM st RIGHT JOIN book_loans l ON l.stu_num = st.row_key"""


def right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with its student's name, null when the student is unknown."""
    s = named_students(spark, data_dir)
    lo = loans(spark, data_dir).select("loan_id", "stu_num", "book_title")
    j = R.right_join(s, lo, "row_key", "stu_num")
    return j.select("loan_id", "stu_num", "book_title", s["row_key"], s["name"])


UNION_ALL_SQL = f"""WITH {BORROWER_SETS_CTE}
SELECT 'a' AS side, stu_num FROM a UNION ALL SELECT 'b' AS side, stu_num FROM b"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both borrower collections, duplicates kept, tagged by side."""
    lo = loans(spark, data_dir)
    a = early_borrowers(lo).select(F.lit("a").alias("side"), "stu_num")
    b = open_borrowers(lo).select(F.lit("b").alias("side"), "stu_num")
    return R.union_all(a, b)


INTERSECTION_SQL = f"""WITH {BORROWER_SETS_CTE}
SELECT stu_num FROM a INTERSECT SELECT stu_num FROM b"""


def intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers in both collections, each once."""
    lo = loans(spark, data_dir)
    return R.intersection(early_borrowers(lo).select("stu_num"), open_borrowers(lo).select("stu_num"))


SUBTRACT_SQL = f"""WITH {BORROWER_SETS_CTE}
SELECT stu_num, loan_id FROM a WHERE stu_num NOT IN (SELECT stu_num FROM b)"""


def subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the first collection whose borrower never occurs in the second."""
    lo = loans(spark, data_dir)
    a = early_borrowers(lo).select("stu_num", "loan_id")
    b = open_borrowers(lo).select("stu_num")
    return R.subtract(a, b, ["stu_num"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT book_title FROM book_loans"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct book title ever lent, compared exactly."""
    return AG.distinct_values(loans(spark, data_dir), "book_title")


CONCAT_BY_KEY_SQL = """SELECT stu_num, string_agg(book_title, '####' ORDER BY loaned_at, loan_id) AS titles,
  count(*)::BIGINT AS n_loans FROM book_loans WHERE stu_num IS NOT NULL GROUP BY stu_num"""


def concat_by_key(spark: SparkSession, data_dir: str, sep: str = "####") -> DataFrame:
    """Each student's titles in loan order joined with ``sep``."""
    lo = loans(spark, data_dir).where(F.col("stu_num").isNotNull())
    return AG.concat_by_key(lo, "stu_num", "book_title", ["loaned_at", "loan_id"], sep,
                            alias="titles", count_alias="n_loans")


GROUP_BY_KEY_SQL = """SELECT stu_num, list(book_title ORDER BY loaned_at, loan_id) AS titles
FROM book_loans WHERE stu_num IS NOT NULL GROUP BY stu_num"""


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's titles as an ordered list, duplicates kept."""
    lo = loans(spark, data_dir).where(F.col("stu_num").isNotNull())
    return AG.group_by_key(lo, "stu_num", "book_title", ["loaned_at", "loan_id"], alias="titles")


CROSS_JOIN_SQL = """SELECT p.place_id, p.place_name, d.discipline_id, d.title FROM places p CROSS JOIN disciplines d"""


def cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place paired with every discipline (two reference lists)."""
    places = read_table(spark, data_dir, "places").select("place_id", "place_name")
    disciplines = read_table(spark, data_dir, "disciplines").select("discipline_id", "title")
    return R.cross_join(places, disciplines)
