"""Reports on library loans: overdue copies, copies needed per title, related titles, disciplines at the time of a loan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellflow.functions.bytes import decode_utf8
from cellflow.functions.text import trim_control
from cellflow.operators import cells as C
from cellflow.operators.temporal import as_of, running_sum
from cellflow.plans.student_table import BIRTHPLACE, CURRENT_CELLS_CTE
from cellflow.sources.tables import read_table

AS_OF = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)
NAME = ("basic_info", "name")
DISCIPLINE = ("basic_info", "discipline")

LOAN_OVERDUE_REPORT_SQL = f"""WITH {CURRENT_CELLS_CTE},
late AS (SELECT stu_num, book_title, count(*)::BIGINT AS loans, min(loaned_at) AS oldest_loaned_at FROM book_loans
  WHERE returned_at IS NULL AND loaned_at < TIMESTAMPTZ '2026-05-05 00:00:00+00' - INTERVAL 720 HOUR GROUP BY ALL),
who AS (SELECT row_key, max(try(decode(value))) FILTER (qualifier = 'name') AS name,
  max(try(decode(value))) FILTER (qualifier = 'birthplace') AS birthplace
  FROM cur WHERE family = 'basic_info' GROUP BY row_key)
SELECT stu_num, book_title, name, birthplace, loans, oldest_loaned_at FROM late LEFT JOIN who ON stu_num = row_key"""


def loan_overdue_report(spark: SparkSession, data_dir: str, as_of_time: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Open loans older than ``days``, counted per student and title, with the student's name and birthplace.

    Loans are counted before the join, so a student who borrows very often costs one row per title.
    """
    loans = read_table(spark, data_dir, "book_loans")
    late = loans.where(F.col("returned_at").isNull() & (F.col("loaned_at") < F.lit(as_of_time - dt.timedelta(days=days))))
    counted = late.groupBy("stu_num", "book_title").agg(
        F.count(F.lit(1)).alias("loans"), F.min("loaned_at").alias("oldest_loaned_at"))
    basic = read_table(spark, data_dir, "student_cells").where(
        (F.col("family") == "basic_info") & F.col("qualifier").isin("name", "birthplace"))
    students = C.row_columns(basic, {"name": NAME, "birthplace": BIRTHPLACE})
    students = students.select("row_key", decode_utf8("name").alias("name"), decode_utf8("birthplace").alias("birthplace"))
    return counted.join(students, counted.stu_num == students.row_key, "left").select(
        "stu_num", "book_title", "name", "birthplace", "loans", "oldest_loaned_at")


TITLE_PEAK_LOANS_SQL = """WITH l AS (
  SELECT lower(regexp_replace(book_title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS title, loaned_at, returned_at
  FROM book_loans WHERE returned_at IS NULL OR returned_at > loaned_at),
e AS (SELECT title, loaned_at AS t, 1 AS d FROM l
  UNION ALL SELECT title, returned_at, -1 FROM l WHERE returned_at IS NOT NULL),
s AS (SELECT title, t, sum(d) AS d FROM e GROUP BY ALL),
r AS (SELECT title, t, sum(d) OVER (PARTITION BY title ORDER BY t) AS out_now FROM s)
SELECT title, out_now::BIGINT AS peak, t AS peak_from FROM r
QUALIFY row_number() OVER (PARTITION BY title ORDER BY out_now DESC, t) = 1"""


def title_peak_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title the most copies on loan at one time, and since when: what the library has to hold."""
    lent, back = F.unix_micros("loaned_at"), F.unix_micros("returned_at")
    loans = read_table(spark, data_dir, "book_loans").where(F.col("returned_at").isNull() | (back > lent))
    moves = loans.select(F.lower(trim_control("book_title")).alias("title"), F.explode(F.array(
        F.struct(lent.alias("at"), F.lit(1).alias("change")), F.struct(back.alias("at"), F.lit(-1).alias("change"))
    )).alias("m")).select("title", "m.at", "m.change").where(F.col("at").isNotNull())
    out = running_sum(moves, ["title"], "at", "change", "copies")
    best = out.groupBy("title").agg(F.max(F.struct("copies", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("title", F.col("best.copies").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_from"))


RELATED_TITLES_SQL = """WITH b AS (
  SELECT DISTINCT lower(regexp_replace(book_title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS title, stu_num
  FROM book_loans WHERE stu_num IS NOT NULL),
t AS (SELECT title, count(*) AS n FROM b GROUP BY title),
p AS (SELECT x.title, y.title AS related_title, count(*)::BIGINT AS common
  FROM b x JOIN b y ON x.stu_num = y.stu_num AND x.title <> y.title GROUP BY ALL),
s AS (SELECT p.*, common / (t.n + u.n - common)::DOUBLE AS similarity
  FROM p JOIN t ON t.title = p.title JOIN t u ON u.title = related_title)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, related_title) AS rank,
  related_title, common, similarity FROM s QUALIFY rank <= 5"""


def related_titles(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """For each title the ``limit`` titles that share most of its borrowers: what to recommend next to it.

    Similarity is the share of common borrowers among all borrowers of the two titles.
    Pairs are counted within the task that finds them, so what is shuffled is bounded by the
    pairs of titles and not by the loans; each pair is counted in one direction only.
    """
    borrowed = read_table(spark, data_dir, "book_loans").where(F.col("stu_num").isNotNull()).select(
        F.lower(trim_control("book_title")).alias("title"), "stu_num").distinct()
    borrowers = borrowed.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    a, b = borrowed.alias("a"), borrowed.alias("b")
    pairs = a.join(b, (F.col("a.stu_num") == F.col("b.stu_num")) & (F.col("a.title") < F.col("b.title"))) \
        .groupBy(F.col("a.title").alias("low"), F.col("b.title").alias("high")).agg(F.count(F.lit(1)).alias("common"))
    sized = pairs.join(borrowers.select(F.col("title").alias("low"), F.col("n").alias("low_n")), "low") \
        .join(borrowers.select(F.col("title").alias("high"), F.col("n").alias("high_n")), "high")
    similarity = F.col("common") / (F.col("low_n") + F.col("high_n") - F.col("common"))
    both = sized.select("common", similarity.alias("similarity"), F.explode(F.array(
        F.struct(F.col("low").alias("title"), F.col("high").alias("related_title")),
        F.struct(F.col("high").alias("title"), F.col("low").alias("related_title")))).alias("p"))
    best = Window.partitionBy("p.title").orderBy(F.desc("similarity"), "p.related_title")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select(
        "p.title", "rank", "p.related_title", "common", "similarity")


LOAN_PAST_DISCIPLINES_SQL = """WITH v AS (
  SELECT row_key, ts * 1000 AS start, -1 AS seq, value FROM student_cells
  WHERE family = 'basic_info' AND qualifier = 'discipline'
  UNION ALL SELECT row_key, epoch_us(written_at), seq, value FROM cell_changes
  WHERE op = 'put' AND family = 'basic_info' AND qualifier = 'discipline' AND value IS NOT NULL)
SELECT loan_id, stu_num, book_title, loaned_at, try(decode(value)) AS discipline FROM (
  SELECT loan_id, stu_num, book_title, loaned_at, arg_max(v.value, (start, seq)) AS value
  FROM book_loans LEFT JOIN v ON v.row_key = stu_num AND start <= epoch_us(loaned_at) GROUP BY ALL)"""


def loan_past_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with the discipline its student had when the loan was made.

    The history joins the stored versions and the logged puts, each valid from when it was written.
    """
    is_discipline = (F.col("family") == DISCIPLINE[0]) & (F.col("qualifier") == DISCIPLINE[1])
    stored = read_table(spark, data_dir, "student_cells").where(is_discipline).select(
        F.col("row_key").alias("stu_num"), (F.col("ts") * 1000).alias("start"), F.lit(None).cast("long").alias("seq"), "value")
    puts = read_table(spark, data_dir, "cell_changes").where(
        is_discipline & (F.col("op") == "put") & F.col("value").isNotNull()).select(
        F.col("row_key").alias("stu_num"), F.unix_micros("written_at").alias("start"), "seq", "value")
    loans = read_table(spark, data_dir, "book_loans").select(
        "loan_id", "stu_num", "book_title", "loaned_at", F.unix_micros("loaned_at").alias("at"))
    # Stored versions have no number and sort before the puts of the same moment.
    found = as_of(loans, "at", stored.unionByName(puts), "start", "stu_num", "value", ["seq"])
    return found.select("loan_id", "stu_num", "book_title", "loaned_at", decode_utf8("value").alias("discipline"))
