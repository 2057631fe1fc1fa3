"""Jobs over yearly temperature files (``reading_lines``: ``year-->reading`` lines).

Readings are added as exact decimals and turned into doubles at the end, so
totals and means are the same whatever the partitioning or the order in
which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import aggregates as AG
from cellflow.operators import ordering as OR
from cellflow.sources import lines as LN
from cellflow.session import stored, work_dir
from cellflow.sources.sinks import keyed_text_sink as write_keyed_lines
from cellflow.sources.tables import read_table

# DuckDB: valid year-->reading lines.
VALID_READINGS_CTE = """rd AS (SELECT src_file, line_no, string_split(line, '-->') AS p FROM reading_lines),
v AS (
  SELECT src_file, line_no, p[1] AS year_text, TRY_CAST(p[1] AS INTEGER) AS year,
         TRY_CAST(p[2] AS DOUBLE) AS reading, TRY_CAST(p[2] AS DECIMAL(38,18)) AS reading_dec
  FROM rd WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+')
    AND regexp_full_match(p[2], '-?[0-9]+(\\.[0-9]+)?'))"""


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return LN.parse_readings(raw_lines(spark, data_dir))


REDUCE_SUM_SQL = f"WITH {VALID_READINGS_CTE} SELECT sum(reading_dec)::DOUBLE AS total FROM v"


def reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every valid reading; null when there is none."""
    return AG.reduce_sum(valid_readings(spark, data_dir), "reading_dec", rest="reading_rest")


FOLD_SUM_SQL = f"WITH {VALID_READINGS_CTE} SELECT 0.0 + coalesce(sum(reading_dec)::DOUBLE, 0.0) AS total FROM v"


def fold_sum(spark: SparkSession, data_dir: str, zero: float = 0.0) -> DataFrame:
    """``zero`` plus the sum of every valid reading, ``zero`` applied once."""
    return AG.fold_sum(valid_readings(spark, data_dir), "reading_dec", zero, rest="reading_rest")


GLOBAL_MEAN_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT sum(reading_dec)::DOUBLE AS total, count(*)::BIGINT AS n, sum(reading_dec)::DOUBLE / count(*) AS mean FROM v"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of all valid readings in one pass."""
    return AG.global_mean(valid_readings(spark, data_dir), "reading_dec", rest="reading_rest")


SORT_BY_KEY_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT row_number() OVER (ORDER BY year, src_file, line_no)::BIGINT AS pos, year, reading, src_file, line_no FROM v"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs with their position ordered by year, then file and line."""
    return _sorted_readings(valid_readings(spark, data_dir), F.col("year"))


def _sorted_readings(readings: DataFrame, year: Column) -> DataFrame:
    """Number the readings in order and write them range partitioned: each file continues the one before."""
    numbered = OR.with_position(readings, [year, "src_file", "line_no"])
    return stored(numbered.select("pos", "year", "reading", "src_file", "line_no"), "sorted-readings")


SORT_BY_KEY_DESC_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT row_number() OVER (ORDER BY year DESC, src_file, line_no)::BIGINT AS pos, year, reading, src_file, line_no
FROM v"""


def sort_by_key_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs with their position ordered by year descending, then file and line."""
    return _sorted_readings(valid_readings(spark, data_dir), F.col("year").desc())


PARTITION_BY_BOUNDS_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT src_file, line_no, year, reading, CASE WHEN year < 1990 THEN 0 ELSE 1 END AS partition FROM v"""


def partition_by_bounds(spark: SparkSession, data_dir: str, bound: int = 1990) -> DataFrame:
    """Valid pairs held physically in partition 0 (year < bound) or 1."""
    v = valid_readings(spark, data_dir).select("src_file", "line_no", "year", "reading")
    return OR.partition_by_bounds(v, "year", [bound])


FILTER_BY_KEY_SQL = f"WITH {VALID_READINGS_CTE} SELECT src_file, line_no, year, reading FROM v WHERE year >= 2000"


def filter_by_key(spark: SparkSession, data_dir: str, bound: int = 2000) -> DataFrame:
    """Valid pairs whose year is at least ``bound``."""
    return valid_readings(spark, data_dir).where(F.col("year") >= bound).select(
        "src_file", "line_no", "year", "reading")


KEY_BY_SQL = """WITH rd AS (SELECT src_file, line_no, string_split(line, '-->') AS p FROM reading_lines)
SELECT src_file, line_no, TRY_CAST(p[1] AS INTEGER) AS year, p[2] AS reading
FROM rd WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+')"""


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines turned into (year, reading text) pairs keyed by the year."""
    return LN.key_by_year(raw_lines(spark, data_dir))


MAP_PROJECT_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT src_file, line_no, reading / 10 AS tenth, 'year-' || year_text AS label FROM v"""


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """One projected row per valid line: a tenth of the reading and a labelled year."""
    return valid_readings(spark, data_dir).select(
        "src_file", "line_no", (F.col("reading") / 10).alias("tenth"),
        F.concat(F.lit("year-"), F.col("year_text")).alias("label"))


MAP_VALUES_SQL = f"WITH {VALID_READINGS_CTE} SELECT src_file, line_no, year, reading, 1 AS one FROM v"


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's value mapped to (reading, 1), ready for averaging; key unchanged."""
    return valid_readings(spark, data_dir).select(
        "src_file", "line_no", "year", "reading", F.lit(1).cast("int").alias("one"))


COMBINE_BY_KEY_SQL = f"""WITH {VALID_READINGS_CTE},
part AS (SELECT src_file, year, sum(reading_dec) AS s, count(*) AS n FROM v GROUP BY src_file, year)
SELECT year, sum(s)::DOUBLE AS total, sum(n)::BIGINT AS n, sum(s)::DOUBLE / sum(n) AS mean FROM part GROUP BY year"""


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial (sum, count) per year merged into yearly totals and means."""
    return AG.combine_by_key(valid_readings(spark, data_dir), "src_file", "year", "reading_dec", rest="reading_rest")


YEARLY_MAX_READING_SQL = f"WITH {VALID_READINGS_CTE} SELECT year, max(reading) AS max_reading FROM v GROUP BY year"


def yearly_max_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """True highest reading of each year, written as ``year TAB maximum`` files and read back."""
    root = work_dir(spark, "yearly-max")
    yearly_max_job(spark, raw_lines(spark, data_dir), f"{root}/out", f"{root}/quarantine")
    return spark.read.schema("year int, max_reading double").option("sep", "\t").csv(f"{root}/out")


def yearly_max_job(spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write ``year TAB maximum`` files sorted by year and quarantine the rejected lines."""
    LN.reading_rejects(lines).write.mode("append").parquet(quarantine_path)
    result = AG.max_by_key(LN.parse_readings(lines), "year", "reading", alias="max_reading")
    write_keyed_lines(result, out_path, "year", "max_reading")


KEYED_TEXT_SINK_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT year::VARCHAR || chr(9) || max(reading)::VARCHAR AS value FROM v GROUP BY year"""


def keyed_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maxima written as ``year TAB maximum`` files sorted by year, read back line by line."""
    root = work_dir(spark, "keyed-sink")
    yearly_max_job(spark, raw_lines(spark, data_dir), f"{root}/out", f"{root}/quarantine")
    return spark.read.text(f"{root}/out")
