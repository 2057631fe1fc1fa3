"""Jobs over free-text notes (``prose_lines``) and streamed feed lines read as a table (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import text as TX
from cellflow.session import stored, work_dir
from cellflow.sources.sinks import pair_lines
from cellflow.sources.sinks import text_sink as write_text_lines
from cellflow.sources.tables import read_table

WORD_COUNT_SQL = """WITH pieces AS (SELECT unnest(string_split(line, ' ')) AS p FROM prose_lines),
t AS (SELECT lower(regexp_replace(p, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS w FROM pieces),
n AS (SELECT regexp_replace(regexp_replace(w, '[,.!:”;)]$', ''), '^[“(]', '') AS word FROM t WHERE w <> '')
SELECT word, count(*)::BIGINT AS count FROM n GROUP BY word"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all note lines after trimming, lower-casing and stripping edge punctuation."""
    counts = stored(TX.word_count(read_table(spark, data_dir, "prose_lines"), "line"), "word-counts")
    text_sink_lines(counts, f"{work_dir(spark, 'word-count')}/counts")
    return counts


def word_count_job(spark: SparkSession, notes_dir: str, out_dir: str) -> DataFrame:
    """Count the words of every note file in a folder, write ``(word,count)`` lines and return the counts."""
    counts = stored(TX.word_count(spark.read.text(notes_dir), "value"), "word-counts")
    text_sink_lines(counts, out_dir)
    return counts


FLAT_MAP_TOKENS_SQL = """WITH l AS (
  SELECT file_name, line_no, CASE WHEN line = '' THEN ['']
    WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM feed_lines)
SELECT file_name, line_no, generate_subscripts(toks, 1)::INTEGER AS token_no, unnest(toks) AS token FROM l"""


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines split into single-space tokens with the stream jobs' split rules."""
    return TX.tokens(read_table(spark, data_dir, "feed_lines"), "line", keep=["file_name", "line_no"])


TEXT_SINK_SQL = WORD_COUNT_SQL.replace("SELECT word, count(*)::BIGINT AS count FROM n GROUP BY word",
                                       "SELECT '(' || word || ',' || count(*) || ')' AS value FROM n GROUP BY word")


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``(word,count)`` text lines, read back line by line."""
    out = f"{work_dir(spark, 'text-sink')}/counts"
    counts = TX.word_count(read_table(spark, data_dir, "prose_lines"), "line")
    text_sink_lines(counts, out)
    return spark.read.text(out)


def text_sink_lines(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` lines."""
    write_text_lines(counts, path, pair_lines("word", "count"))
