"""The student table published together with its birthplace index, and requests answered from that index.

Both parts of a version become visible in one step, so a reader never sees an index
that doesn't fit its table.  The index is sorted by birthplace: a request for some
places reads only their part of it.  The table is sorted by row key and carries Bloom
filters on it, so that the few students of a small place are found without reading
the rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import index as IX
from cellflow.operators.cells import CELL_KEY
from cellflow.plans.mutation_log import applied_table
from cellflow.plans.student_table import SCORE, birthplace_index
from cellflow.session import work_dir
from cellflow.sources.sinks import publish_folder, read_published, write_part
from cellflow.sources.tables import read_table

TABLE, INDEX = "table", "index"
#: Up to this many row keys go to the file scan as a filter; more are joined.
POINT_KEYS = 1000


def publish_indexed(spark: SparkSession, table: DataFrame, root: str) -> str:
    """Write current cells ``(row_key, family, qualifier, ts, value)`` and their index as one version."""

    def write(version: str) -> None:
        write_part(table, f"{version}/{TABLE}", CELL_KEY, ["family"], bloom=["row_key"])
        write_part(birthplace_index(spark.read.parquet(f"{version}/{TABLE}")), f"{version}/{INDEX}", IX.INDEX_COLUMNS)

    return publish_folder(spark, root, write)


def students_of(spark: SparkSession, root: str, places: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Index entries of some places, and the part of the table that can hold their students."""
    entries = read_published(spark, root, INDEX).where(F.col("index_value").isin(list(places)))
    table = read_published(spark, root, TABLE)
    keys = [r.row_key for r in entries.select("row_key").limit(POINT_KEYS + 1).collect()]
    return entries, table.where(F.col("row_key").isin(keys)) if len(keys) <= POINT_KEYS else table


def score_requests(spark: SparkSession, root: str, places: Iterable[str]) -> DataFrame:
    """``(place, type, fractional)``: highest, lowest and mean score of the students of each place that has any.

    Scores that are missing or can't be read are skipped; without any other the value is null.
    """
    entries, table = students_of(spark, root, places)
    stats = IX.scores_through_index(entries, table, *SCORE).groupBy(F.col("index_value").alias("place")).agg(
        F.max("score").cast("double").alias("MAX"), F.min("score").cast("double").alias("MIN"),
        F.avg("score").cast("double").alias("AVG"))
    return stats.unpivot("place", ["MAX", "MIN", "AVG"], "type", "fractional")


def scores_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mutation log, publish table and index together and answer three score requests per listed place."""
    root = work_dir(spark, "indexed-table")
    table = applied_table(read_table(spark, data_dir, "student_cells"), read_table(spark, data_dir, "cell_changes"))
    publish_indexed(spark, table, root)
    # The reference list of places is small by nature; a request names its places.
    places = [r.place_name for r in read_table(spark, data_dir, "places").select("place_name").distinct().collect()]
    return score_requests(spark, root, places)
