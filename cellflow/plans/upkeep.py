"""Upkeep of the student table: plan its regions, preview loads, clean birthplaces, mend its index, take back deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.bytes import decode_utf8, encode_utf8
from cellflow.functions.text import trim_control
from cellflow.operators import cells as C
from cellflow.operators import mutations as MU
from cellflow.operators.index import INDEX_COLUMNS
from cellflow.operators.regions import split_ranges
from cellflow.operators.relational import lookup
from cellflow.plans.indexed_table import TABLE, publish_indexed
from cellflow.plans.mutation_log import applied_table
from cellflow.plans.student_lines import LOADED_CELLS_CTE, STUDENT_PARTS_CTE, loaded_text_cells, raw_lines
from cellflow.plans.student_table import BIRTHPLACE, CURRENT_CELLS_CTE, birthplace_index
from cellflow.session import stored, work_dir
from cellflow.sources.sinks import publish, read_published
from cellflow.sources.tables import read_table


def region_split_plan(spark: SparkSession, data_dir: str, regions: int = 16) -> DataFrame:
    """Key ranges of about equal size for the student table, to create its regions before a bulk load."""
    cells = C.distinct_cells(read_table(spark, data_dir, "student_cells"))
    sizes = cells.groupBy("row_key").agg(F.sum(F.octet_length("value")).cast("long").alias("bytes"))
    return split_ranges(sizes, "row_key", "bytes", regions).select(
        "region", "start_key", F.col("keys").alias("students"), F.col("size").alias("bytes"))


STUDENT_LOAD_COMPARISON_SQL = f"""WITH {CURRENT_CELLS_CTE}, {STUDENT_PARTS_CTE}, {LOADED_CELLS_CTE},
d AS (SELECT l.row_key, coalesce(list_sort(list(l.qualifier) FILTER (c.value IS DISTINCT FROM encode(l.value))), []) AS fields
  FROM loaded l LEFT JOIN cur c ON c.row_key = l.row_key AND c.family = l.family AND c.qualifier = l.qualifier
  GROUP BY l.row_key)
SELECT row_key, CASE WHEN row_key NOT IN (SELECT row_key FROM student_cells) THEN 'new'
  WHEN len(fields) > 0 THEN 'changed' ELSE 'unchanged' END AS status, fields FROM d"""


def student_load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load of the text files would do to each student: new, changed (and in which fields) or unchanged."""
    loaded = loaded_text_cells(raw_lines(spark, data_dir)).withColumn("value", encode_utf8("value"))
    return compare_load(loaded, read_table(spark, data_dir, "student_cells"))


def compare_load(loaded: DataFrame, student_cells: DataFrame) -> DataFrame:
    """``(row_key, status, fields)`` for every row that ``loaded`` cells name.

    Both sides meet in one aggregation per cell and one per row, which combine before they shuffle.
    """
    both = loaded.select(*C.CELL_KEY, F.col("value").alias("new"), F.lit(None).cast("long").alias("ts"),
                         F.lit(None).cast("binary").alias("old")).unionByName(
        student_cells.select(*C.CELL_KEY, F.lit(None).cast("binary").alias("new"), "ts", F.col("value").alias("old")))
    cells = both.groupBy(*C.CELL_KEY).agg(
        F.first("new", ignorenulls=True).alias("new"), F.max_by("old", "ts").alias("old"), F.max("ts").alias("ts"))
    differs = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    rows = cells.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.when(differs, F.col("qualifier")))).alias("fields"),
        F.count("new").alias("loaded"), F.count("ts").alias("stored")).where(F.col("loaded") > 0)
    status = F.when(F.col("stored") == 0, "new").when(F.size("fields") > 0, "changed").otherwise("unchanged")
    return rows.select("row_key", status.alias("status"), "fields")


_PLAIN_SQL = "lower(regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"
BIRTHPLACE_CLEANUP_SQL = f"""WITH {CURRENT_CELLS_CTE},
b AS (SELECT row_key, try(decode(value)) AS birthplace FROM cur WHERE family = 'basic_info' AND qualifier = 'birthplace'),
f AS (SELECT b.row_key, b.birthplace, arg_min(place_name, (place_name <> birthplace, place_id)) AS place_name
  FROM b LEFT JOIN places ON {_PLAIN_SQL.format('place_name')} = {_PLAIN_SQL.format('birthplace')} GROUP BY ALL)
SELECT row_key, birthplace, place_name, coalesce(place_name, birthplace) AS cleaned FROM f"""


def birthplace_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students' birthplaces replaced by the listed names they stand for; table, index and misfits are written."""
    root = work_dir(spark, "birthplaces")
    return clean_birthplaces(spark, read_table(spark, data_dir, "student_cells"), read_table(spark, data_dir, "places"),
                             f"{root}/student", f"{root}/unlisted")


def clean_birthplaces(spark: SparkSession, student_cells: DataFrame, places: DataFrame, table_root: str,
                      unlisted_path: str) -> DataFrame:
    """Publish the table with cleaned birthplaces and its index; return ``(row_key, birthplace, place_name, cleaned)``.

    A listed name fits if it is equal but for case and blanks at the ends.  An exactly equal
    one wins, else the one listed first.  Birthplaces without any stay and are counted in ``unlisted_path``.
    """
    def plain(c: str):
        return F.lower(trim_control(c))

    is_place = (F.col("family") == BIRTHPLACE[0]) & (F.col("qualifier") == BIRTHPLACE[1])
    current = stored(C.current_cells(student_cells), "current-cells")
    named = current.where(is_place).select("row_key", "ts", decode_utf8("value").alias("birthplace"))
    first = places.groupBy(plain("place_name").alias("plain")).agg(F.min_by("place_name", "place_id").alias("first_name"))
    exact = places.select(F.col("place_name").alias("same_name")).distinct()
    fitted = lookup(lookup(named.withColumn("form", plain("birthplace")), "form", first, "plain")
                    .withColumn("place", F.col("birthplace")), "place",
                    exact.withColumn("listed", F.lit(True)), "same_name")
    name = F.when(F.col("listed"), F.col("birthplace")).otherwise(F.col("first_name"))
    cleaned = stored(fitted.select("row_key", "ts", "birthplace", name.alias("place_name"),
                                   F.coalesce(name, "birthplace").alias("cleaned")), "cleaned-birthplaces")
    # Only cells that change are encoded anew; bytes that are no text stay as they were.
    new = cleaned.where(F.col("place_name").isNotNull()).select(
        "row_key", F.lit(BIRTHPLACE[0]).alias("family"), F.lit(BIRTHPLACE[1]).alias("qualifier"), "ts",
        encode_utf8("cleaned").alias("value"))
    misfits = current.where(is_place).join(new.select("row_key"), "row_key", "left_anti").select(*C.CELL_COLUMNS)
    publish_indexed(spark, current.where(~is_place).unionByName(misfits).unionByName(new), table_root)
    cleaned.where(F.col("place_name").isNull()).groupBy("birthplace").agg(
        F.count(F.lit(1)).alias("students")).write.parquet(unlisted_path)
    return cleaned.drop("ts")


def index_differences(index: DataFrame, right: DataFrame) -> DataFrame:
    """``(index_value, row_key, problem)``: entries only ``index`` has are stale, those only ``right`` has are missing."""
    both = index.select(*INDEX_COLUMNS, F.lit(1).alias("side")).unionByName(right.select(*INDEX_COLUMNS, F.lit(2).alias("side")))
    sides = both.groupBy(*INDEX_COLUMNS).agg(F.min("side").alias("low"), F.max("side").alias("high"))
    return sides.where(F.col("low") == F.col("high")).select(
        *INDEX_COLUMNS, F.when(F.col("low") == 1, "stale").otherwise("missing").alias("problem"))


def mend_index(spark: SparkSession, index_root: str, student_cells: DataFrame) -> DataFrame:
    """List how the published index departs from the table, and publish it without these faults."""
    index = read_published(spark, index_root)
    problems = stored(index_differences(index, birthplace_index(student_cells)), "index-problems")
    stale = problems.where(F.col("problem") == "stale")
    same = [index[c].eqNullSafe(stale[c]) for c in INDEX_COLUMNS]
    mended = index.join(stale, same, "left_anti").unionByName(
        problems.where(F.col("problem") == "missing").select(*INDEX_COLUMNS))
    publish(spark, mended, index_root, order=INDEX_COLUMNS)
    return problems


def birthplace_index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale and missing entries of a birthplace index to which writes only ever added; the mended index is published."""
    cells, changes = read_table(spark, data_dir, "student_cells"), read_table(spark, data_dir, "cell_changes")
    root = work_dir(spark, "index-repair")
    puts = MU.valid_changes(changes, ["put"], dedupe=False).where(
        (F.col("family") == BIRTHPLACE[0]) & (F.col("qualifier") == BIRTHPLACE[1]))
    added = puts.select(decode_utf8("value").alias("index_value"), "row_key")
    publish(spark, birthplace_index(cells).unionByName(added).distinct(), f"{root}/index", order=INDEX_COLUMNS)
    return mend_index(spark, f"{root}/index", stored(applied_table(cells, changes), "applied"))


def delivery_withdrawal(spark: SparkSession, data_dir: str, delivery: int | None = None) -> DataFrame:
    """Cells that differ once a delivery (the last one by default) is taken back; the table without it is published."""
    deliveries = read_table(spark, data_dir, "change_deliveries")
    if delivery is None:
        delivery = deliveries.agg(F.max("delivery_id")).first()[0]
    withdrawn = deliveries.where(F.col("delivery_id") == F.lit(delivery)).select("seq")
    return withdraw(spark, read_table(spark, data_dir, "student_cells"), read_table(spark, data_dir, "cell_changes"),
                    withdrawn, f"{work_dir(spark, 'withdrawal')}/student")


def withdraw(spark: SparkSession, cells: DataFrame, changes: DataFrame, withdrawn: DataFrame, table_root: str) -> DataFrame:
    """Publish the table as if the ``withdrawn`` changes had never come, and list the cells that differ for it.

    A change reads and writes one row, so only rows with a withdrawn change are computed with it as well.
    """
    withdrawn = withdrawn.distinct()
    publish_indexed(spark, applied_table(cells, changes.join(withdrawn, "seq", "left_anti")), table_root)
    rows = stored(changes.join(withdrawn, "seq", "left_semi").select("row_key").distinct(), "touched-rows")

    def touched(df: DataFrame) -> DataFrame:
        return df.join(rows, "row_key", "left_semi")

    before = touched(read_published(spark, table_root, TABLE)).select(*C.CELL_KEY, F.col("value").alias("value_without"))
    after = applied_table(touched(cells), touched(changes)).select(*C.CELL_KEY, F.col("value").alias("value_with"))
    both = after.join(before, C.CELL_KEY, "full")
    return both.where(~F.col("value_with").eqNullSafe(F.col("value_without"))).select(
        *C.CELL_KEY, "value_with", "value_without")
