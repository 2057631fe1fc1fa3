"""Structured Streaming jobs over directories that receive files.

Each arriving file is read as it lands (``maxFilesPerTrigger`` bounds how
many files form one micro-batch) and the jobs keep a checkpoint, so a
restarted query resumes after the last committed batch without rereading
files.  Replays are harmless by construction:

* the error filter appends to a file sink, which commits each batch once;
* per-batch outputs (word counts, top rows, table and index changes) are
  written by ``foreachBatch`` to a folder named by the batch id with
  overwrite, so a replayed batch rewrites the same folder;
* table and index changes carry their ``seq`` and are merged by "largest seq
  wins", so a late or replayed change never overwrites a newer one.

Counts restart every batch: they are computed inside ``foreachBatch``; a
streaming ``groupBy`` would accumulate across batches instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from cellflow.functions.bytes import decode_utf8
from cellflow.operators import mutations as MU
from cellflow.operators import text as TX
from cellflow.operators.cells import CELL_KEY
from cellflow.sources.sinks import current_version, publish_folder, read_published, write_part

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
BATCH_COLUMN = "batch_id"
NO_AGE_LIMIT = "36500d"


# --- sources -------------------------------------------------------------------

def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                max_files_per_trigger: int = 1, max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Rows of files arriving under ``path`` (sub-folders included), oldest file first.

    A file whose time lies more than ``max_file_age`` behind the newest one seen
    is ignored, and Spark forgets files of that age; by default no file is too late.
    """
    return (
        spark.readStream.format(fmt).schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1,
                max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Lines of text files arriving under ``path`` as ``(file_name, line)``; see ``file_stream`` for the age limit."""
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger)
             .option("maxFileAge", max_file_age).load(path))
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


# --- error filter ----------------------------------------------------------------

def error_lines(lines: DataFrame, line: str = "line", text: str = "error") -> DataFrame:
    """Lines containing ``text`` exactly as written (case-sensitive substring)."""
    return TX.contains_text(lines, line, text)


def start_error_filter(lines: DataFrame, out_path: str, checkpoint: str, line: str = "line",
                       text: str = "error", trigger: dict | None = None) -> StreamingQuery:
    """Append the passing lines to a Parquet file sink (exactly-once per batch)."""
    w = error_lines(lines, line, text).writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(w, checkpoint, trigger)


# --- per-batch word counts ----------------------------------------------------------

def batch_word_counts(batch: DataFrame, line: str = "line", keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Single-space token counts of one micro-batch (no trimming or case change)."""
    return TX.token_count(batch, line, list(keys))


def top_words(counts: DataFrame, limit: int, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """The ``limit`` most frequent words per key; ties by word in code point order."""
    w = Window.partitionBy(*keys).orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit).select(
        *keys, F.col("rank").cast("int"), "word", "count")


def start_word_count(lines: DataFrame, out_root: str, checkpoint: str, line: str = "line",
                     trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch word counts, written to ``out_root/batch_id=<id>`` (overwritten on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_word_counts(batch, line).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def start_batch_sink(lines: DataFrame, out_root: str, checkpoint: str, limit: int = 10, line: str = "line",
                     trigger: dict | None = None) -> StreamingQuery:
    """Leading ``limit`` word counts of every micro-batch, one output folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top_words(batch_word_counts(batch, line), limit).write.mode("overwrite").parquet(
            _batch_path(out_root, batch_id))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def read_batches(spark: SparkSession, out_root: str) -> DataFrame:
    """All per-batch outputs, with their ``batch_id``."""
    return spark.read.parquet(out_root)


# --- table and index maintenance ---------------------------------------------------------

TABLE_DELTAS = "table"
INDEX_DELTAS = "index"


def batch_puts(batch: DataFrame) -> DataFrame:
    """Valid puts of a batch reduced to the newest per cell: ``(row_key, family, qualifier, seq, value)``."""
    puts = MU.valid_changes(batch, ["put"], dedupe=False)
    return puts.groupBy(*CELL_KEY).agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))


def start_cell_upsert(changes: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                      index_family: str | None = None, index_qualifier: str | None = None) -> StreamingQuery:
    """Write each batch's puts (and, if asked, the index entries they imply) as per-batch deltas.

    The table is the stored cells merged with every delta, the largest seq
    winning per cell (see ``merged_table``); writing small deltas keeps the
    cost of a micro-batch proportional to the batch, not to the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        puts = batch_puts(batch).persist()
        try:
            puts.write.mode("overwrite").parquet(_batch_path(f"{out_root}/{TABLE_DELTAS}", batch_id))
            if index_family is not None:
                entries = puts.where((F.col("family") == index_family) & (F.col("qualifier") == index_qualifier))
                entries.select("row_key", "seq", "value").write.mode("overwrite").parquet(
                    _batch_path(f"{out_root}/{INDEX_DELTAS}", batch_id))
        finally:
            puts.unpersist()

    return _start(changes.writeStream.foreachBatch(write), checkpoint, trigger)


COMPACTED = "compacted"
DELTA_SCHEMA = "row_key string, family string, qualifier string, seq long, value binary"
ENTRY_SCHEMA = "row_key string, seq long, value binary"


def _finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose delta is complete."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(BATCH_COLUMN)]
    return [int(n.split("=")[1]) for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))]


def _state(spark: SparkSession, stored: DataFrame, out_root: str, part: str, schema: str) -> tuple[DataFrame, int]:
    """The last compacted part, or ``stored`` before the first compaction, with every later delta; and the last batch."""
    root = f"{out_root.rstrip('/')}/{COMPACTED}"
    through = -1
    if current_version(spark, root) is not None:
        through = read_published(spark, root, "through").first()[BATCH_COLUMN]
        stored = read_published(spark, root, part)
    later = [b for b in _finished_batches(spark, f"{out_root}/{part}") if b > through]
    if not later:
        return stored, through
    deltas = spark.read.schema(schema).parquet(*[_batch_path(f"{out_root}/{part}", b) for b in later])
    return stored.unionByName(deltas, allowMissingColumns=True), max(later)


def _table_state(spark: SparkSession, cells: DataFrame, out_root: str) -> tuple[DataFrame, int]:
    stored = cells.select(*CELL_KEY, "ts", "value", F.lit(None).cast("long").alias("seq"))
    rows, through = _state(spark, stored, out_root, TABLE_DELTAS, DELTA_SCHEMA)
    order = F.struct("seq", "ts")  # a null is the smallest: any put is newer than a stored version
    return rows.groupBy(*CELL_KEY).agg(F.max_by("value", order).alias("value"), F.max("seq").alias("seq"),
                                       F.max("ts").alias("ts")), through


def _index_state(spark: SparkSession, index: DataFrame, out_root: str) -> DataFrame:
    stored = index.select("row_key", F.lit(None).cast("long").alias("seq"), F.encode("index_value", "UTF-8").alias("value"))
    rows, _ = _state(spark, stored, out_root, INDEX_DELTAS, ENTRY_SCHEMA)
    return rows.groupBy("row_key").agg(F.max_by("value", F.struct("seq")).alias("value"), F.max("seq").alias("seq"))


def merged_table(spark: SparkSession, cells: DataFrame, out_root: str) -> DataFrame:
    """Stored cells with every written delta applied: per cell the largest seq wins, and is its version."""
    return _table_state(spark, cells, out_root)[0].select(*CELL_KEY, F.coalesce("seq", "ts").alias("ts"), "value")


def merged_index(spark: SparkSession, index: DataFrame, out_root: str) -> DataFrame:
    """The starting index with every index delta applied: per row the largest seq wins."""
    return _index_state(spark, index, out_root).select(decode_utf8("value").alias("index_value"), "row_key")


def compact(spark: SparkSession, cells: DataFrame, index: DataFrame, out_root: str) -> str:
    """Merge the deltas written so far into one new version of table and index, published together.

    Later reads start from it and open newer deltas only; the merged ones may be
    deleted.  Each cell keeps the seq that wrote it, so a put that arrives late still
    can't replace a newer one.  ``cells`` and ``index`` are what the stream started from.
    """
    table, through = _table_state(spark, cells, out_root)
    entries = _index_state(spark, index, out_root)

    def write(version: str) -> None:
        write_part(table, f"{version}/{TABLE_DELTAS}", CELL_KEY, ["family"])
        write_part(entries, f"{version}/{INDEX_DELTAS}", ["row_key"])
        spark.createDataFrame([(through,)], f"{BATCH_COLUMN} long").write.parquet(f"{version}/through")
    return publish_folder(spark, f"{out_root.rstrip('/')}/{COMPACTED}", write)


# --- counts that run on over all batches ---------------------------------------------

LOG_LINE = r"^([0-9]{10}) ([A-Za-z]+) ([A-Za-z]+): "


def log_messages(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(hour, component, level)`` of every line of the form ``epoch LEVEL component: message``; others are dropped."""
    part = [F.regexp_extract(line, LOG_LINE, i) for i in (1, 2, 3)]
    return lines.where(F.col(line).rlike(LOG_LINE)).select(
        F.date_trunc("hour", F.timestamp_seconds(part[0].cast("long"))).alias("hour"),
        part[2].alias("component"), part[1].alias("level"))


def start_hourly_levels(lines: DataFrame, out_root: str, checkpoint: str, line: str = "line",
                        trigger: dict | None = None) -> StreamingQuery:
    """Count messages per hour, component and level over the whole stream.

    The counts live in the query's state, one row for each hour, component and level
    seen, without a time limit: a file that comes weeks late still counts.  Every batch
    writes the counts it changed to its own folder, which a replay overwrites.
    """
    counts = log_messages(lines, line).groupBy("hour", "component", "level").count()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumnRenamed("count", "lines").write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def hourly_levels(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts after the last batch: they only grow, so the largest is the newest."""
    return read_batches(spark, out_root).groupBy("hour", "component", "level").agg(F.max("lines").alias("lines"))


# --- incidents ---------------------------------------------------------------------------

def start_error_times(lines: DataFrame, out_root: str, checkpoint: str, line: str = "line",
                      trigger: dict | None = None) -> StreamingQuery:
    """Count the error lines of each component and second; every batch writes its own counts, which a replay overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        found = error_lines(batch, line).where(F.col(line).rlike(LOG_LINE)).select(
            F.regexp_extract(line, LOG_LINE, 3).alias("component"), F.regexp_extract(line, LOG_LINE, 1).cast("long").alias("at"))
        found.groupBy("component", "at").agg(F.count(F.lit(1)).alias("lines")) \
            .write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def error_incidents(spark: SparkSession, out_root: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """``(component, started_at, ended_at, lines)``: error lines with no longer pause than ``gap_seconds`` between them.

    Incidents are formed from the counts of all batches so far, so a late file can
    extend one or join two.  A component has one row per second at most, however many lines it logs.
    """
    times = read_batches(spark, out_root).groupBy("component", "at").agg(F.sum("lines").alias("lines"))
    order = Window.partitionBy("component").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(order) > gap_seconds, F.lit(True))
    numbered = times.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(order))
    return numbered.groupBy("component", "incident").agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"), F.timestamp_seconds(F.max("at")).alias("ended_at"),
        F.sum("lines").alias("lines")).drop("incident")


# --- names of several words --------------------------------------------------------------

def place_counts(lines: DataFrame, places: DataFrame, line: str = "line", keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Occurrences of place names per region: ``(*keys, region, count)``.

    A line is read from left to right; at each token the longest ``place_name`` that
    starts there counts, once in each of its regions, and reading goes on behind it.
    The names become one search pattern, longest first, so ``places`` must be a
    reference list that fits the driver.
    """
    names = sorted({r.place_name for r in places.select("place_name").collect() if r.place_name}, key=lambda n: (-n.count(" "), n))
    if not names:
        return lines.select(*keys, F.lit("").alias("region"), F.lit(0).cast("long").alias("count")).where(F.lit(False))
    # Between single blanks: a match ends before its blank, so that the next token can start behind it.
    pattern = "(?<![^ ])(" + "|".join("\\Q" + n + "\\E" for n in names) + ")(?![^ ])"
    found = lines.select(*keys, F.explode(F.regexp_extract_all(line, F.lit(pattern), F.lit(1))).alias("place_name"))
    per_name = found.groupBy(*keys, "place_name").agg(F.count(F.lit(1)).alias("n"))
    regions = places.select("place_name", "region").distinct()
    return per_name.join(regions, "place_name").groupBy(*keys, "region").agg(F.sum("n").alias("count"))


def start_place_counts(lines: DataFrame, places: DataFrame, out_root: str, checkpoint: str, line: str = "line",
                       trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch place counts by region, written to ``out_root/batch_id=<id>`` (overwritten on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        place_counts(batch, places, line).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
