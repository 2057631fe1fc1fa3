"""Streaming jobs on small folders written by the tests themselves."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cellflow.streaming import jobs as SJ

NOW = {"availableNow": True}


def drop_text(folder: str, name: str, text: str, stamp: float) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="stream-test-")


# Every file dropped below is made up for the tests.


def test_counts_restart_every_batch(spark, root):
    base = time.time() - 60
    drop_text(f"{root}/in", "f1.txt", "a b a \n\n", base)
    drop_text(f"{root}/in", "f2.txt", "a c \n", base + 1)
    lines = SJ.text_stream(spark, f"{root}/in")
    SJ.run_to_end(SJ.start_word_count(lines, f"{root}/out", f"{root}/ckpt", trigger=NOW))
    got = sorted((r.batch_id, r.word, r["count"]) for r in SJ.read_batches(spark, f"{root}/out").collect())
    assert got == [(0, "", 1), (0, "a", 2), (0, "b", 1), (1, "a", 1), (1, "c", 1)]


def test_resume_after_stop_reads_only_new_files(spark, root):
    base = time.time() - 60
    drop_text(f"{root}/in", "f1.log", "1 ERROR x\n2 error y\n3 terror z\n", base)
    lines = SJ.text_stream(spark, f"{root}/in")
    SJ.run_to_end(SJ.start_error_filter(lines, f"{root}/out", f"{root}/ckpt", trigger=NOW))
    drop_text(f"{root}/in", "f2.log", "4 Error a\n5 errors b\n", base + 1)
    lines = SJ.text_stream(spark, f"{root}/in")
    SJ.run_to_end(SJ.start_error_filter(lines, f"{root}/out", f"{root}/ckpt", trigger=NOW))
    got = sorted(r.line for r in spark.read.parquet(f"{root}/out").collect())
    assert got == ["2 error y", "3 terror z", "5 errors b"]


def test_batch_sink_top_rows(spark, root):
    base = time.time() - 60
    drop_text(f"{root}/in", "f1.txt", "b a c a b a \n", base)
    lines = SJ.text_stream(spark, f"{root}/in")
    SJ.run_to_end(SJ.start_batch_sink(lines, f"{root}/out", f"{root}/ckpt", limit=2, trigger=NOW))
    got = [(r["rank"], r.word, r["count"]) for r in SJ.read_batches(spark, f"{root}/out").orderBy("rank").collect()]
    assert got == [(1, "a", 3), (2, "b", 2)]


CHANGES = ("seq long, op string, row_key string, family string, qualifier string, value binary, "
           "check_family string, check_qualifier string, check_op string, check_value binary")


def test_late_and_replayed_puts(spark, root):
    cells = spark.createDataFrame([("r1", "basic_info", "birthplace", 0, b"Old")],
                                  "row_key string, family string, qualifier string, ts long, value binary")
    first = [(5, "put", "r1", "basic_info", "birthplace", b"New", None, None, None, None),
             (5, "put", "r1", "basic_info", "birthplace", b"New", None, None, None, None)]
    late = [(3, "put", "r1", "basic_info", "birthplace", b"Late", None, None, None, None),
            (4, "put", "r2", "basic_info", "birthplace", b"Fresh", None, None, None, None)]
    base = time.time() - 60
    for i, rows in enumerate([first, late]):
        path = f"{root}/in/b{i}"
        spark.createDataFrame(rows, CHANGES).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + i, base + i))
    stream = SJ.file_stream(spark, f"{root}/in", CHANGES)
    SJ.run_to_end(SJ.start_cell_upsert(stream, f"{root}/out", f"{root}/ckpt", trigger=NOW,
                                       index_family="basic_info", index_qualifier="birthplace"))
    table = {r.row_key: bytes(r.value) for r in SJ.merged_table(spark, cells, f"{root}/out").collect()}
    assert table == {"r1": b"New", "r2": b"Fresh"}
    index = spark.createDataFrame([("Old", "r1")], "index_value string, row_key string")
    got = sorted(tuple(r) for r in SJ.merged_index(spark, index, f"{root}/out").collect())
    assert got == [("Fresh", "r2"), ("New", "r1")]
    # A replayed batch rewrites its own folder and changes nothing.
    before = SJ.merged_table(spark, cells, f"{root}/out").orderBy("row_key").collect()
    SJ.batch_puts(spark.createDataFrame(first, CHANGES)).write.mode("overwrite").parquet(
        f"{root}/out/table/batch_id=0")
    assert SJ.merged_table(spark, cells, f"{root}/out").orderBy("row_key").collect() == before


def test_cell_upsert_resumes_from_checkpoint(spark, root):
    cells = spark.createDataFrame([("r1", "f", "a", 0, b"old"), ("r2", "f", "a", 0, b"keep")],
                                  "row_key string, family string, qualifier string, ts long, value binary")
    batches = [
        [(1, "put", "r1", "f", "a", b"one", None, None, None, None)],
        [(4, "put", "r1", "f", "a", b"four", None, None, None, None)],
        # Arrives after the restart, late: its seq is smaller than one already applied.
        [(2, "put", "r1", "f", "a", b"two", None, None, None, None),
         (3, "put", "r3", "f", "b", b"new", None, None, None, None)],
    ]
    base = time.time() - 60

    def drop(i):
        path = f"{root}/in/b{i}"
        spark.createDataFrame(batches[i], CHANGES).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + i, base + i))

    for i in range(2):
        drop(i)
    SJ.run_to_end(SJ.start_cell_upsert(SJ.file_stream(spark, f"{root}/in", CHANGES), f"{root}/out",
                                       f"{root}/ckpt", trigger=NOW))
    drop(2)
    SJ.run_to_end(SJ.start_cell_upsert(SJ.file_stream(spark, f"{root}/in", CHANGES), f"{root}/out",
                                       f"{root}/ckpt", trigger=NOW))
    batch_ids = sorted({r.batch_id for r in spark.read.parquet(f"{root}/out/table").select("batch_id").collect()})
    assert batch_ids == [0, 1, 2]
    table = {(r.row_key, r.qualifier): bytes(r.value) for r in SJ.merged_table(spark, cells, f"{root}/out").collect()}
    assert table == {("r1", "a"): b"four", ("r2", "a"): b"keep", ("r3", "b"): b"new"}


def test_files_far_behind_the_newest_are_read(spark, tmp_path):
    """A file that arrives with a time eight days before the newest one seen still reaches the sink."""
    incoming, out, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    incoming.mkdir()
    for name, days in (("new-1.txt", 0), ("new-2.txt", 0), ("late.txt", 8)):
        (incoming / name).write_text(f"error in {name}\n")
        stamp = time.time() - days * 86400
        os.utime(incoming / name, (stamp, stamp))
        query = SJ.start_error_filter(SJ.text_stream(spark, str(incoming)), out, checkpoint, trigger={"availableNow": True})
        query.awaitTermination()
    assert {r.line for r in spark.read.parquet(out).collect()} == {f"error in {n}.txt" for n in ("new-1", "new-2", "late")}


def test_late_puts_after_a_compaction(spark, root):
    """Deltas are merged and no longer read; a put with a smaller seq that arrives afterwards changes nothing."""
    cells = spark.createDataFrame([("r1", "f", "a", 900, b"old"), ("r2", "f", "a", 900, b"keep")],
                                  "row_key string, family string, qualifier string, ts long, value binary")
    index = spark.createDataFrame([("old", "r1"), ("keep", "r2")], "index_value string, row_key string")

    def arrive(n, *rows):
        path = f"{root}/in/b{n}"
        spark.createDataFrame([(s, "put", k, "f", "a", v, None, None, None, None) for s, k, v in rows], CHANGES) \
            .coalesce(1).write.parquet(path)
        SJ.run_to_end(SJ.start_cell_upsert(SJ.file_stream(spark, f"{root}/in", CHANGES), f"{root}/out", f"{root}/ckpt",
                                           trigger=NOW, index_family="f", index_qualifier="a"))

    def state():
        table = {r.row_key: bytes(r.value).decode() for r in SJ.merged_table(spark, cells, f"{root}/out").collect()}
        assert table == {r.row_key: r.index_value for r in SJ.merged_index(spark, index, f"{root}/out").collect()}
        return table

    SJ.compact(spark, cells, index, f"{root}/out")
    arrive(0, (5, "r1", b"five"))
    SJ.compact(spark, cells, index, f"{root}/out")
    assert state() == {"r1": "five", "r2": "keep"}
    files = SJ.merged_table(spark, cells, f"{root}/out").inputFiles()
    assert files and not any("batch_id=" in f for f in files)
    arrive(1, (3, "r1", b"three"), (4, "r2", b"four"))
    assert state() == {"r1": "five", "r2": "four"}
    SJ.compact(spark, cells, index, f"{root}/out")
    assert state() == {"r1": "five", "r2": "four"}


def test_hourly_levels_run_on_after_a_restart(spark, root):
    """Counts go on where they stopped, also for an hour that was over weeks ago; other lines are ignored."""
    def arrive(name, text, limit):
        drop_text(f"{root}/in", name, text, time.time())
        lines = SJ.text_stream(spark, f"{root}/in", max_files_per_trigger=limit)
        SJ.run_to_end(SJ.start_hourly_levels(lines, f"{root}/out", f"{root}/ckpt", trigger=NOW))
    arrive("1.log", "1767225600 INFO web: up\n1767229199 INFO web: \n1767229200 INFO web: x\n 1767225600 INFO web: x\n", 1)
    arrive("2.log", "1767225600 INFO web: up\n1764547200 Error db: late\n1767225600 INFO web:x\n17672256000 INFO web: x\n", 5)
    got = {(int(r.hour.timestamp()), r.component, r.level): r.lines for r in SJ.hourly_levels(
        spark, f"{root}/out").collect()}
    shift = {k[0] % 3600 for k in got}
    assert shift == {0} and sorted(got.values()) == [1, 1, 3]
    assert {k[1:] for k in got} == {("web", "INFO"), ("db", "Error")}


def test_late_errors_join_incidents(spark, root):
    """A late file closes the pause between two incidents; other components and other lines don't matter."""
    def arrive(name, text):
        drop_text(f"{root}/in", name, text, time.time())
        lines = SJ.text_stream(spark, f"{root}/in")
        SJ.run_to_end(SJ.start_error_times(lines, f"{root}/out", f"{root}/ckpt", trigger=NOW))
        return sorted((r.component, r.started, r.ended, r.lines) for r in SJ.error_incidents(spark, f"{root}/out", 100).selectExpr(
            "component", "unix_seconds(started_at) AS started", "unix_seconds(ended_at) AS ended", "lines").collect())

    t = 1767225600
    first = arrive("1.log", f"{t} WARN web: error\n{t + 200} INFO web: an error\n{t + 200} INFO web: an error\n"
                            f"{t + 100} INFO web: Error\n{t + 100} INFO db: error\nerror\n")
    assert first == [("db", t + 100, t + 100, 1), ("web", t, t, 1), ("web", t + 200, t + 200, 2)]
    assert arrive("2.log", f"{t + 100} INFO web: error\n") == [("db", t + 100, t + 100, 1), ("web", t, t + 200, 4)]
