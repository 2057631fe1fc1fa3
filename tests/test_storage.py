"""Table layouts on disk: family partitions, codecs, sorted and published files, batched loads."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellflow.operators import tables as T
from cellflow.plans import student_lines
from cellflow.sources import sinks as S
from cellflow.sources.tables import read_table


def folder():
    return tempfile.mkdtemp(prefix="store-test-")


def test_recompress_touches_one_family(spark, sf_small):
    root = folder()
    T.write_table(read_table(spark, sf_small, "student_cells"), f"{root}/t")
    before = sorted(glob.glob(f"{root}/t/family=basic_info/*.parquet"))
    T.recompress_family(spark, f"{root}/t", "more_info", "gzip", f"{root}/stage")
    assert sorted(glob.glob(f"{root}/t/family=basic_info/*.parquet")) == before
    more = glob.glob(f"{root}/t/family=more_info/*.parquet")
    assert more and all(p.endswith(".gz.parquet") for p in more)


def test_add_family_leaves_existing_files(spark, sf_small):
    root = folder()
    T.write_table(read_table(spark, sf_small, "student_cells"), f"{root}/t")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/t/family=*/*.parquet")}
    extra = spark.createDataFrame([("k", "loans", "1", 5, b"x")],
                                  "row_key string, family string, qualifier string, ts long, value binary")
    T.add_family(f"{root}/t", "loans", extra)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/t/family=*/*.parquet")}
    assert all(after[p] == t for p, t in before.items())
    assert spark.read.parquet(f"{root}/t").where("family = 'loans'").count() == 1


def test_published_files_are_globally_sorted(spark, sf_small):
    root = folder()
    lines = read_table(spark, sf_small, "student_lines")
    version = student_lines.sorted_bulk_load_job(spark, lines, f"{root}/t", f"{root}/q", version=3)
    assert S.current_version(spark, f"{root}/t") == version
    files = sorted(glob.glob(f"{version.replace('file:', '')}/*.parquet"))
    keys = []
    for f in files:
        part = [(r.row_key.encode(), r.family, r.qualifier) for r in spark.read.parquet(f).collect()]
        assert part == sorted(part)
        keys.append(part)
    flat = [k for part in keys for k in part]
    assert flat == sorted(flat)
    assert {r.ts for r in spark.read.parquet(version).select("ts").distinct().collect()} == {3}
    assert spark.read.parquet(f"{root}/q").count() > 0


def test_batches_bound_row_groups_not_files(spark, sf_small):
    root, sizes = folder(), {}
    for batch in (50, 10_000):
        student_lines.text_load_job(student_lines.raw_lines(spark, sf_small), f"{root}/{batch}", f"{root}/rejects", 1, batch_size=batch)
        files = [pq.ParquetFile(p).metadata for p in glob.glob(f"{root}/{batch}/*/*.parquet")]
        sizes[batch] = len(files), max(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups))
    assert sizes[50][0] == sizes[10_000][0] and sizes[50][1] <= 50 < sizes[10_000][1]


def test_keyed_text_sink_sorted(spark, sf_small):
    root = folder()
    from cellflow.plans import readings
    readings.yearly_max_job(spark, read_table(spark, sf_small, "reading_lines"), f"{root}/out", f"{root}/q")
    years = []
    for f in sorted(glob.glob(f"{root}/out/part-*")):
        ys = [int(line.split("\t")[0]) for line in open(f, encoding="utf-8").read().splitlines()]
        assert ys == sorted(ys)
        years.extend(ys)
    assert years == sorted(years) and len(years) == len(set(years))
