"""End-to-end jobs that write tables: quarantines, published versions, stored settings."""

import glob
import os
import tempfile

import pytest

from cellflow.operators import tables as T
from cellflow.plans import mutation_log, notes, student_lines, student_table, table_admin
from cellflow.sources import sinks as S
from cellflow.sources.tables import read_table


def folder():
    return tempfile.mkdtemp(prefix="job-test-")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_apply_change_log_job_publishes_table_and_matching_index(spark, odd_dir):
    root = folder()
    cells = read_table(spark, odd_dir, "student_cells")
    changes = read_table(spark, odd_dir, "cell_changes")
    version = mutation_log.apply_change_log_job(spark, cells, changes, f"{root}/table", f"{root}/index",
                                                f"{root}/quarantine")
    table = spark.read.parquet(version)
    assert rows(table, "row_key", "family", "qualifier", "value") == rows(
        mutation_log.apply_change_log(spark, odd_dir), "row_key", "family", "qualifier", "value")
    index = S.read_published(spark, f"{root}/index")
    assert rows(index, "index_value", "row_key") == rows(student_table.birthplace_index(table),
                                                         "index_value", "row_key")
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert rows(quarantined, "seq") == rows(mutation_log.change_log_validation(spark, odd_dir), "seq")


def test_replace_table_drops_previous_content(spark, sf_small):
    name = "student_replace_test"
    cells = read_table(spark, sf_small, "student_cells")
    T.replace_table(spark, name, ["basic_info"], cells.where("family = 'basic_info'"))
    out = T.replace_table(spark, name, ["basic_info", "more_info"], cells, {"basic_info": 10})
    assert out.count() == cells.dropDuplicates(["row_key", "family", "qualifier", "ts"]).count()
    props = T.table_settings(spark, name)
    assert props["cellflow.families"] == "basic_info,more_info"
    assert props["cellflow.max_versions.basic_info"] == "10"


def test_retain_versions_job_stores_limits(spark, sf_small):
    root = folder()
    table_admin.retain_versions_job(spark, read_table(spark, sf_small, "student_cells"), f"{root}/t")
    settings = T.load_settings(spark, f"{root}/t")
    assert settings["max_versions"] == {"basic_info": 10, "more_info": 1, "*": 1}
    assert spark.read.parquet(f"{root}/t").count() == table_admin.retain_versions(spark, sf_small).count()


def test_word_count_job_reads_a_folder(spark, sf_small):
    root = folder()
    os.makedirs(f"{root}/notes")
    lines = [r.line for r in read_table(spark, sf_small, "prose_lines").orderBy("doc", "line_no").collect()]
    half = len(lines) // 2
    for i, part in enumerate([lines[:half], lines[half:]]):
        with open(f"{root}/notes/n{i}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(part) + "\n")
    notes.word_count_job(spark, f"{root}/notes", f"{root}/out")
    written = sorted(r.value for r in spark.read.text(f"{root}/out").collect())
    want = sorted(f"({r.word},{r['count']})" for r in notes.word_count(spark, sf_small).collect())
    assert written == want


def test_loaded_index_job(spark, sf_small):
    root = folder()
    lines = read_table(spark, sf_small, "student_lines")
    student_lines.loaded_index_job(spark, lines, f"{root}/cells", f"{root}/index", f"{root}/q", version=2)
    index = S.read_published(spark, f"{root}/index")
    assert rows(index, "index_value", "row_key") == rows(student_lines.loaded_birthplace_index(spark, sf_small),
                                                         "index_value", "row_key")
    files = sorted(glob.glob(f"{S.current_version(spark, f'{root}/index').replace('file:', '')}/*.parquet"))
    keys = [(r.index_value, r.row_key) for f in files for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("job", [student_table.birthplace_score_stats, student_table.cells_to_records,
                                 mutation_log.upsert_cells, mutation_log.put_if_equal,
                                 student_lines.student_text_load])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, job):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(repr(tuple(r)) for r in job(spark, odd_dir).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)


def test_mutation_jobs_publish_tables(spark, odd_dir):
    root = folder()
    cells = read_table(spark, odd_dir, "student_cells")
    changes = read_table(spark, odd_dir, "cell_changes")
    v = mutation_log.upsert_job(spark, cells, changes, f"{root}/upsert")
    assert rows(spark.read.parquet(v), "row_key", "family", "qualifier", "value") == rows(
        mutation_log.upsert_cells(spark, odd_dir), "row_key", "family", "qualifier", "value")
    v = mutation_log.append_job(spark, cells, changes, f"{root}/append")
    appended = {(r.row_key, r.family, r.qualifier): bytes(r.value)
                for r in mutation_log.append_cells(spark, odd_dir).collect()}
    table = {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in spark.read.parquet(v).collect()}
    assert all(table[k] == val for k, val in appended.items())
    v = mutation_log.increment_job(spark, cells, changes, f"{root}/inc", f"{root}/report")
    report = rows(spark.read.parquet(f"{root}/report"), "row_key", "family", "qualifier")
    want = rows(mutation_log.increment_cells(spark, odd_dir).where("status = 'not_a_counter'"),
                "row_key", "family", "qualifier")
    assert report == want
    v = mutation_log.conditional_job(spark, cells, changes, "equal", f"{root}/eq", f"{root}/flags")
    assert rows(spark.read.parquet(f"{root}/flags"), "seq", "applied") == rows(
        mutation_log.put_if_equal(spark, odd_dir), "seq", "applied")


def test_index_jobs_publish_sorted_index(spark, odd_dir):
    root = folder()
    cells = read_table(spark, odd_dir, "student_cells")
    v = student_table.index_build_job(spark, cells, f"{root}/index")
    files = sorted(glob.glob(f"{v.replace('file:', '')}/*.parquet"))
    keys = [(r.index_value, r.row_key) for f in files for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys) and len(keys) == student_table.birthplace_index_build(spark, odd_dir).count()
    v = mutation_log.index_update_job(spark, spark.read.parquet(v), read_table(spark, odd_dir, "cell_changes"),
                                      f"{root}/index")
    assert S.current_version(spark, f"{root}/index") == v
    assert rows(spark.read.parquet(v), "index_value", "row_key") == rows(
        mutation_log.index_update(spark, odd_dir), "index_value", "row_key")


def test_ingest_files_job(spark, odd_dir):
    root = folder()
    os.makedirs(f"{root}/in")
    lines = read_table(spark, odd_dir, "student_lines").orderBy("src_file", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.src_file, []).append(r.line)
    for i, (name, ls) in enumerate(sorted(by_file.items())):
        with open(f"{root}/in/f{i}.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ls) + "\n")
    student_lines.ingest_files_job(spark, f"{root}/in", f"{root}/records", f"{root}/quarantine")
    got = spark.read.parquet(f"{root}/records")
    want = student_lines.delimited_ingest(spark, odd_dir)
    assert got.count() == want.count()
    assert rows(got, "stu_num", "name") == rows(want, "stu_num", "name")
