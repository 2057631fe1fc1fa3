"""Physical plans: key tests reach the Parquet scan and native jobs never call Python."""

import pytest

from cellflow.operators import aggregates as AG
from cellflow.operators import index as IX
from cellflow.operators import mutations as MU
from cellflow.operators import text as TX
from cellflow.plans import loans, mutation_log, notes, readings, student_lines, student_table, table_admin
from cellflow.sources import lines as LN
from cellflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_key_filter_pushed_to_scan(spark, sf_small):
    p = plan(student_table.get_row(spark, sf_small))
    assert "PushedFilters: [IsNotNull(row_key), EqualTo(row_key,stu-000000000)]" in p


def test_range_scan_pushed(spark, sf_small):
    p = plan(student_table.range_scan(spark, sf_small))
    assert "GreaterThanOrEqual(row_key,a)" in p and "LessThan(row_key,b)" in p


def test_family_filter_reads_only_needed_columns(spark, sf_small):
    p = plan(student_table.key_only_scan(spark, sf_small))
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string>" in p


# Jobs that write their result and return what they wrote, with what they compute before writing it.
# The ordered fold of conditional changes runs Python by design and is not among the computations.
WRITING_JOBS = {
    mutation_log: ["upsert_cells", "append_cells", "increment_cells", "put_if_equal", "put_if_compare",
                   "apply_change_log", "index_update", "change_log_validation"],
    student_table: ["birthplace_index_build"],
    student_lines: ["delimited_ingest", "student_text_load", "student_batched_load", "student_sorted_bulk_load",
                    "loaded_birthplace_index"],
    readings: ["sort_by_key", "sort_by_key_desc", "yearly_max_reading", "keyed_text_sink"],
    notes: ["word_count", "text_sink"],
    table_admin: ["retain_versions"],
}
WRITTEN = {
    "rejected changes": ("cell_changes", MU.rejected_changes),
    "upsert": ("student_cells", lambda cells, changes: MU.upsert(cells, changes)),
    "append": ("student_cells", lambda cells, changes: MU.append(cells, changes)),
    "increment": ("student_cells", lambda cells, changes: MU.increment(cells, changes)),
    "index": ("student_cells", lambda cells, changes: student_table.birthplace_index(cells)),
    "index update": ("student_cells", lambda cells, changes: IX.index_update(
        student_table.birthplace_index(cells), MU.valid_changes(changes, ["put"]), *student_table.BIRTHPLACE)),
    "records": ("student_lines", LN.parse_students),
    "loaded cells": ("student_lines", student_lines.loaded_text_cells),
    "rejected lines": ("student_lines", LN.student_rejects),
    "yearly maximum": ("reading_lines", lambda lines: AG.max_by_key(
        LN.parse_readings(lines), "year", "reading", alias="max_reading")),
    "word count": ("prose_lines", lambda lines: TX.word_count(lines, "line")),
}


def _native_jobs():
    out = []
    for mod in (student_table, loans, readings, student_lines, mutation_log, notes):
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_CTE"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn) and name not in WRITING_JOBS.get(mod, []):
                    out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", _native_jobs())
def test_native_jobs_stay_in_the_jvm(spark, sf_small, job):
    p = plan(job(spark, sf_small))
    assert "Python" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", WRITTEN)
def test_written_results_are_computed_in_the_jvm(spark, sf_small, name):
    table, compute = WRITTEN[name]
    tables = [read_table(spark, sf_small, table)]
    if table == "student_cells":
        tables.append(read_table(spark, sf_small, "cell_changes"))
    p = plan(compute(*tables))
    assert "Python" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("job", [pytest.param(getattr(mod, name), id=name)
                                 for mod, names in WRITING_JOBS.items() for name in names])
def test_writing_jobs_return_what_they_wrote(spark, odd_dir, job):
    files = job(spark, odd_dir).inputFiles()
    assert any("/cellflow-" in f.split(odd_dir)[-1] for f in files)


@pytest.mark.parametrize("job,step", [(readings.sort_by_key, 1), (readings.sort_by_key_desc, -1)])
def test_sorted_files_follow_the_order(spark, sf_small, job, step):
    files = sorted(job(spark, sf_small).inputFiles())
    rows = [r for f in files for r in spark.read.parquet(f).collect()]
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.year * step for r in rows] == sorted(r.year * step for r in rows)
