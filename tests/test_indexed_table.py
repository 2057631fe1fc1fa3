"""The table published with its index: requests after writes, and what they read."""

import re

import pytest

from cellflow.plans import indexed_table as IT
from cellflow.plans import mutation_log
from cellflow.sources.sinks import current_version, publish, publish_folder, read_published
from cellflow.sources.tables import read_table

CELLS = "row_key string, family string, qualifier string, ts long, value binary"


def expected(spark, path):
    """The same answers from the applied table, in plain Python."""
    table = {(r.row_key, r.qualifier): bytes(r.value).decode("utf-8", "replace")
             for r in mutation_log.apply_change_log(spark, path).where(
                 "family = 'basic_info' AND qualifier IN ('birthplace', 'fractional')").collect()}
    out = {}
    for place in {r.place_name for r in read_table(spark, path, "places").collect()}:
        students = [k for (k, q), v in table.items() if q == "birthplace" and v == place]
        texts = [table.get((k, "fractional"), "").strip(" ") for k in students]
        scores = [float(t) for t in texts if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t)]
        if students:
            out[place, "MAX"] = max(scores, default=None)
            out[place, "MIN"] = min(scores, default=None)
            out[place, "AVG"] = sum(scores) / len(scores) if scores else None
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_scores_after_writes(spark, odd_dir, sf_small, name):
    path = odd_dir if name == "odd" else sf_small
    got = {(r.place, r.type): r.fractional for r in IT.scores_after_writes(spark, path).collect()}
    assert len(got) > 20 and got == pytest.approx(expected(spark, path), abs=1e-4)


def test_small_requests_read_single_students(spark, tmp_path):
    """A student who moved is found under the new place only, and the scan gets the listed keys as a filter."""
    rows = [(f"s{i}", "basic_info", "birthplace", 1, b"Old Mill" if i else b"Weir") for i in range(50)]
    rows += [(f"s{i}", "basic_info", "fractional", 1, str(-i - 1).encode()) for i in range(50)]
    root = str(tmp_path / "t")
    IT.publish_indexed(spark, spark.createDataFrame(rows, CELLS), root)
    moved = [(k, f, q, t, b"Weir" if (k, q) == ("s7", "birthplace") else v) for k, f, q, t, v in rows]
    IT.publish_indexed(spark, spark.createDataFrame(moved, CELLS), root)
    answers = IT.score_requests(spark, root, ["Weir", "Nowhere"])
    assert {tuple(r) for r in answers.collect()} == {("Weir", "MAX", -1.0), ("Weir", "MIN", -8.0), ("Weir", "AVG", -4.5)}
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert "In(row_key, [s0,s7])" in plan and "In(index_value, [" in plan


def test_versions_are_numbered(spark, tmp_path):
    """A later version counts whatever the clock says, and of two writers at once one fails."""
    root = str(tmp_path / "t")
    for n in range(12):
        publish(spark, spark.range(n, n + 1), root)
    assert [r.id for r in read_published(spark, root).collect()] == [11]
    before = current_version(spark, root)

    def overtaken(version):
        publish(spark, spark.range(90, 91), root)
        spark.range(1).write.parquet(version)
    with pytest.raises(RuntimeError):
        publish_folder(spark, root, overtaken)
    assert current_version(spark, root) != before and [r.id for r in read_published(spark, root).collect()] == [90]
