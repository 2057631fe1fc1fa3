"""Outcomes of changes against a sequential model, and loads of deliveries that repeat, split and come late."""

import pandas as pd
import pytest

from cellflow.operators.mutations import OPS
from cellflow.plans import deliveries as DL
from cellflow.plans import history
from cellflow.sources.sinks import read_published
from tests.test_ordered_changes import CELLS_SCHEMA, CHANGES_SCHEMA, _current, _load, _run, _valid


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_student_change_history(spark, odd_dir, sf_small, name):
    path = odd_dir if name == "odd" else sf_small
    cells, log = _load(path)
    applied = _run(_current(cells), _valid(log))
    want: dict = {}
    for r in log.drop_duplicates(subset=["seq"]).itertuples(index=False):
        counts = want.setdefault(r.row_key, [0, 0, 0, r.seq, r.seq])
        counts[(0 if applied[r.seq] else 2) if r.seq in applied else 1] += 1
        counts[3], counts[4] = min(counts[3], r.seq), max(counts[4], r.seq)
    got = {r.row_key: list(r)[1:] for r in history.student_change_history(spark, path).collect()}
    assert got == want and pd.DataFrame(want.values())[2].sum() > 0 and len(OPS) == 4


def test_deliveries_in_any_order_and_number(spark, tmp_path):
    """Whole, repeated, split or late: the table ends up the same, and a second run finds nothing new."""
    cells = spark.createDataFrame([("r", "basic_info", "a", t, b"%d" % t) for t in range(8)] * 2
                                  + [("r", "more_info", "b", 1, b"old")], CELLS_SCHEMA)
    none = (None,) * 4
    log = [(s, "put", "r", "basic_info", "a", b"same", *none) for s in (11, 12, 13, 14)]
    log += [(15, "put", "r", "more_info", "b", b"new", *none), (16, "put", "r", "basic_info", "a", None, *none),
            (17, "append", "r", "basic_info", "a", b"x", *none), (18, "put", "r", "basic_info", "a", b"unnamed", *none)]
    changes = spark.createDataFrame(log * 2, CHANGES_SCHEMA)
    tables = []
    for n, batches in enumerate([[{1: [11, 12, 13, 14, 15, 16, 17, 99]}], [{3: [13, 14]}, {4: [15, 13], 5: [12, 12]}, {9: [11], 3: [14]}]]):
        root = str(tmp_path / f"t{n}")
        DL.start_table(spark, cells, root)
        for batch in batches:
            rows = spark.createDataFrame([(d, s) for d, seqs in batch.items() for s in seqs], "delivery_id long, seq long")
            DL.load_deliveries(spark, root, changes, rows)
            assert DL.load_deliveries(spark, root, changes, rows) == 0
        tables.append(sorted((r.qualifier, r.version_no, r.seq, r.ts, bytes(r.value))
                             for r in read_published(spark, root, DL.TABLE).collect()))
    assert tables[0] == tables[1]
    assert [v[2:4] for v in tables[0]] == [(s, None) for s in (14, 13, 12, 11)] + [(None, t) for t in (7, 6, 5, 4, 3, 2)] + [(15, None)]


def test_newest_versions_reads_its_input_once(spark, tmp_path):
    """One scan for all families, with a limit for each; copies count once and a missing family is left out."""
    rows = [("r", f, "a", b"%d" % t, None, t) for f in ("many", "one", "other", None) for t in range(5)] * 2
    rows += [("r", f, "a", b"put", 1, None) for f in ("many", "one")]
    spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, seq long, ts long") \
        .write.parquet(str(tmp_path / "versions"))
    newest = DL.newest_versions(spark.read.parquet(str(tmp_path / "versions")), {"many": 3, "one": 1}, 2)
    assert newest._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = sorted((r.family, r.version_no, r.seq, r.ts, bytes(r.value)) for r in newest.collect())
    assert got == [("many", 1, 1, None, b"put"), ("many", 2, None, 4, b"4"), ("many", 3, None, 3, b"3"),
                   ("one", 1, 1, None, b"put"), ("other", 1, None, 4, b"4"), ("other", 2, None, 3, b"3")]
