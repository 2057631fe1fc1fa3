"""Ordered conditional changes checked against a plain sequential model of the log."""

from collections import namedtuple

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellflow.operators import mutations as MU
from cellflow.plans import mutation_log
from cellflow.plans.mutation_log import applied_table

OPS = ("put", "check_put", "append", "increment")


def _current(cells: pd.DataFrame) -> dict:
    cur = {}
    for r in cells.itertuples(index=False):
        k = (r.row_key, r.family, r.qualifier)
        if k not in cur or r.ts > cur[k][0]:
            cur[k] = (r.ts, bytes(r.value))
    return {k: v for k, (_, v) in cur.items()}


def _valid(ch: pd.DataFrame) -> pd.DataFrame:
    ch = ch.drop_duplicates(subset=["seq"]).sort_values("seq")
    keep = []
    for r in ch.itertuples(index=False):
        if r.op not in OPS or r.row_key is None or r.family is None or r.qualifier is None or r.value is None:
            continue
        if r.op == "increment" and len(r.value) != 8:
            continue
        if r.op == "check_put" and (r.check_family is None or r.check_qualifier is None
                                    or r.check_op not in ("equal", "greater")):
            continue
        keep.append(r)
    return keep


def _run(state: dict, changes) -> dict:
    applied = {}
    for r in changes:
        t = (r.row_key, r.family, r.qualifier)
        v = bytes(r.value)
        ok = False
        if r.op == "put":
            state[t], ok = v, True
        elif r.op == "check_put":
            stored = state.get((r.row_key, r.check_family, r.check_qualifier))
            exp = None if r.check_value is None else bytes(r.check_value)
            if stored is None:
                ok = exp is None
            elif exp is not None:
                ok = stored == exp if r.check_op == "equal" else exp > stored
            if ok:
                state[t] = v
        elif r.op == "append":
            state[t], ok = state.get(t, b"") + v, True
        else:
            s = state.get(t, bytes(8))
            if len(s) == 8:
                n = int.from_bytes(s, "big", signed=True) + int.from_bytes(v, "big", signed=True)
                state[t], ok = n.to_bytes(8, "big", signed=True), True
        applied[int(r.seq)] = ok
    return applied


def _load(path):
    cells = pd.read_parquet(f"{path}/student_cells.parquet")
    ch = pd.read_parquet(f"{path}/cell_changes.parquet")
    ch = ch.astype(object).where(ch.notna(), None)
    return cells, ch


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


@pytest.mark.parametrize("check_op,job", [("equal", mutation_log.put_if_equal),
                                          ("greater", mutation_log.put_if_compare)])
def test_conditional_puts(spark, data, check_op, job):
    cells, ch = _load(data)
    considered = [r for r in _valid(ch) if r.op == "check_put" and r.check_op == check_op]
    want = _run(_current(cells), considered)
    got = {r.seq: r.applied for r in job(spark, data).collect()}
    assert got == want


def test_apply_change_log(spark, data):
    cells, ch = _load(data)
    state = _current(cells)
    _run(state, _valid(ch))
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value)
           for r in mutation_log.apply_change_log(spark, data).collect()}
    assert got == state


# Random logs built by the test: puts, appends and increments on a few cells, with replayed copies.
Change = namedtuple("Change", "seq op row_key family qualifier value check_family check_qualifier check_op check_value")
CELLS_SCHEMA = "row_key string, family string, qualifier string, ts long, value binary"
CHANGES_SCHEMA = ("seq long, op string, row_key string, family string, qualifier string, value binary, "
                  "check_family string, check_qualifier string, check_op string, check_value binary")

TARGET = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["a", "b"]))
OP = st.one_of(
    st.tuples(st.just("put"), st.binary(max_size=9)),
    st.tuples(st.just("append"), st.binary(max_size=4)),
    st.tuples(st.just("increment"), st.integers(min_value=-1000, max_value=1000).map(
        lambda n: n.to_bytes(8, "big", signed=True))),
)
BASE = st.dictionaries(TARGET, st.binary(max_size=9), max_size=4)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(BASE, st.lists(st.tuples(TARGET, OP, st.booleans()), max_size=14))
def test_random_logs_match_sequential_model(spark, base, log):
    cells = [(rk, "f", q, 1, v) for (rk, q), v in base.items()]
    changes = []
    for i, ((rk, q), (op, value), replay) in enumerate(log, start=1):
        row = Change(i, op, rk, "f", q, value, None, None, None, None)
        changes.extend([row, row] if replay else [row])
    state = {(rk, "f", q): v for (rk, q), v in base.items()}
    _run(state, [c for i, c in enumerate(changes) if i == 0 or changes[i - 1].seq != c.seq])
    got_df = applied_table(spark.createDataFrame(cells, CELLS_SCHEMA),
                           spark.createDataFrame([tuple(c) for c in changes], CHANGES_SCHEMA))
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in got_df.collect()}
    assert got == state


def test_write_back_computes_changed_cells_once(spark, tmp_path):
    """Changed cells replace stored ones or are added; stored cells without a full key or version stay as they are."""
    tables = {"cells": [("r", "f", "a", 1, b"old"), ("r", "f", "a", 2, b"newer"), ("r", "f", "a", 2, b"newer"),
                        ("r", "f", "b", 1, b"kept"), ("r", None, "a", 1, b"no family"), ("r", "f", "c", None, b"no version")],
              "changed": [("r", "f", "a", 7, b"written"), ("r", "f", "d", 8, b"")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, CELLS_SCHEMA).write.parquet(str(tmp_path / name))
    table = MU.write_back(*(spark.read.parquet(str(tmp_path / name)) for name in tables))
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    got = [(r.row_key, r.family, r.qualifier, r.ts, r.value and bytes(r.value)) for r in table.collect()]
    assert sorted(got, key=str) == sorted([
        ("r", "f", "a", 7, b"written"), ("r", "f", "b", 1, b"kept"), ("r", None, "a", 1, b"no family"),
        ("r", "f", "c", None, None), ("r", "f", "d", 8, b"")], key=str)


def test_checked_cells_reads_the_log_once(spark, tmp_path):
    """Cells that conditional puts write or check, each once; other changes name none."""
    check = ("f", "b", "equal", None)
    log = [(1, "check_put", "r", "f", "a", b"x", *check), (2, "check_put", "r", "f", "b", b"x", *check),
           (3, "put", "r", "f", "c", b"x", None, None, None, None)]
    spark.createDataFrame(log * 2, CHANGES_SCHEMA).write.parquet(str(tmp_path / "log"))
    checked = MU._checked_cells(spark.read.parquet(str(tmp_path / "log")))
    assert checked._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(map(tuple, checked.collect())) == [("r", "f", "a"), ("r", "f", "b")]
