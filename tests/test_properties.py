"""Property tests: records survive the trip through cells, and reads agree with a plain model."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellflow.functions.bytes import encode_utf8, long_to_bytes
from cellflow.operators import cells as C

TEXT = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + " åé\t", max_size=8))
LONGS = st.one_of(st.none(), st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1))
RECORD = st.tuples(st.text(alphabet=string.ascii_lowercase + string.digits, min_size=1, max_size=6), TEXT, LONGS)

COLUMNS = {"name": ("basic_info", "name"), "age": ("basic_info", "age")}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, max_size=12, unique_by=lambda r: r[0]))
def test_records_cells_records_identity(spark, records):
    df = spark.createDataFrame(records, "key string, name string, age long")
    cells = C.records_to_cells(df, "key", COLUMNS, ts=1, encoder={"name": encode_utf8, "age": long_to_bytes})
    back = C.cells_to_records(cells, {"name": ("basic_info", "name")}, {"age": ("basic_info", "age")})
    got = {r.row_key: (r.name, r.age) for r in back.collect()}
    want = {k: (n, a) for k, n, a in records if n is not None or a is not None}
    assert got == want


VERSIONS = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["a", "b"]),
                              st.integers(min_value=0, max_value=5), st.binary(max_size=3)), max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VERSIONS)
def test_current_cells_and_family_map(spark, versions):
    # Keep one value per (row, qualifier, ts): equal coordinates and ts are copies of one version.
    seen = {}
    for rk, q, ts, v in versions:
        seen.setdefault((rk, q, ts), v)
    rows = [(rk, "f", q, ts, v) for (rk, q, ts), v in seen.items()]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value binary")
    newest = {}
    for rk, _, q, ts, v in rows:
        if (rk, q) not in newest or ts > newest[(rk, q)][0]:
            newest[(rk, q)] = (ts, v)
    got = {(r.row_key, r.qualifier): (r.ts, bytes(r.value)) for r in C.current_cells(df).collect()}
    assert got == newest
    maps = {r.row_key: {k: bytes(v) for k, v in r.cells.items()} for r in C.family_as_map(df, "f").collect()}
    want = {}
    for (rk, q), (_, v) in newest.items():
        want.setdefault(rk, {})[q] = v
    assert maps == want
