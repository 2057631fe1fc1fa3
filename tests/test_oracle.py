"""Every job that has a DuckDB statement beside it must return the same rows."""

import pytest

from cellflow.plans import (
    circulation, deliveries, history, loans, mutation_log, notes, readings, student_lines, student_table, table_admin, upkeep,
)
from tests.oracle import assert_same, duck

MODULES = [circulation, deliveries, history, student_table, loans, readings, student_lines, mutation_log, notes, table_admin,
           upkeep]


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_CTE"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.split('.')[-1]}.{fn.__name__}"))
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request, odd_dir, sf_small):
    path = odd_dir if request.param == "odd" else sf_small
    return path, duck(path)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_duckdb(spark, data, fn, sql):
    path, con = data
    assert_same(fn(spark, path), con, sql)
