"""Cell and row filters over the current cells of a table.

Filters are plain ``Column`` predicates, combined with ``&`` for a filter
list whose members must all hold on the same cell.  Every filter runs on
current cells, so a value that was overwritten cannot match.  Tests on the
row key, family and qualifier are pushed below the version pick (and into
the Parquet scan) by Catalyst; tests on the value run after it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.bytes import bytes_literal, decode_utf8
from cellflow.operators.cells import current_cells

COMPARE_OPS = {
    "equal": lambda a, b: a == b,
    "not_equal": lambda a, b: a != b,
    "greater": lambda a, b: a > b,
    "greater_or_equal": lambda a, b: a >= b,
    "less": lambda a, b: a < b,
    "less_or_equal": lambda a, b: a <= b,
}


def contains_ignore_case(c: Column, text: str) -> Column:
    """Substring test after lower-casing both sides (full Unicode)."""
    return F.contains(F.lower(c), F.lit(text.lower()))


def value_text(value: str = "value") -> Column:
    return decode_utf8(value)


# Predicates -----------------------------------------------------------------

def family_matches(text: str) -> Column:
    return contains_ignore_case(F.col("family"), text)


def qualifier_matches(text: str) -> Column:
    return contains_ignore_case(F.col("qualifier"), text)


def value_matches(text: str) -> Column:
    return contains_ignore_case(value_text(), text)


def value_is(raw: bytes) -> Column:
    return F.col("value") == bytes_literal(raw)


def value_compares(op: str, raw: bytes) -> Column:
    """``stored op given`` on unsigned bytes."""
    if op not in COMPARE_OPS:
        raise ValueError(f"unknown comparison {op!r}")
    return COMPARE_OPS[op](F.col("value"), bytes_literal(raw))


# Operators ------------------------------------------------------------------

def filter_cells(cells: DataFrame, *predicates: Column, pre: Column | None = None) -> DataFrame:
    """Current cells meeting every predicate.

    ``pre`` holds coordinate-only tests (row key, family, qualifier); they are
    applied before the newest version is picked.
    """
    src = cells if pre is None else cells.where(pre)
    cur = current_cells(src)
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cur.where(cond)


def value_contains(cells: DataFrame, text: str) -> DataFrame:
    return filter_cells(cells, value_matches(text))


def value_equals(cells: DataFrame, raw: bytes, family: str | None = None,
                 qualifier: str | None = None) -> DataFrame:
    return filter_cells(cells, value_is(raw), pre=_coordinates(family, qualifier))


def value_compare(cells: DataFrame, op: str, raw: bytes, family: str | None = None,
                  qualifier: str | None = None) -> DataFrame:
    return filter_cells(cells, value_compares(op, raw), pre=_coordinates(family, qualifier))


def family_filter(cells: DataFrame, text: str) -> DataFrame:
    return filter_cells(cells, pre=family_matches(text))


def qualifier_filter(cells: DataFrame, text: str) -> DataFrame:
    return filter_cells(cells, pre=qualifier_matches(text))


def filter_all(cells: DataFrame, coordinate_tests: Iterable[Column] = (),
               value_tests: Iterable[Column] = ()) -> DataFrame:
    """All tests must hold on the same cell."""
    pre = F.lit(True)
    for t in coordinate_tests:
        pre = pre & t
    return filter_cells(cells, *value_tests, pre=pre)


def row_filter_by_column(cells: DataFrame, family: str, qualifier: str, test: Column,
                         keep_missing: bool = True) -> DataFrame:
    """Whole rows whose current ``family:qualifier`` passes ``test``.

    With ``keep_missing`` a row lacking the column passes too.  Implemented as
    an anti join against the keys whose current column fails, so only the
    one column is inspected and whole rows are never gathered in one place.
    """
    col_cells = current_cells(
        cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    )
    # Whole rows are kept or dropped, so raw versions are filtered by row key first;
    # the version pick then reuses the join's partitioning by row key.
    if keep_missing:
        failing = col_cells.where(~F.coalesce(test, F.lit(False))).select("row_key")
        return current_cells(cells.join(failing, "row_key", "left_anti"))
    passing = col_cells.where(test).select("row_key")
    return current_cells(cells.join(passing, "row_key", "left_semi"))


def _coordinates(family: str | None, qualifier: str | None) -> Column | None:
    cond = None
    if family is not None:
        cond = F.col("family") == family
    if qualifier is not None:
        q = F.col("qualifier") == qualifier
        cond = q if cond is None else cond & q
    return cond
