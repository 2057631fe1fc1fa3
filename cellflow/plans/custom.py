"""Jobs that plug caller-supplied Python functions into the custom operators.

Each job has a native counterpart elsewhere in the library, which the tests
use to check it: the key extractor matches the parsed student number, the
word splitter matches ``word_count`` and the yearly aggregate matches
``combine_by_key`` and ``yearly_max_reading``.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cellflow.functions.shipping import ship_by_value
from cellflow.operators import custom as CU
from cellflow.sources.tables import read_table

ship_by_value(__name__)

TRIM_CHARS = "".join(chr(i) for i in range(0x21))
TRAILING_MARKS = ",.!:”;)"
LEADING_MARKS = "“("
READING = re.compile(r"-?[0-9]+(\.[0-9]+)?")
YEAR = re.compile(r"[0-9]+")


def student_number(row: dict):
    """Key extractor: the second ``-->`` field of a valid student line, else None."""
    line = row["line"]
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split("-->")
    return parts[1] if len(parts) == 7 and parts[1] != "" else None


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student lines keyed by a caller-supplied key extractor (null for lines a load rejects)."""
    lines = read_table(spark, data_dir, "student_lines")
    return CU.custom_map(lines, lambda r: (r["src_file"], r["line_no"], student_number(r)),
                         "src_file string, line_no bigint, stu_num string")


def note_words(row: dict):
    """Split a note line into normalised words: trim, lower-case, strip one edge mark each side."""
    for piece in row["line"].split(" "):
        w = piece.strip(TRIM_CHARS).lower()
        if not w:
            continue
        if w[-1] in TRAILING_MARKS:
            w = w[:-1]
        if w and w[0] in LEADING_MARKS:
            w = w[1:]
        yield (row["doc"], row["line_no"], w)


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note lines turned into zero or more words each by a caller-supplied function."""
    notes = read_table(spark, data_dir, "prose_lines")
    return CU.custom_flat_map(notes, note_words, "doc string, line_no bigint, word string")


def _reading(row: dict):
    parts = row["line"].split("-->")
    if len(parts) == 2 and YEAR.fullmatch(parts[0]) and READING.fullmatch(parts[1]):
        return int(parts[0]), Decimal(parts[1])
    return None


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly reading totals, counts, means and maxima with caller create/add/merge/finish functions."""
    lines = read_table(spark, data_dir, "reading_lines")
    keyed = CU.custom_key_by(lines, lambda r: (_reading(r) or (None,))[0], "int", alias="year")
    valid = keyed.where("year IS NOT NULL")

    def add(state, row):
        value = _reading(row)[1]
        total, n, top = state
        return total + value, n + 1, value if top is None or value > top else top

    def merge(a, b):
        top = a[2] if b[2] is None or (a[2] is not None and a[2] >= b[2]) else b[2]
        return a[0] + b[0], a[1] + b[1], top

    def finish(state):
        total, n, top = state
        return float(total), n, float(total) / n, float(top)

    return CU.custom_aggregate(valid, ["year"], lambda: (Decimal(0), 0, None), add, merge, finish,
                               "year int, total double, n bigint, mean double, max_reading double")
