"""Positional parsing of delimited text lines.

Files carry no header and no quoting; fields are split on a literal
separator (``-->``).  Parsing is a projection of native column expressions,
so it runs inside the scan's generated code.  Lines that do not fit the
layout are not dropped silently: every parser has a ``*_rejects`` partner
returning them with a reason, for a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.text import (
    DECIMAL_NUMBER, empty_to_null, field, is_blank, is_digits, parse_signed_int, split_literal,
    strip_one_cr,
)

STUDENT_FIELDS = ["name", "stuNum", "gender", "discipline", "grade", "_class", "birthplace"]

# Exact decimal used to add readings: sums do not depend on order or partitioning.
READING_DECIMAL = "decimal(38,18)"


def text_scan(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Lines of a file, folder or glob as ``(file, value)``.

    ``folders`` names the levels of a tree with ``name=value`` folders; each becomes a text column.
    """
    schema = ", ".join(f"`{name}` string" for name in ("value", *folders))
    return spark.read.schema(schema).text(path).select(F.col("_metadata.file_path").alias("file"), "value", *folders)


# --- year-->reading -------------------------------------------------------------

def reading_parts(line: str | Column = "line") -> dict[str, Column]:
    parts = split_literal(line)
    y, r = field(parts, 1), field(parts, 2)
    valid = (F.size(parts) == 2) & is_digits(y) & r.rlike(DECIMAL_NUMBER)
    return {"parts": parts, "year_text": y, "reading_text": r, "valid": valid}


def parse_readings(df: DataFrame, line: str = "line", keep=("src_file", "line_no")) -> DataFrame:
    """Valid ``year-->reading`` lines: year (int), year_text, reading (double).

    For exact sums, ``reading_dec`` holds readings below a thousand million as
    decimals; the others, too large to sum that way, are in ``reading_rest`` as doubles.
    """
    p = reading_parts(line)
    exact = p["reading_text"].try_cast(READING_DECIMAL)
    fits = F.coalesce(F.abs(exact) < 1_000_000_000, F.lit(False))
    return df.where(p["valid"]).select(
        *keep,
        p["year_text"].try_cast("int").alias("year"),
        p["year_text"].alias("year_text"),
        p["reading_text"].cast("double").alias("reading"),
        F.when(fits, exact).alias("reading_dec"),
        F.when(~fits, p["reading_text"].cast("double")).alias("reading_rest"),
    )


def reading_rejects(df: DataFrame, line: str = "line", keep=("src_file", "line_no")) -> DataFrame:
    """Lines that are not a valid ``year-->reading`` pair, with a reason."""
    p = reading_parts(line)
    reason = (
        F.when(is_blank(line), "blank")
        .when(F.size(p["parts"]) != 2, "field_count")
        .when(~is_digits(p["year_text"]), "bad_year")
        .otherwise("bad_reading")
    )
    return df.where(~p["valid"]).select(*keep, F.col(line), reason.alias("reason"))


def key_by_year(df: DataFrame, line: str = "line", keep=("src_file", "line_no")) -> DataFrame:
    """Lines with two fields and a digits-only first field -> (year, reading text unchanged)."""
    p = reading_parts(line)
    return df.where((F.size(p["parts"]) == 2) & is_digits(p["year_text"])).select(
        *keep, p["year_text"].try_cast("int").alias("year"), p["reading_text"].alias("reading")
    )


# --- name-->stuNum-->gender-->discipline-->grade-->_class-->birthplace ----------

def student_parts(line: str | Column = "line") -> dict[str, Column]:
    text = strip_one_cr(line)
    parts = split_literal(text)
    valid = (F.size(parts) == len(STUDENT_FIELDS)) & (field(parts, 2) != "")
    return {"text": text, "parts": parts, "valid": valid}


def parse_students(df: DataFrame, line: str = "line", keep=("src_file", "line_no"),
                   raw: bool = False) -> DataFrame:
    """Valid student lines as records with one column per field.

    With ``raw`` the seven fields are returned as text named as the layout
    names them (empty fields stay empty strings); otherwise the typed record
    layout is returned: text fields with empty -> null, grade and class_no
    as integers (null unless optional minus and digits).
    """
    p = student_parts(line)
    parts = p["parts"]
    src = df.where(p["valid"])
    if raw:
        return src.select(*keep, *[field(parts, i + 1).alias(n) for i, n in enumerate(STUDENT_FIELDS)])
    return src.select(
        *keep,
        empty_to_null(field(parts, 1)).alias("name"),
        empty_to_null(field(parts, 2)).alias("stu_num"),
        empty_to_null(field(parts, 3)).alias("gender"),
        empty_to_null(field(parts, 4)).alias("discipline"),
        parse_signed_int(field(parts, 5)).alias("grade"),
        parse_signed_int(field(parts, 6)).alias("class_no"),
        empty_to_null(field(parts, 7)).alias("birthplace"),
    )


def student_rejects(df: DataFrame, line: str = "line", keep=("src_file", "line_no")) -> DataFrame:
    """Student lines a load must reject: ``blank``, ``field_count`` or ``empty_key``."""
    p = student_parts(line)
    reason = (
        F.when(is_blank(p["text"]), "blank")
        .when(F.size(p["parts"]) != len(STUDENT_FIELDS), "field_count")
        .when(field(p["parts"], 2) == "", "empty_key")
    )
    return df.select(*keep, F.col(line), reason.alias("reason")).where(F.col("reason").isNotNull())
