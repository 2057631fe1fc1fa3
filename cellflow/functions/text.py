"""Column expressions for line-oriented text.

All helpers return ``Column`` objects built from Spark's native functions,
so they stay inside whole-stage code generation.  Java regular expressions
are used; ``\\z`` anchors at the very end of the input (``$`` would also
match before a final line terminator such as a carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "-->"

# Characters removed by a "trim": every code point up to and including U+0020.
CONTROL_AND_SPACE = "[\\x00-\\x20]"

DIGITS_ONLY = "^[0-9]+\\z"
SIGNED_INTEGER = "^-?[0-9]+\\z"
DECIMAL_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col_of(c), "\\r\\z", "")


def split_literal(c, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on a literal separator, keeping every piece (also trailing empty ones)."""
    return F.split(col_of(c), "\\Q" + sep + "\\E", -1)


def field(parts: Column, n: int) -> Column:
    """1-based element of a split array (null when absent)."""
    return F.get(parts, n - 1)


def empty_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_digits(c) -> Column:
    return col_of(c).rlike(DIGITS_ONLY)


def is_decimal(c) -> Column:
    return col_of(c).rlike(DECIMAL_NUMBER)


def parse_signed_int(c, type_: str = "int") -> Column:
    """An optional minus sign and decimal digits give the number; anything else null."""
    c = col_of(c)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast(type_))


def parse_decimal(c) -> Column:
    """Optional minus, digits, optional fraction -> double; anything else null."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def trim_control(c) -> Column:
    """Trim every character up to U+0020 from both ends (the classic ``String.trim`` rule)."""
    return F.regexp_replace(col_of(c), f"^{CONTROL_AND_SPACE}+|{CONTROL_AND_SPACE}+\\z", "")


def is_blank(c) -> Column:
    return trim_control(c) == ""


def space_tokens(c) -> Column:
    """Split on the single space, dropping trailing empty pieces.

    Leading and inner empty pieces stay, an empty line gives one empty token
    and a line made only of spaces gives none.
    """
    c = col_of(c)
    trimmed = F.regexp_replace(c, " +\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
