"""Column expressions that encode and decode cell values.

Cell values are raw bytes.  Text is UTF-8; 64-bit integers are stored as
8 signed big-endian bytes.  Comparisons on ``BinaryType`` columns in Spark
are unsigned and lexicographic, with a proper prefix sorting first, which
is the order a sorted key-value store uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellflow.functions.text import col_of, SIGNED_INTEGER


def decode_utf8(c) -> Column:
    """Bytes -> text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def encode_utf8(c) -> Column:
    """Text -> UTF-8 bytes."""
    return F.encode(col_of(c), "UTF-8")


def long_to_bytes(c) -> Column:
    """64-bit integer -> 8 signed big-endian bytes."""
    return F.unhex(F.lpad(F.hex(col_of(c).cast("long")), 16, "0"))


def bytes_to_long(c) -> Column:
    """8 signed big-endian bytes -> 64-bit integer; other lengths give null."""
    c = col_of(c)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def is_long_bytes(c) -> Column:
    return F.octet_length(col_of(c)) == 8


def flexible_long(c) -> Column:
    """8 bytes read as a big-endian long, or text made of an optional minus and digits."""
    c = col_of(c)
    text = c.cast("string")
    return (
        F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))
        .when(text.rlike(SIGNED_INTEGER), text.try_cast("long"))
    )


def bytes_literal(value: bytes) -> Column:
    return F.lit(bytearray(value))
