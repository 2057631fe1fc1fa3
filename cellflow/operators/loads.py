"""Loading delimited records into a cell table.

Each valid line puts one cell per non-empty mapped field.  When several
lines give the same cell, the line latest in ``(src_file, line_no)`` order
wins: a grouped ``max_by`` on that order, which combines on the map side,
so re-sent students do not need a sort of their history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.sources.lines import STUDENT_FIELDS

DEFAULT_STUDENT_MAP = {name: ("basic_info", name) for name in STUDENT_FIELDS}


def fields_to_cells(records: DataFrame, key: str, column_map: Mapping[str, tuple[str, str]],
                    order: Sequence[str]) -> DataFrame:
    """One cell per non-empty mapped field, the latest line in ``order`` winning per cell.

    Returns ``row_key, family, qualifier, value`` with the value as text.
    """
    parts = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(name).alias("value"))
        for name, (fam, qual) in column_map.items()
    ]
    exploded = records.select(
        F.col(key).alias("row_key"), F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.explode(F.array(*parts)).alias("c"),
    ).where(F.col("c.value").isNotNull() & (F.col("c.value") != ""))
    return (
        exploded.groupBy("row_key", F.col("c.family").alias("family"), F.col("c.qualifier").alias("qualifier"))
        .agg(F.max_by(F.col("c.value"), F.col("_ord")).alias("value"))
    )


def as_cells(text_cells: DataFrame, version: int) -> DataFrame:
    """Text cells stamped with a load version and stored as UTF-8 bytes."""
    return text_cells.select("row_key", "family", "qualifier", F.lit(version).cast("long").alias("ts"),
                             F.encode("value", "UTF-8").alias("value"))
