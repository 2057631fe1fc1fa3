"""Defining and maintaining cell tables stored as Parquet partitioned by family.

A table is a folder (or a catalog table) with one ``family=<name>``
sub-folder per family, so reads of one family prune the others and a
family can be added or rewritten without touching the rest.  Table
settings (families, per-family version limits) are kept as catalog table
properties or, for folder tables, in a small ``_table.json`` beside the data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.cells import CELL_COLUMNS, distinct_cells

SETTINGS_FILE = "_table.json"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(spark: SparkSession, name: str, families: Sequence[str], cells: DataFrame,
                  max_versions: Mapping[str, int] | None = None) -> DataFrame:
    """Drop the catalog table ``name`` with its data, then create it from ``cells``.

    The new table holds each distinct cell version once, partitioned by
    family.  Families and version limits are stored as table properties.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    data = distinct_cells(cells)
    data.repartition("family", "row_key").write.format("parquet").partitionBy("family").saveAsTable(name)
    props = {"cellflow.families": ",".join(families)}
    for fam, n in (max_versions or {}).items():
        props[f"cellflow.max_versions.{fam}"] = str(n)
    assignments = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({assignments})")
    return spark.table(name).select(*CELL_COLUMNS)


def table_settings(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows if r["key"].startswith("cellflow.")}


def write_table(cells: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a folder table: each distinct version once, one sub-folder per family."""
    w = distinct_cells(cells).repartition("family", "row_key").write.mode("errorifexists").partitionBy("family")
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def save_settings(spark: SparkSession, path: str, families: Sequence[str],
                  max_versions: Mapping[str, int]) -> None:
    """Store the table's families and per-family version limits beside its data."""
    doc = json.dumps({"families": list(families), "max_versions": dict(max_versions)})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{path.rstrip('/')}/{SETTINGS_FILE}")


def load_settings(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path.rstrip('/')}/{SETTINGS_FILE}").first()["value"])


def add_family(table_path: str, family: str, cells: DataFrame) -> None:
    """Append the cells of a new family as its own partition; existing families are not rewritten."""
    new = cells.where(F.col("family") == family).select(*CELL_COLUMNS)
    new.repartition("row_key").write.mode("append").partitionBy("family").parquet(table_path)


def recompress_family(spark: SparkSession, table_path: str, family: str, codec: str, staging: str) -> None:
    """Rewrite one family's partition with ``codec``; other families keep their files.

    The family is first copied to ``staging`` (a new folder; a table is never
    overwritten while it is being read), then written back with dynamic
    partition overwrite, which replaces only that family's folder.
    """
    part = spark.read.parquet(table_path).where(F.col("family") == family).select(*CELL_COLUMNS)
    part.write.mode("errorifexists").partitionBy("family").option("compression", codec).parquet(staging)
    staged = spark.read.parquet(staging).select(*CELL_COLUMNS)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("family") \
        .option("compression", codec).parquet(table_path)
