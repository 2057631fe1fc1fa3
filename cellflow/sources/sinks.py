"""Writers: text lines, key-TAB-value files, sorted and published tables.

Publishing writes a complete new version folder first and then adds a
marker naming it, so readers see either the old or the new table and never
a half-written one.  Writers never replace an existing folder: they fail if
the target exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.ordering import sorted_range

VERSIONS = "_versions"


def text_sink(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """One text line per row (fails if ``path`` exists unless another ``mode`` is given)."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def pair_lines(key: str, value: str) -> Column:
    """``(key,value)`` text, the classic pair rendering."""
    return F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(value).cast("string"))


def keyed_text_sink(df: DataFrame, path: str, key: str, value: str, num_files: int | None = None) -> None:
    """``key TAB value`` lines, range partitioned on the key and sorted within each file."""
    ranged = sorted_range(df, [key], num_files)
    ranged.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("v")) \
        .write.mode("errorifexists").text(path)


def write_sorted(df: DataFrame, path: str, order: Sequence[str], num_files: int | None = None,
                 partition_by: Sequence[str] = (), compression: str | None = None,
                 max_records_per_file: int | None = None, bloom: Sequence[str] = ()) -> None:
    """Parquet files globally sorted on ``order``: files cover disjoint, increasing key ranges.

    Columns in ``bloom`` get Bloom filters, which let a scan for single values skip the other row groups.
    """
    w = sorted_range(df, order, num_files).write.mode("errorifexists")
    for column in bloom:
        w = w.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if compression:
        w = w.option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def publish(spark: SparkSession, df: DataFrame, table_root: str, order: Sequence[str] = (),
            partition_by: Sequence[str] = (), compression: str | None = None,
            num_files: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and switch to it in one step."""
    return publish_folder(spark, table_root, lambda version: write_part(
        df, version, order, partition_by, compression, num_files))


def write_part(df: DataFrame, path: str, order: Sequence[str] = (), partition_by: Sequence[str] = (),
               compression: str | None = None, num_files: int | None = None, bloom: Sequence[str] = ()) -> None:
    """One table of a version: sorted on ``order`` if given."""
    if order:
        write_sorted(df, path, order, num_files, partition_by, compression, bloom=bloom)
        return
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def publish_folder(spark: SparkSession, table_root: str, write: Callable[[str], None]) -> str:
    """Let ``write(folder)`` fill a new version folder, then switch readers to it in one step.

    Whatever it writes there, several tables included, becomes visible together.
    A marker naming the folder is written under a temporary name and renamed into
    ``_versions/``.  Versions are numbered, and a writer claims its number first: if
    two publish at once, one of them fails and the other's version stands.  A
    failed run leaves the old version.
    """
    root = table_root.rstrip("/")
    before = _last_number(spark, root)
    version = f"{root}/v-{uuid.uuid4().hex}"
    write(version)
    fs, _, jvm = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(f"{root}/{VERSIONS}"))
    number = f"{before + 1:015d}"
    if _last_number(spark, root) != before or not fs.createNewFile(Path(f"{root}/{VERSIONS}/.claim-{number}")):
        raise RuntimeError(f"another writer published {root} in the meantime; {version} is not used")
    tmp = Path(f"{root}/.marker-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, Path(f"{root}/{VERSIONS}/{number}")):
        raise OSError(f"could not publish {version}")
    return version


def _markers(spark: SparkSession, root: str) -> list[str]:
    fs, _, jvm = _fs(spark, root)
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/{VERSIONS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _last_number(spark: SparkSession, root: str) -> int:
    """The largest version number taken so far; one that was claimed by a failed run is never used again."""
    return max((int(name.removeprefix(".claim-")) for name in _markers(spark, root)), default=0)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The version folder named by the newest marker, or None before the first publish."""
    root = table_root.rstrip("/")
    names = [n for n in _markers(spark, root) if not n.startswith(".")]
    if not names:
        return None
    fs, _, jvm = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{VERSIONS}/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def read_published(spark: SparkSession, table_root: str, part: str = "") -> DataFrame:
    """The newest published version, or one ``part`` of it where several tables were published together."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(f"{version}/{part}" if part else version)
