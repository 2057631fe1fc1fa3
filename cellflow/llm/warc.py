"""Web archives (WARC 1.1): a writer that stores repeated payloads once, and a Spark data source.

``write_archive`` writes records as text lines that end with the blank lines a
WARC record ends with, so Spark's own writer produces the files on any storage.
``WarcDataSource`` plans partitions from whole files, takes filters on the record
headers before it reads a payload, and skips payloads that aren't asked for.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith)
from pyspark.sql.types import StructType

from cellflow.session import stored

#: Column name: header it holds.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "payload_length": "X-Payload-Length",
    "content_type": "Content-Type"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
PARTITION_BYTES = 64 << 20
_NUMBERED = "urn:record:"


def record_uri(number: Column) -> Column:
    return F.concat(F.lit(f"<{_NUMBERED}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))


def record_number(uri: Column) -> Column:
    """The number inside a record id that ``write_archive`` made; null for others."""
    return F.regexp_extract(uri, f"^<{_NUMBERED}(-?[0-9]+)>$", 1).try_cast("long")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  min_shared_bytes: int = 1000, date: str = "2026-01-01T00:00:00Z", compression: str = "none") -> None:
    """Write a record per page, its payload the text in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``min_shared_bytes``, the one with the
    largest id is a ``response`` with the payload; the others are ``revisit``
    records that refer to it.  All other pages are responses.  White space and
    control characters in a URL are percent-encoded; a null URL gives no header.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    marked = rows.withColumn("digest", F.sha1(F.col("body").cast("binary"))) \
        .withColumn("size", F.octet_length("body"))
    large = marked.where(F.col("size") >= min_shared_bytes).select("id", "digest")
    owners = large.groupBy("digest").agg(F.max("id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only revisits are kept, so this is small unless much repeats, and its size is known before the payloads move.
    revisits = stored(
        large.alias("p").join(owners.alias("o"), F.col("p.digest").eqNullSafe(F.col("o.digest")) & (F.col("id") != F.col("owner")))
        .select(F.col("p.id").alias("revisit"), F.col("p.digest").alias("shared"), "owner").distinct(), "archive-revisits")
    # By payload too: pages that share an id may hold different ones.
    joined = marked.join(revisits, (F.col("id") == F.col("revisit")) & (F.col("digest") == F.col("shared")), "left")
    response = F.col("owner").isNull() | (F.col("size") < min_shared_bytes)
    unsafe = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    lines = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(response, "response").otherwise("revisit")),
        header("WARC-Record-ID", record_uri(F.col("id"))), header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", unsafe), F.lit("")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(response, "").otherwise(F.concat(
            header("WARC-Refers-To", record_uri(F.col("owner"))),
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))),
        header("X-Payload-Length", F.col("size").cast("string")), header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(response, F.col("size")).otherwise(0).cast("string")), F.lit("\r\n"),
        F.when(response, F.col("body")).otherwise(""))
    joined.select(lines.alias("record")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known to the session, with filters handed to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archive(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The records below ``path``.  Without ``payload`` among ``columns``, payloads are skipped unread."""
    register(spark)
    schema = SCHEMA if columns is None else ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("warc").schema(schema).load(path)


class WarcDataSource(DataSource):
    """Reads WARC files, plain or gzipped, from a file or folder on any file system that pyarrow knows."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        unknown = set(schema.names) - {*HEADERS, "payload"}
        if unknown:
            raise ValueError(f"a WARC record has no {', '.join(sorted(unknown))}")
        return WarcReader(self.options["path"], schema.names)


@dataclass
class Files(InputPartition):
    paths: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take tests of header columns; Spark keeps the rest."""
        for f in filters:
            column = getattr(f, "attribute", ("",))[0]
            if column not in HEADERS or not isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                yield f
            elif isinstance(f, IsNotNull):
                self.tests.append((column, "known", None))
            elif isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            else:
                self.tests.append((column, "in", frozenset([f.value] if isinstance(f, EqualTo) else f.value)))

    def partitions(self) -> Sequence[InputPartition]:
        """Whole files, small ones together, so that each partition reads about ``PARTITION_BYTES``."""
        system, root = file_system(self.path)
        info = system.get_file_info(root)
        if info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.type == pafs.FileType.File else system.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((f for f in found if f.type == pafs.FileType.File and f.base_name[0] not in "._" and f.size),
                       key=lambda f: (-f.size, f.path))
        parts: list[Files] = []
        room = 0
        for f in files:
            if parts and f.size <= room:
                parts[-1] = Files((*parts[-1].paths, f.path))
                room -= f.size
            else:
                parts.append(Files((f.path,)))
                room = PARTITION_BYTES - f.size
        return parts or [Files(())]

    def wanted(self, headers: dict[str, str]) -> bool:
        for column, kind, value in self.tests:
            have = headers.get(HEADERS[column].lower())
            if have is None or kind == "in" and have not in value or kind == "starts" and not have.startswith(value):
                return False
        return True

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        types = [pa.binary() if c == "payload" else pa.string() for c in self.columns]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], self.columns)

        for path in partition.paths:
            with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for headers, payload in records(stream, self.wanted, "payload" in self.columns):
                    rows.append(tuple(payload if c == "payload" else headers.get(HEADERS[c].lower()) for c in self.columns))
                    size += 200 + len(payload or b"")
                    if size > 8 << 20:
                        yield batch()
                        rows, size = [], 0
        yield batch()


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a URI or local path."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def records(stream, wanted, with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers (names in lower case) and payload of each wanted record; other payloads are passed over."""
    lines = Lines(stream)
    while (line := lines.line()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers: dict[str, str] = {}
        while (line := lines.line()) is not None and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", "0"))
        if wanted(headers):
            yield headers, lines.take(length) if with_payload else lines.skip(length)
        else:
            lines.skip(length)


class Lines:
    """Lines and exact lengths from one stream, read in blocks."""

    def __init__(self, stream, block: int = 1 << 20):
        self.stream, self.block, self.data, self.at = stream, block, b"", 0

    def fill(self) -> bool:
        more = self.stream.read(self.block)
        self.data, self.at = self.data[self.at:] + more, 0
        return bool(more)

    def line(self) -> bytes | None:
        while (end := self.data.find(b"\n", self.at)) < 0:
            if not self.fill():
                rest, self.data, self.at = self.data[self.at:], b"", 0
                return rest or None
        start, self.at = self.at, end + 1
        return self.data[start:end + 1]

    def take(self, length: int) -> bytes:
        while len(self.data) - self.at < length:
            if not self.fill():
                raise ValueError("the archive ends within a record")
        start, self.at = self.at, self.at + length
        return self.data[start:self.at]

    def skip(self, length: int) -> None:
        while len(self.data) - self.at < length:
            length -= len(self.data) - self.at
            self.at = len(self.data)
            if not self.fill():
                raise ValueError("the archive ends within a record")
        self.at += length
