"""Archives are read back as written, with filters and columns left to the reader."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from cellflow.llm.warc import read_archive, record_number, write_archive

SCHEMA = "page_id long, url string, html string, size int"


@pytest.fixture
def pages():
    # Pages made up for the test; one imitates the start of a record.
    trap = "x" * 1200 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    return [(1, "http://a.example/", "é" * 600, 0), (2, "http://b.example/x y\n", "é" * 600, 0), (3, None, "short", 0),
            (4, "http://c.example/", "short", 0), (5, "u", None, 0), (6, "u", "", 0), (7, "u", trap, 0), (8, "u", trap, 0),
            (9, "u", "z" * 3_000_000, 0), (10, "u", "\n\r\n\x00𝄞", 0)]


def test_round_trip(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3), path)
    got = {r.id: r for r in read_archive(spark, path).withColumn("id", record_number(F.col("record_id")))
           .withColumn("other", record_number(F.col("refers_to"))).collect()}
    assert got.keys() == {p[0] for p in pages}
    for number, url, html, _ in pages:
        body, row = (html or "").encode(), got[number]
        assert row.payload_digest == "sha1:" + hashlib.sha1(body).hexdigest() and int(row.payload_length) == len(body)
        if number in (1, 7):
            assert (row.record_type, row.other, row.payload) == ("revisit", number + 1, b"")
        else:
            assert (row.record_type, row.other, bytes(row.payload)) == ("response", None, body)
        assert row.target_uri == (url and url.replace(" ", "%20").replace("\n", "%20"))


def test_filters_and_columns_reach_the_reader(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, SCHEMA).coalesce(1), path, compression="gzip")
    revisits = read_archive(spark, path, ["record_type", "record_id"]).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()
    assert read_archive(spark, path).where("target_uri like 'http://c%'").select("payload").collect()[0][0] == b"short"


def test_several_gzip_members_and_broken_files(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "many.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record))
    assert read_archive(spark, str(tmp_path / "many.warc.gz")).where("record_type = 'warcinfo'").count() == 2
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(Exception, match="ends within a record"):
        read_archive(spark, str(tmp_path / "cut.warc")).collect()
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(9, "u", "a" * 1500, 0), (5, "u", "a" * 1500, 0), (5, "u", "b" * 1500, 0)]
    write_archive(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "a"))
    got = read_archive(spark, str(tmp_path / "a")).select("record_type", "payload").collect()
    assert sorted((r.record_type, bytes(r.payload)[:1]) for r in got) == [("response", b"a"), ("response", b"b"), ("revisit", b"")]
