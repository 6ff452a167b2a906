"""Round trips of invented pages through archives, and damaged archives."""

import base64
import gzip
import hashlib
import io

import pytest

from bedflow.llm import warc
from bedflow.llm.warc import BadRecord, members, parse, read_archives, record, write_archives

SCHEMA = "page_id long, url string, html string, first_id int"
HTML = ["<p>one</p>", "<p>one</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "x" * 300_000, "\x00  "]


def test_pages_come_back_as_written(spark):
    rows = [(i, None if i == 3 else f"http://a.example/{i}\n", html, 0) for i, html in enumerate(HTML)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = write_archives(table, archive_bytes=200)
    assert archives.count() > 3
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert sorted(found) == list(range(len(HTML)))
    for i, html in enumerate(HTML):
        data = (html or "").encode()
        first = next(k for k, other in enumerate(HTML) if (other or "") == (html or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (data if first == i else None)


def test_empty_table_and_missing_or_repeated_ids(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(None, "u", "same", 1), (5, "u", "same", 1), (5, "u", "same", 1), (7, "v", "same", 1)]
    found = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "response", None), (5, "response", None), (5, "response", None), (7, "revisit", 5)]


def test_each_record_is_a_gzip_member_and_damage_is_found():
    data = [record("response", i, "http://a.example/", b"payload %d" % i, None, "2024-01-01T00:00:00Z") for i in range(3)]
    assert [parse(m)["payload"] for m in members(io.BytesIO(b"".join(data)))] == [b"payload 0", b"payload 1", b"payload 2"]
    whole = gzip.decompress(data[0])
    for damaged in (whole.replace(b"payload 0", b"payload 9"), whole[:-1], whole.replace(b"Content-Length: ", b"Content-Length: 1")):
        with pytest.raises(BadRecord):
            parse(damaged)
    with pytest.raises(BadRecord):
        list(members(io.BytesIO(data[0][:-5])))


def test_scheme_names_of_spark_are_known():
    system, path = warc._open("s3a://bucket/folder/x.warc.gz?region=eu-west-1")
    assert system.type_name == "s3" and path == "bucket/folder/x.warc.gz"
