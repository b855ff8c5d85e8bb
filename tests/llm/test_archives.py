"""Legacy archives of both versions become WARC files that tell the same records."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from tabcourier.llm import warc

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up archive for the test."""
    about = f"{version} 0 example\n{FIELDS[version]}\n\n".encode()
    more = "" if version == 1 else "200 - - 0 x.arc "
    out = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {more}{len(about)}\n".encode() + about
    for url, body in records:
        out += f"\n{url} 192.0.2.7 20010203040506 text/html {more}{len(body)}\n".encode() + body + b"\n"
    return out


def page(place: int, payload: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\nX-Place: {place}\r\n\r\n".encode() + payload


def test_round_trip(spark, scratch):
    long, short = b"<p>\r\n\r\n" + b"x" * 2000, b"short"
    first = [("http://a.example/1", page(1, long)), ("http://a.example/two words", page(2, short)), ("http://a.example/3", page(3, b""))]
    second = [("http://b.example/4", page(4, long)), ("http://b.example/5", page(5, short)), ("dns:b.example", b"no http here")]
    with open(f"{scratch}/one.arc", "wb") as file:
        file.write(arc(1, first))
    with gzip.open(f"{scratch}/two.arc.gz", "wb") as file:
        file.write(arc(2, second))
    paths = spark.createDataFrame([(f"{scratch}/one.arc",), (f"{scratch}/two.arc.gz",)], "path string")
    files = warc.convert(paths, f"{scratch}/out", "X-Place")
    rows = {r.place: r for r in warc.with_referred(warc.warc_records(files, "X-Place")).collect()}
    payloads = {1: long, 2: short, 3: b"", 4: long, 5: short, None: b"no http here"}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in rows.items()} == {k: (len(p), hashlib.sha1(p).hexdigest()) for k, p in payloads.items()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("revisit", 4), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("resource", None)}
    headers, block = next(warc.read_warc(f"{scratch}/out/two.warc.gz"))
    assert block == page(4, long)
    assert headers["warc-date"] == "2001-02-03T04:05:06Z" and headers["warc-target-uri"] == "http://b.example/4"
    assert headers["warc-payload-digest"] == "sha1:" + base64.b32encode(hashlib.sha1(long).digest()).decode()


def test_small_archives_reach_many_tasks(spark):
    paths = spark.range(500).selectExpr("concat('file-', id) AS path")
    joined = paths.join(paths.groupBy("path").agg(F.count("*").alias("n")), "path", "left")
    rows = warc._spread(joined).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
