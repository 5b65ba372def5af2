"""Archived pages: which record keeps the payload, digests, and exact records."""

import base64
import gzip
import hashlib
import uuid

from aeromov.llm import web_archive
from aeromov.session import shared_dir

PAGES = [(1, "http://a/", "same"), (3, "http://b/", "same"), (2, None, "same"), (4, "http://c/\r\nx: y", "é\r\n\r\n"),
         (5, "http://d/", None), (6, "http://e/", ""), (None, "http://f/", "same"), (7, "http://g/", "g" * 300_000)]


def archive(spark, rows, **options):
    folder = f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, address string")
    web_archive.write_archive(pages, folder, **options)
    return folder


def expected(rows):
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), page or -1)
    for page, _, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = last[html or ""]
        yield (page, len(data), digest, *(("response", None) if page == first else ("revisit", first)))


def test_largest_page_id_is_the_response(spark):
    got = web_archive.read_captures(spark, archive(spark, PAGES)).drop("url")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(PAGES), key=repr)


def test_repeated_rows_have_one_response_and_small_payloads_no_revisit(spark):
    kinds = [r.record_type for r in web_archive.read_captures(spark, archive(spark, PAGES[:1] * 3)).collect()]
    assert sorted(kinds) == ["response", "revisit", "revisit"]
    kinds = {r.record_type for r in web_archive.read_captures(spark, archive(spark, PAGES[:3], revisit_bytes=5)).collect()}
    assert kinds == {"response"}
    assert web_archive.read_captures(spark, archive(spark, [])).count() == 0


def test_exported_files_hold_whole_records(spark):
    folder = archive(spark, PAGES)
    web_archive.export_warc(spark, folder, f"{folder}/warc")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/warc")
    payloads = []
    for row in files.collect():
        data = gzip.decompress(row.content)
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            if fields[b"WARC-Type"] == b"response":
                payloads.append(rest[:size].partition(b"\r\n\r\n")[2])
            assert rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    assert sorted(payloads) == sorted({(html or "").encode() for _, _, html in PAGES})
