"""Archives written and read back; payloads made up to look like records."""

import hashlib
import re

from feedframe.llm.warc import END, MAGIC, read_archives, write_archives
from feedframe.session import run_dir


def test_round_trip(spark):
    fake = f"a{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:5>\r\nContent-Length: 3{END}abc{END}{MAGIC}{MAGIC}x"
    pages = [(1, "u", "x" * 1500), (2, None, "x" * 1500), (3, "a\r\nWARC-Type: b", "y" * 999), (4, "u", "y" * 999),
             (5, "u", None), (6, "u", ""), (7, "u", fake), (8, "u", fake * 30), (9, "u", fake * 30), (10, "u", f"é{END}ü{END}"), (11, "u", MAGIC)]
    pages += [(i, "u", f"page {i} " * (i % 50)) for i in range(20, 200)]
    rows = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    path = run_dir(spark, "warc")
    write_archives(rows, path)
    records = [t for r in spark.read.text(path, wholetext=True).collect() for t in r.value.split("WARC-Record-ID: <urn:page:1")[1:]]
    assert records and all(re.match(r"\d*>\r\nWARC-Date: 20\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", t) for t in records)
    assert any("\r\nWARC-Profile: http" in t for t in records)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, same = (html or "").encode(), [p for p, _, h in pages if h == html and len((h or "").encode()) >= 1000]
        first = max(same, default=page)
        assert got[page].payload == (html or "" if first == page else None)
        assert tuple(got[page])[2:] == (len(data), hashlib.sha1(data).hexdigest(), "response" if first == page else "revisit",
                                        None if first == page else first), page


def test_no_pages(spark):
    path = run_dir(spark, "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).collect() == []
