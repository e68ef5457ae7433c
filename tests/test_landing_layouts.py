"""Landing CSV files read by header layout with Spark's CSV scan, against the in-JVM text parser.

The names, messages and ids below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from recordlake.sources.landing import parse_csv_content, read_csv, read_csv_by_layout

COLUMNS = ["complaint_id", "customer_name", "consumer_message", "zip_code", "company"]

FILES = {
    "a.csv": 'complaint_id,customer_name,consumer_message,zip_code\n1,Ann Example,"two\nlines, and ""quotes""",02134\n2,,plain,\n',
    "b.csv": 'Consumer Message,ZIP code,Complaint ID,Company\r\n"  padded  ",770XX,3,Acme\r\nx,,4,\r\n',
    "c.csv": "Complaint ID,Customer Name\n",
    "skip.csv.tmp": "complaint_id\n9\n",
}


def _write(folder: str) -> None:
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_layout_scan_matches_text_parser(spark, scratch):
    _write(scratch)
    by_layout = read_csv_by_layout(spark, scratch, COLUMNS)
    got = sorted(tuple(r[c] for c in ["file_name", *COLUMNS]) for r in by_layout.collect())
    texts = [(n, t) for n, t in FILES.items() if n.endswith(".csv")]
    files = spark.createDataFrame(texts, "file_name string, content string")
    parsed = parse_csv_content(files, COLUMNS, keep=["file_name"]).collect()
    want = sorted(tuple(r[c] for c in ["file_name", *COLUMNS]) for r in parsed)
    assert got == want
    assert ("a.csv", "1", "Ann Example", 'two\nlines, and "quotes"', "02134", None) in got
    assert ("b.csv", "3", None, "  padded  ", "770XX", "Acme") in got


def test_layout_scan_of_empty_folder(spark, scratch):
    assert read_csv_by_layout(spark, scratch, COLUMNS) is None


def test_both_readers_agree_on_stray_quotes_and_colliding_headers(spark, scratch):
    with open(os.path.join(scratch, "q.csv"), "w", encoding="utf-8") as fh:
        fh.write('complaint_id,consumer_message,company\n1,5" pipe,Acme\n')
    got = {tuple(r) for read in (read_csv, read_csv_by_layout) for r in read(spark, scratch, COLUMNS[::2]).drop("landed_at").collect()}
    assert got == {("q.csv", "1", '5" pipe', "Acme")}
    with open(os.path.join(scratch, "z.csv"), "w", encoding="utf-8") as fh:
        fh.write("Zip Code,zip_code\n02134,\n")
    for read in (read_csv, read_csv_by_layout):
        with pytest.raises(Exception, match="collide"):
            read(spark, scratch, COLUMNS).collect()
