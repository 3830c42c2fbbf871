"""Hand-made awkward inputs: CSV quoting, links in tags, late and repeated submissions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from urlscope.functions import html
from urlscope.plans import quality
from urlscope.schema import RECORD_CSV_COLUMNS
from urlscope.session import fresh_path
from urlscope.sources.tables import csv_scan


def feed_line(**values) -> str:
    row = {name: "0" if kind != "string" else "x" for name, kind in RECORD_CSV_COLUMNS}
    return ",".join((row | values).values())


def test_csv_with_doubled_quotes_and_commas(spark):
    path = fresh_path(spark, "tests", "csv")
    text = 'a,title,label\n1,"Say ""hi"", now",0\n2,"two\nlines",1'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    rows = csv_scan(spark, path).orderBy("a").collect()
    assert [(r["title"], r["label"]) for r in rows] == [('Say "hi", now', 0), ("two\nlines", 1)]


def test_quoted_links_may_hold_brackets_and_line_breaks(spark):
    page = '<a href="http://x/?a>b">1</a><a href="/in\nside">2</a><a href="#">3</a><a href="http://y/>4</a>'
    found = html.page_counts(spark.createDataFrame([(1, page)], "id long, html string"), "html", ["id"]).first()
    assert (found["n_external_refs"], found["n_self_refs"], found["n_empty_refs"]) == (2, 1, 1)


def test_range_violations_are_written_again_on_a_rerun(spark, sf001):
    first = {tuple(r) for r in quality.range_violations(spark, sf001).collect()}
    assert {tuple(r) for r in quality.range_violations(spark, sf001).collect()} == first
