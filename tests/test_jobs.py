"""Jobs that prepare data, judge URLs and replace models, against DuckDB, laws and small hand-made tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from urlscope.plans import crawling, models, preparation
from urlscope.sources.tables import csv_records, read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_crawl_queue_matches_duckdb(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(crawling.crawl_queue(spark, base), duck(base, crawling.CRAWL_QUEUE_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_training_data_matches_duckdb(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(preparation.prepare_training_data(spark, base), duck(base, preparation.PREPARE_TRAINING_DATA_SQL))


def test_csv_records_keep_text_and_types(spark, tmp_path):
    # Made-up records with the quoting that real titles need.
    path = tmp_path / "records.csv"
    path.write_text('﻿FILENAME,URLLength,Title,URLCharProb,label\n'
                    '1.txt,12,"Say ""hi"", now",0.5,1\n'
                    '2.txt,,"  two\nlines ",,0\n'
                    '3.txt,7,"",1e-3,1\n')
    got = csv_records(spark, str(path))
    assert dict(got.dtypes) == {"FILENAME": "string", "URLLength": "int", "Title": "string", "URLCharProb": "double", "label": "int"}
    assert [tuple(r) for r in got.orderBy("FILENAME").collect()] == [
        ("1.txt", 12, 'Say "hi", now', 0.5, 1), ("2.txt", None, "  two\nlines ", None, 0), ("3.txt", 7, None, 0.001, 1)]
