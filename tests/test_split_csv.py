"""Large CSV files read by many tasks, against Spark's own reader, which takes a file whole."""

from __future__ import annotations

import csv
import random

import pytest
from urlscope.sources.tables import csv_records


@pytest.fixture
def small_blocks(spark):
    """Files are split every 4000 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, rows, end="\n", mark=""):
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(mark)
        csv.writer(file, lineterminator=end).writerows(rows)


def test_files_without_records(spark, tmp_path, small_blocks):
    write(tmp_path / "a.csv", [("FILENAME", "label")])
    assert csv_records(spark, str(tmp_path)).count() == 0
    write(tmp_path / "a.csv", [("FILENAME", "label"), (), ("1", ""), ()])
    assert [tuple(r) for r in csv_records(spark, str(tmp_path)).collect()] == [("1", None)]
