"""Host reputation and label history against DuckDB and small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from urlscope.plans import history
from urlscope.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["host_history_features", "label_history"])
def test_history_matches_duckdb(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same(getattr(history, name)(spark, base), duck(base, getattr(history, name.upper() + "_SQL")))


def test_host_history_with_wrong_clocks(spark):
    """Made-up captures: some landed before they were taken, some share an instant, one has no host."""
    rows = [(f"{i}.txt", host, i % 3 % 2, f"2024-01-01 {taken:02}:00:00", f"2024-01-01 {landed:02}:00:00")
            for i, (host, taken, landed) in enumerate([
                ("a.example", 5, 3), ("A.example", 6, 6), ("a.example", 7, 2), ("a.example", 7, 1), ("a.example", 6, 9),
                ("a.example", 9, 9), ("a.example", 9, 4), ("b.example", 1, 0), ("b.example", 1, 0), (None, 5, 1), (None, 6, 2)])]
    data = spark.createDataFrame(rows, "FILENAME string, Domain string, label int, c string, i string")
    data = data.select("FILENAME", "Domain", "label", F.col("c").cast("timestamp_ntz").alias("captured_at"),
                       F.col("i").cast("timestamp_ntz").alias("ingested_at"))
    got = {r["FILENAME"]: r for r in history.host_history(data.union(data)).collect()}
    all_rows = data.collect()
    assert len(got) == len(all_rows)
    for a in all_rows:
        known = [b for b in all_rows if a["Domain"] and b["Domain"] and b["Domain"].lower() == a["Domain"].lower()
                 and b["FILENAME"] != a["FILENAME"] and b["ingested_at"] < a["captured_at"]]
        bad = [b["captured_at"] for b in known if b["label"] == 0]
        rate = len(bad) / len(known) if known else None
        assert tuple(got[a["FILENAME"]]) == (a["FILENAME"], len(known), len(bad), rate, max(bad, default=None))
