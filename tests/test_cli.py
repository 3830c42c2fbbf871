"""The command-line runner lists the plans and runs one by name."""

from __future__ import annotations

from urlscope.__main__ import main


def test_runs_a_plan_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_tlds", sf001, "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
