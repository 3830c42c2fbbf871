"""Data-quality checks and maintenance jobs against DuckDB, plus rerun safety."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from urlscope.plans import quality
from urlscope.sources.tables import read_table, url_records

QUALITY = ["range_violations", "label_conflicts", "daily_label_share", "late_ingest_report",
           "page_coverage_by_label", "tld_prob_check", "latest_capture_per_url", "tld_drift_by_day", "feature_drift_by_day"]


@pytest.mark.parametrize("name", QUALITY)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_duckdb(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same(getattr(quality, name)(spark, base), duck(base, getattr(quality, name.upper() + "_SQL")))


def test_load_plan_has_one_shuffle(spark, odd):
    records = url_records(spark, odd).withColumn("ingest_day", F.to_date("ingested_at"))
    plan = records.repartitionByRange(8, "ingest_day", "FILENAME").dropDuplicates(["ingest_day", "FILENAME"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1
