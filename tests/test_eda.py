"""Exploratory queries against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from urlscope.plans import eda

ORACLE_CHECKED = [
    "schema_report", "row_count_by_label", "null_counts", "distinct_records", "duplicate_count",
    "dataset_summary", "describe_columns", "mean_stddev_lengths", "tld_value_counts", "top_tlds",
    "tld_risk", "domain_risk", "label_counts_by_subdomains", "label_proportions_subdomains",
    "pivot_proportions_subdomains", "dense_proportions_subdomains", "stacked_shares_subdomains",
    "https_by_label", "obfuscation_by_label", "social_links_by_label", "correlation_model_inputs",
    "corr_url_characteristics", "corr_legitimacy_indicators", "corr_page_content", "corr_page_features",
    "url_length_by_label", "domain_length_by_label", "content_by_label", "redirects_popups_by_label",
    "box_stats_page_size", "box_outliers_content", "histogram_url_length", "density_url_length",
]


@pytest.mark.parametrize("name", ORACLE_CHECKED)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name):
    base = request.getfixturevalue(which)
    got = getattr(eda, name)(spark, base)
    expected = duck(base, getattr(eda, name.upper() + "_SQL"))
    assert_same(got, expected)


def test_report_writes_the_tables_of_the_single_queries(spark, sf0001):
    from urlscope.plans import reports
    from urlscope.session import fresh_path
    out = fresh_path(spark, "tests", "report")
    summary = reports.write_eda_report(spark, sf0001, out)
    assert summary.collect() == eda.dataset_summary(spark, sf0001).collect()
    assert summary.collect() == reports.write_eda_report(spark, sf0001, out, key=None).collect()
    for name in [*reports.CORRELATIONS, *reports.EDA_TABLES]:
        assert_same(spark.read.parquet(f"{out}/{name}"), duck(sf0001, getattr(eda, name.upper() + "_SQL")))
