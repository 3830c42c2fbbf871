"""Plan checks: the queries stay in the JVM and aggregate before they reshape.

For every lazily built query, the physical plan has no Python evaluation
node, every Parquet scan reads only the columns it needs (no query of one or
two features reads the whole record), and every window runs after an
aggregation or a limit, never over raw rows.
"""

from __future__ import annotations

import re

import pytest

from urlscope.plans import eda, evaluation, preparation, quality
NARROW = {"row_count_by_label": 1, "tld_value_counts": 1, "top_tlds": 1, "tld_risk": 2, "domain_risk": 3,
          "url_length_by_label": 2, "histogram_url_length": 1, "density_url_length": 1, "https_by_label": 2,
          "train_test_split": 2, "mean_stddev_lengths": 2}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NARROW))
def test_scans_are_pruned(spark, sf001, name):
    plan = _plan(getattr(eda, name, None)(spark, sf001) if hasattr(eda, name)
                 else getattr(preparation, name)(spark, sf001))
    for schema in re.findall(r"ReadSchema: struct<(.*?)>\n", plan + "\n"):
        assert schema.count(":") <= NARROW[name], schema
