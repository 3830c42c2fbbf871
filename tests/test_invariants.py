"""Laws the queries must keep on the real tables, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from urlscope.plans import eda, evaluation, preparation
from urlscope.sources.tables import url_records


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_label_shares_sum_to_one(spark, request, which):
    base = request.getfixturevalue(which)
    for df, key in [(eda.https_by_label(spark, base), "IsHTTPS"),
                    (eda.label_proportions_subdomains(spark, base), "NoOfSubDomain"),
                    (eda.dense_proportions_subdomains(spark, base), "NoOfSubDomain")]:
        sums = df.groupBy(key).agg(F.sum("proportion").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-12 for r in sums)
    stacked = eda.stacked_shares_subdomains(spark, base).collect()
    tops = {}
    for r in stacked:
        tops[r.NoOfSubDomain] = max(tops.get(r.NoOfSubDomain, 0), r.hi)
        assert r.lo <= r.hi + 1e-12 and abs(r.hi - r.lo - r.proportion) < 1e-12
    assert all(abs(v - 1) < 1e-12 for v in tops.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_confusion_cells_sum_to_scored_rows(spark, request, which):
    base = request.getfixturevalue(which)
    cells = {r.model: r.n for r in evaluation.rule_confusion_matrix(spark, base)
             .groupBy("model").agg(F.sum("n").alias("n")).collect()}
    records = url_records(spark, base)
    for m in evaluation.RULE_MODELS:
        assert cells[m] == records.where(F.col(m).isNotNull()).count()


def test_split_is_complete_and_disjoint(spark, odd):
    split = preparation.train_test_split(spark, odd)
    assert split.count() == url_records(spark, odd).count()
    per_file = split.groupBy("FILENAME").agg(F.countDistinct("split").alias("k"), F.countDistinct("fold").alias("f"))
    assert per_file.where((F.col("k") != 1) | (F.col("f") > 1)).count() == 0
    assert split.where((F.col("split") == "test") & F.col("fold").isNotNull()).count() == 0
    assert split.where((F.col("split") == "train") & ~F.col("fold").isin(0, 1, 2)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_histogram_counts_every_value(spark, request, which):
    base = request.getfixturevalue(which)
    total = eda.histogram_url_length(spark, base).agg(F.sum("n")).collect()[0][0]
    assert total == url_records(spark, base).where(F.col("URLLength").isNotNull()).count()


def test_top_tlds_agree_with_value_counts(spark, odd):
    counts = {r.TLD: r.n for r in eda.tld_value_counts(spark, odd).collect() if r.TLD is not None}
    top = eda.top_tlds(spark, odd).orderBy("rank").collect()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.TLD, r.n) for r in top] == want
