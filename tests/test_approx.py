"""Approximate quantiles and distinct counts stay within their stated error; exact ones equal Spark's own."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from urlscope.plans import eda
from urlscope.sources.tables import url_records


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, which):
    base = request.getfixturevalue(which)
    rows = url_records(spark, base).select("label", "URLLength").where("URLLength IS NOT NULL").collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r.URLLength)
    got = eda.approx_quantiles_url_length(spark, base).collect()
    assert len(got) == 5 * len(by_label)
    for r in got:
        values = sorted(by_label[r.label])
        n = len(values)
        first, last = bisect.bisect_left(values, r.value) + 1, bisect.bisect_right(values, r.value)
        assert first <= last, "value must occur in the data"
        assert first <= r.q * n + 0.01 * n and last >= r.q * n - 0.01 * n
    for label in by_label:
        vals = [r.value for r in sorted(got, key=lambda r: r.q) if r.label == label]
        assert vals == sorted(vals)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_domains_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {}
    for r in url_records(spark, base).select("TLD", "Domain").collect():
        if r.TLD is None:
            continue
        exact.setdefault(r.TLD.strip().lower(), set()).add(r.Domain.lower())
    got = {r.tld: r.n_domains for r in eda.approx_distinct_domains(spark, base).collect()}
    assert set(got) == set(exact)
    for tld, domains in exact.items():
        k = len(domains)
        assert abs(got[tld] - k) <= (1 if k < 20 else 0.05 * k), (tld, got[tld], k)
