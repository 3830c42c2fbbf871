"""The language model: counts and base scores against a plain version, probabilities that add up, and a fit that helps."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from urlscope.llm import log_bilinear, queries


def plain_tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return queries.score_language_model(spark, sf001).toPandas().set_index("doc_id")


def test_base_scores_match_plain_counts(spark, sf001, scored):
    docs = queries.documents(spark, sf001).toPandas().set_index("doc_id")["text"]
    counts = Counter(t for i in docs.index if not scored.held_out[i] for t in plain_tokens(docs[i]))
    total = sum(counts.values())
    assert len(scored) == len(docs) and set(scored.train_tokens) == {total}
    for i, text in docs.items():
        own = [counts[t] for t in plain_tokens(text)]
        base = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in own)
        assert (scored.n_tokens[i], scored.n_known[i]) == (len(own), sum(c > 0 for c in own))
        assert math.isclose(scored.base_score[i], base, rel_tol=1e-9)


def test_model_predicts_held_out_texts_better_than_counts(scored):
    held_out = scored[scored.held_out]
    assert held_out.score.sum() / held_out.n_tokens.sum() > held_out.base_score.sum() / held_out.n_tokens.sum() + 0.05


def test_tokens_outside_the_common_ones_count_as_well(spark, sf001, scored, monkeypatch):
    """With few common tokens, most counts come by the join."""
    monkeypatch.setattr(log_bilinear, "COMMON", 2 * log_bilinear.WORDS)
    found = queries.score_language_model(spark, sf001).toPandas().set_index("doc_id").loc[scored.index]
    assert (found.n_known == scored.n_known).all()
    assert np.allclose(found.base_score, scored.base_score) and np.allclose(found.score, scored.score)


def test_probabilities_add_up_to_one():
    shares = np.random.default_rng(1).dirichlet(np.ones(log_bilinear.UNITS)) + 1e-6
    model = log_bilinear.Model.untrained(shares / shares.sum(), seed=2).normalise()
    last, second, end = 7, 900, 0
    found = [model.log_probabilities(np.array([second, last, unit]), end)[2] for unit in range(log_bilinear.UNITS)]
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


def test_odd_texts(spark):
    texts = [None, "", " \n", "A a a", "A a a", "é " * 100_000, "x" * 100_000]
    docs = spark.createDataFrame([(1, t, "kept", 0.0) for t in texts], "doc_id long, text string, base string, score double")
    counts = log_bilinear.count_tokens(docs)
    vocabulary = log_bilinear.Vocabulary.of(counts)
    found = log_bilinear.score(docs, counts, vocabulary, log_bilinear.train(docs, vocabulary)).collect()
    assert sorted(r["n_tokens"] for r in found) == [1, 1, 1, 2, 4, 4, 100_001]
    assert all(r["n_known"] == r["n_tokens"] and r["base"] == "kept" and r["score"] < 0 for r in found)
    none = docs.limit(0)
    counts = log_bilinear.count_tokens(none)
    vocabulary = log_bilinear.Vocabulary.of(counts)
    model = log_bilinear.train(none, vocabulary)
    assert log_bilinear.score(none, counts, vocabulary, model).count() == 0
    assert {r["n_known"] for r in log_bilinear.score(docs, counts, vocabulary, model).collect()} == {0}
