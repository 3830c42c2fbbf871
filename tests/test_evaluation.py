"""Evaluation operators on small hand-made scored tables, and the rule-scorer
queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from urlscope.operators import evaluation as ev
from urlscope.plans import evaluation as plans

GOLDEN = [(1, .9), (1, .8), (0, .8), (1, .6), (1, .4), (0, .3), (1, .2), (0, .1)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", lab, s, 1 if s >= .5 else 0) for lab, s in GOLDEN]
    return spark.createDataFrame(rows, "model string, label int, score double, prediction int")


def test_confusion_and_metrics(scored):
    cm = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    m = ev.classification_metrics(scored).collect()[0]
    assert m.accuracy == pytest.approx(0.625)
    assert m.precision == pytest.approx(0.65625)
    assert m.recall == pytest.approx(0.625)
    assert m.f1 == pytest.approx(0.630952, abs=1e-6)


def test_unpredicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([("m", 0, 1), ("m", 1, 1), ("m", 1, 1), ("m", 1, 1)],
                               "model string, label int, prediction int")
    m = ev.classification_metrics(df).collect()[0]
    assert (m.accuracy, m.precision, m.recall) == pytest.approx((0.75, 0.5625, 0.75))
    assert m.f1 == pytest.approx(0.642857, abs=1e-6)


def test_metrics_agree_with_mllib(spark, scored):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    df = scored.selectExpr("cast(label as double) label", "cast(prediction as double) prediction")
    m = ev.classification_metrics(scored).collect()[0]
    for name, got in [("accuracy", m.accuracy), ("weightedPrecision", m.precision),
                      ("weightedRecall", m.recall), ("f1", m.f1)]:
        assert got == pytest.approx(MulticlassClassificationEvaluator(metricName=name).evaluate(df))


@pytest.mark.parametrize("positive", [0, 1])
def test_roc_auc_golden(scored, positive):
    r = ev.roc_auc(scored, positive=positive).collect()[0]
    assert r.auc == pytest.approx(0.7)
    assert (r.n_pos, r.n_neg) == ((3, 5) if positive == 0 else (5, 3))


def test_roc_auc_brute_force_with_ties(spark):
    # Scores on a coarse grid produce many ties and cross bucket borders.
    import random
    rnd = random.Random(7)
    rows = [("m", rnd.randint(0, 1), rnd.randint(0, 20) / 20) for _ in range(300)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    pos = [s for _, lab, s in rows if lab == 1]
    neg = [s for _, lab, s in rows if lab == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = ev.roc_auc(df, positive=1).collect()[0].auc
    assert got == pytest.approx(want)
    curve = {r.threshold: r for r in ev.pr_curve(df, positive=1).collect()}
    for th, r in curve.items():
        flagged = [lab for _, lab, s in rows if s >= th]
        assert r.n_flagged == len(flagged)
        assert r.precision == pytest.approx(sum(flagged) / len(flagged))
        assert r.recall == pytest.approx(sum(flagged) / len(pos))


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, .3), ("m", 1, .6)], "model string, label int, score double")
    assert ev.roc_auc(df, positive=0).collect()[0].auc is None


def test_leaderboard_ties_follow_given_order(spark):
    df = spark.createDataFrame([("b", .5, .5, .5, .9), ("a", .5, .5, .5, .9), ("c", .9, .9, .9, .95)],
                               "model string, accuracy double, precision double, recall double, f1 double")
    ranks = {r.model: r.rank for r in ev.leaderboard(df, ["c", "b", "a"]).collect()}
    assert ranks == {"c": 1, "b": 2, "a": 3}


NAMES = ["rule_classification_metrics", "rule_confusion_matrix", "rule_leaderboard", "rule_best_model",
         "roc_auc", "pr_curve"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_queries_match_duckdb(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, base), duck(base, getattr(plans, name.upper() + "_SQL")))


def test_curves_on_margins_across_many_buckets(spark):
    # Made-up margins: negative, large and tied values spread over thousands of score buckets.
    import random
    rnd = random.Random(11)
    rows = [("svm", rnd.randint(0, 1), rnd.choice([-40.0, -3.25, 0.0, 1e-4, 7.5]) if i % 5 == 0
             else round(rnd.uniform(-50, 50), 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    pos = [1 - s for _, lab, s in rows if lab == 0]
    neg = [1 - s for _, lab, s in rows if lab == 1]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df, positive=0).collect()[0].auc == pytest.approx(want)
    for r in ev.pr_curve(df, positive=0).collect():
        flagged = [lab for _, lab, s in rows if 1 - s >= r.threshold]
        hits = sum(1 for lab in flagged if lab == 0)
        assert r.n_flagged == len(flagged)
        assert r.precision == pytest.approx(hits / len(flagged))
        assert r.recall == pytest.approx(hits / len(pos))
