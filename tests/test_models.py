"""Training and scoring: the closed-form naive Bayes against DuckDB, and the
laws every tuned model must keep."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from urlscope.operators import training
from urlscope.plans import models
from urlscope.sources.tables import url_records


def test_naive_bayes_matches_closed_form(spark, sf001):
    assert_same(models.naive_bayes(spark, sf001), duck(sf001, models.NAIVE_BAYES_SQL))


def test_bayes_cross_validation_matches_closed_form(spark, sf001):
    assert_same(models.cross_validate_bayes(spark, sf001), duck(sf001, models.CROSS_VALIDATE_BAYES_SQL))


def _majority_share(df):
    counts = [r["n"] for r in df.groupBy("label").agg(F.count("*").alias("n")).collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("family,threshold", [("decision_tree", 0.5), ("linear_svm", 0.0)])
def test_tuned_model_laws(spark, sf001, family, threshold):
    preds = getattr(models, family)(spark, sf001).persist()
    assert preds.where((F.col("prediction") == 1) != (F.col("score") > threshold)).count() == 0
    acc = preds.where(F.col("prediction") == F.col("label")).count() / preds.count()
    assert acc > _majority_share(preds)
    again = getattr(models, family)(spark, sf001)
    assert preds.exceptAll(again).count() == 0


def test_training_job_saves_a_reloadable_winner(spark, sf0001, tmp_path):
    out = str(tmp_path / "job")
    board = models.train_and_compare(spark, url_records(spark, sf0001), out)
    rows = board.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]
    assert sorted(r["model"] for r in rows) == sorted(models.S.MODEL_FAMILIES)
    assert all(rows[i]["f1"] >= rows[i + 1]["f1"] for i in range(3))
    conf = spark.read.parquet(f"{out}/confusion")
    assert conf.count() == 16
    imp = spark.read.parquet(f"{out}/importances").collect()
    assert len(imp) == 10 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    params = spark.read.parquet(f"{out}/params").collect()
    assert len(params) == 7
    model = training.load(f"{out}/model")
    records = url_records(spark, sf0001)
    first = models.score_records(f"{out}/model", records, ["FILENAME", "label"])
    second = training.score_rows(model, models.usable(records), ["FILENAME", "label"], training.score_kind_of(model))
    assert first.exceptAll(second).count() == 0 and first.count() == models.usable(records).count()


def test_a_save_that_stops_half_way_leaves_the_former_model(spark, tmp_path):
    rows = spark.createDataFrame([(float(i), i % 2) for i in range(20)], "x double, label int")
    first, second = (training.fit_fixed(rows, ["x"], DecisionTreeClassifier(maxDepth=d)) for d in (0, 3))
    store = f"{tmp_path}/store"
    assert training.saved_folder(store) is None
    with pytest.raises(FileNotFoundError):
        training.load(store)
    training.save(first, store)

    class Stopping:
        """A model whose saving fails after its first stage."""

        def write(self):
            return self

        def save(self, path):
            second.stages[0].write().save(f"{path}/stages/0")
            raise OSError("disk full")

    with pytest.raises(OSError):
        training.save(Stopping(), store)
    assert training.load(store).stages[-1].depth == 0
    training.save(second, store)
    assert training.load(store).stages[-1].depth == second.stages[-1].depth > 0


def test_bayes_accuracies_equal_those_of_separate_fits(spark):
    """Counts of three classes in three folds, made up for the test."""
    draw = random.Random(2)
    data = [(float(draw.randint(0, 9)), float(draw.randint(0, 4) + c), float(c == 1), c, draw.randint(0, 2))
            for c in draw.choices([0, 1, 2], [5, 3, 1], k=400)]
    rows, inputs = spark.createDataFrame(data, "a double, b double, c double, label int, fold int"), ["a", "b", "c"]
    found = training.bayes_accuracies(rows, inputs, "label", "fold", 3, [0.5, 40.0])
    vectors, accuracy = training.assembler(inputs).transform(rows), MulticlassClassificationEvaluator(metricName="accuracy")
    for smoothing, mean in zip([0.5, 40.0], found):
        fit = lambda f: NaiveBayes(smoothing=smoothing).fit(vectors.where(F.col("fold") != f))
        single = [accuracy.evaluate(fit(f).transform(vectors.where(F.col("fold") == f))) for f in range(3)]
        assert abs(mean - sum(single) / 3) < 1e-12


def test_equal_rows_are_dealt_over_partitions_for_trees(spark):
    rows = spark.range(400_000).select((F.col("id") % 400 == 0).cast("double").alias("x"), F.lit(1).alias("label"))
    laid_out = training._laid_out(rows, training.families()["decision_tree"])
    sizes = [r["count"] for r in laid_out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400_000 and max(sizes) < 200_000
    assert laid_out.where("x = 1").count() == 1000
