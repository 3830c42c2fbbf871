"""Classifier training, tuning, scoring and persistence with MLlib pipelines.

Every model is a ``PipelineModel`` of a ``VectorAssembler`` (the inputs in a
fixed order) and one classifier, so a saved model scores raw tables without
any other preparation. Tuning is k-fold cross-validation over caller-given
folds: fold membership comes from a key hash, not from random sampling, so a
search gives the same result on any cluster layout.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import add
from threading import BoundedSemaphore

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope.session import small_frame

SEED = 1947
#: Trees are grown in at least this many partitions, and in more when there are more rows than this for each. The number
#: decides which rows a forest samples, so it follows from the rows alone and not from the cluster.
TREE_PARTITIONS, TREE_ROWS = 16, 500_000
#: Equal rows beyond this many go on in another partition.
EQUAL_ROWS = 20_000


@dataclass
class Family:
    """A classifier family: how to build it and which settings to search."""

    name: str
    estimator: object
    grid: list[tuple[str, object, list]]  # (reported name, Param, values)
    score: str  # "probability" or "margin"
    # Tree growing is CPU-bound and gains from more partitions; iterative
    # solvers run one aggregation job per step and only gain latency from them.
    cpu_bound: bool = False
    # Naive Bayes follows from sums, so all its folds are scored without a fit.
    from_sums: bool = False


def families(label: str = "label") -> dict[str, Family]:
    """The four families with their default search grids."""
    # cacheNodeIds keeps each row's tree node between levels (checkpointed to
    # the shared folder) instead of re-routing rows from the root; a larger
    # memory budget splits more nodes per pass. Neither changes the model.
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", seed=SEED, impurity="gini", maxBins=32,
                                cacheNodeIds=True, maxMemoryInMB=1024)
    dt = DecisionTreeClassifier(labelCol=label, featuresCol="features", seed=SEED, impurity="gini", maxBins=32,
                                cacheNodeIds=True, maxMemoryInMB=1024)
    nb = NaiveBayes(labelCol=label, featuresCol="features", modelType="multinomial")
    svm = LinearSVC(labelCol=label, featuresCol="features", standardization=True, fitIntercept=True)
    return {
        "random_forest": Family("random_forest", rf, [("n_trees", rf.numTrees, [50, 100]),
                                                      ("max_depth", rf.maxDepth, [5, 10])], "probability",
                                 cpu_bound=True),
        "decision_tree": Family("decision_tree", dt, [("max_depth", dt.maxDepth, [5, 10]),
                                                      ("min_rows_per_node", dt.minInstancesPerNode, [1, 5])],
                                "probability", cpu_bound=True),
        "naive_bayes": Family("naive_bayes", nb, [("smoothing", nb.smoothing, [0.5, 1.0, 2.0])], "probability",
                              from_sums=True),
        "linear_svm": Family("linear_svm", svm, [("max_iterations", svm.maxIter, [50, 100]),
                                                 ("regularisation", svm.regParam, [0.01, 0.1])], "margin"),
    }


def assembler(inputs: list[str]) -> VectorAssembler:
    """Pack ``inputs``, in order, into ``features``; a NULL input raises (filter first)."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="error")


def _param_maps(family: Family) -> list[dict]:
    builder = ParamGridBuilder()
    for _, param, values in family.grid:
        builder = builder.addGrid(param, values)
    return builder.build()


@dataclass
class Tuned:
    """The refit best pipeline, its winning settings and every grid point's mean fold accuracy."""

    family: Family
    model: PipelineModel
    best: dict[str, float]
    scores: list[tuple[dict[str, float], float]]


#: Models fitted at the same time, over all searches of this process. Many fits keep a copy of their training rows.
CONCURRENT_FITS = 12
_FIT_SLOTS = BoundedSemaphore(CONCURRENT_FITS)


def _laid_out(train: DataFrame, family: Family) -> DataFrame:
    """``train`` in an order that its values alone decide, for trees, which sample rows by partition and position.

    Few inputs take few different values, so equal rows are counted, moved in
    lots of at most ``EQUAL_ROWS`` and only then written out again.
    """
    if not family.cpu_bound:
        return train
    partitions = max(TREE_PARTITIONS, -(-train.count() // TREE_ROWS))
    last = F.floor((F.col("_n") - 1) / EQUAL_ROWS)
    lots = train.groupBy(*train.columns).agg(F.count("*").alias("_n")).withColumn("_lot", F.explode(F.sequence(F.lit(0), last)))
    size = F.least(F.lit(EQUAL_ROWS), F.col("_n") - F.col("_lot") * EQUAL_ROWS).cast("int")
    # A null has no part in the hash: the first lot lies where its values alone put it.
    placed = lots.repartition(partitions, *train.columns, F.nullif("_lot", F.lit(0))).sortWithinPartitions(*train.columns, "_lot")
    return placed.select(*train.columns, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop("_copy")


def bayes_accuracies(train: DataFrame, inputs: list[str], label: str, fold_col: str, folds: int,
                     smoothings: list[float]) -> list[float]:
    """Mean fold accuracy of multinomial naive Bayes for each smoothing, from two passes over ``train``.

    The first pass sums the inputs per fold and class. What a fold's model
    learns from is the total without that fold, so every model follows from
    these few sums; the second pass predicts each row by the models of its fold.
    """
    sums = train.groupBy(fold_col, label).agg(F.count("*"), *[F.sum(F.col(c).cast("double")) for c in inputs]).collect()
    classes = sorted({r[1] for r in sums})
    learned = np.zeros((folds, len(classes), len(inputs) + 1))
    for fold, cls, *values in sums:
        learned[[f for f in range(folds) if f != fold], classes.index(cls)] += values
    n, totals = learned[..., 0], learned[..., 1:]
    models = []
    for smoothing in smoothings:
        known = np.maximum((n > 0).sum(axis=1, keepdims=True), 1)
        prior = np.where(n > 0, np.log(n + smoothing) - np.log(n.sum(axis=1, keepdims=True) + known * smoothing), -np.inf)
        weights = np.log(totals + smoothing) - np.log(totals.sum(axis=2, keepdims=True) + len(inputs) * smoothing)
        models.append(np.concatenate([prior[..., None], weights], axis=2))
    flat = np.stack(models, axis=1).reshape(folds, -1).tolist()
    by_fold = small_frame(train.sparkSession, list(enumerate(flat)), "_fold int, _models array<double>")
    width = len(inputs) + 1

    def right(i: int):
        """Whether the best class of smoothing ``i`` is the row's own; the first of equals is the best."""
        fit = []
        for c in range(len(classes)):
            at = (i * len(classes) + c) * width
            terms = [F.col(x) * F.col("_models")[at + j] for j, x in enumerate(inputs, 1)]
            fit.append(F.struct(reduce(add, terms, F.col("_models")[at]), F.lit(-c).alias("c")))
        best = -F.array_max(F.array(*fit))["c"]
        return F.avg((F.array(*map(F.lit, classes))[best] == F.col(label)).cast("int"))

    scored = train.join(F.broadcast(by_fold), F.col(fold_col) == F.col("_fold"))
    accuracies = scored.groupBy("_fold").agg(*[right(i) for i in range(len(smoothings))]).drop("_fold").collect()
    return [sum(r[i] for r in accuracies) / folds for i in range(len(smoothings))]


def tune(train: DataFrame, inputs: list[str], family: Family, fold_col: str = "fold", folds: int = 3) -> Tuned:
    """Cross-validate ``family`` over its grid by accuracy, then refit the best on all of ``train``.

    ``train`` needs the ``inputs``, the label and ``fold_col`` (0 .. folds-1).
    This is k-fold cross-validation with caller-given folds, as
    ``CrossValidator(foldCol=...)`` does it - fit on the rows outside fold f,
    score accuracy on fold f, average over folds, keep the first best setting -
    except that the (fold, setting) fits run side by side, up to
    ``CONCURRENT_FITS`` over all searches, instead of one fold after another. Iterative solvers run one
    small Spark job per step, so running the fits side by side keeps the
    executors busy. The assembled rows are persisted for the search and
    released afterwards.
    """
    label = family.estimator.getLabelCol()
    maps = _param_maps(family)
    if family.from_sums:
        smoothings = [value for m in maps for value in m.values()]
        means = bayes_accuracies(train, inputs, label, fold_col, folds, smoothings)
        best = max(range(len(maps)), key=lambda i: (means[i], -i))
        return _tuned(family, fit_fixed(train, inputs, family.estimator.copy(maps[best])), maps, means, best)
    train = _laid_out(train.select(*dict.fromkeys([*inputs, label, fold_col])), family)
    assembled = assembler(inputs).transform(train).select("features", label, fold_col)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                                      metricName="accuracy")

        def fold_accuracy(fold: int, params: dict) -> float:
            with _FIT_SLOTS:
                fitted = family.estimator.fit(assembled.where(F.col(fold_col) != fold), params)
                return evaluator.evaluate(fitted.transform(assembled.where(F.col(fold_col) == fold)))

        jobs = [(f, i) for f in range(folds) for i in range(len(maps))]
        with ThreadPoolExecutor(max_workers=min(CONCURRENT_FITS, len(jobs))) as pool:
            results = dict(zip(jobs, pool.map(lambda job: fold_accuracy(job[0], maps[job[1]]), jobs)))
        means = [sum(results[(f, i)] for f in range(folds)) / folds for i in range(len(maps))]
        best = max(range(len(maps)), key=lambda i: (means[i], -i))
        with _FIT_SLOTS:
            refit = family.estimator.fit(assembled, maps[best])
    finally:
        assembled.unpersist()
    return _tuned(family, PipelineModel(stages=[assembler(inputs), refit]), maps, means, best)


def _tuned(family: Family, model: PipelineModel, maps: list[dict], means: list[float], best: int) -> Tuned:
    """The result of a search, with its settings under their reported names."""
    names = {p.name: n for n, p, _ in family.grid}
    scores = [({names[p.name]: float(v) for p, v in m.items()}, float(a)) for m, a in zip(maps, means)]
    return Tuned(family, model, scores[best][0], scores)


def fit_fixed(train: DataFrame, inputs: list[str], estimator) -> PipelineModel:
    """Fit one pipeline (assembler + ``estimator``) without a search."""
    return Pipeline(stages=[assembler(inputs), estimator]).fit(train)


def refit(train: DataFrame, inputs: list[str], family: Family, settings: dict[str, float]) -> PipelineModel:
    """Fit ``family`` on other rows with ``settings`` (reported name to value) that an earlier search chose."""
    chosen = {param: next(v for v in values if float(v) == settings[name]) for name, param, values in family.grid}
    rows = _laid_out(train.select(*inputs, family.estimator.getLabelCol()), family)
    return fit_fixed(rows, inputs, family.estimator.copy(chosen))


def score_rows(model: PipelineModel, df: DataFrame, keep: list[str], score_kind: str | None = None) -> DataFrame:
    """``keep`` columns plus ``prediction`` (int) and ``score``.

    ``score`` rises with the belief in class 1: the probability of class 1
    where the model gives probabilities, else the class-1 margin.
    """
    out = model.transform(df)
    if score_kind is None:
        score_kind = "probability" if "probability" in out.columns else "margin"
    vec = "probability" if score_kind == "probability" else "rawPrediction"
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array(F.col(vec))[1].alias("score"))


def score_kind_of(model: PipelineModel) -> str:
    """'margin' for linear SVMs, else 'probability'."""
    last = model.stages[-1]
    return "margin" if last.__class__.__name__ == "LinearSVCModel" else "probability"


def feature_importances(model: PipelineModel, inputs: list[str]) -> list[tuple[str, float]]:
    """(input, importance) of a tree model, in input order."""
    weights = model.stages[-1].featureImportances.toArray()
    return [(name, float(w)) for name, w in zip(inputs, weights)]


def save(model: PipelineModel, path: str) -> None:
    """Add a model to the store at ``path``; from then on :func:`load` returns it.

    The model is written to a fresh folder first. Only then is one small row
    added that names the folder, so a save that stops half-way changes nothing
    and readers never see a half-written model. Earlier models stay in place
    for jobs that are reading them.
    """
    name = uuid.uuid4().hex
    model.write().save(f"{path}/{name}")
    row = small_frame(SparkSession.active(), [(time.time_ns(), name)], "saved_at bigint, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{path}/saves")


def saved_folder(path: str) -> str | None:
    """Folder of the latest complete save in the store at ``path``, or None."""
    try:
        saves = SparkSession.active().read.parquet(f"{path}/saves")
    except AnalysisException:  # nothing has been saved there to the end
        return None
    latest = saves.agg(F.max(F.struct("saved_at", "folder"))["folder"]).first()[0]
    return latest and f"{path}/{latest}"


def load(path: str) -> PipelineModel:
    """The model saved last by :func:`save`."""
    folder = saved_folder(path)
    if folder is None:
        raise FileNotFoundError(f"no model has been saved to {path}")
    return PipelineModel.load(folder)
