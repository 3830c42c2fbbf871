"""Training, comparing, explaining and applying phishing classifiers on the
labelled records.

Usable rows have all ten model inputs present and non-negative (a -1 marks a
failed page fetch); repeats count as often as they occur. Rows are split
80/20 by a hash of FILENAME, and training rows carry a hash-based fold
(0-2) used for every cross-validated search.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.functions.hashing import duckdb_key_hash
from urlscope.operators import evaluation as ev
from urlscope.operators import splits, training
from urlscope.plans.maintenance import input_tag
from urlscope.plans.preparation import SEED, SPLIT_KEY, usable
from urlscope.session import small_frame, work_path
from urlscope.sources.tables import url_records

INPUTS = S.MODEL_INPUTS


def model_rows(records: DataFrame) -> DataFrame:
    """Usable rows with ``split`` and ``fold``, narrowed to what training needs."""
    rows = usable(records).select(SPLIT_KEY, "label", *INPUTS)
    return splits.train_test_split(rows, SPLIT_KEY, SEED)


def _train_test(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = model_rows(url_records(spark, base_dir))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _tuned_predictions(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    train, test = _train_test(spark, base_dir)
    fam = training.families()[family]
    tuned = training.tune(train, INPUTS, fam)
    return training.score_rows(tuned.model, test, [SPLIT_KEY, "label"], fam.score)


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest tuned over 50/100 trees x depth 5/10; test-row predictions and P(class 1)."""
    return _tuned_predictions(spark, base_dir, "random_forest")


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree tuned over depth 5/10 x 1/5 rows per node; test-row predictions and P(class 1)."""
    return _tuned_predictions(spark, base_dir, "decision_tree")


def linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM tuned over 50/100 iterations x regularisation 0.01/0.1; test-row predictions and margin."""
    return _tuned_predictions(spark, base_dir, "linear_svm")


def naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes with smoothing 1, fitted on the training split; test-row predictions."""
    train, test = _train_test(spark, base_dir)
    est = training.families()["naive_bayes"].estimator.copy({})
    est.setSmoothing(1.0)
    model = training.fit_fixed(train, INPUTS, est)
    return training.score_rows(model, test, [SPLIT_KEY, "label"], "probability")


_USABLE = " AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in INPUTS)
_H_TRAIN = duckdb_key_hash(str(SEED), "FILENAME")
_H_FOLD = duckdb_key_hash(f"fold:{SEED}", "FILENAME")
_ROWS_SQL = f"""
SELECT row_number() OVER () AS rid, FILENAME, label, {", ".join(INPUTS)},
       {_H_TRAIN} % 10000 < 8000 AS is_train, ({_H_FOLD} % 3)::INT AS fold
FROM url_records WHERE {_USABLE}
"""


def _nb_scores_sql(train_filter: str, test_filter: str, smoothing: str) -> str:
    sums = ", ".join(f"sum({c}) AS s{j}" for j, c in enumerate(INPUTS))
    total = " + ".join(f"s{j}" for j in range(len(INPUTS)))
    dot = " + ".join(f"r.{c} * ln((m.s{j} + {smoothing}) / (m.t + {len(INPUTS)} * {smoothing}))"
                     for j, c in enumerate(INPUTS))
    return f"""
WITH r AS ({_ROWS_SQL}),
m0 AS (SELECT label, count(*) AS n, {sums} FROM r WHERE {train_filter} GROUP BY label),
m AS (SELECT *, {total} AS t, sum(n) OVER () AS big_n FROM m0),
s AS (SELECT r.rid, r.FILENAME, r.label, r.fold, r.is_train, m.label AS c,
             ln((m.n + {smoothing}) / (m.big_n + 2 * {smoothing})) + {dot} AS s
      FROM r, m WHERE {test_filter})
SELECT rid, FILENAME, label, fold, max(s) FILTER (WHERE c = 0) AS s0, max(s) FILTER (WHERE c = 1) AS s1
FROM s GROUP BY rid, FILENAME, label, fold
"""


NAIVE_BAYES_SQL = f"""
SELECT FILENAME, label, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction, 1 / (1 + exp(s0 - s1)) AS score
FROM ({_nb_scores_sql("is_train", "NOT r.is_train", "1.0")})
"""

BAYES_GRID = [0.5, 1.0, 2.0]


def cross_validate_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean three-fold accuracy of naive Bayes for each smoothing, and the winner."""
    train, _ = _train_test(spark, base_dir)
    tuned = training.tune(train, INPUTS, training.families()["naive_bayes"])
    rows = [(s["smoothing"], acc) for s, acc in tuned.scores]
    df = small_frame(spark, rows, "smoothing double, mean_accuracy double")
    best = Window.orderBy(F.col("mean_accuracy").desc(), F.col("smoothing").asc())
    return df.select("smoothing", "mean_accuracy", (F.row_number().over(best) == 1).cast("int").alias("is_best"))


CROSS_VALIDATE_BAYES_SQL = "\nUNION ALL\n".join(f"""
SELECT {lam}::DOUBLE AS smoothing, avg(acc) AS mean_accuracy FROM (
  {" UNION ALL ".join(f'''SELECT avg(CASE WHEN (CASE WHEN s1 > s0 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS acc
  FROM ({_nb_scores_sql(f"is_train AND fold <> {f}", f"r.is_train AND r.fold = {f}", str(lam))})''' for f in range(3))})
""" for lam in BAYES_GRID)
CROSS_VALIDATE_BAYES_SQL = f"""
SELECT smoothing, mean_accuracy,
       (row_number() OVER (ORDER BY mean_accuracy DESC, smoothing ASC) = 1)::INT AS is_best
FROM ({CROSS_VALIDATE_BAYES_SQL})
"""


def tune_all(train: DataFrame) -> dict[str, training.Tuned]:
    """Run the four searches concurrently on the same (persisted) training rows.

    Each search is a series of small Spark jobs; submitting the four from
    separate driver threads lets their tasks share the executors instead of
    leaving cores idle between one family's jobs.
    """
    fams = training.families()
    with ThreadPoolExecutor(max_workers=len(fams)) as pool:
        futures = {name: pool.submit(training.tune, train, INPUTS, fam) for name, fam in fams.items()}
        return {name: f.result() for name, f in futures.items()}


def tuned_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning settings of the four cross-validated searches."""
    train, _ = _train_test(spark, base_dir)
    train = train.persist()
    try:
        tuned = tune_all(train)
    finally:
        train.unpersist()
    rows = [(name, p, float(v)) for name, t in tuned.items() for p, v in t.best.items()]
    return small_frame(spark, rows, "model string, param string, value double")


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned forest's importances, named and ranked."""
    train, _ = _train_test(spark, base_dir)
    tuned = training.tune(train, INPUTS, training.families()["random_forest"])
    return importance_table(spark, training.feature_importances(tuned.model, INPUTS))


def importance_table(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    """``(rank, feature, importance)``: importances ranked descending, ties by feature name."""
    df = small_frame(spark, pairs, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return df.select(rank.cast("int").alias("rank"), "feature", "importance")


# ------------------------------------------------------------- whole job


def job_dir(spark: SparkSession, base_dir: str) -> str:
    """Where the training job of one input writes its model and tables."""
    return work_path(spark, "training", input_tag(base_dir))


def train_and_compare(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Tune the four families, score held-out rows, rank by weighted F1 and save the winner.

    Writes under ``out_dir``: ``model`` (the rank-1 pipeline), ``leaderboard``,
    ``confusion``, ``params``, ``importances`` and ``test_scores`` (every
    family's held-out predictions). Returns the leaderboard as
    written. Rows are narrowed to the inputs before the split and the
    training rows are persisted once for all four searches.
    """
    rows = model_rows(records).persist()
    try:
        train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
        scored, params, models, importances = [], [], {}, []
        for name, tuned in tune_all(train).items():
            fam = tuned.family
            models[name] = tuned.model
            params += [(name, p, float(v)) for p, v in tuned.best.items()]
            preds = training.score_rows(tuned.model, test, ["label"], fam.score)
            scored.append(preds.select(F.lit(name).alias("model"), "label", "prediction", "score"))
            if name == "random_forest":
                importances = training.feature_importances(tuned.model, INPUTS)
        all_scored = scored[0]
        for s in scored[1:]:
            all_scored = all_scored.unionByName(s)
        all_scored = all_scored.persist()
        all_scored.write.mode("overwrite").parquet(f"{out_dir}/test_scores")
        board = ev.leaderboard(ev.classification_metrics(all_scored), S.MODEL_FAMILIES)
        board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
        ev.confusion_matrix(all_scored).write.mode("overwrite").parquet(f"{out_dir}/confusion")
        all_scored.unpersist()
        small_frame(spark, params, "model string, param string, value double") \
             .write.mode("overwrite").parquet(f"{out_dir}/params")
        importance_table(spark, importances).write.mode("overwrite").parquet(f"{out_dir}/importances")
        board = spark.read.parquet(f"{out_dir}/leaderboard")
        winner = board.where(F.col("rank") == 1).select("model").first()["model"]
        training.save(models[winner], f"{out_dir}/model")
        return board
    finally:
        rows.unpersist()


def train_compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole training job over the records of ``base_dir``; returns the leaderboard."""
    return train_and_compare(spark, url_records(spark, base_dir), job_dir(spark, base_dir))


def saved_model_path(spark: SparkSession, base_dir: str) -> str:
    """The winner saved by the training job for this input, training it first if absent."""
    out = job_dir(spark, base_dir)
    path = f"{out}/model"
    if training.saved_folder(path) is None:
        train_and_compare(spark, url_records(spark, base_dir), out)
    return path


def score_records(model_path: str, records: DataFrame, keep: list[str]) -> DataFrame:
    """Score the usable rows of ``records`` with the saved model at ``model_path``."""
    model = training.load(model_path)
    return training.score_rows(model, usable(records), keep, training.score_kind_of(model))


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the saved winner, score every usable record and write the predictions."""
    path = saved_model_path(spark, base_dir)
    scored = score_records(path, url_records(spark, base_dir), [SPLIT_KEY, "label"])
    target = f"{job_dir(spark, base_dir)}/scored_records"
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def model_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of each tuned family on the held-out rows, phishing (label 0) as the positive class.

    Reads the held-out predictions the training job wrote (running the job
    first if this input has none), so nothing is retrained.
    """
    saved_model_path(spark, base_dir)
    scored = spark.read.parquet(f"{job_dir(spark, base_dir)}/test_scores")
    return ev.roc_auc(scored, positive=S.PHISHING)


def model_pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of flagging phishing at every distinct score of each tuned family, on held-out rows.

    Like :func:`model_roc_auc` it reads the held-out predictions of the
    training job; the curve is where an operating threshold is chosen.
    """
    saved_model_path(spark, base_dir)
    scored = spark.read.parquet(f"{job_dir(spark, base_dir)}/test_scores")
    return ev.pr_curve(scored, positive=S.PHISHING)


def model_metrics_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily accuracy of the saved winner over usable records, by capture day."""
    path = saved_model_path(spark, base_dir)
    scored = score_records(path, url_records(spark, base_dir), ["label", "captured_at"])
    return (scored.groupBy(F.to_date("captured_at").alias("capture_day"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
                  .withColumn("accuracy", F.col("n_correct") / F.col("n")))
