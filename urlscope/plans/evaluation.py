"""Model comparison over a scored table, using the three precomputed URL and
title scores of the records as stand-in models.

Each of URLSimilarityIndex, DomainTitleMatchScore and URLTitleMatchScore
(0-100) is read as a scorer: ``score = value / 100`` and it predicts
legitimate (1) when the value is at least 50. This exercises the comparison
step on whole tables without training anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.operators import evaluation as ev
from urlscope.sources.tables import url_records

RULE_MODELS = ["URLSimilarityIndex", "DomainTitleMatchScore", "URLTitleMatchScore"]


def rule_scores(records: DataFrame) -> DataFrame:
    """``(model, label, score, prediction)``: one row per record and non-NULL rule score."""
    cells = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("value")) for m in RULE_MODELS])
    long = records.select("label", F.inline(cells)).where(F.col("value").isNotNull())
    return long.select("model", "label", (F.col("value") / 100).alias("score"),
                       F.when(F.col("value") >= 50, 1).otherwise(0).alias("prediction"))


_RULE_SCORES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, label, {m} / 100 AS score, CASE WHEN {m} >= 50 THEN 1 ELSE 0 END AS prediction "
    f"FROM url_records WHERE {m} IS NOT NULL" for m in RULE_MODELS)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_scores(url_records(spark, base_dir))


def rule_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted accuracy, precision, recall and F1 of each rule scorer."""
    return ev.classification_metrics(_scored(spark, base_dir))


_PER_CLASS_SQL = f"""
WITH s AS ({_RULE_SCORES_SQL}),
cc AS (SELECT model, label AS a, prediction AS p, count(*) AS n FROM s GROUP BY ALL),
cls AS (SELECT model, a AS c, sum(n) AS na, sum(n) FILTER (WHERE a = p) AS t FROM cc GROUP BY ALL),
pr AS (SELECT model, p AS c, sum(n) AS np FROM cc GROUP BY ALL),
k AS (SELECT cls.model, na, coalesce(t, 0) AS t, coalesce(np, 0) AS np,
             CASE WHEN coalesce(np, 0) > 0 THEN coalesce(t, 0) / np ELSE 0.0 END AS prec,
             coalesce(t, 0) / na AS rec
      FROM cls LEFT JOIN pr ON pr.model = cls.model AND pr.c = cls.c)
"""

RULE_CLASSIFICATION_METRICS_SQL = _PER_CLASS_SQL + """
SELECT model, sum(t) / sum(na) AS accuracy, sum(na * prec) / sum(na) AS precision, sum(na * rec) / sum(na) AS recall,
       sum(na * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END) / sum(na) AS f1
FROM k GROUP BY model
"""


def rule_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled 2 x 2 confusion counts of each rule scorer."""
    return ev.confusion_matrix(_scored(spark, base_dir), labels=(0, 1))


RULE_CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_RULE_SCORES_SQL}),
g AS (SELECT m.model, a.a, p.p FROM (SELECT DISTINCT model FROM s) m, (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p))
SELECT g.model, g.a::INT AS actual, g.p::INT AS predicted,
       (SELECT count(*) FROM s WHERE s.model = g.model AND s.label = g.a AND s.prediction = g.p)::BIGINT AS n
FROM g
"""


def rule_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule scorers ranked by weighted F1, ties in the order the scores are listed."""
    return ev.leaderboard(rule_classification_metrics(spark, base_dir), RULE_MODELS)


_TIE_ORDER = "CASE model " + " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(RULE_MODELS)) + " END"
RULE_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY f1 DESC, {_TIE_ORDER})::INT AS rank, model, accuracy, precision, recall, f1
FROM ({RULE_CLASSIFICATION_METRICS_SQL})
"""


def rule_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top row of the rule leaderboard."""
    return ev.best_model(rule_classification_metrics(spark, base_dir), RULE_MODELS)


RULE_BEST_MODEL_SQL = f"SELECT model, accuracy, precision, recall, f1 FROM ({RULE_LEADERBOARD_SQL}) WHERE rank = 1"


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of each rule scorer for detecting phishing (label 0)."""
    return ev.roc_auc(_scored(spark, base_dir), positive=S.PHISHING)


ROC_AUC_SQL = f"""
WITH s AS (SELECT model, label, 1 - score AS t FROM ({_RULE_SCORES_SQL})),
d AS (SELECT model, t, count(*) FILTER (WHERE label = 0) AS npos, count(*) FILTER (WHERE label <> 0) AS nneg
      FROM s GROUP BY ALL),
r AS (SELECT model, npos, nneg,
             coalesce(sum(nneg) OVER (PARTITION BY model ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM d)
SELECT model, sum(npos)::BIGINT AS n_pos, sum(nneg)::BIGINT AS n_neg,
       CASE WHEN sum(npos) > 0 AND sum(nneg) > 0 THEN sum(npos * (below + 0.5 * nneg)) / (sum(npos) * sum(nneg)) END AS auc
FROM r GROUP BY model
"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of flagging phishing at every distinct threshold of each rule scorer."""
    return ev.pr_curve(_scored(spark, base_dir), positive=S.PHISHING)


PR_CURVE_SQL = f"""
WITH s AS (SELECT model, label, 1 - score AS t FROM ({_RULE_SCORES_SQL})),
d AS (SELECT model, t, count(*) FILTER (WHERE label = 0) AS npos, count(*) AS n FROM s GROUP BY ALL),
r AS (SELECT model, t, sum(n) OVER w AS flagged, sum(npos) OVER w AS hits, sum(npos) OVER (PARTITION BY model) AS P
      FROM d WINDOW w AS (PARTITION BY model ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, t AS threshold, flagged::BIGINT AS n_flagged, hits / flagged AS precision,
       CASE WHEN P > 0 THEN hits / P END AS recall
FROM r
"""
