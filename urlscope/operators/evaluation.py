"""Classifier evaluation over a scored table.

A scored table has one row per scored example: ``(model, label, prediction,
score)``. Working from such a table, rather than from a fitted model, lets the
same code judge MLlib models, rule-based scorers, or predictions loaded from
elsewhere.

Everything reduces the input first: the confusion counts per model are a
partial aggregation, and the threshold curves work on distinct scores. The
running sums that ROC and precision-recall need are computed in two levels
(per score bucket, then within a bucket), so no single task has to walk all
distinct scores of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, model: str = "model", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``(model, actual, predicted, n)`` for the combinations that occur."""
    return (scored.groupBy(model, F.col(label).alias("actual"), F.col(prediction).alias("predicted"))
                  .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(scored: DataFrame, labels: tuple = (0, 1), model: str = "model", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``(model, actual, predicted, n)`` for every label pair, absent cells as 0.

    The fixed label grid is expanded per model from the short list of
    observed cells, so no join is needed.
    """
    cells = (confusion_counts(scored, model, label, prediction)
             .groupBy(model).agg(F.collect_list(F.struct("actual", "predicted", "n")).alias("cells")))
    grid = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a in labels for p in labels])
    expanded = cells.select(model, "cells", F.explode(grid).alias("g"))
    hit = F.filter("cells", lambda c: (c["actual"] == F.col("g.a")) & (c["predicted"] == F.col("g.p")))
    n = F.aggregate(hit, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    return expanded.select(model, F.col("g.a").cast("int").alias("actual"),
                           F.col("g.p").cast("int").alias("predicted"), n.alias("n"))


def classification_metrics(scored: DataFrame, model: str = "model", label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """``(model, accuracy, precision, recall, f1)``, class metrics weighted by true class share.

    For class c with a_c true rows, p_c predicted rows and t_c both:
    precision_c = t_c / p_c (0 when p_c = 0), recall_c = t_c / a_c and f1_c
    their harmonic mean (0 when both are 0). The weights are a_c / all rows,
    which is how MLlib's weightedPrecision, weightedRecall and f1 are defined.
    """
    cc = confusion_counts(scored, model, label, prediction)
    actual = cc.groupBy(model, F.col("actual").alias("c")).agg(
        F.sum("n").alias("a"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("t"))
    predicted = cc.groupBy(model, F.col("predicted").alias("c")).agg(F.sum("n").alias("p"))
    per_class = actual.join(predicted, [model, "c"], "left").fillna(0, subset=["p"])
    prec = F.when(F.col("p") > 0, F.col("t") / F.col("p")).otherwise(F.lit(0.0))
    rec = F.col("t") / F.col("a")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    per_class = per_class.select(model, "a", "t", prec.alias("prec"), rec.alias("rec"), f1.alias("f1c"))
    total = F.sum("a")
    return per_class.groupBy(model).agg(
        (F.sum("t") / total).alias("accuracy"),
        (F.sum(F.col("a") * F.col("prec")) / total).alias("precision"),
        (F.sum(F.col("a") * F.col("rec")) / total).alias("recall"),
        (F.sum(F.col("a") * F.col("f1c")) / total).alias("f1"))


def leaderboard(metrics: DataFrame, tie_order: list[str], model: str = "model") -> DataFrame:
    """``(rank, model, accuracy, precision, recall, f1)`` ranked by f1 descending.

    Ties keep the order of ``tie_order``. The window runs over one row per
    model, so it has no data to speak of.
    """
    order = F.array_position(F.array(*[F.lit(m) for m in tie_order]), F.col(model))
    w = Window.orderBy(F.col("f1").desc_nulls_last(), order, F.col(model))
    return metrics.select(F.row_number().over(w).cast("int").alias("rank"), model,
                          "accuracy", "precision", "recall", "f1")


def best_model(metrics: DataFrame, tie_order: list[str], model: str = "model") -> DataFrame:
    """The leaderboard's first row, without its rank."""
    return leaderboard(metrics, tie_order, model).where(F.col("rank") == 1).drop("rank")


def _ranked_scores(scored: DataFrame, positive: int, model: str, label: str, score: str) -> DataFrame:
    """Distinct ranking values ``t`` per model with positive and negative row counts."""
    t = F.col(score) if positive == 1 else F.lit(1.0) - F.col(score)
    is_pos = F.col(label) == F.lit(positive)
    return (scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                  .select(model, t.cast("double").alias("t"), is_pos.alias("_pos"))
                  .groupBy(model, "t")
                  .agg(F.count_if("_pos").alias("npos"), F.count_if(~F.col("_pos")).alias("nneg")))


def rows_below(df: DataFrame, part: str, order: str, sums: list[str], buckets: int = 200) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same ``part`` with a smaller ``order``.

    ``df`` must hold one row per (part, order). Rows are cut into ``buckets``
    of about equal size at approximate quantiles of ``order``, however unevenly
    its values lie; the cuts decide only where the work is done, so the sums are
    exact. The per-bucket totals get an exclusive running sum (one row per
    bucket), which is joined back and completed by a running sum inside each
    bucket. The cuts are broadcast: one row per ``part``, which must be few.
    """
    quantiles = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(F.col(part).alias("_part")).agg(F.percentile_approx(order, quantiles).alias("_cuts"))
    bucket = F.size(F.filter("_cuts", lambda cut: cut < F.col(order)))
    bucketed = df.join(F.broadcast(cuts), F.col(part) == F.col("_part")).select(*df.columns, bucket.alias("_bucket"))
    totals = bucketed.groupBy(part, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    wb = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(part, "_bucket", *[(F.sum(f"_bt_{c}").over(wb) - F.col(f"_bt_{c}")).alias(f"_off_{c}")
                                                for c in sums])
    wi = Window.partitionBy(part, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = bucketed.select("*", *[(F.sum(c).over(wi) - F.col(c)).alias(f"_in_{c}") for c in sums])
    joined = inner.join(offsets, [part, "_bucket"])
    return joined.select(*df.columns, *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}_below") for c in sums])


def roc_auc(scored: DataFrame, positive: int, model: str = "model", label: str = "label",
            score: str = "score") -> DataFrame:
    """``(model, n_pos, n_neg, auc)``: the chance a positive outranks a negative, ties counting half.

    The ranking value is ``score`` when ``positive`` is 1 and ``1 - score``
    when it is 0. ``auc`` is NULL when either class is absent.
    """
    ranked = rows_below(_ranked_scores(scored, positive, model, label, score), model, "t", ["nneg"])
    wins = F.col("npos") * (F.col("nneg_below") + 0.5 * F.col("nneg"))
    return (ranked.groupBy(model)
                  .agg(F.sum("npos").alias("n_pos"), F.sum("nneg").alias("n_neg"), F.sum(wins).alias("_wins"))
                  .select(model, "n_pos", "n_neg",
                          F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                 F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc")))


def pr_curve(scored: DataFrame, positive: int, model: str = "model", label: str = "label",
             score: str = "score") -> DataFrame:
    """``(model, threshold, n_flagged, precision, recall)``, one point per distinct ranking value.

    Flagged rows are those with ranking value >= threshold; tied scores share
    one threshold. ``recall`` is NULL when the model has no positives.
    """
    counts = _ranked_scores(scored, positive, model, label, score)
    ranked = rows_below(counts, model, "t", ["npos", "nneg"])
    # Totals come from the counts and not from the ranked rows, which would be ranked once more for them.
    totals = counts.groupBy(model).agg(F.sum("npos").alias("_P"), F.sum("nneg").alias("_N"))
    flagged = (F.col("_P") + F.col("_N")) - (F.col("npos_below") + F.col("nneg_below"))
    hits = F.col("_P") - F.col("npos_below")
    return (ranked.join(totals, model)
                  .select(model, F.col("t").alias("threshold"), flagged.cast("bigint").alias("n_flagged"),
                          (hits / flagged).alias("precision"),
                          F.when(F.col("_P") > 0, hits / F.col("_P")).alias("recall")))


def accuracy(scored: DataFrame, model: str = "model") -> DataFrame:
    """``(model, accuracy)``: correct rows over all rows."""
    return classification_metrics(scored, model).select(model, "accuracy")


def weighted_precision(scored: DataFrame, model: str = "model") -> DataFrame:
    """``(model, precision)``: class precision weighted by true class share."""
    return classification_metrics(scored, model).select(model, "precision")


def weighted_recall(scored: DataFrame, model: str = "model") -> DataFrame:
    """``(model, recall)``: class recall weighted by true class share (equals accuracy)."""
    return classification_metrics(scored, model).select(model, "recall")


def weighted_f1(scored: DataFrame, model: str = "model") -> DataFrame:
    """``(model, f1)``: class F1 weighted by true class share."""
    return classification_metrics(scored, model).select(model, "f1")
