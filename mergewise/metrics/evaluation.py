"""Evaluation of scored DataFrames; every result is a small DataFrame.

Regression metrics work on an ``actual`` and a ``predicted`` column (hours).
Classification metrics work on a 0/1 ``label``, a 0/1 ``predicted`` and a
``score``. Curves are computed from per-score counts, so rows with equal
scores form one point and only one row per distinct score is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.operators.ordered import global_rank, running_totals

TTC_BANDS = [("0-24h", 0.0, 24.0), ("1-7d", 24.0, 168.0), ("7-30d", 168.0, 720.0), ("30d+", 720.0, None)]


def _r2(sse, sst, n):
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def regression_summary(df: DataFrame, actual: str = "actual", predicted: str = "predicted", by: Sequence[str] = ()):
    """n, mae, mse, rmse and r2 (1 - SSE/SST about the mean of actual)."""
    err = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("__sst"),
    )
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        _r2(F.col("__sse"), F.col("__sst"), F.col("n")).alias("r2"),
    )


def finite_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by``: n and ``non_finite`` predictions, and the errors over the finite
    ones; these are null where there are none."""
    finite = ~F.isnan("predicted") & (F.abs("predicted") < float("inf"))
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(~finite).alias("non_finite"))
    errors = regression_summary(df.filter(finite), by=by).select(*by, "mae", "rmse", "r2")
    return counts.join(errors, list(by), "left")


def metrics_by_range(df: DataFrame, actual: str = "actual", predicted: str = "predicted", bands=TTC_BANDS):
    """Count, MAE and R^2 within bands of the actual value; empty bands omitted.
    A value on a boundary belongs to the band it starts."""
    band = None
    for name, lo, hi in bands:
        cond = F.col(actual) >= lo
        if hi is not None:
            cond = cond & (F.col(actual) < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    tagged = df.withColumn("band", band).filter(F.col("band").isNotNull())
    return regression_summary(tagged, actual, predicted, by=["band"]).select("band", "n", "mae", "r2")


def residuals(df: DataFrame, key: Sequence[str], actual: str = "actual", predicted: str = "predicted"):
    res = F.col(actual) - F.col(predicted)
    return df.select(
        *key,
        F.col(actual).cast("double").alias("actual"),
        F.col(predicted).cast("double").alias("predicted"),
        res.alias("residual"),
        F.abs(res).alias("abs_error"),
    )


def confusion_counts(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row with tn, fp, fn, tp and n."""
    y, p = F.col(label), F.col(predicted)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Rows (actual, predicted, count) for all four cells, zeros included."""
    c = confusion_counts(df, label, predicted)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(n).alias("count"))
            for a, b, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select(F.explode(cells).alias("c")).select(
        F.col("c.actual").cast("int").alias("actual"),
        F.col("c.predicted").cast("int").alias("predicted"),
        F.col("c.count").cast("bigint").alias("count"),
    )


def _div0(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")


def binary_metrics(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    c = confusion_counts(df, label, predicted)
    prec = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        F.col("n").cast("bigint").alias("n"),
        _div0(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        _div0(2 * prec * rec, prec + rec).alias("f1"),
    )


def classification_report(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages (support n for both average rows)."""
    c = confusion_counts(df, label, predicted)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _div0(2 * p1 * r1, p1 + r1), _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, n)

    def wavg(a, b):
        return _div0(a * s0 + b * s1, n)

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.row_name").alias("row_name"),
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("bigint").alias("support"),
    )


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: positives and negatives at exactly that score, and
    cumulative ``tp``/``fp`` over scores >= it, class totals, and the score's
    number ``nth`` from the highest."""
    per = df.filter(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )
    out = running_totals(per, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg"), "nth": F.lit(1)})
    return out.select(
        "score",
        "pos",
        "neg",
        F.col("tp_cum").alias("tp"),
        F.col("fp_cum").alias("fp"),
        F.col("tp_total").alias("P"),
        F.col("fp_total").alias("N"),
        F.col("nth_cum").alias("nth"),
    )


def threshold_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return score_counts(df, label, score).select("score", "tp", "fp")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoidal area through (0,0) and each (fpr, tpr); null for one class.
    The previous point of each score is its counts minus its own rows."""
    c = score_counts(df, label, score)
    area = F.try_divide(F.col("neg"), F.col("N")) * F.try_divide(2 * F.col("tp") - F.col("pos"), 2 * F.col("P"))
    agg = c.agg(F.sum(area).alias("auc"), F.max("P").alias("P"), F.max("N").alias("N"))
    one_class = F.coalesce(F.col("P"), F.lit(0)) * F.coalesce(F.col("N"), F.lit(0)) == 0
    return agg.select(F.when(one_class, F.lit(None).cast("double")).otherwise(F.col("auc")).alias("auc"))


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, plus (recall 0, precision 1)."""
    c = score_counts(df, label, score)
    recall = F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P"))
    pts = c.select(
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        recall.alias("recall"),
    )
    end = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return pts.unionByName(end)


def pr_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoidal area under the precision-recall curve, walking the curve in
    threshold order from the (recall 0, precision 1) end point (equal recalls
    ordered by falling precision); not average precision."""
    c = score_counts(df, label, score)
    P = F.col("P")
    rec = F.when(P == 0, F.lit(1.0)).otherwise(F.col("tp") / P)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    ptp, pfp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prev_rec = F.when(P == 0, F.when(ptp + pfp == 0, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise(ptp / P)
    prev_prec = F.when(ptp + pfp == 0, F.lit(1.0)).otherwise(ptp / (ptp + pfp))
    area = (rec - prev_rec) * (prec + prev_prec) / 2
    return c.agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("pr_auc"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points from the highest score down, preceded by (0, 0) at a
    threshold above every score; interior collinear points are dropped.

    A point's step from the one before is its own score's counts, so it lies on
    a straight line when the next score has the same counts; the next score
    is found by its number, and no window runs over the curve in one task.
    """
    c = score_counts(df, label, score)
    following = c.select((F.col("nth") - 1).alias("nth"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    straight = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = c.join(following, "nth", "left").filter(~F.coalesce(straight, F.lit(False)))
    kept = global_rank(kept, [F.col("nth").asc()], rank_as="point", count_as="__k").select("point", "score", "tp", "fp", "P", "N")
    none = F.lit(0).cast("bigint")
    start = c.groupBy("P", "N").agg((F.max("score") + 1).alias("score")).select(
        none.alias("point"), "score", none.alias("tp"), none.alias("fp"), "P", "N"
    )
    return start.unionByName(kept).select(
        F.col("point").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def mean_losses(df: DataFrame, y_prob: str, prob: str, y_reg: str, pred: str) -> DataFrame:
    """Mean squared error of ``pred`` and binary cross-entropy of ``prob``
    (logs floored at -100), and their sum."""
    p = F.col(prob)
    ln_p = F.when(p > 0, F.greatest(F.log(p), F.lit(-100.0))).otherwise(F.lit(-100.0))
    ln_q = F.when(p < 1, F.greatest(F.log(1 - p), F.lit(-100.0))).otherwise(F.lit(-100.0))
    y = F.col(y_prob)
    bce = -(y * ln_p + (1 - y) * ln_q)
    err = F.col(y_reg) - F.col(pred)
    agg = df.agg(F.avg(err * err).alias("mse"), F.avg(bce).alias("bce"))
    return agg.select("mse", "bce", (F.col("mse") + F.col("bce")).alias("total"))
